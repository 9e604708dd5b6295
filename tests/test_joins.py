"""Joins to lookups that are too large to broadcast."""

from __future__ import annotations

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from pollweave import execution
from pollweave.operators import joins
from pollweave.queries.catalog import all_queries
from tests.support import (
    assert_same_rows,
    assert_same_table,
    run_reference_sql,
    session_settings,
)


@pytest.fixture(autouse=True)
def every_lookup_is_large(monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows are duplicates with one hot key and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END"
    return spark.range(0, 9000, numPartitions=12).selectExpr(
        f"{key_expr} AS key", "'same' AS text"
    )


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.range(0, 9000, 2).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_does_not_change_the_result(skewed, lookup, how):
    assert_same_rows(
        joins.lookup_join(skewed, lookup, ["key"], how), skewed.join(lookup, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_saturated_prefilter_does_not_change_the_result(
    skewed, lookup, how, monkeypatch
):
    monkeypatch.setattr(joins, "_MAX_SCREEN_BLOCKS", 40)
    assert_same_rows(
        joins.screened_join(skewed, lookup, ["key"], how),
        skewed.join(lookup, "key", how),
    )


def test_hot_and_null_keys_are_spread_across_partitions(spark, skewed, lookup):
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "50", "spark.sql.adaptive.enabled": "false"},
    ):
        partition_counts_df = (
            joins.lookup_join(skewed, lookup, ["key"])
            .groupBy(spark_partition_id())
            .count()
        )
        assert partition_counts_df.agg(F.max("count")).first()[0] < 9000 / 8


def test_size_estimate_includes_strings_and_arrays(spark):
    nested_expr = "array(named_struct('text', repeat('é', 500), 'numbers', sequence(1L, 100L))) AS nested"
    assert (
        2 * 1800
        < joins.size_in_bytes(
            spark.range(2).selectExpr("id", nested_expr, "string(NULL) AS absent")
        )
        < 2 * 2000
    )


def test_lookup_is_checkpointed_only_if_not_already_checkpointed(
    skewed, lookup, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10**6)
    checkpointed_df = joins.checkpoint(lookup)
    with patch.object(
        execution, "checkpoint", wraps=execution.checkpoint
    ) as checkpoint_spy:
        joins.lookup_join(
            skewed, checkpointed_df.filter("value < 0").select("key"), ["key"]
        )
        assert checkpoint_spy.call_count == 0
        joins.lookup_join(skewed, checkpointed_df.distinct(), ["key"])
        assert checkpoint_spy.call_count == 1


def test_size_recorded_at_checkpoint_matches_direct_measurement(spark):
    for row_count in (0, 5):
        df = spark.range(row_count).selectExpr(
            "id", "array(repeat('é', int(id))) AS texts"
        )
        assert joins.size_in_bytes(
            joins.checkpoint_with_size(df)
        ) == joins.size_in_bytes(df)


@pytest.mark.parametrize(
    "name",
    ["validate_polls", "merge_poll_revisions", "poll_residuals", "similar_geographies"],
)
def test_queries_match_reference_sql_without_broadcast(spark, awkward_dir, name):
    assert_same_table(
        all_queries()[name](spark, awkward_dir), run_reference_sql(awkward_dir, name)
    )
