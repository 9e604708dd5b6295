"""Test row numbers, running totals and medians for groups that span multiple range partitions."""

from __future__ import annotations

import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lit, row_number

from pollweave.operators.ordering import exact_median, flag_best, with_running_totals
from tests.support import assert_same_rows, session_settings


@pytest.fixture(autouse=True)
def many_ranges(spark):
    settings = {
        "spark.sql.shuffle.partitions": "11",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.mark.parametrize("keys", [[], ["team"]])
def test_running_totals_match_window_functions(spark, keys):
    df = spark.range(3000).selectExpr(
        "id",
        "IF(id % 2 = 0, 20, id % 37) AS team",
        "IF(id % 3 = 0, NULL, hash(id) % 5) AS score",
        "id % 4 AS votes",
    )
    order_by = [desc_nulls_last("score"), "id"]
    window = Window.partitionBy(*keys).orderBy(*order_by)
    assert_same_rows(
        with_running_totals(
            df, keys, order_by, {"position": lit(1), "so_far": col("votes")}
        ),
        df.select(
            "*",
            row_number().over(window).alias("position"),
            F.sum("votes").over(window).alias("so_far"),
        ),
    )


@pytest.mark.parametrize(
    "values",
    [[5], [1, 2], [1, 1, 2, 9], [1, 2, 2, 9], [3] * 50 + [-1, 0, 7], list(range(500))],
)
def test_exact_median(spark, values):
    df = spark.createDataFrame(
        [(float(value),) for value in values] + [(None,)], "size double"
    )
    assert exact_median(df, "size") == statistics.median(values)


def test_flag_best_uses_tiebreaker_for_near_ties(spark):
    scores = spark.createDataFrame(
        [(1, 2.0), (2, 1.0 + 1e-10), (3, 1.0)], "choice int, error double"
    )
    assert [
        row.choice
        for row in flag_best(scores, "error", ["choice"]).filter("is_best").collect()
    ] == [2]
