"""Tests for deduplicating and counting rows in partitions of bounded size."""

from __future__ import annotations

from pyspark.sql.functions import spark_partition_id

from pollweave import execution
from pollweave.operators.polls import HOT_ROW_MIN_COPIES, deduplicate_with_counts
from tests.support import NAN, assert_same_rows, count_shuffled_rows


def test_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(execution, "BYTES_PER_TASK", 1_000_000, raising=False)
    for row_count in (20_000, 100_000):
        df = spark.range(row_count, numPartitions=2).selectExpr(
            "id div 2 AS key", "lpad(id div 2, 200, 'x') AS text"
        )
        partition_counts = (
            deduplicate_with_counts(df)
            .groupBy(spark_partition_id(), "copies")
            .count()
            .collect()
        )
        assert {row.copies for row in partition_counts} == {2}
        assert sum(row["count"] for row in partition_counts) == row_count / 2
        assert max(row["count"] for row in partition_counts) < 1500


def test_hot_rows_are_aggregated_before_shuffle(spark):
    df = spark.range(100 + 3 * HOT_ROW_MIN_COPIES).selectExpr(
        "IF(id < 100, id, NULL) AS key"
    )
    deduplicated_df = deduplicate_with_counts(df)
    assert_same_rows(
        deduplicated_df,
        [(None, 3 * HOT_ROW_MIN_COPIES), *((key, 1) for key in range(100))],
    )
    assert count_shuffled_rows(deduplicated_df) < 200


def test_deduplicates_by_value_not_by_hash(spark):
    rows = [
        ("x", None, 0.0),
        ("x", None, -0.0),
        (None, "x", 0.0),
        (None, "x", NAN),
        (None, "x", -NAN),
    ]
    deduplicated_df = deduplicate_with_counts(
        spark.createDataFrame(rows, "_digest string, text string, share double")
    )
    assert_same_rows(
        deduplicated_df, [("x", None, 0.0, 2), (None, "x", 0.0, 1), (None, "x", NAN, 2)]
    )
