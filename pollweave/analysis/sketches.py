"""Approximate summaries of the poll table. Each takes a single pass and shuffles only fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    date_format,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    trunc,
)

from pollweave.functions.names import ALL

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# HyperLogLog sketches use 2^14 registers, for a relative standard error of 0.8%.
SKETCH_BITS = 14


def sample_size_quantiles(
    prepared_polls: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of sample size per geography, with an ``ALL`` rollup row."""
    return (
        prepared_polls.filter("sample_size IS NOT NULL")
        .rollup("geography")
        .agg(
            count("*").alias("sizes"),
            percentile_approx("sample_size", [0.1, 0.5, 0.9], accuracy).alias("p"),
        )
        .filter("sizes > 0")
        .selectExpr(
            f"coalesce(geography, '{ALL}') AS geography",
            "sizes",
            "p[0] AS p10",
            "p[1] AS p50",
            "p[2] AS p90",
        )
    )


def distinct_counts(
    prepared_polls: DataFrame, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Estimate distinct polls, questions and pollsters by geography and month, with totals under ``ALL``.

    Totals are computed by merging the finest-grained sketches, so each poll row is processed only once.
    """
    id_cols = {
        "polls": "poll_id",
        "questions": "question_id",
        "pollsters": "pollster_id",
    }
    sketches = prepared_polls.groupBy(
        "geography", trunc("mid_date", "month").alias("month")
    ).agg(
        count("*").alias("answer_rows"),
        *(
            hll_sketch_agg(column, sketch_bits).alias(name)
            for name, column in id_cols.items()
        ),
    )
    return (
        sketches.withColumn("month", date_format("month", "yyyy-MM"))
        .cube("geography", "month")
        .agg(
            F.sum("answer_rows").alias("answer_rows"),
            *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in id_cols),
        )
        .fillna(ALL, ["geography", "month"])
    )
