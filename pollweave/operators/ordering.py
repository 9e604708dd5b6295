"""Row numbers, running totals and medians over groups of any size.

A plain window sorts each group in a single task, which fails when one geography holds a third of all polls or when
the group is the whole table. These operators use range partitioning to handle such skew instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from pollweave.execution import checkpoint
from pollweave.operators.scans import scan


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group cumulative sum for each integer expression in ``amounts``, using its key as the column name.

    Keys and amounts must not be null, and ``order_by`` must be unique within a group. Checkpoint first when ordering
    by a floating-point aggregate: if recomputed after executor loss, a row could land in a different range partition.
    """
    # Range boundaries are sampled, so checkpoint to give both downstream branches the same partitioning.
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = ["_range", *keys]

    subtotals = partitioned.groupBy(*range_keys).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    # Only the first group in a range can have begun in an earlier one, so at most one row per range is broadcast.
    offsets = broadcast(_compute_range_offsets(subtotals, keys, list(amounts)))

    window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = [
        (F.sum(amount).over(window) + zeroifnull(f"_carried_{name}")).alias(name)
        for name, amount in amounts.items()
    ]
    return partitioned.join(offsets, range_keys, "left").select(*df.columns, *totals)


def _compute_range_offsets(
    subtotals: DataFrame, keys: Sequence[str], columns: list[str]
) -> DataFrame:
    """For each group and range partition, sum the group's subtotals from earlier ranges. Omit all-zero offsets."""

    def add_subtotals(acc: Column, row: Column) -> Column:
        return struct(*((acc[name] + row[name]).alias(name) for name in columns))

    zeros = expr(f"struct({', '.join(f'0L AS {name}' for name in columns)})")
    cumulative = scan(subtotals, keys, "_range", zeros, add_subtotals)
    needs_offset = cumulative.filter(
        " OR ".join(f"state.{name} <> {name}" for name in columns)
    )
    return needs_offset.selectExpr(
        "_range",
        *keys,
        *(f"state.{name} - {name} AS _carried_{name}" for name in columns),
    )


def with_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group."""
    return with_running_totals(df, keys, order_by, {"position": lit(1)})


def exact_median(df: DataFrame, column: str) -> float | None:
    """Return the median of the non-null values, or None. Spark's built-in collects all distinct values in one task."""
    counts = (
        df.select(col(column).alias("value"))
        .dropna()
        .groupBy("value")
        .agg(count("*").alias("times"))
    )
    cumulative = with_running_totals(counts, [], ["value"], {"through": col("times")})
    midpoint = cumulative.agg(F.sum("times") / 2).scalar()
    # Matches one value, or two if the midpoint falls exactly on the boundary between their cumulative counts.
    middle_values = cumulative.filter(
        midpoint.between(col("through") - col("times"), col("through"))
    )
    return middle_values.agg(avg("value")).first()[0]


def flag_best(
    scores: DataFrame,
    error_col: str,
    tiebreak_cols: Sequence[str],
    tolerance: float = 1e-9,
) -> DataFrame:
    """Add ``is_best``, true for the lowest ``error_col``. Ties within ``tolerance`` go to the lowest ``tiebreak_cols``."""
    scores = checkpoint(scores)
    tiebreak_key = struct(*tiebreak_cols)
    tied_for_best = scores.filter(
        col(error_col) <= scores.agg(F.min(error_col)).scalar() + tolerance
    )
    return scores.withColumn(
        "is_best", tiebreak_key == tied_for_best.agg(F.min(tiebreak_key)).scalar()
    )
