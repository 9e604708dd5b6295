"""Folds and prefix scans over ordered rows, within a short sequence or across the blocks of one of any length."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    element_at,
    expr,
    lit,
    raise_error,
    sequence,
    struct,
    transform,
    when,
)

# Maximum number of block effects collected into a single row.
FAN_IN = 4096
_SCAN_BLOCK_SIZE = 32

StepFunction = Callable[[Column, Column], Column]


def _gather(
    series: DataFrame, keys: Sequence[str], order: str, entries: DataFrame | None
) -> DataFrame:
    """Collect each series into one row, with its non-key columns in the array ``_points``, sorted by ``order``."""
    fields = ", ".join(
        [order, *(name for name in series.columns if name not in (*keys, order))]
    )
    collected = series.groupBy(*keys).agg(
        expr(f"sort_array(collect_list(struct({fields}))) AS _points")
    )
    if entries is not None:
        keyed_entries = entries.select(
            struct(*keys).alias("_series"), *entries.drop(*keys).columns
        )
        # Force a sort-merge join: Spark estimates a generator's output from its input size and would broadcast it.
        collected = collected.join(
            keyed_entries.hint("merge"), struct(*keys) == col("_series")
        )
    return collected if keys else collected.filter("size(_points) > 0")


def fold(
    series: DataFrame,
    keys: Sequence[str],
    order: str,
    initial: Column,
    step: StepFunction,
    entries: DataFrame | None = None,
) -> DataFrame:
    """Return the last row of each series with its final ``state``. Much cheaper than a full :func:`scan`."""
    folded = _gather(series, keys, order, entries).withColumn(
        "state", aggregate("_points", initial, step)
    )
    return folded.selectExpr(*keys, "inline(slice(_points, -1, 1))", "state")


def scan(
    series: DataFrame,
    keys: Sequence[str],
    order: str,
    initial: Column,
    step: StepFunction,
    entries: DataFrame | None = None,
) -> DataFrame:
    """Run the recurrence ``state = step(state, row)`` over each series and add every row's ``state``.

    The ``initial`` state may reference the keys and the columns of ``entries``, a table with one row per series.

    A window function cannot read its own previous result, so the series is folded as an array. Spark copies the
    accumulator at every step, which makes keeping all states quadratic. The series is therefore split into short
    blocks: one pass computes each block's initial state, and a second computes the states within each block.
    """

    def scan_array(
        items: Column | str, initial_state: Column, step_fn: StepFunction
    ) -> Column:
        return aggregate(
            items,
            array(initial_state),
            lambda acc, item: array_append(acc, step_fn(element_at(acc, -1), item)),
        )

    blocks = f"transform(sequence(1, size(_points), {_SCAN_BLOCK_SIZE}), start -> slice(_points, start, {_SCAN_BLOCK_SIZE}))"
    with_blocks = _gather(series, keys, order, entries).withColumn(
        "_block", expr(blocks)
    )

    all_but_last = expr("slice(_block, 1, size(_block) - 1)")
    seeds = scan_array(
        all_but_last, initial, lambda state, block: aggregate(block, state, step)
    )
    seeded = with_blocks.withColumn("_seed", seeds).selectExpr(
        *keys, "inline(arrays_zip(_block, _seed))"
    )
    return (
        seeded.withColumn(
            "state",
            F.slice(scan_array("_block", col("_seed"), step), 2, _SCAN_BLOCK_SIZE),
        )
        .selectExpr(*keys, "inline(arrays_zip(_block, state))")
        .selectExpr(*keys, "_block.*", "state")
    )


def with_carry(
    blocks: DataFrame,
    keys: Sequence[str],
    span: int,
    identity: Column,
    compose: StepFunction,
) -> DataFrame:
    """Add ``carried``, an exclusive prefix scan: the composed ``effect`` of all earlier blocks, or ``identity`` if none.

    Each row summarizes one block. Its ``block`` index must be unique within ``keys`` and in ``[0, span)``; gaps are
    allowed. ``compose(earlier, later)`` must be associative. Blocks are composed hierarchically in groups of
    ``FAN_IN``, so no single row or task has to hold a whole sequence.
    """
    typed_identity = identity.cast(blocks.schema["effect"].dataType.simpleString())
    grouped = blocks.withColumn(
        "_group", struct(*keys, expr(f"block div {FAN_IN} AS block"))
    )
    if span <= FAN_IN:
        out_of_range_error = raise_error(
            lit("a block number lies beyond the span of its sequence")
        )
        entries = None
        initial = when(col("_group.block") == 0, typed_identity).otherwise(
            out_of_range_error
        )
    else:
        effects = grouped.select("_group", "block", "effect")
        totals = fold(
            effects,
            ["_group"],
            "block",
            typed_identity,
            lambda acc, row: compose(acc, row["effect"]),
        )
        group_effects = totals.selectExpr("_group.*", "state AS effect")
        group_carry = with_carry(
            group_effects, keys, math.ceil(span / FAN_IN), typed_identity, compose
        )
        entries = group_carry.select(struct(*keys, "block").alias("_group"), "carried")
        initial = col("carried")

    def step(state: Column, row: Column) -> Column:
        return array(state[1], compose(state[1], row["effect"]))

    scanned = scan(grouped, ["_group"], "block", array(initial, initial), step, entries)
    return scanned.select(*blocks.columns, col("state")[0].alias("carried"))


def with_entry_state(
    blocks: DataFrame, keys: Sequence[str], span: int, states: int
) -> DataFrame:
    """Add the ``entry`` state of each block, for a finite state machine that starts every sequence in state 0.

    A block's ``effect`` is its transition table: an array of exit states indexed by entry state.
    """
    identity = sequence(lit(0), lit(states - 1))
    carried = with_carry(
        blocks,
        keys,
        span,
        identity,
        lambda left, right: transform(left, lambda state: right[state]),
    )
    return carried.select(*blocks.columns, col("carried")[0].alias("entry"))
