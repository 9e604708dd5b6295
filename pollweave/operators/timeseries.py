"""Gap filling and smoothing for keyed time series.

A series has at most one row per value of its order column, normally a date. One mistyped year can extend its calendar
to millions of days, so days are filled and smoothed in blocks that can run in different tasks. When every series fits
in a single block, a chain of these operators needs only one shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    coalesce,
    col,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    floor,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    transform,
    unix_date,
    when,
    zip_with,
)

from pollweave.functions.numbers import doubles
from pollweave.operators.scans import StepFunction, fold, scan, with_carry

BLOCK_DAYS = 1024
_MAX_DATE_BLOCKS = (date.max - date.min).days // BLOCK_DAYS + 1

DateRange = tuple[Column, Column]


def block_index(day: Column, first_day: Column) -> Column:
    return floor(datediff(day, first_day) / BLOCK_DAYS)


def for_each_day(
    rows: DataFrame, span: DateRange, keys: Sequence[str] = (), tasks: int | None = None
) -> DataFrame:
    """Explode each row into one row per ``day`` in the inclusive date range ``span``, one block of days at a time.

    If ``tasks`` is set, blocks are repartitioned by ``keys`` and start date before they are exploded into days.
    """
    block_starts = sequence(unix_date(span[0]), unix_date(span[1]), lit(BLOCK_DAYS))
    block_start = date_from_unix_date("day")
    days = sequence(block_start, least(span[1], date_add(block_start, BLOCK_DAYS - 1)))
    blocks = rows.withColumn("day", explode(block_starts))
    partitioned = blocks.repartition(tasks, *keys, "day") if tasks else blocks
    return partitioned.withColumn("day", explode(days))


def align_to_calendar(
    series: DataFrame, keys: Sequence[str], span: DateRange | None = None
) -> DataFrame:
    """Reindex each series to one row per calendar ``day``, with null values on the added days.

    The calendar covers ``span``, or by default each series' own first to last day. Rows outside it are dropped, but
    their series still gets a row for every calendar day.
    """
    return fill_calendar(series, keys, span=span).drop("block")


def fill_calendar(
    series: DataFrame,
    keys: Sequence[str],
    share_cols: Sequence[str] = (),
    count_cols: Sequence[str] = (),
    span: DateRange | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Reindex like :func:`align_to_calendar`, also adding each day's ``block`` index and filling gaps.

    ``share_cols`` are filled as in :func:`interpolate_linear`. ``count_cols`` are zero-filled after their first non-null
    value. Windows run on the input rows only; blocks are split into ``tasks`` partitions before exploding into days.
    """
    window = Window.partitionBy(*keys).orderBy("day")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    day = col("day")
    # Each row generates the days from its own date up to the next row's, which avoids a join with a calendar table.
    day_before_next = date_sub(lead(day).over(window), 1)
    if span is None:
        first_day = F.min(day).over(running_window)
        start = day
        stop = coalesce(day_before_next, day)
        in_span = lit(True)
    else:
        first_day = span[0]
        stop = least(day_before_next, span[1])
        in_span = day.between(*span)
        start = when(
            lag(day).over(window).isNotNull() & (day > first_day), day
        ).otherwise(first_day)

    helper_cols = {"_first": first_day, "_start": start, "_stop": stop, "_own": day}
    value_exprs = {
        name: f"IF(day = _own, {name}, NULL)"
        for name in series.columns
        if name not in (*keys, "day")
    }
    for name in share_cols:
        point = when(
            in_span & col(name).isNotNull(), struct(day, col(name).alias("value"))
        )
        helper_cols[f"_{name}_point"] = point
        helper_cols[f"_{name}_before"] = last(point, ignorenulls=True).over(
            running_window
        )
        value_exprs[name] = _interpolation_expr(f"_{name}_before", f"_{name}_after")
    for name in count_cols:
        helper_cols[f"_{name}_since"] = F.min(
            when(in_span & col(name).isNotNull(), day)
        ).over(running_window)
        value_exprs[name] = (
            f"IF(day >= _{name}_since, zeroifnull({value_exprs[name]}), NULL)"
        )
    next_points = {
        f"_{name}_after": F.expr(f"lead(_{name}_point) IGNORE NULLS").over(window)
        for name in share_cols
    }
    intervals = (
        series.withColumns(helper_cols)
        .withColumns(next_points)
        .filter("_start <= _stop")
    )

    first_block, last_block = (
        block_index(col(bound), col("_first")) for bound in ("_start", "_stop")
    )
    blocks = intervals.withColumn("block", explode(sequence(first_block, last_block)))
    partitioned = blocks.repartition(tasks, *keys, "block") if tasks else blocks
    block_start = f"date_add(_first, int(block * {BLOCK_DAYS}))"
    days = f"explode(sequence(greatest(_start, {block_start}), least(_stop, date_add({block_start}, {BLOCK_DAYS - 1}))))"
    select_exprs = (f"{expr} AS {name}" for name, expr in value_exprs.items())
    return partitioned.withColumn("day", F.expr(days)).selectExpr(
        *keys, "block", "day", *select_exprs
    )


def _interpolation_expr(before: str, after: str) -> str:
    """Build SQL that linearly interpolates between two points at ``day``, falling back to the nearest known value."""
    fraction = f"datediff(day, {before}.day) / datediff({after}.day, {before}.day)"
    interpolated = f"{before}.value + ({after}.value - {before}.value) * {fraction}"
    return f"coalesce(IF(day > {before}.day, {interpolated}, NULL), {before}.value, {after}.value)"


def nearest_non_null(keys: Sequence[str], name: str) -> tuple[Column, Column]:
    """Return the previous and next non-null points of column ``name`` for each row, as (day, value) structs."""
    point = f"IF({name} IS NULL, NULL, struct(day, {name} AS value))"
    window = Window.partitionBy(*keys).orderBy("day")
    return F.expr(f"lag({point}) IGNORE NULLS").over(window), F.expr(
        f"lead({point}) IGNORE NULLS"
    ).over(window)


def interpolate_linear(
    series: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Fill nulls by linear interpolation. Leading nulls are back-filled and trailing nulls are forward-filled."""
    neighbor_cols, filled_cols = {}, {}
    for name in columns:
        before = f"_{name}_before"
        after = f"_{name}_after"
        neighbor_cols[before], neighbor_cols[after] = nearest_non_null(keys, name)
        filled_cols[name] = F.expr(
            f"coalesce({name}, {_interpolation_expr(before, after)})"
        )
    return (
        series.withColumns(neighbor_cols).withColumns(filled_cols).drop(*neighbor_cols)
    )


def rolling_mean(keys: Sequence[str], name: str, length: int) -> Column:
    """Return the mean over a trailing window of ``length`` rows, or null if it has fewer non-null values than that."""
    if length < 1:
        raise ValueError("a rolling mean needs at least one day")
    window = Window.partitionBy(*keys).orderBy("day").rowsBetween(1 - length, 0)
    return when(F.count(name).over(window) == length, avg(name).over(window))


def ewma_bank(
    series: DataFrame,
    keys: Sequence[str],
    alphas: Mapping[str, Sequence[float]],
    order_col: str = "day",
    last_only: bool = False,
    blocks: int = 1,
) -> DataFrame:
    """Replace each column in ``alphas`` with an array of exponentially weighted moving averages, one per alpha.

    An average starts at the first non-null value and then follows ``y = alpha * value + (1 - alpha) * y``. It is null
    before that, and later nulls leave it unchanged. ``last_only`` returns only the last row of each series.

    If ``blocks`` is greater than 1, the input needs a 0-based ``block`` column that increases with ``order_col``. No row
    then holds more than one block, and each block starts from the averages carried over from earlier blocks.
    """

    def step(state: Column, row: Column) -> Column:
        return struct(
            *(
                _ewma_step(state[name], row[name], alphas[name]).alias(name)
                for name in alphas
            )
        )

    null_fields = ", ".join(
        f"array_repeat(double(NULL), {len(values)}) AS {name}"
        for name, values in alphas.items()
    )
    scan_fn = fold if last_only else scan
    if blocks == 1:
        scanned = scan_fn(
            series, keys, order_col, F.expr(f"struct({null_fields})"), step
        )
    else:
        initial = struct(
            *(col(f"carried.{name}.levels").alias(name) for name in alphas)
        )
        scanned = scan_fn(
            series,
            [*keys, "block"],
            order_col,
            initial,
            step,
            _compute_ewma_carry(series, keys, alphas, order_col, blocks),
        )
        if last_only:
            scanned = (
                scanned.groupBy(*keys)
                .agg(max_by(struct("*"), "block").alias("last"))
                .select("last.*")
            )
    return scanned.selectExpr(
        *(f"state.{name}" if name in alphas else name for name in series.columns)
    )


def _ewma_step(levels: Column, value: Column, alphas: Sequence[float]) -> Column:
    return zip_with(
        doubles(alphas),
        levels,
        lambda alpha, y: coalesce(alpha * value + (1 - alpha) * y, y, value),
    )


def _compute_ewma_carry(
    series: DataFrame,
    keys: Sequence[str],
    alphas: Mapping[str, Sequence[float]],
    order_col: str,
    blocks: int,
) -> DataFrame:
    """Compute the EWMA state ``carried`` into each block from all earlier blocks.

    A segment of rows is summarized by its ``first`` non-null value, its non-null count ``known``, and the ``levels``
    it reaches in isolation. The recurrence is affine: starting from a level y instead of that first value shifts the
    segment's final level by ``(1 - alpha) ** known * (y - first)``.
    """

    def make_summary(first: Column, count: Column, levels: Column) -> Column:
        return struct(
            first.alias("first"), count.alias("known"), levels.alias("levels")
        )

    def merge_value(name: str, summary: Column, value: Column) -> Column:
        count = summary["known"] + value.isNotNull().cast("long")
        return make_summary(
            coalesce(summary["first"], value),
            count,
            _ewma_step(summary["levels"], value, alphas[name]),
        )

    def merge_summaries(name: str, earlier: Column, later: Column) -> Column:
        def adjust_level(local_level: Column, index: Column) -> Column:
            prior_level = earlier["levels"][index]
            decay = F.pow(1 - doubles(alphas[name])[index], later["known"])
            return coalesce(
                local_level + decay * (prior_level - later["first"]),
                local_level,
                prior_level,
            )

        first = coalesce(earlier["first"], later["first"])
        return make_summary(
            first,
            earlier["known"] + later["known"],
            transform(later["levels"], adjust_level),
        )

    def for_each_column(
        merge_fn: Callable[[str, Column, Column], Column],
    ) -> StepFunction:
        return lambda acc, x: struct(
            *(merge_fn(name, acc[name], x[name]).alias(name) for name in alphas)
        )

    null_value = lit(None).cast("double")
    zero = lit(0).cast("long")
    identity = struct(
        *(
            make_summary(null_value, zero, array_repeat(null_value, len(values))).alias(
                name
            )
            for name, values in alphas.items()
        )
    )
    df = series.select(*keys, "block", order_col, *alphas)
    block_keys = [*keys, "block"]
    summaries = fold(
        df, block_keys, order_col, identity, for_each_column(merge_value)
    ).selectExpr(*block_keys, "state AS effect")
    return with_carry(
        summaries, keys, blocks, identity, for_each_column(merge_summaries)
    ).drop("effect")


def ewma(
    series: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    alpha: float,
    order_col: str = "day",
    blocks: int = 1,
) -> DataFrame:
    """Replace ``columns`` with their exponentially weighted moving averages; see :func:`ewma_bank`."""
    if not 0 < alpha <= 1:
        raise ValueError("alpha must be above 0 and at most 1")
    smoothed = ewma_bank(
        series, keys, dict.fromkeys(columns, [alpha]), order_col, blocks=blocks
    )
    return smoothed.selectExpr(
        *(
            f"{name}[0] AS {name}" if name in columns else name
            for name in series.columns
        )
    )


def compute_daily_trend(
    series: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    alpha: float,
    blocks: int = _MAX_DATE_BLOCKS,
) -> DataFrame:
    """Interpolate each series between its first and last day, then smooth it. No series may exceed ``blocks`` blocks."""
    tasks = (
        int(series.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        if blocks > 1
        else None
    )
    return ewma(
        fill_calendar(series, keys, columns, tasks=tasks),
        keys,
        columns,
        alpha,
        blocks=blocks,
    ).drop("block")
