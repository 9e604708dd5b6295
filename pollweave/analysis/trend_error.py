"""Closed-form bootstrap standard errors for smoothed poll margins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    expr,
    lag,
    lead,
    lit,
    row_number,
    sqrt,
    struct,
    zeroifnull,
)

from pollweave.execution import observed_checkpoint, task_count_for_rows
from pollweave.operators import timeseries
from pollweave.operators.scans import with_carry
from pollweave.settings import DEFAULT_PARAMETERS


def bootstrap_trend_error(
    margins: DataFrame, alpha: float = DEFAULT_PARAMETERS.avg_alpha
) -> DataFrame:
    """Return each geography's smoothed daily ``margin`` and its ``std_error`` from resampling each day's questions.

    No resamples are drawn because the bootstrap limit has a closed form. The trend is a weighted sum of independent
    daily means, each with variance equal to the day's population variance divided by its question count. A polled day
    gains weight over the interpolated intervals on either side of it, and its weight only decays after that.

    Within the interval between two polled days, both endpoint weights have a closed form. All earlier days reduce to
    two state values: the trend's ``offset`` from the mean on the interval's first day, and the variance accumulated so
    far (``settled``). A prefix scan carries this state across intervals, so each day is computed independently,
    regardless of calendar length.
    """
    if not 0 < alpha <= 1:
        raise ValueError("alpha must be above 0 and at most 1")
    intervals, metrics = observed_checkpoint(
        _poll_intervals(margins, alpha),
        span=zeroifnull(F.max("block")) + 1,
        days=zeroifnull(F.sum("length")),
    )
    identity = _affine_transform(lit(1.0), lit(0.0), lit(0.0))
    scanned = with_carry(
        intervals, ["geography"], metrics["span"], identity, _compose_transforms
    )
    with_state = scanned.select("*", "carried.offset", "carried.settled").drop(
        "effect", "carried"
    )

    date_range = col("polled"), date_add("polled", col("length") - 1)
    daily = timeseries.for_each_day(
        with_state,
        date_range,
        ["geography"],
        task_count_for_rows(margins.sparkSession, metrics["days"]),
    )
    decay, start_weight, end_weight = _weights(datediff("day", "polled"), alpha)
    margin = col("mean") + decay * col("offset") + end_weight * col("rise")
    variance = (
        decay**2 * col("settled")
        + start_weight**2 * col("variance")
        + end_weight**2 * col("next_variance")
    )
    return daily.select(
        "geography", "day", margin.alias("margin"), sqrt(variance).alias("std_error")
    )


def _poll_intervals(margins: DataFrame, alpha: float) -> DataFrame:
    """Return one row per ``polled`` day, with the affine transform (``effect``) of the ``length`` days to the next."""
    daily = margins.groupBy("geography", col("mid_date").alias("polled")).agg(
        expr("avg(margin) AS mean"), expr("var_pop(margin) / count(*) AS variance")
    )
    day_window = Window.partitionBy("geography").orderBy("polled")
    days_since_prev = datediff("polled", lag("polled").over(day_window))
    interval_cols = {
        "block": row_number().over(day_window) - 1,
        "own_weight": coalesce(
            _smoothed_ramp(days_since_prev, alpha) / days_since_prev, lit(1.0)
        ),
        "length": coalesce(datediff(lead("polled").over(day_window), "polled"), lit(1)),
        "rise": zeroifnull(lead("mean").over(day_window) - col("mean")),
        "next_variance": zeroifnull(lead("variance").over(day_window)),
    }
    decay, start_weight, end_weight = _weights(col("length"), alpha)
    transform = _affine_transform(
        decay, (end_weight - 1) * col("rise"), start_weight**2 * col("variance")
    )
    return daily.withColumns(interval_cols).withColumn("effect", transform)


def _smoothed_ramp(days: Column, alpha: float) -> Column:
    """Return the final EWMA value of the linear ramp 0, 1, ..., ``days``."""
    return days - (1 - alpha) / alpha * (1 - F.pow(1 - alpha, days))


def _weights(days: Column, alpha: float) -> tuple[Column, Column, Column]:
    """Return the decay factor and the weights of an interval's start and end points, ``days`` days into it."""
    decay = F.pow(1 - alpha, days)
    end_weight = _smoothed_ramp(days, alpha) / col("length")
    return decay, decay * col("own_weight") + 1 - decay - end_weight, end_weight


def _affine_transform(decay: Column, offset: Column, variance: Column) -> Column:
    return struct(
        decay.alias("decay"), offset.alias("offset"), variance.alias("settled")
    )


def _compose_transforms(earlier: Column, later: Column) -> Column:
    decay = later["decay"]
    offset = decay * earlier["offset"] + later["offset"]
    variance = decay**2 * earlier["settled"] + later["settled"]
    return _affine_transform(decay * earlier["decay"], offset, variance)
