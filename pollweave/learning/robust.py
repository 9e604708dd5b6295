"""Weekly poll margins that are robust to data entry errors and outlier polls."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from pollweave.execution import checkpoint
from pollweave.functions.dates import week_start
from pollweave.operators.joins import lookup_join

# Pseudo-Huber scale, in points. The loss is roughly quadratic (mean) below this residual and linear (median) above it.
LOSS_SCALE = 3.0
MAX_VALUES_IN_ROW = 10_000
_ROOT_TOLERANCE = 1e-8
_NUM_PROBES = 31

_WEEK_KEYS = ["geography", "week_start"]
_SUMMARY_AGGREGATES = (
    "sum(n) AS questions",
    "sum(n * margin) / sum(n) AS mean_margin",
    "min(margin) AS low",
    "max(margin) AS high",
)


def robust_weekly_margin(
    margins: DataFrame, scale: float = LOSS_SCALE, max_values: int = MAX_VALUES_IN_ROW
) -> DataFrame:
    """Find the ``m`` that minimises the sum of ``sqrt(scale ** 2 + (margin - m) ** 2)`` for each geography and week.

    The gradient increases with ``m``, so its root is found by narrowing a bracket. Weeks with at most ``max_values``
    distinct margins are solved by bisection within one row. Larger weeks are never collected into a single row; their
    brackets are narrowed by a few rounds of distributed aggregation instead.
    """
    weekly = margins.withColumn("week_start", week_start("mid_date"))
    counts = checkpoint(
        weekly.groupBy(*_WEEK_KEYS, "margin").agg(count("*").alias("n"))
    )
    weeks = counts.groupBy(*_WEEK_KEYS).agg(
        count("*").alias("values"), *map(expr, _SUMMARY_AGGREGATES)
    )
    large_weeks = weeks.filter(f"values > {max_values}").drop("values")
    max_width = large_weeks.selectExpr("max(high - low)").first()[0]
    if max_width is None:
        brackets = _bisect_in_row(counts, scale)
    else:
        large_weeks = checkpoint(large_weeks)
        in_row_brackets = _bisect_in_row(
            lookup_join(counts, large_weeks, _WEEK_KEYS, "left_anti"), scale
        )
        brackets = in_row_brackets.unionByName(
            _narrow_by_aggregation(counts, large_weeks, max_width, scale)
        )
    return brackets.selectExpr(
        *_WEEK_KEYS,
        "questions",
        "mean_margin",
        "IF(questions <= 2, mean_margin, (low + high) / 2) AS robust_margin",
    )


def _loss_gradient_sql(estimate: str, margin: str, n: str, scale: float) -> str:
    return f"{n} * (({estimate} - {margin}) / hypot({scale!r}D, {estimate} - {margin}))"


def _bisect_in_row(counts: DataFrame, scale: float) -> DataFrame:
    mid = "(ends[0] / 2 + ends[1] / 2)"
    gradient = f"aggregate(points, 0D, (slope, point) -> slope + {_loss_gradient_sql(mid, 'point.margin', 'point.n', scale)})"
    iterations = f"sequence(0, int(log2(high / 2 - low / 2 + {_ROOT_TOLERANCE}) - log2({_ROOT_TOLERANCE})) + 1)"
    bisect_step = (
        f"(ends, i) -> IF({gradient} < 0, array({mid}, ends[1]), array(ends[0], {mid}))"
    )
    return (
        counts.groupBy(*_WEEK_KEYS)
        .agg(
            expr("collect_list(struct(margin, double(n) AS n)) AS points"),
            *map(expr, _SUMMARY_AGGREGATES),
        )
        .selectExpr(
            "*", f"aggregate({iterations}, array(low, high), {bisect_step}) AS ends"
        )
        .selectExpr(
            *_WEEK_KEYS, "questions", "mean_margin", "ends[0] AS low", "ends[1] AS high"
        )
    )


def _narrow_by_aggregation(
    counts: DataFrame, brackets: DataFrame, max_width: float, scale: float
) -> DataFrame:
    counts = checkpoint(
        lookup_join(counts, brackets, _WEEK_KEYS, "left_semi").hint("rebalance")
    )
    for _ in range(
        math.ceil(
            (math.log(max_width) - math.log(_ROOT_TOLERANCE))
            / math.log(_NUM_PROBES + 1)
        )
    ):
        brackets = checkpoint(
            lookup_join(counts, brackets, _WEEK_KEYS)
            .selectExpr("*", f"explode(sequence(1, {_NUM_PROBES})) AS i")
            .selectExpr("*", f"low + (high - low) * i / {_NUM_PROBES + 1} AS probe")
            .groupBy(*brackets.columns, "probe")
            .agg(
                expr(
                    f"sum({_loss_gradient_sql('probe', 'margin', 'n', scale)}) AS slope"
                )
            )
            .groupBy(*_WEEK_KEYS, "questions", "mean_margin")
            .agg(
                expr("max(IF(slope <= 0, probe, low)) AS low"),
                expr("min(IF(slope > 0, probe, high)) AS high"),
            )
        )
    return brackets
