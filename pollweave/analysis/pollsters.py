"""Poll residuals relative to other pollsters, and leave-one-out pollster influence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    expr,
    try_divide,
    unix_date,
)

from pollweave.execution import checkpoint, task_count_for_rows
from pollweave.functions.names import is_national
from pollweave.operators import timeseries
from pollweave.operators.campaign import Campaign
from pollweave.operators.joins import lookup_join
from pollweave.operators.questions import get_matchups
from pollweave.settings import DEFAULT_PARAMETERS, DEFAULT_RACE, Race

PEER_WINDOW_DAYS = 7
_SHARE_AGGREGATES = {
    "a_sum": "sum(a)",
    "a_count": "count(a)",
    "b_sum": "sum(b)",
    "b_count": "count(b)",
}


def poll_residuals(margins: DataFrame, peer_days: int = PEER_WINDOW_DAYS) -> DataFrame:
    """Compare each question's margin with other pollsters' mean in the same geography within ``peer_days`` days.

    To avoid a self-join on questions, peer totals are the rolling totals of all pollsters minus the pollster's own.
    """
    measure_cols = ("questions", "total")
    daily_sums = [F.sum(name).alias(name) for name in measure_cols]

    def compute_rolling_sums(
        daily: DataFrame, keys: Sequence[str], prefix: str
    ) -> DataFrame:
        window = (
            Window.partitionBy(*keys)
            .orderBy(unix_date("mid_date"))
            .rangeBetween(-peer_days, peer_days)
        )
        sums = [
            F.sum(name).over(window).alias(f"{prefix}_{name}") for name in measure_cols
        ]
        return daily.select(*keys, "mid_date", *sums)

    # Questions with a null pollster are treated as one pollster, so they need a non-null join key.
    keyed = checkpoint(
        margins.selectExpr(
            "*", "coalesce(string(pollster_id), 'none') AS pollster"
        ).drop("a", "b")
    )
    with_measures = keyed.selectExpr("*", "1 AS questions", "margin AS total")
    pollster_totals = checkpoint(
        with_measures.groupBy("geography", "pollster", "mid_date").agg(*daily_sums)
    )
    overall_totals = pollster_totals.groupBy("geography", "mid_date").agg(*daily_sums)
    peers = lookup_join(
        compute_rolling_sums(pollster_totals, ["geography", "pollster"], "own"),
        compute_rolling_sums(overall_totals, ["geography"], "all"),
        ["geography", "mid_date"],
    ).selectExpr(
        "geography",
        "pollster",
        "mid_date",
        "all_questions - own_questions AS peers",
        "try_divide(all_total - own_total, all_questions - own_questions) AS peer_margin",
    )
    return lookup_join(keyed, peers, ["geography", "pollster", "mid_date"]).selectExpr(
        "geography",
        "question_id",
        "mid_date",
        "pollster_id",
        "margin",
        "peers",
        "peer_margin",
        "margin - peer_margin AS residual",
    )


def pollster_influence(
    prepared_polls: DataFrame,
    race: Race = DEFAULT_RACE,
    avg_alpha: float = DEFAULT_PARAMETERS.avg_alpha,
) -> DataFrame:
    """Measure how much the national trend margin shifts when each pollster's questions are excluded.

    Polls are aggregated once. Each leave-one-out average is derived from the daily totals minus that pollster's totals.
    """
    pollster_totals = checkpoint(_national_sums(prepared_polls, race))
    overall_totals = pollster_totals.groupBy("geography", "day").agg(
        *(F.sum(name).alias(f"all_{name}") for name in _SHARE_AGGREGATES)
    )
    mean_exprs = [
        f"try_divide(all_{side}_sum, all_{side}_count) AS {side}" for side in "ab"
    ]
    campaign = Campaign(
        overall_totals.selectExpr(
            "geography", "day AS mid_date", *mean_exprs, "all_a_count AS poll_count"
        )
    )

    leave_one_out = _leave_one_out_averages(pollster_totals, overall_totals, campaign)
    interpolated = timeseries.interpolate_linear(
        leave_one_out, ["pollster_id"], ["a", "b"]
    )
    with_blocks = interpolated.withColumn(
        "block", timeseries.block_index(col("day"), campaign.first_day)
    )
    trends = timeseries.ewma(
        with_blocks, ["pollster_id"], ["a", "b"], avg_alpha, blocks=campaign.blocks
    )
    return (
        campaign.join_by_day(
            trends,
            campaign.national_trend(avg_alpha).select("day", "margin"),
            numbers_per_day=1,
        )
        .selectExpr("*", "(a - b) - margin AS shift")
        .groupBy("pollster_id")
        .agg(
            expr("sum(questions) AS questions"),
            expr("max_by(shift, day) AS last_shift"),
            expr("avg(shift) AS mean_shift"),
            expr("max(abs(shift)) AS max_abs_shift"),
        )
    )


def _national_sums(prepared_polls: DataFrame, race: Race) -> DataFrame:
    """Sum and count each candidate's national shares by day and pollster, using the pollster on the question's A row."""
    unpivot_expr = "stack(2, a_mid_date, a_pct, NULL, 1, b_mid_date, NULL, b_pct, 0) AS (day, a, b, asked)"
    return (
        get_matchups(prepared_polls.filter(is_national()), race, ["pollster_id"])
        .selectExpr("geography", "a_pollster_id AS pollster_id", unpivot_expr)
        .groupBy("geography", "pollster_id", "day")
        .agg(
            F.sum("asked").alias("questions"),
            *(expr(sql).alias(name) for name, sql in _SHARE_AGGREGATES.items()),
        )
    )


def _leave_one_out_averages(
    pollster_totals: DataFrame, overall_totals: DataFrame, campaign: Campaign
) -> DataFrame:
    """Return the mean shares of all other questions for each pollster and calendar day, or null if there are none."""
    known_pollsters = pollster_totals.filter("pollster_id IS NOT NULL").drop(
        "geography"
    )
    num_pollsters = known_pollsters.agg(approx_count_distinct("pollster_id")).first()[0]
    partitioned = known_pollsters.repartition(
        task_count_for_rows(campaign.spark, num_pollsters * campaign.days),
        "pollster_id",
    )
    calendar = timeseries.align_to_calendar(
        partitioned, ["pollster_id"], (campaign.first_day, campaign.last_day)
    )
    leave_one_out_exprs = [
        f"all_{name} - coalesce({name}, 0) AS {name}" for name in _SHARE_AGGREGATES
    ]
    return (
        campaign.join_by_day(
            calendar, overall_totals, numbers_per_day=len(_SHARE_AGGREGATES), how="left"
        )
        .selectExpr("pollster_id", "day", "questions", *leave_one_out_exprs)
        .withColumns(
            {side: try_divide(f"{side}_sum", f"{side}_count") for side in "ab"}
        )
        .drop(*_SHARE_AGGREGATES)
    )
