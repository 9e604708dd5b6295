"""Attribute each geography's latest published share to individual poll answers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    expr,
    sort_array,
    struct,
    transform,
    when,
)

from pollweave.execution import checkpoint
from pollweave.functions.names import is_national
from pollweave.functions.numbers import array_sum, doubles
from pollweave.operators import timeseries
from pollweave.operators.averages import daily_average
from pollweave.operators.campaign import Campaign
from pollweave.operators.ensemble import Ensemble
from pollweave.operators.joins import lookup_join
from pollweave.settings import DEFAULT_RACE, DEFAULT_STYLE, FULL_GRID, Grid, Race


def poll_contributions(
    answers: DataFrame,
    leans: DataFrame,
    race: Race = DEFAULT_RACE,
    grid: Grid = FULL_GRID,
    days: int = DEFAULT_STYLE.days,
) -> DataFrame:
    """Return the head-to-head answers for modelled geographies with ``headline``, ``weight`` and ``contribution``.

    The headline is the mean share over the grid and the last ``days`` days of the calendar. Averaging, interpolation,
    smoothing and blending are all linear in the shares, so a single backward pass computes every weight: the partial
    derivative of the headline with respect to the answer's ``pct``. The weight is 0 outside the calendar, and null if
    the share or the headline is null.
    """
    answers = checkpoint(answers)
    campaign = Campaign(daily_average(answers, race))
    headlines = checkpoint(
        _headline_estimates(Ensemble.fit(campaign, leans, grid), days)
    )

    join_keys = ["geography", "mid_date", "is_a"]
    flagged = answers.withColumn("is_a", col("answer") == race.candidate_a)
    daily_counts = (
        flagged.groupBy(*join_keys)
        .agg(count("pct").alias("shares"))
        .join(headlines.drop("trust"), "geography")
    )
    answer_weights = daily_counts.join(
        _day_weights(campaign, headlines, grid), join_keys, "left"
    ).selectExpr(
        *join_keys,
        "IF(is_a, a, b) AS headline",
        "try_divide(zeroifnull(weight), shares) AS weight",
    )
    weight = expr("IF(pct IS NULL OR headline IS NULL, NULL, weight)")
    return lookup_join(flagged, answer_weights, join_keys, "inner").select(
        *answers.columns,
        "headline",
        weight.alias("weight"),
        (weight * col("pct")).alias("contribution"),
    )


def _headline_estimates(ensemble: Ensemble, days: int) -> DataFrame:
    """Return each geography's headline shares ``a`` and ``b`` and the daily weights of its local trend (``trust``)."""
    recent = ensemble.last_days(days)
    local_weight = when(is_national(), 1.0).otherwise(recent.mean_weight()) / days
    daily_weights = recent.terms.select(
        "geography", "day", local_weight.alias("weight")
    )
    share_exprs = (
        expr(f"IF(count({side}_mean) = {days}, avg({side}_mean), NULL) AS {side}")
        for side in "ab"
    )
    weight_array = sort_array(collect_list(struct("day", "weight"))).alias("trust")
    return (
        recent.envelope()
        .join(daily_weights, ["geography", "day"])
        .groupBy("geography")
        .agg(*share_exprs, weight_array)
    )


def _day_weights(campaign: Campaign, headlines: DataFrame, grid: Grid) -> DataFrame:
    """Compute the weight of each polled day's average, summed over all days interpolated from it."""

    def backpropagate_ewma(trend_weight: Column) -> Column:
        lag_days = datediff(trend_weight["day"], "day")

        def ewma_weight(alpha: Column) -> Column:
            return when(col("day") == campaign.first_day, 1.0).otherwise(alpha) * F.pow(
                1 - alpha, lag_days
            )

        mean_weight = array_sum(transform(doubles(grid.avg_alphas), ewma_weight)) / len(
            grid.avg_alphas
        )
        return when(lag_days >= 0, trend_weight["weight"] * mean_weight).otherwise(0.0)

    unpivoted = campaign.daily.selectExpr(
        "geography", "day", "stack(2, true, a, false, b) AS (is_a, share)"
    )
    keys = ["geography", "is_a"]
    partitioned = campaign.by_geography(unpivoted, fan_out=2 * len(grid.avg_alphas))
    calendar = timeseries.align_to_calendar(
        partitioned, keys, (campaign.first_day, campaign.last_day)
    )
    prev_day, next_day = (
        point["day"] for point in timeseries.nearest_non_null(keys, "share")
    )
    polled_day = when(col("share").isNotNull(), col("day"))
    endpoints = {
        "behind": coalesce(polled_day, prev_day, next_day),
        "ahead": coalesce(polled_day, next_day, prev_day),
    }
    return (
        calendar.withColumns(endpoints)
        .join(headlines.select("geography", "trust").hint("merge"), "geography")
        .withColumn("weight", array_sum(transform("trust", backpropagate_ewma)))
        .selectExpr(
            "*",
            "zeroifnull(try_divide(datediff(day, behind), datediff(ahead, behind))) AS progress",
        )
        .selectExpr(
            *keys,
            "weight",
            "stack(2, behind, 1 - progress, ahead, progress) AS (mid_date, part)",
        )
        .groupBy(*keys, "mid_date")
        .agg(expr("sum(weight * part) AS weight"))
    )
