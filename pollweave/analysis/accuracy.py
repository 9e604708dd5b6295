"""Evaluate forecasts and polls against the election outcome. A positive error overestimates candidate A."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr

from pollweave.functions.names import PARAMETER_NAMES, is_national
from pollweave.functions.numbers import two_party_margin
from pollweave.operators.campaign import Campaign
from pollweave.operators.ensemble import (
    Ensemble,
    EnsemblePurpose,
    run_label,
    run_parameters,
)
from pollweave.operators.joins import lookup_join
from pollweave.operators.ordering import flag_best
from pollweave.settings import DEFAULT_RACE, FULL_GRID, Grid, Race

FINAL_DAYS = 21


def _with_margin_error(shares: DataFrame) -> DataFrame:
    return shares.withColumn(
        "error", two_party_margin(col("a"), col("b")) - col("actual_gap")
    )


def _error_metrics() -> list[Column]:
    return [
        expr("avg(error) AS bias"),
        expr("avg(abs(error)) AS mae"),
        expr("sqrt(avg(error * error)) AS rmse"),
    ]


def forecast_accuracy(forecast: DataFrame, outcome: DataFrame) -> DataFrame:
    """Return a run's daily number of scored states, error metrics and number of correctly predicted winners."""
    scored = _with_margin_error(
        forecast.join(outcome.filter(~is_national()), "geography", "left")
    )
    return scored.groupBy("day").agg(
        count("error").alias("geographies"),
        *_error_metrics(),
        expr("count_if(error IS NOT NULL AND (a > b) = (actual_gap > 0)) AS correct"),
    )


def score_parameter_sets(
    campaign: Campaign, leans: DataFrame, outcome: DataFrame, grid: Grid = FULL_GRID
) -> DataFrame:
    """Compute last-day error metrics across states for each parameter set and flag the set with the lowest RMSE."""
    ensemble = Ensemble.fit(campaign, leans, grid, EnsemblePurpose.LAST_DAY).attach(
        outcome.filter(~is_national())
    )
    scores = (
        _with_margin_error(ensemble.runs("actual_gap"))
        .groupBy("run")
        .agg(count("error").alias("geographies"), *_error_metrics())
        .filter("geographies > 0")
        .withColumns({"parameters": run_label(grid), **run_parameters(grid)})
    )
    return flag_best(scores, "rmse", PARAMETER_NAMES).drop("run")


def pollster_accuracy(
    margins: DataFrame,
    outcome: DataFrame,
    race: Race = DEFAULT_RACE,
    final_days: int = FINAL_DAYS,
) -> DataFrame:
    """Compute error metrics per pollster over questions from the last ``final_days`` days before the election."""
    date_range = (
        race.election_day - timedelta(final_days),
        race.election_day - timedelta(1),
    )
    recent_margins = margins.filter(
        col("mid_date").between(*date_range) & col("pollster_id").isNotNull()
    )
    scored = _with_margin_error(
        lookup_join(recent_margins, outcome, ["geography"], "inner")
    ).filter("error IS NOT NULL")
    return scored.groupBy("pollster_id").agg(
        count("*").alias("questions"),
        count_distinct("geography").alias("geographies"),
        *_error_metrics(),
    )
