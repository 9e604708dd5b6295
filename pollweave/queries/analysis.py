"""Queries that analyse the polls and the forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pollweave.analysis import (
    accuracy,
    comparisons,
    contributions,
    electoral,
    pollsters,
    scenarios,
    sketches,
    trend_error,
)
from pollweave.operators.ensemble import compute_forecast
from pollweave.operators.leans import get_election_outcome
from pollweave.operators.questions import QUESTION_KEYS, head_to_head
from pollweave.queries.inputs import InputTables


def forecast_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast as of each Monday, using only the polls published by then."""
    inputs = InputTables(spark, data_dir)
    return scenarios.backtest(inputs.table("polls"), inputs.leans())


def forecast_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how corrected, withdrawn and late-arriving polls change the forecast, including past days."""
    inputs = InputTables(spark, data_dir)
    return scenarios.revision_impact(
        *inputs.tables("polls", "poll_revisions"), inputs.leans()
    )


def poll_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each answer's weight in the latest published share for its geography."""
    inputs = InputTables(spark, data_dir)
    detail_columns = ["poll_id", "pollster_id"]
    answers = head_to_head(inputs.prepared(), details=detail_columns).select(
        *QUESTION_KEYS, "answer", "mid_date", *detail_columns, "pct"
    )
    return contributions.poll_contributions(answers, inputs.leans())


def weighting_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much weighting polls by sample size changes the forecast."""
    inputs = InputTables(spark, data_dir)
    return scenarios.weighting_impact(inputs.table("polls"), inputs.leans())


def parameter_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of each geography's latest margin to each model parameter."""
    inputs = InputTables(spark, data_dir)
    return scenarios.parameter_sensitivity(inputs.campaign(), inputs.leans())


def electoral_votes_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum electoral votes by parameter set and day, to show whether the parameters change who leads."""
    inputs = InputTables(spark, data_dir)
    return electoral.votes_by_run(inputs.ensemble(), inputs.allocations())


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each day's state forecasts against the election outcome."""
    inputs = InputTables(spark, data_dir)
    outcome = get_election_outcome(inputs.table("election_results"))
    return accuracy.forecast_accuracy(
        compute_forecast(inputs.campaign(), inputs.leans()), outcome
    )


def pollster_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each pollster's last three weeks of polls against the election outcome."""
    inputs = InputTables(spark, data_dir)
    return accuracy.pollster_accuracy(
        inputs.margins("pollster_id"),
        get_election_outcome(inputs.table("election_results")),
    )


def poll_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers by comparing each question with other pollsters' in the same geography and two-week window."""
    return pollsters.poll_residuals(InputTables(spark, data_dir).margins("pollster_id"))


def pollster_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each pollster's leave-one-out influence on the national trend."""
    return pollsters.pollster_influence(InputTables(spark, data_dir).prepared())


def voter_screen_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare likely-voter and registered-voter margins within the same polls."""
    return comparisons.voter_screen_gap(
        InputTables(spark, data_dir).margins("poll_id", "population")
    )


def full_field_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the margin changes when the same poll also includes minor candidates."""
    return comparisons.full_field_gap(InputTables(spark, data_dir).prepared())


def event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each geography's poll margin in the week before and the week after each campaign event."""
    inputs = InputTables(spark, data_dir)
    return comparisons.event_impact(inputs.margins(), inputs.table("calendar_events"))


def bootstrap_trend_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each smoothed poll margin with its sampling error, estimated by bootstrapping the polls."""
    return trend_error.bootstrap_trend_error(InputTables(spark, data_dir).margins())


def approx_sample_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and spread of sample sizes, per geography and overall."""
    return sketches.sample_size_quantiles(InputTables(spark, data_dir).prepared())


def approx_distinct_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of polls, questions and pollsters by geography and month, with totals."""
    return sketches.distinct_counts(InputTables(spark, data_dir).prepared())
