"""Queries that run the forecast model or return one of its intermediate stages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pollweave.execution import run_concurrently
from pollweave.operators import ensemble
from pollweave.operators.trend import smooth_envelope
from pollweave.plans import model
from pollweave.plans.daily_update import run_daily_update
from pollweave.queries.inputs import InputTables
from pollweave.settings import FULL_GRID, Weighting
from pollweave.sources.files import create_scratch_folder
from pollweave.sources.tables import table_path
from pollweave.stores import runs


def national_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every day the model covers, with its national and state polling volume."""
    return InputTables(spark, data_dir).campaign().calendar()


def fill_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each geography's daily averages to the national calendar and fill the gaps."""
    return InputTables(spark, data_dir).campaign().filled()


def national_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smoothed national shares of both candidates."""
    return InputTables(spark, data_dir).national_campaign().national_trend()


def smooth_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each geography's own poll shares for every ``avg_alpha`` in the grid."""
    smoothed = (
        InputTables(spark, data_dir).campaign().smoothed_shares(FULL_GRID.avg_alphas)
    )
    return smoothed.selectExpr(
        "geography", "int(rint(100 * avg_alpha)) AS avg_alpha_pct", "day", "a", "b"
    )


def state_poll_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily weight of each state's own polls for every ``count_alpha`` in the grid."""
    weights = (
        InputTables(spark, data_dir).campaign().poll_weights(FULL_GRID.count_alphas)
    )
    return weights.selectExpr(
        "geography",
        "int(rint(100 * count_alpha)) AS count_alpha_pct",
        "* EXCEPT (geography, count_alpha)",
    )


def national_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the national trend onto each state using its lean."""
    inputs = InputTables(spark, data_dir)
    return ensemble.national_split(inputs.campaign(), inputs.leans())


def forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the daily forecast for every polled geography, using the default parameter set."""
    tables = InputTables(spark, data_dir).tables("polls", "state_leans")
    return runs.as_model_runs(
        model.run_forecast(*tables, create_scratch_folder(spark, "forecast"))
    )


def forecast_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's daily forecast margin with its two component margins and the blend weight."""
    inputs = InputTables(spark, data_dir)
    return ensemble.forecast_breakdown(inputs.campaign(), inputs.leans())


def forecast_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the forecast for every parameter set in the grid and summarise each stored run."""
    tables = InputTables(spark, data_dir).tables("polls", "state_leans")
    return runs.describe_runs(
        model.run_sweep(*tables, create_scratch_folder(spark, "sweep"))
    )


def forecast_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chart data (the grid's daily mean, range and five-day average) from the polls without storing runs."""
    return smooth_envelope(InputTables(spark, data_dir).ensemble().envelope())


def approx_ensemble_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the median and 90% interval of each day's margin across the grid, with at most 2% rank error."""
    return (
        InputTables(spark, data_dir)
        .ensemble()
        .margin_quantiles({"p05": 0.05, "p50": 0.5, "p95": 0.95}, rank_error=0.02)
    )


def published_method_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the grid's daily mean and range, deriving leans from past results and weighting polls by sample size."""
    polls, results = InputTables(spark, data_dir).tables("polls", "election_results")
    destination = create_scratch_folder(spark, "weighted-envelope")
    return model.run_envelope(
        polls, destination, election_results=results, weighting=Weighting.SAMPLE_SIZE
    )


def election_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each candidate's daily probability of an electoral majority and the likely range of A's electoral votes."""
    tables = InputTables(spark, data_dir).tables("polls", "state_leans", "allocations")
    return model.estimate_odds(*tables, create_scratch_folder(spark, "odds"))


def append_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the archive and a new forecast to a run store, retry the forecast append, and return the inventory."""
    archive, polls, state_leans = InputTables(spark, data_dir).tables(
        "archived_runs", "polls", "state_leans"
    )
    destination = create_scratch_folder(spark, "run-store")
    store = runs.RunStore(spark, f"{destination}/run_store")
    append_forecast = partial(
        model.append_forecast, polls, state_leans, destination, "latest"
    )
    run_concurrently(spark, partial(store.append, "archive", archive), append_forecast)
    append_forecast()
    return runs.inventory(store.read())


def polls_to_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily update end to end, from raw polls to the published scoreboard."""
    paths = (
        table_path(data_dir, name) for name in ("polls", "state_leans", "allocations")
    )
    return run_daily_update(spark, *paths, create_scratch_folder(spark, "daily-update"))
