"""Queries that fit a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pollweave.learning import leans, robust
from pollweave.learning.house_effects import house_adjusted_averages
from pollweave.learning.neighbours import nearest_geographies
from pollweave.learning.outcomes import FEATURES
from pollweave.learning.profiles import lean_profiles
from pollweave.operators.campaign import Campaign
from pollweave.operators.ensemble import compute_forecast
from pollweave.operators.leans import get_lean_history
from pollweave.plans import fitting
from pollweave.queries.inputs import InputTables
from pollweave.sources.files import create_scratch_folder


def _read_training_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return InputTables(spark, data_dir).tables(
        "polls", "state_leans", "election_results"
    )


def pollster_house_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pollster's house effect (systematic bias towards one candidate), in margin points."""
    return fitting.estimate_house_effects(
        InputTables(spark, data_dir).table("polls"),
        create_scratch_folder(spark, "effects"),
    )


def forecast_house_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forecast from polls adjusted for each pollster's house effect."""
    inputs = InputTables(spark, data_dir)
    return compute_forecast(
        Campaign(house_adjusted_averages(inputs.prepared())), inputs.leans()
    ).drop("parameters")


def robust_weekly_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a weekly margin per geography that is robust to mistyped shares and outlier polls."""
    return robust.robust_weekly_margin(InputTables(spark, data_dir).margins())


def impute_sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sample size for every question, imputing missing values from similar polls."""
    return fitting.fill_sample_sizes(
        InputTables(spark, data_dir).table("polls"),
        create_scratch_folder(spark, "sample-sizes"),
    )


def tune_forecast_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every parameter set against the election results and flag the best one."""
    scores = fitting.tune_parameters(
        *_read_training_tables(spark, data_dir), create_scratch_folder(spark, "tuning")
    )
    return scores.select("parameters", "geographies", "bias", "rmse", "is_best")


def learn_result_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each state's result using a model trained on other states."""
    predictions = fitting.train_outcome_model(
        *_read_training_tables(spark, data_dir),
        create_scratch_folder(spark, "outcomes"),
    )
    return predictions.select("geography", *FEATURES, "actual_gap", "predicted_gap")


def learn_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict candidate A's win probability in each state using a model trained on other states."""
    predictions = fitting.train_outcome_model(
        *_read_training_tables(spark, data_dir),
        create_scratch_folder(spark, "outcomes"),
    )
    return predictions.select("geography", "forecast_margin", "a_won", "p_win")


def fit_lean_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well the lean table predicts the next election for each smoothing factor."""
    return leans.fit_lean_alpha(
        get_lean_history(InputTables(spark, data_dir).table("election_results"))
    )


def fit_poll_implied_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the lean factors implied by this campaign's polls, to show where the lean table is stale."""
    inputs = InputTables(spark, data_dir)
    return leans.poll_implied_factors(inputs.campaign(), inputs.leans())


def similar_geographies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each state's five nearest neighbours by voting history, for use as proxies where polling is sparse."""
    return nearest_geographies(
        lean_profiles(
            get_lean_history(InputTables(spark, data_dir).table("election_results"))
        )
    )


def cluster_geographies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster states into six blocs with similar lean histories."""
    return fitting.cluster_into_blocs(
        InputTables(spark, data_dir).table("election_results"),
        create_scratch_folder(spark, "blocs"),
    )


def joint_opinion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly estimate daily opinion and its uncertainty for all geographies, pooling across similar states."""
    return fitting.fit_opinion_model(
        *_read_training_tables(spark, data_dir), create_scratch_folder(spark, "opinion")
    )
