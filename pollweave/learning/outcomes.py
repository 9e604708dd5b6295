"""Predict each state's election result from its forecast, polls and lean."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr, struct

from pollweave.execution import checkpoint, collect_bounded
from pollweave.operators.averages import daily_average
from pollweave.operators.campaign import Campaign
from pollweave.operators.ensemble import Ensemble, EnsemblePurpose
from pollweave.operators.questions import (
    unpivot_matchups,
    compute_matchup_margins,
    get_matchups,
)
from pollweave.settings import DEFAULT_PARAMETERS, DEFAULT_RACE, Parameters, Race

FEATURES = ("forecast_margin", "poll_margin", "ewma_lean")
# A model consists of the linear coefficients for the gap and the residual standard deviation (spread).
MODEL_COLUMNS = ("intercept", *FEATURES, "spread")
NUM_FOLDS = 20
# A logistic curve with this slope approximates the standard normal CDF to within 0.01.
_LOGISTIC_SLOPE = 1.702
# Lower bound on the spread, in points, however well the model fits the training states.
_MIN_SPREAD = 0.1


def outcome_features(
    prepared: DataFrame,
    leans: DataFrame,
    race: Race = DEFAULT_RACE,
    parameters: Parameters = DEFAULT_PARAMETERS,
) -> DataFrame:
    """Return each state's final forecast margin, mean poll margin and lean, dropping states missing any of them."""
    questions = checkpoint(get_matchups(prepared, race))
    poll_margins = (
        compute_matchup_margins(questions)
        .groupBy("geography")
        .agg(avg("margin").alias("poll_margin"))
    )
    campaign = Campaign(daily_average(unpivot_matchups(questions, race), race))
    final_runs = Ensemble.fit(
        campaign, leans, parameters.as_grid(), EnsemblePurpose.LAST_DAY
    ).runs()
    forecast = final_runs.selectExpr("geography", "a - b AS forecast_margin")
    return (
        forecast.join(poll_margins, "geography")
        .join(leans, "geography")
        .select("geography", *FEATURES)
        .dropna()
    )


@dataclass(frozen=True)
class OutcomeFit:
    """Out-of-fold predictions for each state (``held_out``) and a single-row ``model`` fitted on all states."""

    held_out: DataFrame
    model: DataFrame

    def scores(self) -> DataFrame:
        """Return one row with the out-of-fold RMSE of the gaps and Brier score of the win probabilities."""
        return self.held_out.selectExpr(
            "count(predicted_gap) AS geographies",
            "sqrt(avg(pow(predicted_gap - actual_gap, 2))) AS rmse",
            "avg(pow(p_win - int(a_won), 2)) AS brier_score",
        )


def fit_outcomes(
    features: DataFrame, outcome: DataFrame, folds: int = NUM_FOLDS
) -> OutcomeFit:
    """Regress the actual gap on the features, with cross-validation.

    A single aggregation computes the per-fold moments from which all models are fitted. The win probability is derived
    from the predicted gap and its spread, so it uses each training state's margin of victory, not just the winner.
    """
    fold_sql = f"int(pmod(xxhash64(geography), {folds})) AS fold"
    examples = checkpoint(features.join(outcome, "geography").selectExpr("*", fold_sql))
    terms = ["1D", *FEATURES, "actual_gap"]
    products = ", ".join(f"sum({left} * {right})" for left in terms for right in terms)
    moments = np.zeros((folds, len(terms), len(terms)))
    for fold, sums in collect_bounded(
        examples.groupBy("fold").agg(expr(f"array({products})")), "folds"
    ):
        moments[fold].flat = sums

    fold_models = ", ".join(
        _least_squares_sql(np.delete(moments, fold, axis=0).sum(axis=0))
        for fold in range(folds)
    )
    held_out = _predict(
        examples.selectExpr(
            "*", f"array({fold_models})[fold] AS model", "actual_gap > 0 AS a_won"
        )
    )
    model = features.sparkSession.sql(
        f"SELECT inline(array({_least_squares_sql(moments.sum(axis=0))}))"
    )
    return OutcomeFit(held_out.drop("fold"), model)


def predict_outcomes(features: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_gap`` and ``p_win`` from a stored model."""
    return _predict(
        features.withColumn("model", model.select(struct(*MODEL_COLUMNS)).scalar())
    )


def _least_squares_sql(moments: np.ndarray) -> str:
    """Fit a model from the Gram matrix of (1, features, gap) and return it as a SQL struct.

    All fields are null if there are no training rows.
    """
    num_rows = moments[0, 0]
    values = ["double(NULL)"] * len(MODEL_COLUMNS)
    if num_rows:
        weights = np.linalg.lstsq(moments[:-1, :-1], moments[:-1, -1], rcond=1e-12)[0]
        residual_sum_squares = moments[-1, -1] - weights @ moments[:-1, -1]
        variance = max(
            residual_sum_squares / max(num_rows - len(weights), 1), _MIN_SPREAD**2
        )
        values = [f"{float(value)!r}D" for value in (*weights, variance**0.5)]
    return f"struct({', '.join(f'{value} AS {name}' for name, value in zip(MODEL_COLUMNS, values))})"


def _predict(with_model: DataFrame) -> DataFrame:
    gap_sql = " + ".join(
        ["model.intercept", *(f"model.{name} * {name}" for name in FEATURES)]
    )
    p_win_sql = f"1 / (1 + exp(-{_LOGISTIC_SLOPE}D * predicted_gap / model.spread))"
    return (
        with_model.selectExpr("*", f"{gap_sql} AS predicted_gap")
        .selectExpr("*", f"{p_win_sql} AS p_win")
        .drop("model")
    )
