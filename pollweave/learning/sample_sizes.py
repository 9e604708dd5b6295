"""Impute missing sample sizes so that weighted averages do not have to drop those polls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from pollweave.execution import checkpoint
from pollweave.functions.names import is_national
from pollweave.operators.joins import lookup_join

SIZE_DETAIL_COLUMNS = (
    "poll_id",
    "pollster_id",
    "methodology",
    "population",
    "sample_size",
)
NUM_FOLDS = 5
# Pseudo-count of zero-residual questions that shrinks each group's correction towards zero.
_SHRINKAGE = 2


def impute_sample_sizes(margins: DataFrame, folds: int = NUM_FOLDS) -> DataFrame:
    """Return each question's ``known_size`` and ``predicted_size``, coalesced in that order into ``filled_size``.

    Log sample size is modelled as a global mean plus corrections for the poll type (methodology, population, national
    or not) and the pollster. Polls are hashed into folds, and each is predicted by a model fitted on the other folds.
    All models are fitted together from sums aggregated by fold, poll type and pollster.
    """
    questions = checkpoint(
        margins.withColumn("national", is_national()).selectExpr(
            "geography",
            "question_id",
            "IF(sample_size > 0, sample_size, NULL) AS known_size",
            f"pmod(IF(poll_id IS NULL, xxhash64(geography, question_id), xxhash64(poll_id)), {folds}) AS fold",
            "struct(methodology, population, national) AS kind",
            "struct(pollster_id) AS pollster",
        )
    )
    group_keys = ["fold", "kind", "pollster"]
    sums = questions.groupBy(*group_keys).agg(
        expr("count(known_size) AS n"), expr("sum(ln(known_size)) AS total")
    )
    fitted = checkpoint(sums).selectExpr(
        "*", f"explode(sequence(0, {folds - 1})) AS held_out", "0D AS log_size"
    )
    fitted = _add_group_residuals(fitted, [], shrinkage=0, if_unseen=None)
    for key in ("kind", "pollster"):
        fitted = _add_group_residuals(fitted, [key], _SHRINKAGE, if_unseen=0)

    predictions = fitted.filter("fold = held_out").selectExpr(
        *group_keys, "exp(log_size) AS predicted_size"
    )
    predicted = lookup_join(questions, predictions, group_keys).drop(*group_keys)
    return predicted.selectExpr(
        "*", "coalesce(known_size, predicted_size) AS filled_size"
    )


def _add_group_residuals(
    fitted: DataFrame, keys: list[str], shrinkage: int, if_unseen: float | None
) -> DataFrame:
    """Add each group's shrunken mean residual over the training folds to each model's ``log_size``."""
    corrections = (
        fitted.filter("fold <> held_out AND n > 0")
        .groupBy("held_out", *keys)
        .agg(expr(f"sum(total - n * log_size) / (sum(n) + {shrinkage}) AS correction"))
    )
    corrected = col("log_size") + coalesce("correction", lit(if_unseen))
    return (
        lookup_join(fitted, corrections, ["held_out", *keys])
        .withColumn("log_size", corrected)
        .drop("correction")
    )


def imputation_error(imputed: DataFrame) -> DataFrame:
    """Return one row with the out-of-fold RMSE of the predicted sizes, on the natural log scale."""
    errors = imputed.selectExpr("ln(predicted_size / known_size) AS error")
    return errors.selectExpr(
        "count(error) AS questions", "sqrt(avg(error * error)) AS log_rmse"
    )
