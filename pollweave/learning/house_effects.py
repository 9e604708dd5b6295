"""House effects: each pollster's systematic bias towards one candidate."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pollweave.execution import checkpoint
from pollweave.functions.dates import week_start
from pollweave.learning.effects import EffectFit, fit_effects
from pollweave.operators.averages import daily_average
from pollweave.operators.joins import lookup_join
from pollweave.operators.questions import (
    unpivot_matchups,
    compute_matchup_margins,
    get_matchups,
)
from pollweave.settings import DEFAULT_RACE, Race

log = logging.getLogger(__name__)

# Ridge penalty, equivalent to adding ten unbiased questions per pollster.
HOUSE_RIDGE = 10.0


def fit_house_effects(margins: DataFrame, ridge: float = HOUSE_RIDGE) -> EffectFit:
    """Estimate each pollster's effect on the margin, jointly with a baseline for each geography and week."""
    weekly = margins.withColumn("week", week_start("mid_date"))
    fit = fit_effects(weekly, "margin", ["geography", "week"], "pollster_id", ridge)
    level, status = (
        (logging.INFO, "converged")
        if fit.converged
        else (logging.WARNING, "did not converge")
    )
    log.log(
        level,
        "house effects %s: %d iterations, error at most %.2g",
        status,
        fit.iterations,
        fit.error_bound,
    )
    return fit


def house_adjusted_averages(
    prepared: DataFrame, race: Race = DEFAULT_RACE
) -> DataFrame:
    """Return daily averages adjusted for house effects, splitting each adjustment evenly between the candidates."""
    questions = checkpoint(get_matchups(prepared, race, ["pollster_id"]))
    effects = fit_house_effects(
        compute_matchup_margins(questions, ["pollster_id"])
    ).effects
    joined = lookup_join(
        questions,
        effects.selectExpr("pollster_id AS a_pollster_id", "effect"),
        ["a_pollster_id"],
    )
    adjusted = joined.withColumns(
        {
            "a_pct": expr("a_pct - coalesce(effect, 0) / 2"),
            "b_pct": expr("b_pct + coalesce(effect, 0) / 2"),
        }
    )
    return daily_average(unpivot_matchups(adjusted, race), race)
