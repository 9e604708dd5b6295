"""Jobs that fit models and store them with their evaluation metrics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by

from pollweave.analysis.accuracy import score_parameter_sets
from pollweave.execution import checkpoint, run_concurrently
from pollweave.functions.names import PARAMETER_NAMES
from pollweave.learning.blocs import NUM_BLOCS, cluster_blocs
from pollweave.learning.house_effects import fit_house_effects
from pollweave.learning.opinion import (
    DEFAULT_PRIORS,
    OPINION_DETAIL_COLUMNS,
    OpinionPriors,
    fit_opinion,
    poll_observations,
)
from pollweave.learning.outcomes import fit_outcomes, outcome_features
from pollweave.learning.profiles import centre_profiles, lean_profiles
from pollweave.learning.sample_sizes import (
    SIZE_DETAIL_COLUMNS,
    imputation_error,
    impute_sample_sizes,
)
from pollweave.operators.campaign import Campaign
from pollweave.operators.leans import get_election_outcome, get_lean_history
from pollweave.operators.lookups import build_lean_lookup
from pollweave.operators.polls import prepare_polls
from pollweave.operators.questions import get_poll_margins
from pollweave.settings import DEFAULT_RACE, FULL_GRID, Grid, Race
from pollweave.sources.tables import report_issues, write_table

log = logging.getLogger(__name__)


def _write_summary(summary: DataFrame, path: str) -> None:
    """Write a one-row summary and log it."""
    for row in write_table(summary, path).take(1):
        log.info("%s: %s", path, row.asDict())


def estimate_house_effects(
    polls: DataFrame, destination: str, race: Race = DEFAULT_RACE
) -> DataFrame:
    """Fit house effects and overwrite ``house_effects``, failing if the fit did not converge.

    Convergence diagnostics are written to ``house_effects_fit`` in either case.
    """
    fit = fit_house_effects(get_poll_margins(polls, race, ["pollster_id"]))
    diagnostics = polls.sparkSession.sql(
        "SELECT :converged AS converged, :iterations AS iterations, :error_bound AS error_bound",
        {
            "converged": fit.converged,
            "iterations": fit.iterations,
            "error_bound": fit.error_bound,
        },
    )
    write_table(diagnostics, f"{destination}/house_effects_fit")
    return write_table(fit.effects, f"{destination}/house_effects")


def tune_parameters(
    polls: DataFrame,
    state_leans: DataFrame,
    results: DataFrame,
    destination: str,
    race: Race = DEFAULT_RACE,
    grid: Grid = FULL_GRID,
) -> DataFrame:
    """Score every parameter set against the election outcome, and write the best to ``chosen_parameters``."""
    campaign, outcome = run_concurrently(
        polls.sparkSession,
        lambda: Campaign.from_polls(polls, race),
        lambda: get_election_outcome(results, race),
    )
    scores = score_parameter_sets(
        campaign, build_lean_lookup(state_leans), outcome, grid
    )
    _write_summary(
        scores.filter("is_best").select("parameters", *PARAMETER_NAMES, "rmse"),
        f"{destination}/chosen_parameters",
    )
    return scores


def train_outcome_model(
    polls: DataFrame,
    state_leans: DataFrame,
    results: DataFrame,
    destination: str,
    race: Race = DEFAULT_RACE,
) -> DataFrame:
    """Write ``outcome_model``, trained on all states, and ``held_out_scores``. Return the held-out predictions."""
    spark = polls.sparkSession
    features, outcome = run_concurrently(
        spark,
        lambda: outcome_features(
            prepare_polls(polls, race.cutoff), build_lean_lookup(state_leans), race
        ),
        lambda: get_election_outcome(results, race),
    )
    fit = fit_outcomes(features, outcome)
    run_concurrently(
        spark,
        lambda: write_table(fit.model, f"{destination}/outcome_model"),
        lambda: _write_summary(fit.scores(), f"{destination}/held_out_scores"),
    )
    return fit.held_out


def fill_sample_sizes(
    polls: DataFrame, destination: str, race: Race = DEFAULT_RACE
) -> DataFrame:
    """Impute missing sample sizes for head-to-head questions, and write the held-out error to ``imputation_error``."""
    imputed = impute_sample_sizes(get_poll_margins(polls, race, SIZE_DETAIL_COLUMNS))
    _write_summary(imputation_error(imputed), f"{destination}/imputation_error")
    return imputed


def cluster_into_blocs(
    results: DataFrame,
    destination: str,
    race: Race = DEFAULT_RACE,
    count: int = NUM_BLOCS,
) -> DataFrame:
    """Cluster states into blocs, write the centroids to ``bloc_centres``, and return each state's bloc."""
    blocs = cluster_blocs(
        centre_profiles(lean_profiles(get_lean_history(results, race))), count
    )
    write_table(blocs.centres, f"{destination}/bloc_centres")
    return blocs.members


def fit_opinion_model(
    polls: DataFrame,
    state_leans: DataFrame,
    results: DataFrame,
    destination: str,
    race: Race = DEFAULT_RACE,
    priors: OpinionPriors = DEFAULT_PRIORS,
) -> DataFrame:
    """Overwrite ``opinion`` with the joint estimate of every geography's daily margin.

    Only elections before the one being forecast are used, both to cluster the blocs and to fall back to the most
    recent lean for states missing from the lean table. Questions dated after election day are treated as data entry
    errors, excluded, and reported in ``after_election``.
    """

    def build_observations() -> DataFrame:
        margins = checkpoint(get_poll_margins(polls, race, OPINION_DETAIL_COLUMNS))
        is_after_election = col("mid_date") > race.election_day
        report_issues(
            margins.filter(is_after_election),
            f"{destination}/after_election",
            "questions dated after the election",
        )
        return poll_observations(margins.filter(~is_after_election), priors)

    def build_leans_and_blocs() -> tuple[DataFrame, DataFrame]:
        history = checkpoint(
            get_lean_history(results, race, last_year=race.election_day.year - 1)
        )
        recent_leans = history.groupBy("geography").agg(
            max_by("lean", "election_year").alias("recent_lean")
        )
        joined_leans = build_lean_lookup(state_leans).join(
            recent_leans, "geography", "full"
        )
        leans = joined_leans.selectExpr(
            "geography", "coalesce(ewma_lean, recent_lean) AS ewma_lean"
        )
        return leans, cluster_blocs(centre_profiles(lean_profiles(history))).members

    observations, (leans, blocs) = run_concurrently(
        polls.sparkSession, build_observations, build_leans_and_blocs
    )
    return write_table(
        fit_opinion(observations, leans, blocs, priors), f"{destination}/opinion"
    )
