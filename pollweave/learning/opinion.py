"""A hierarchical model of daily opinion in every geography, with uncertainty estimates.

A state's margin is its lean plus three random walks: national, bloc-level and state-level. Polls observe that margin
with a pollster effect, a voter-screen effect and noise. Every poll therefore informs every state, especially those in
the same bloc, and a state without polls follows its bloc.

The walks are piecewise linear between weekly knots. Because the model is Gaussian and tree-structured, two passes give
the exact posterior conditional on the pollster and screen effects. The upward pass reduces each state to evidence about
its bloc's path, which Spark sums by bloc. The downward pass propagates the few bloc posteriors back to each state.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, datediff, expr, lit

from pollweave.execution import checkpoint, collect_table, task_count_for_rows
from pollweave.functions.dates import week_start
from pollweave.functions.names import NATIONAL
from pollweave.learning.effects import fit_effects
from pollweave.learning.house_effects import fit_house_effects
from pollweave.operators.joins import lookup_join
from pollweave.shipping import ship_package_to_executors

OPINION_DETAIL_COLUMNS = ("poll_id", "pollster_id", "population", "sample_size")
_DAYS_PER_KNOT = 7
# States are solved in batches of about this many matrix entries.
_ENTRIES_PER_BATCH = 1_000_000
# Covers the evidence for eight groups over twenty years. Longer campaigns are rejected rather than downsampled.
_MAX_BLOC_ENTRIES = 10_000_000
_SCREEN_RIDGE = 1.0
# Sentinel group ids for national polls and for states with too little history to be assigned a bloc.
_NATION, _NO_BLOC = -2, -1
_NORMAL_95TH_PERCENTILE = 1.6449
_OBSERVATION_COLUMNS = ("offsets", "margins", "precisions")

Posterior = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class RandomWalk:
    """A random walk, parameterised by the standard deviations (in points) of its initial value and daily step."""

    start: float
    step: float

    def covariance(self, days: np.ndarray) -> np.ndarray:
        return self.start**2 + self.step**2 * np.minimum.outer(days, days)


@dataclass(frozen=True)
class OpinionPriors:
    """Priors for the opinion model. ``poll_noise`` is the standard deviation of a poll's non-sampling error."""

    nation: RandomWalk = RandomWalk(20.0, 0.3)
    bloc: RandomWalk = RandomWalk(2.0, 0.1)
    state: RandomWalk = RandomWalk(5.0, 0.2)
    state_without_lean: RandomWalk = RandomWalk(20.0, 0.2)
    poll_noise: float = 1.5
    assumed_sample_size: float = 600.0


DEFAULT_PRIORS = OpinionPriors()


def poll_observations(
    margins: DataFrame, priors: OpinionPriors = DEFAULT_PRIORS
) -> DataFrame:
    """Return a margin and ``precision`` per geography and polled day, adjusted to likely voters and an average pollster.

    Screen effects are estimated within each geography, week and pollster, so house effects do not confound them.
    Questions from the same poll share respondents and count as one observation. Rows with shares outside 0-100 are
    dropped.
    """
    valid_margins = margins.where("a BETWEEN 0 AND 100 AND b BETWEEN 0 AND 100")
    questions = checkpoint(valid_margins.withColumn("week", week_start("mid_date")))
    screen_fit = fit_effects(
        questions,
        "margin",
        ["geography", "week", "pollster_id"],
        "population",
        _SCREEN_RIDGE,
    )
    lv_effect = screen_fit.effects.selectExpr(
        "coalesce(max(IF(population = 'lv', effect, NULL)), 0)"
    ).first()[0]
    screen_adjusted = _subtract_effect(questions, screen_fit.effects, "population")
    adjusted = _subtract_effect(
        screen_adjusted, fit_house_effects(screen_adjusted).effects, "pollster_id"
    )

    size = coalesce(
        expr("max(IF(sample_size > 0, sample_size, NULL))"),
        lit(priors.assumed_sample_size),
    )
    polls = adjusted.groupBy(
        "geography",
        "mid_date",
        "poll_id",
        expr("IF(poll_id IS NULL, question_id, NULL)"),
    ).agg(
        (avg("margin") + lv_effect).alias("margin"),
        (1 / (100**2 / size + priors.poll_noise**2)).alias("precision"),
    )
    return polls.groupBy("geography", col("mid_date").alias("day")).agg(
        expr("sum(margin * precision) / sum(precision) AS margin"),
        expr("sum(precision) AS precision"),
        expr("count(*) AS polls"),
    )


def _subtract_effect(
    questions: DataFrame, effects: DataFrame, join_key: str
) -> DataFrame:
    joined = lookup_join(questions, effects.select(join_key, "effect"), [join_key])
    return joined.withColumn("margin", expr("margin - coalesce(effect, 0)")).drop(
        "effect"
    )


class _GaussianPathModel:
    """Gaussian message passing on single or batched paths, each represented by its values at the knots.

    Evidence is in information form: a precision matrix with the precision-weighted mean appended as the last column.
    A posterior is a tuple of a mean column vector and a covariance matrix.
    """

    def __init__(self, days: int, priors: OpinionPriors):
        self.days = days
        self.priors = priors
        self.knots = np.arange(0, days + _DAYS_PER_KNOT, _DAYS_PER_KNOT)

    def stacks(
        self, batches: Iterator[pd.DataFrame]
    ) -> Iterator[tuple[int, RandomWalk, pd.DataFrame]]:
        """Yield batches of states that share a group and a state-level random walk prior."""
        batch_size = max(1, _ENTRIES_PER_BATCH // len(self.knots) ** 2)
        for batch in batches:
            for (group, has_lean), states in batch.groupby(["group", "has_lean"]):
                walk = self.priors.state if has_lean else self.priors.state_without_lean
                for start in range(0, len(states), batch_size):
                    yield group, (
                        RandomWalk(0.0, 0.0) if group == _NATION else walk
                    ), states[start : start + batch_size]

    def group_walk(self, group: int) -> RandomWalk:
        return RandomWalk(0.0, 0.0) if group == _NATION else self.priors.bloc

    @staticmethod
    def _between_knots(days: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the indices and linear interpolation weights of the knots before and after each day."""
        left_knot, remainder = np.divmod(days, _DAYS_PER_KNOT)
        return [
            (left_knot, 1 - remainder / _DAYS_PER_KNOT),
            (left_knot + 1, remainder / _DAYS_PER_KNOT),
        ]

    def poll_evidence(self, states: pd.DataFrame) -> np.ndarray:
        state_idx = np.repeat(np.arange(len(states)), states.offsets.map(len))
        offsets, margins, precisions = (
            np.concatenate(states[name].tolist()) for name in _OBSERVATION_COLUMNS
        )
        residuals = margins - states.lean.to_numpy()[state_idx]
        basis = self._between_knots(offsets)
        evidence = np.zeros((len(states), len(self.knots), len(self.knots) + 1))
        for knot, weight in basis:
            for column, value in (*basis, (-1, residuals)):
                np.add.at(
                    evidence, (state_idx, knot, column), precisions * weight * value
                )
        return evidence

    def to_parent(self, evidence: np.ndarray, walk: RandomWalk) -> np.ndarray:
        """Propagate evidence from a path to its parent, where the path equals the parent plus ``walk``."""
        return np.linalg.solve(
            np.eye(len(self.knots)) + evidence[..., :-1] @ walk.covariance(self.knots),
            evidence,
        )

    def to_child(
        self, parent: Posterior, evidence: np.ndarray, walk: RandomWalk
    ) -> Posterior:
        """Compute a path's posterior from its parent's posterior and the evidence in its own subtree."""
        walk_cov, (mean, covariance) = walk.covariance(self.knots), parent
        gain = np.linalg.inv(np.eye(len(self.knots)) + walk_cov @ evidence[..., :-1])
        return gain @ (
            mean + walk_cov @ evidence[..., -1:]
        ), gain @ walk_cov + gain @ covariance @ gain.swapaxes(-1, -2)

    def daily(self, posteriors: Posterior) -> tuple[np.ndarray, np.ndarray]:
        """Return the daily mean and standard deviation for a batch of paths."""
        (mean, covariance), basis = posteriors, self._between_knots(
            np.arange(self.days)
        )
        variance = sum(
            left * right * covariance[:, row, column]
            for row, left in basis
            for column, right in basis
        )
        return sum(weight * mean[:, knot, 0] for knot, weight in basis), np.sqrt(
            variance
        )


def fit_opinion(
    observations: DataFrame,
    leans: DataFrame,
    blocs: DataFrame,
    priors: OpinionPriors = DEFAULT_PRIORS,
) -> DataFrame:
    """Estimate the daily ``margin``, ``std_error`` and 90% interval for every geography with polls or a lean.

    ``leans`` provides ``ewma_lean`` and ``blocs`` provides ``cluster``; geographies may be missing from either. The
    interval does not account for systematic error shared by all pollsters.
    """
    spark = observations.sparkSession
    observations = checkpoint(observations)
    first_day, last_day = observations.selectExpr("min(day)", "max(day)").first()
    model = _GaussianPathModel(
        (last_day - first_day).days + 1 if first_day else 1, priors
    )
    start = lit(first_day).cast("date")
    grouped = checkpoint(_group_by_state(observations, leans, blocs, start))
    states = grouped.repartition(
        task_count_for_rows(spark, grouped.count() * model.days), "geography"
    )

    ship_package_to_executors(spark)
    posteriors = _group_posteriors(states, model)

    def estimate_margins(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group, walk, batch in model.stacks(batches):
            deviations, std_errors = model.daily(
                model.to_child(posteriors[group], model.poll_evidence(batch), walk)
            )
            polls = [
                np.bincount(*observed, model.days).astype("int64")
                for observed in zip(batch.offsets, batch.polls)
            ]
            margins = deviations + batch.lean.to_numpy()[:, None]
            yield batch[["geography", "group"]].assign(
                polls=polls, margin=list(margins), std_error=list(std_errors)
            )

    schema = "geography string, group int, polls array<bigint>, margin array<double>, std_error array<double>"
    return (
        states.mapInPandas(estimate_margins, schema)
        .select(
            "geography",
            "group",
            start.alias("start"),
            expr("posexplode(arrays_zip(polls, margin, std_error))"),
        )
        .selectExpr(
            "geography",
            "date_add(start, pos) AS day",
            "IF(group >= 0, group, NULL) AS bloc",
            "col.*",
        )
        .where("day IS NOT NULL")
        .selectExpr(
            "*",
            f"margin - {_NORMAL_95TH_PERCENTILE}D * std_error AS low",
            f"margin + {_NORMAL_95TH_PERCENTILE}D * std_error AS high",
        )
    )


def _group_by_state(
    observations: DataFrame, leans: DataFrame, blocs: DataFrame, start: Column
) -> DataFrame:
    """Return one row per geography, with array columns holding one entry per polled day."""
    polled = (
        observations.withColumn("offset", datediff("day", start))
        .groupBy("geography")
        .agg(
            expr(
                "sort_array(collect_list(struct(offset, margin, precision, polls))) AS seen"
            )
        )
    )
    array_fields = {
        "offsets": "offset",
        "margins": "margin",
        "precisions": "precision",
        "polls": "polls",
    }
    return (
        polled.join(leans.select("geography", "ewma_lean"), "geography", "full")
        .join(blocs.select("geography", "cluster"), "geography", "left")
        .selectExpr(
            "geography",
            f"IF(geography = '{NATIONAL}', {_NATION}, coalesce(cluster, {_NO_BLOC})) AS group",
            "ewma_lean IS NOT NULL AS has_lean",
            "coalesce(ewma_lean, 0) AS lean",
            *(
                f"coalesce(seen.{field}, array()) AS {name}"
                for name, field in array_fields.items()
            ),
        )
    )


def _group_posteriors(
    states: DataFrame, model: _GaussianPathModel
) -> dict[int, Posterior]:
    """Compute the posterior of each group's path, including the national component, given all polls."""

    def sum_evidence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group, walk, batch in model.stacks(batches):
            total = model.to_parent(model.poll_evidence(batch), walk).sum(axis=0)
            yield pd.DataFrame(
                {"group": group, "entry": np.arange(total.size), "value": total.ravel()}
            )

    size = len(model.knots)
    partials = states.mapInPandas(sum_evidence, "group int, entry int, value double")
    sums = collect_table(
        partials.groupBy("group", "entry").agg(F.sum("value").alias("value")),
        "sums",
        _MAX_BLOC_ENTRIES,
    )
    by_group = sums.sort_by("entry").to_pandas().groupby("group")
    group_evidence = {
        group: rows.value.to_numpy().reshape(size, size + 1) for group, rows in by_group
    }

    national_evidence = np.zeros((size, size + 1))
    for group, evidence in group_evidence.items():
        national_evidence += model.to_parent(evidence, model.group_walk(group))
    nation = model.to_child(
        (np.zeros((size, 1)), np.zeros((size, size))),
        national_evidence,
        model.priors.nation,
    )
    return {
        group: model.to_child(nation, evidence, model.group_walk(group))
        for group, evidence in group_evidence.items()
    }
