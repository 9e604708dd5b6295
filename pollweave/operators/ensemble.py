"""The forecast model, which blends each state's poll trend with the national trend scaled by the state's lean.

A run's forecast is ``weight * own + (1 - weight) * split``. The shares ``own`` and ``split`` depend only on
``avg_alpha``, and the weight only on ``count_alpha`` and ``mix``. The whole grid is therefore smoothed in one pass and
kept in this factored form, one row per geography and day. Runs are exploded after all shuffles, and only if needed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from enum import Enum
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    datediff,
    expr,
    flatten,
    lit,
    sort_array,
    split,
    transform,
)

from pollweave.execution import checkpoint, task_count_for_rows
from pollweave.functions.names import NATIONAL, is_national
from pollweave.functions.numbers import array_sum, doubles
from pollweave.functions.weights import (
    blend,
    mix_curves,
    state_poll_weight,
    poll_weight_curves,
)
from pollweave.operators.campaign import Campaign
from pollweave.operators.joins import lookup_join
from pollweave.settings import DEFAULT_PARAMETERS, Grid, Parameters
from pollweave.sources.schemas import require_columns

FACTOR_COLUMNS = ("geography", "dem_factor", "gop_factor")


class EnsemblePurpose(Enum):
    """The intended use of an ensemble, which determines the days it retains and its partition count."""

    SUMMARY = "all days, with few rows made of each"
    EVERY_RUN = "all days, with every run spelled out"
    LAST_DAY = "only the calendar's last day"


@dataclass(frozen=True)
class Ensemble:
    """All model runs of a parameter grid.

    ``terms`` has one row per geography and day. Its arrays ``own_a``, ``own_b``, ``split_a`` and ``split_b`` have one
    value per ``avg_alpha``. The ``activity`` array holds the smoothed poll count, one value per ``count_alpha``.
    """

    campaign: Campaign
    grid: Grid
    terms: DataFrame

    @classmethod
    def fit(
        cls,
        campaign: Campaign,
        leans: DataFrame,
        grid: Grid,
        purpose: EnsemblePurpose = EnsemblePurpose.SUMMARY,
    ) -> Ensemble:
        """Fit the model for the nation and every polled geography that has a row in ``leans``."""
        require_columns(leans, FACTOR_COLUMNS, "leans")
        fan_out = (
            len(grid) if purpose is EnsemblePurpose.EVERY_RUN else len(grid.avg_alphas)
        )
        alphas = {
            "a": grid.avg_alphas,
            "b": grid.avg_alphas,
            "poll_count": grid.count_alphas,
        }
        smoothed = campaign.smoothed(
            alphas, fan_out, last_only=purpose is EnsemblePurpose.LAST_DAY
        )
        national = smoothed.filter(is_national()).selectExpr(
            *campaign.scope, "day", "a AS national_a", "b AS national_b"
        )

        # Co-partition the leans with the series to avoid reshuffling the series if the leans are too large to broadcast.
        factors = campaign.by_geography(leans.select(*FACTOR_COLUMNS), fan_out)
        # National rows use the same formula as a state with no lean and zero weight on its own polls.
        is_national_sql = f"geography = '{NATIONAL}'"
        with_factors = smoothed.join(factors, "geography", "left").filter(
            f"{is_national_sql} OR dem_factor IS NOT NULL"
        )
        terms = campaign.join_by_day(
            with_factors, national, numbers_per_day=2 * len(grid.avg_alphas)
        ).selectExpr(
            *campaign.keys,
            "day",
            "a AS own_a",
            "b AS own_b",
            f"IF({is_national_sql}, a, transform(national_a, share -> share * dem_factor)) AS split_a",
            f"IF({is_national_sql}, b, transform(national_b, share -> share * gop_factor)) AS split_b",
            f"IF({is_national_sql}, array_repeat(0D, {len(grid.count_alphas)}), poll_count) AS activity",
        )
        return cls(campaign, grid, terms)

    def attach(self, lookup: DataFrame, how: str = "inner") -> Ensemble:
        """Join a table with one row per geography to ``terms``, which is far cheaper than joining it to the runs."""
        return replace(self, terms=self.terms.join(lookup, "geography", how))

    def last_days(self, num_days: int) -> Ensemble:
        """Filter ``terms`` to the last ``num_days`` days of the calendar and checkpoint the result."""
        return replace(
            self,
            terms=checkpoint(
                self.terms.filter(datediff(self.campaign.last_day, "day") < num_days)
            ),
        )

    def mean_weight(self) -> Column:
        """Return an expression on ``terms`` for the weight of the geography's own polls, averaged over all runs."""
        return array_sum(_weights([fmean(self.grid.mixes)])) / len(
            self.grid.count_alphas
        )

    def runs(self, *extra_columns: str) -> DataFrame:
        """Return shares ``a`` and ``b`` per geography, day and ``run``; they are null before a state's first poll.

        ``extra_columns`` lists additional columns of ``terms`` to include.
        """
        return _explode_runs(self.terms, self.grid, self.campaign.keys, extra_columns)

    def labelled_runs(self) -> DataFrame:
        """Return :meth:`runs` with the ``parameters`` label in place of the run number."""
        return _with_run_label(self.runs(), self.grid)

    def chosen_runs(self, selection: DataFrame) -> DataFrame:
        """Return :meth:`labelled_runs` for only the ``geography`` and ``parameters`` pairs in ``selection``.

        The selection is joined to ``terms`` as one array per geography, so no other runs are generated and no runs
        are shuffled.
        """
        run_numbers = self.campaign.spark.range(len(self.grid)).selectExpr(
            "int(id) AS run"
        )
        selected_runs = lookup_join(
            selection,
            run_numbers.withColumn("parameters", run_label(self.grid)),
            ["parameters"],
            "inner",
        )
        partitioned = self.campaign.by_geography(
            selected_runs.select("geography", "run"), len(self.grid)
        )
        runs_by_geography = partitioned.groupBy("geography").agg(
            sort_array(collect_set("run")).alias("chosen")
        )
        num_alphas = len(self.grid.avg_alphas)
        runs = (
            self.attach(runs_by_geography.hint("merge"))
            .terms.withColumn("weights", _weights(self.grid.mixes))
            .selectExpr("*", "explode_outer(chosen) AS run")
            .selectExpr(
                "*",
                f"weights[int(run div {num_alphas})] AS weight",
                f"run % {num_alphas} AS alpha_no",
            )
            .select(*self.campaign.keys, "day", *_share_columns(), "run")
        )
        return _with_run_label(runs, self.grid)

    def envelope(self) -> DataFrame:
        """Compute the exact daily mean, minimum and maximum of both shares over all runs, without exploding them.

        A forecast is linear in the weight and the weight is linear in ``mix``. The mean therefore follows from the
        mean weight, and the extremes from the minimum and maximum weights.
        """
        weighted = self._with_weight_range().withColumn(
            "mean_weight", self.mean_weight()
        )
        per_alpha = weighted.selectExpr(
            *self.campaign.keys,
            "day",
            "mean_weight",
            "least_weight",
            "greatest_weight",
            "inline(arrays_zip(own_a, own_b, split_a, split_b))",
        )
        aggregates = []
        for side in "ab":
            at_mean_weight, at_min_weight, at_max_weight = (
                f"split_{side} + {weight} * (own_{side} - split_{side})"
                for weight in ("mean_weight", "least_weight", "greatest_weight")
            )
            aggregates += [
                f"avg({at_mean_weight}) AS {side}_mean",
                f"min(least({at_min_weight}, {at_max_weight})) AS {side}_min",
                f"max(greatest({at_min_weight}, {at_max_weight})) AS {side}_max",
            ]
        return per_alpha.groupBy(*self.campaign.keys, "day").agg(*map(expr, aggregates))

    def with_margin_range(self) -> Ensemble:
        """Add ``least_margin`` and ``greatest_margin`` over all runs to ``terms``."""
        with_margins = _with_sorted_margins(
            self._with_weight_range(), "array(least_weight, greatest_weight)"
        )
        bound_exprs = [
            f"{_margin_at(1)} AS least_margin",
            f"{_margin_at(-1)} AS greatest_margin",
        ]
        return replace(
            self, terms=with_margins.selectExpr(*self.terms.columns, *bound_exprs)
        )

    def margin_quantiles(
        self, quantiles: dict[str, float], rank_error: float
    ) -> DataFrame:
        """Approximate the named quantiles of each day's margin over all runs, with a rank error below ``rank_error``.

        For a fixed ``avg_alpha`` the margin is monotonic in the weight. Representing the sorted weights by the
        midpoints of ``k`` equal-sized buckets therefore shifts any rank by at most ``1 / (2k)``.
        """
        num_weights = len(self.grid.count_alphas) * len(self.grid.mixes)
        num_buckets = (
            min(num_weights, math.floor(1 / (2 * rank_error)) + 1)
            if rank_error > 0
            else num_weights
        )
        midpoints = ", ".join(
            f"weights[{(2 * bucket + 1) * num_weights // (2 * num_buckets)}]"
            for bucket in range(num_buckets)
        )
        num_margins = num_buckets * len(self.grid.avg_alphas)
        quantile_exprs = [
            f"{_margin_at(max(math.ceil(q * num_margins), 1))} AS {name}"
            for name, q in quantiles.items()
        ]
        weighted = self.terms.withColumn(
            "weights", sort_array(_weights(self.grid.mixes))
        )
        return _with_sorted_margins(weighted, f"array({midpoints})").selectExpr(
            *self.campaign.keys, "day", *quantile_exprs
        )

    def _with_weight_range(self) -> DataFrame:
        extreme_weights = _weights([min(self.grid.mixes), max(self.grid.mixes)])
        return self.terms.withColumn("weights", extreme_weights).selectExpr(
            "*",
            "array_min(weights) AS least_weight",
            "array_max(weights) AS greatest_weight",
        )


def labelled_runs(terms: DataFrame, grid: Grid, *extra_columns: str) -> DataFrame:
    """Compute :meth:`Ensemble.labelled_runs` from ``terms`` alone (e.g. a stored table), keeping ``extra_columns``."""
    return _with_run_label(
        _explode_runs(terms, grid, ["geography"], extra_columns), grid
    )


def _with_run_label(runs: DataFrame, grid: Grid) -> DataFrame:
    return runs.withColumn("parameters", run_label(grid)).drop("run")


def _share_columns() -> list[Column]:
    """Build the ``a`` and ``b`` share columns for terms that have a single run's ``weight`` and ``alpha_no``."""
    return [
        blend(
            expr(f"own_{side}[alpha_no]"),
            expr(f"split_{side}[alpha_no]"),
            col("weight"),
        ).alias(side)
        for side in "ab"
    ]


def _explode_runs(
    terms: DataFrame, grid: Grid, keys: Sequence[str], extra_columns: Sequence[str]
) -> DataFrame:
    # With a plain posexplode, Spark would evaluate the weights a second time to check for an empty array.
    return (
        terms.withColumn("weights", _weights(grid.mixes))
        .selectExpr("*", "posexplode_outer(weights) AS (weight_no, weight)")
        .selectExpr(
            "*", f"explode(sequence(0, {len(grid.avg_alphas) - 1})) AS alpha_no"
        )
        .select(
            *keys,
            "day",
            *_share_columns(),
            expr(f"weight_no * {len(grid.avg_alphas)} + alpha_no AS run"),
            *extra_columns,
        )
    )


def _weights(mixes: Sequence[float]) -> Column:
    """Build the array of a day's weights for every ``count_alpha`` and mix, with ``mixes`` varying fastest."""
    curves = transform("activity", lambda count: array(*poll_weight_curves(count)))
    return flatten(
        transform(
            curves,
            lambda pair: transform(
                doubles(mixes), lambda mix: mix_curves(pair[0], pair[1], mix)
            ),
        )
    )


def _with_sorted_margins(terms: DataFrame, weights_sql: str) -> DataFrame:
    """Add ``margins``, an ascending array of a day's margin for each given weight and every ``avg_alpha``.

    Missing margins are encoded as NaN because Spark sorts arrays of non-nullable elements several times faster.
    """
    component_exprs = [
        f"zip_with({component}_a, {component}_b, (a, b) -> a - b) AS {component}_margins"
        for component in ("own", "split")
    ]
    margin = "coalesce(split + weight * (own - split), double('NaN'))"
    per_weight = f"transform({weights_sql}, weight -> zip_with(own_margins, split_margins, (own, split) -> {margin}))"
    return terms.selectExpr("*", *component_exprs).selectExpr(
        "*", f"sort_array(flatten({per_weight})) AS margins"
    )


def _margin_at(position: int) -> str:
    return f"nanvl(element_at(margins, {position}), NULL)"


def run_label(grid: Grid) -> Column:
    """Map each row's ``run`` number to its ``parameters`` label."""
    # Spark constant-folds the split into an array, which is far faster than sending thousands of separate literals.
    labels = " ".join(parameters.label for parameters in grid.parameter_sets())
    return split(lit(labels), " ")[col("run")]


def run_parameters(grid: Grid) -> dict[str, Column]:
    """Decode each row's ``run`` number into its three parameter values, keyed by name."""
    num_alphas = len(grid.avg_alphas)
    num_mixes = len(grid.mixes)
    return {
        "count_alpha": doubles(grid.count_alphas)[
            expr(f"int(run div {num_alphas * num_mixes})")
        ],
        "avg_alpha": doubles(grid.avg_alphas)[expr(f"run % {num_alphas}")],
        "mix": doubles(grid.mixes)[expr(f"int(run div {num_alphas}) % {num_mixes}")],
    }


def compute_forecast(
    campaign: Campaign, leans: DataFrame, parameters: Parameters = DEFAULT_PARAMETERS
) -> DataFrame:
    """Compute one run's shares ``a`` and ``b`` per modelled geography and day, labelled with its ``parameters``."""
    return Ensemble.fit(campaign, leans, parameters.as_grid()).labelled_runs()


def national_split(
    campaign: Campaign,
    leans: DataFrame,
    avg_alpha: float = DEFAULT_PARAMETERS.avg_alpha,
) -> DataFrame:
    """Multiply the national trend by each state's lean factors. This is the only estimate for an unpolled state."""
    polled = campaign.geographies().withColumn("polled", lit(True))
    factors = leans.select(*FACTOR_COLUMNS).join(polled, "geography", "left")
    states = factors.repartition(
        task_count_for_rows(campaign.spark, leans.count() * campaign.days), "geography"
    )
    national = campaign.national_trend(avg_alpha)
    return campaign.join_by_day(
        campaign.for_each_day(states), national, numbers_per_day=3
    ).selectExpr(
        "geography",
        "day",
        "a * dem_factor AS a_split",
        "b * gop_factor AS b_split",
        "a * dem_factor - b * gop_factor AS margin",
        "polled IS NOT NULL AS polled",
    )


def forecast_breakdown(
    campaign: Campaign, leans: DataFrame, parameters: Parameters = DEFAULT_PARAMETERS
) -> DataFrame:
    """Decompose each state's forecast margin into its own poll margin, the national split margin and the weight."""
    states = Ensemble.fit(campaign, leans, parameters.as_grid()).terms.filter(
        ~is_national()
    )
    components = states.withColumn(
        "weight", state_poll_weight(col("activity")[0], parameters.mix)
    ).selectExpr(
        "geography",
        "day",
        "own_a[0] - own_b[0] AS own_margin",
        "split_a[0] - split_b[0] AS split_margin",
        "weight",
    )
    return components.withColumn(
        "margin", blend(col("own_margin"), col("split_margin"), col("weight"))
    )
