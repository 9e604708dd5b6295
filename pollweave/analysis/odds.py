"""Monte Carlo estimates of each candidate's daily probability of an electoral majority, with correlated state errors."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from pollweave.execution import checkpoint, task_count_for_rows
from pollweave.operators.campaign import Campaign
from pollweave.operators.ensemble import Ensemble, national_split
from pollweave.operators.trend import smooth_envelope
from pollweave.settings import FULL_GRID, Grid
from pollweave.shipping import ship_package_to_executors

SHARED_ERROR_STD = OWN_ERROR = 3.0
# By the Dvoretzky-Kiefer-Wolfowitz inequality, a day's probabilities are off by more than 0.02 with probability < 1e-6.
NUM_SIMULATIONS = 20_000
QUANTILES = {"ec_p05": 0.05, "ec_p50": 0.5, "ec_p95": 0.95}
_DAYS_PER_TASK = 64
# Running all simulations for one margin costs about as much as generating this many rows.
_ROWS_PER_MARGIN = 50


def daily_margins(
    campaign: Campaign, leans: DataFrame, allocations: DataFrame, grid: Grid = FULL_GRID
) -> DataFrame:
    """Return each allocated geography's ``ec`` and smoothed daily ``margin``, falling back to the national split."""
    trend = smooth_envelope(Ensemble.fit(campaign, leans, grid).envelope())
    modelled = trend.selectExpr("geography", "day", "a_smooth - b_smooth AS modelled")
    joined = modelled.join(
        national_split(campaign, leans), ["geography", "day"], "full"
    )
    margins = joined.selectExpr(
        "geography", "day", "coalesce(modelled, margin) AS margin"
    ).where("margin IS NOT NULL")
    return checkpoint(margins.join(allocations.select("geography", "ec"), "geography"))


def election_odds(
    margins: DataFrame,
    days: DataFrame,
    shared_error_std: float = SHARED_ERROR_STD,
    local_error_std: float = OWN_ERROR,
) -> DataFrame:
    """Estimate the mean and quantiles of A's electoral votes and each side's majority probability per ``day``.

    Each simulation adds two normal errors with the given standard deviations to every margin: one shared by all
    geographies and one local. Shared errors are evenly spaced quantiles and local errors are seeded by geography name,
    so results are deterministic and the odds change only when the margins do. Each task simulates a subset of the
    geographies, and the partial vote totals are then summed.
    """
    if (
        min(shared_error_std, local_error_std) < 0
        or max(shared_error_std, local_error_std) == 0
    ):
        raise ValueError("the errors must not be negative, and one must be positive")
    ship_package_to_executors(margins.sparkSession)
    shared_errors = shared_error_std * np.array(
        [
            NormalDist().inv_cdf((rank + 0.5) / NUM_SIMULATIONS)
            for rank in range(NUM_SIMULATIONS)
        ]
    )
    total_error_dist = NormalDist(0, math.hypot(shared_error_std, local_error_std))

    def simulate_votes(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.assign(
            ec_mean=pdf.ec * pdf.margin.map(total_error_dist.cdf),
            at=pdf.groupby("day").ngroup(),
        )
        totals = pdf.groupby("day").agg(
            geographies=("ec", "size"),
            ec_total=("ec", "sum"),
            ec_mean=("ec_mean", "sum"),
        )
        votes = np.zeros((len(totals), NUM_SIMULATIONS), np.int64)
        for seed, geography_pdf in pdf.groupby("seed"):
            errors = shared_errors + local_error_std * np.random.default_rng(
                seed
            ).standard_normal(NUM_SIMULATIONS)
            for day_index, margin, ec in zip(
                geography_pdf["at"], geography_pdf.margin, geography_pdf.ec
            ):
                votes[day_index] += ec * (errors > -margin)
        return totals.assign(votes=list(votes)).reset_index()

    def summarise_simulations(pdf: pd.DataFrame) -> pd.DataFrame:
        votes = sum(pdf.votes)
        totals = pdf.drop(columns="votes").groupby("day", as_index=False).sum()
        quantiles = np.quantile(votes, list(QUANTILES.values()), method="inverted_cdf")
        lead = 2 * votes - totals.ec_total[0]
        return totals.assign(
            p_a=np.mean(lead > 0),
            p_b=np.mean(lead < 0),
            **dict(zip(QUANTILES, quantiles)),
        )

    num_partitions = task_count_for_rows(
        margins.sparkSession, margins.count() * _ROWS_PER_MARGIN
    )
    seed_expr = "shiftrightunsigned(xxhash64(geography), 1) AS seed"
    seeded = margins.selectExpr("day", "margin", "bigint(ec) AS ec", seed_expr)
    bucketed = seeded.selectExpr(
        "*",
        f"seed % {num_partitions} AS share",
        f"unix_date(day) div {_DAYS_PER_TASK} AS period",
    )
    base_schema = "day date, geographies long, ec_total long, ec_mean double"
    partials = bucketed.repartition(num_partitions, "share", "period").groupBy(
        "share", "period"
    )
    partials = partials.applyInPandas(
        simulate_votes, f"{base_schema}, votes array<long>"
    )
    schema = ", ".join(
        [base_schema, "p_a double, p_b double", *(f"{name} long" for name in QUANTILES)]
    )
    return (
        days.select("day")
        .join(
            partials.groupBy("day").applyInPandas(summarise_simulations, schema),
            "day",
            "left",
        )
        .fillna(0)
    )
