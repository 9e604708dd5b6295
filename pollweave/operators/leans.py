"""Partisan leans: each state's vote margin relative to the national margin."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, max_by, upper

from pollweave.execution import checkpoint
from pollweave.functions.names import NATIONAL, is_national, state_key
from pollweave.functions.weights import lean_factors
from pollweave.operators.timeseries import ewma
from pollweave.settings import DEFAULT_RACE, Race
from pollweave.sources import schemas

# Default EWMA smoothing factor and inclusive range of election years for the lean table.
LEAN_ALPHA = 0.77
FIRST_YEAR = 1976
TARGET_YEAR = 2020


def compute_two_party_gap(results: DataFrame, race: Race = DEFAULT_RACE) -> DataFrame:
    """Compute two-party votes, shares, ``gap`` and ``lean`` (gap minus national gap) per election and geography.

    Exact duplicate rows are counted once. Districts are excluded from the national total to avoid double counting.
    """
    party = col("party")
    valid_results = (
        schemas.enforce_schema(results, schemas.ELECTION_RESULTS, "election_results")
        .filter(party.isin(race.party_a, race.party_b) & (col("votes") >= 0))
        .distinct()
        .withColumns({"geography": state_key("state"), "is_a": party == race.party_a})
        .filter("geography <> ''")
    )
    vote_counts = checkpoint(
        valid_results.groupBy("election_year", "geography", "is_district").agg(
            expr("sum(IF(is_a, votes, 0)) AS dem_votes"),
            expr("sum(IF(is_a, 0, votes)) AS gop_votes"),
        )
    )
    national = _with_gap(
        vote_counts.filter("NOT is_district").withColumn("geography", lit(NATIONAL))
    )
    # Look up the national gap in a map. Joining on the year would shuffle all states of an election to one task.
    national_gaps = national.selectExpr(
        "map_from_entries(collect_list(struct(election_year, gap)))"
    ).scalar()
    state_leans = _with_gap(vote_counts).withColumn(
        "lean", col("gap") - national_gaps[col("election_year")]
    )
    return state_leans.unionByName(national.withColumn("lean", expr("gap - gap")))


def _with_gap(vote_counts: DataFrame) -> DataFrame:
    totals = vote_counts.groupBy("election_year", "geography").agg(
        expr("sum(dem_votes) AS dem_votes"), expr("sum(gop_votes) AS gop_votes")
    )
    shares = [
        f"try_divide(100D * {party}_votes, dem_votes + gop_votes) AS {party}_share"
        for party in ("dem", "gop")
    ]
    return totals.selectExpr("*", *shares).selectExpr(
        "*", "dem_share - gop_share AS gap"
    )


def get_election_outcome(results: DataFrame, race: Race = DEFAULT_RACE) -> DataFrame:
    """Return the ``actual_gap`` of each geography, including the nation, for the election being forecast."""
    gaps = compute_two_party_gap(
        results.filter(col("election_year") == race.election_day.year), race
    )
    return gaps.filter("gap IS NOT NULL").selectExpr("geography", "gap AS actual_gap")


def get_lean_history(
    results: DataFrame,
    race: Race = DEFAULT_RACE,
    first_year: int = FIRST_YEAR,
    last_year: int = TARGET_YEAR,
) -> DataFrame:
    """Return each state's non-null ``lean`` for elections from ``first_year`` to ``last_year``, inclusive."""
    gaps = compute_two_party_gap(
        results.filter(col("election_year").between(first_year, last_year)), race
    )
    return gaps.filter(~is_national() & col("lean").isNotNull()).select(
        "geography", "election_year", "lean"
    )


def smooth_leans(history: DataFrame, alpha: float = LEAN_ALPHA) -> DataFrame:
    """Add ``ewma_lean``, a state's smoothed lean as of each election. Missing elections add no decay."""
    return ewma(
        history.withColumn("ewma_lean", col("lean")),
        ["geography"],
        ["ewma_lean"],
        alpha,
        "election_year",
    )


def compute_partisan_leans(
    results: DataFrame,
    race: Race = DEFAULT_RACE,
    alpha: float = LEAN_ALPHA,
    target_year: int = TARGET_YEAR,
) -> DataFrame:
    """Compute the lean table as of ``target_year``: ``geography`` plus the five columns of the manual lean table."""
    smoothed = smooth_leans(
        get_lean_history(results, race, last_year=target_year), alpha
    )
    latest = smoothed.groupBy("geography").agg(
        max_by("ewma_lean", "election_year").alias("ewma_lean")
    )
    dem_factor, gop_factor = lean_factors(col("ewma_lean"))
    return latest.select(
        "geography",
        lit(target_year).alias("election_year"),
        upper("geography").alias("state"),
        "ewma_lean",
        dem_factor.alias("state_lean_factor_dem"),
        gop_factor.alias("state_lean_factor_gop"),
    )


def compare_lean_tables(manual_leans: DataFrame, derived_leans: DataFrame) -> DataFrame:
    """Full outer join the manually maintained and derived leans, adding their ``drift`` and a sign change flag."""
    joined = manual_leans.selectExpr("geography", "ewma_lean AS kept_lean").join(
        derived_leans.selectExpr("geography", "ewma_lean AS derived_lean"),
        "geography",
        "full",
    )
    return joined.selectExpr(
        "*",
        "derived_lean - kept_lean AS drift",
        "derived_lean * kept_lean < 0 AS changes_side",
    )
