"""Manually maintained lookup tables of leans and electoral votes, deduplicated to one row per geography.

Both grow with the number of states, so joins use no broadcast hint and Spark picks the strategy from their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, lit, struct

from pollweave.functions.names import state_key
from pollweave.functions.numbers import finite_or_null
from pollweave.functions.weights import lean_factors
from pollweave.operators.joins import lookup_join
from pollweave.sources import schemas

_FACTOR_TOLERANCE = 1e-6


def validate_leans(state_leans: DataFrame) -> DataFrame:
    """Add ``geography`` and a ``usable`` flag, true if the geography is non-empty and both factors are finite."""
    df = schemas.enforce_schema(
        state_leans, schemas.STATE_LEANS, "state_leans"
    ).withColumn("geography", state_key("state"))
    has_dem, has_gop = (
        finite_or_null(col(f"state_lean_factor_{party}")).isNotNull()
        for party in ("dem", "gop")
    )
    return df.withColumn(
        "usable", expr("coalesce(geography, '') <> ''") & has_dem & has_gop
    )


def validate_allocations(allocations: DataFrame) -> DataFrame:
    """Add ``geography`` and a ``usable`` flag, true if the geography is non-empty and ``ec`` is non-negative."""
    df = schemas.enforce_schema(allocations, schemas.ALLOCATIONS, "allocations")
    with_geography = df.withColumn("geography", state_key("state_name"))
    return with_geography.withColumn(
        "usable", expr("coalesce(geography <> '' AND ec >= 0, false)")
    )


def build_lean_lookup(state_leans: DataFrame) -> DataFrame:
    """Return the latest usable lean and factors per geography; ``consistent`` is true if the factors match the lean."""
    lean_struct = struct(
        "election_year",
        expr("state_lean_factor_dem AS dem_factor"),
        expr("state_lean_factor_gop AS gop_factor"),
        finite_or_null(col("ewma_lean")).alias("ewma_lean"),
    )
    latest = (
        validate_leans(state_leans)
        .filter("usable")
        .groupBy("geography")
        .agg(F.max(lean_struct).alias("row"), count("*").alias("source_rows"))
        .select(
            "geography",
            "row.election_year",
            "row.ewma_lean",
            "row.dem_factor",
            "row.gop_factor",
            "source_rows",
        )
    )
    expected_dem, expected_gop = lean_factors(col("ewma_lean"))
    deviation = greatest(
        F.abs(expected_dem - col("dem_factor")), F.abs(expected_gop - col("gop_factor"))
    )
    return latest.withColumn(
        "consistent", coalesce(deviation <= _FACTOR_TOLERANCE, lit(False))
    )


def build_allocation_lookup(allocations: DataFrame) -> DataFrame:
    """Return the row with the most electoral votes (``ec``) per geography, breaking ties by abbreviation, nulls last."""
    sort_key = (
        "struct(-ec AS fewer_votes, state_abbv IS NULL AS unnamed, state_abbv, ec)"
    )
    return (
        validate_allocations(allocations)
        .filter("usable")
        .groupBy("geography")
        .agg(expr(f"min({sort_key}) AS row"), count("*").alias("source_rows"))
        .selectExpr("geography", "row.state_abbv", "row.ec", "source_rows")
    )


def find_lookup_problems(validated: DataFrame) -> DataFrame:
    """Return lookup rows that need manual review, with the ``problem``: an unusable row or a duplicate geography."""
    usable = validated.filter("usable")
    duplicate_keys = usable.groupBy("geography").count().filter("count > 1")
    duplicates = lookup_join(
        usable, duplicate_keys, ["geography"], "left_semi"
    ).withColumn("problem", lit("several_rows"))
    return (
        validated.filter("NOT usable")
        .withColumn("problem", lit("unusable"))
        .unionByName(duplicates)
        .drop("usable")
    )
