"""Voting history feature vectors: each state's leans in the last six elections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, size

from pollweave.functions.numbers import array_sum

PROFILE_YEARS = (2000, 2004, 2008, 2012, 2016, 2020)


def lean_profiles(
    history: DataFrame, years: Sequence[int] = PROFILE_YEARS
) -> DataFrame:
    """Collect each geography's leans into a ``profile`` in the order of ``years``, dropping incomplete profiles."""
    leans_sql = ", ".join(
        f"max(IF(election_year = {year}, lean, NULL))" for year in years
    )
    profiles = history.groupBy("geography").agg(expr(f"array({leans_sql}) AS profile"))
    return profiles.filter("forall(profile, lean -> lean IS NOT NULL)")


def centre_profiles(profiles: DataFrame) -> DataFrame:
    """Subtract ``mean_lean`` from each profile, so that it captures change over time rather than overall level."""
    with_mean = profiles.withColumn("mean_lean", array_sum("profile") / size("profile"))
    return with_mean.selectExpr(
        "geography",
        "mean_lean",
        "transform(profile, lean -> lean - mean_lean) AS profile",
    )
