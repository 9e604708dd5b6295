"""Fuzzy-match misspelled state names to known geographies so that the model can still use their polls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    expr,
    levenshtein,
    lit,
    lower,
    sort_array,
    struct,
)

from pollweave.execution import checkpoint
from pollweave.functions.names import NATIONAL, poll_geography, run_geography
from pollweave.operators.joins import lookup_join, unique_column_name

MAX_EDIT_DISTANCE = 2
# Indexing only a prefix loses no matches: names within k edits have prefixes that match after at most k deletions each.
_INDEXED_PREFIX_LENGTH = 32


def match_names(polls: DataFrame, known_geographies: DataFrame) -> DataFrame:
    """Match each polled ``geography``, with its ``answer_rows`` count, against ``known_geographies`` and the nation.

    ``candidates`` are the known names at the smallest edit ``distance``, up to ``MAX_EDIT_DISTANCE``. The ``status`` is
    ``known`` (exact match), ``corrected`` (one candidate, returned as ``resolved``), ``ambiguous`` (several) or
    ``unknown`` (none). Only names that share a deletion variant are compared (symmetric delete algorithm).
    """
    national = known_geographies.sparkSession.range(1).select(lit(NATIONAL))
    known_names = checkpoint(
        known_geographies.select(run_geography("geography").alias("candidate"))
        .union(national)
        .distinct()
    )
    row_counts = polls.groupBy(poll_geography("state").alias("geography")).agg(
        count("*").alias("answer_rows")
    )
    polled_names = checkpoint(
        row_counts.join(known_names, col("geography") == col("candidate"), "left")
    )

    lowercased = known_names.withColumn("spelling", lower("candidate"))
    unmatched = polled_names.filter("candidate IS NULL").select(
        "geography", _explode_deletion_hashes("geography")
    )
    pairs = unmatched.join(
        lowercased.select("*", _explode_deletion_hashes("spelling")).hint("merge"),
        "shortening",
    ).drop("shortening")
    distances = pairs.distinct().withColumn(
        "distance", levenshtein("geography", "spelling", MAX_EDIT_DISTANCE)
    )
    by_distance = distances.filter("distance >= 0").groupBy("geography", "distance")
    candidate_lists = by_distance.agg(
        sort_array(collect_list("candidate")).alias("candidates")
    )
    nearest = candidate_lists.groupBy("geography").agg(
        F.min(struct("distance", "candidates")).alias("nearest")
    )

    matched = polled_names.join(nearest, "geography", "left").selectExpr(
        "geography",
        "answer_rows",
        "IF(candidate IS NULL, coalesce(nearest.candidates, array()), array(candidate)) AS candidates",
        "IF(candidate IS NULL, nearest.distance, 0) AS distance",
    )
    status_expr = "CASE size(candidates) WHEN 0 THEN 'unknown' WHEN 1 THEN 'corrected' ELSE 'ambiguous' END"
    resolved_expr = "IF(size(candidates) = 1, candidates[0], geography) AS resolved"
    return matched.selectExpr(
        "*", f"IF(distance = 0, 'known', {status_expr}) AS status", resolved_expr
    )


def correct_names(polls: DataFrame, matches: DataFrame) -> DataFrame:
    """Return all poll rows, with ``state`` replaced where :func:`match_names` found a correction."""
    original_col = unique_column_name("wrong", polls)
    corrected_col = unique_column_name("right", polls)
    corrections = (
        matches.filter("status = 'corrected'")
        .select("geography", "resolved")
        .toDF(original_col, corrected_col)
    )
    joined = lookup_join(
        polls.withColumn(original_col, poll_geography("state")),
        corrections,
        [original_col],
    )
    return joined.withColumn("state", coalesce(corrected_col, "state")).drop(
        original_col, corrected_col
    )


def _explode_deletion_hashes(name: str) -> Column:
    """Emit one hash per variant of column ``name``'s prefix with up to ``MAX_EDIT_DISTANCE`` characters deleted."""
    variants = f"array(left({name}, {_INDEXED_PREFIX_LENGTH}))"
    for _ in range(MAX_EDIT_DISTANCE):
        deletions = "transform(sequence(0, length(text)), kept -> left(text, kept) || substring(text, kept + 2))"
        variants = (
            f"array_distinct(flatten(transform({variants}, text -> {deletions})))"
        )
    return explode_outer(expr(f"transform({variants}, text -> xxhash64(text))")).alias(
        "shortening"
    )
