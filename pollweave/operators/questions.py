"""Summarize poll questions and identify head-to-head matchups between the two main candidates.

A question is keyed by geography and a non-null ``question_id``. Questions are classified by aggregation rather than a
window or self-join, so rows are combined map-side and a heavily duplicated question does not skew the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pollweave.operators.joins import lookup_join
from pollweave.operators.polls import prepare_polls
from pollweave.settings import DEFAULT_RACE, Race
from pollweave.sources.schemas import POLL_DATE_COLUMNS

QUESTION_KEYS = ["geography", "question_id"]
IS_HEAD_TO_HEAD = (
    "question_id IS NOT NULL AND row_count = 2 AND a_rows = 1 AND b_rows = 1"
)


def aggregate_questions(
    prepared: DataFrame, race: Race, details: Sequence[str] = (), by: Sequence[str] = ()
) -> DataFrame:
    """Group by question and ``by``, counting all rows and each main candidate's rows. Supports streaming input.

    Each candidate's ``mid_date``, ``pct`` and ``details`` are pivoted into columns prefixed with ``a_`` and ``b_``.
    """
    flagged = prepared.withColumns(
        {
            "is_a": col("answer") == race.candidate_a,
            "is_b": col("answer") == race.candidate_b,
        }
    )
    count_exprs = [
        "count(*) AS row_count",
        "count_if(is_a) AS a_rows",
        "count_if(is_b) AS b_rows",
    ]
    pivot_exprs = [
        f"max(IF(is_{side}, {name}, NULL)) AS {side}_{name}"
        for side in "ab"
        for name in ("mid_date", "pct", *details)
    ]
    return flagged.groupBy(*QUESTION_KEYS, *by).agg(
        *map(expr, count_exprs + pivot_exprs)
    )


def get_matchups(
    prepared: DataFrame,
    race: Race = DEFAULT_RACE,
    details: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Return aggregated questions with exactly two rows, one per main candidate. Any with duplicates are excluded."""
    return aggregate_questions(prepared, race, details, by).filter(IS_HEAD_TO_HEAD)


def unpivot_matchups(
    matchups: DataFrame,
    race: Race = DEFAULT_RACE,
    details: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Unpivot matchups into one row per candidate."""
    candidate_structs = [
        struct(
            lit(candidate).alias("answer"),
            *(
                expr(f"{side}_{name} AS {name}")
                for name in ("mid_date", "pct", *details)
            ),
        )
        for side, candidate in (("a", race.candidate_a), ("b", race.candidate_b))
    ]
    return matchups.select(*QUESTION_KEYS, *by, inline(array(*candidate_structs)))


def head_to_head(
    prepared: DataFrame,
    race: Race = DEFAULT_RACE,
    details: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Return both rows of each head-to-head question, with ``answer``, ``mid_date``, ``pct`` and ``details`` columns.

    A question is classified separately for each value of ``by``.
    """
    return unpivot_matchups(
        get_matchups(prepared, race, details, by), race, details, by
    )


def compute_matchup_margins(
    matchups: DataFrame, details: Sequence[str] = ()
) -> DataFrame:
    """Return ``a``, ``b`` and ``margin`` where both shares are non-null, with candidate A's date and ``details``."""
    candidate_a_exprs = [f"a_{name} AS {name}" for name in ("mid_date", *details)]
    return matchups.filter("a_pct IS NOT NULL AND b_pct IS NOT NULL").selectExpr(
        *QUESTION_KEYS,
        *candidate_a_exprs,
        "a_pct AS a",
        "b_pct AS b",
        "a_pct - b_pct AS margin",
    )


def question_margins(
    prepared: DataFrame, race: Race = DEFAULT_RACE, details: Sequence[str] = ()
) -> DataFrame:
    """Return one row per head-to-head question with both shares non-null; see :func:`compute_matchup_margins`."""
    return compute_matchup_margins(get_matchups(prepared, race, details), details)


def get_poll_answers(
    polls: DataFrame, race: Race = DEFAULT_RACE, details: Sequence[str] = ()
) -> DataFrame:
    """Run :func:`head_to_head` on a raw or cleaned poll table. Faster than a direct call for string ``details``."""
    return _run_with_hashed_strings(head_to_head, polls, race, details)


def get_poll_margins(
    polls: DataFrame, race: Race = DEFAULT_RACE, details: Sequence[str] = ()
) -> DataFrame:
    """Run :func:`question_margins` on a raw or cleaned poll table; see :func:`get_poll_answers`."""
    return _run_with_hashed_strings(question_margins, polls, race, details)


def _run_with_hashed_strings(
    aggregate_fn: Callable, polls: DataFrame, race: Race, details: Sequence[str]
) -> DataFrame:
    """Run ``aggregate_fn`` with string ``details`` replaced by 64-bit hashes, then join the original strings back.

    Spark needs a fixed-width buffer for hash aggregation, else it sorts all rows twice. Each lookup scans one column.
    """

    def hash_or_null(name: str) -> Column:
        return when(col(name).isNotNull(), xxhash64(name))

    string_cols = [
        name
        for name, dtype in polls.dtypes
        if name in details and dtype == "string" and name not in POLL_DATE_COLUMNS
    ]
    aggregated = aggregate_fn(
        prepare_polls(polls, race.cutoff).withColumns(
            {name: hash_or_null(name) for name in string_cols}
        ),
        race,
        details,
    )
    result = aggregated
    for name in string_cols:
        hash_lookup = (
            polls.select(name)
            .distinct()
            .select(hash_or_null(name).alias(name), col(name).alias("_text"))
        )
        result = (
            lookup_join(result, hash_lookup, [name])
            .drop(name)
            .withColumnRenamed("_text", name)
        )
    return result.select(*aggregated.columns)


def question_sizes(prepared: DataFrame, race: Race = DEFAULT_RACE) -> DataFrame:
    """Return each question's row count, sorted distinct answers, and whether the model uses it (``is_head_to_head``)."""
    sizes = (
        prepared.filter("question_id IS NOT NULL")
        .groupBy(*QUESTION_KEYS)
        .agg(
            count("*").alias("row_count"),
            sort_array(collect_set("answer")).alias("answers"),
        )
    )
    main_candidates = lit(sorted([race.candidate_a, race.candidate_b]))
    return sizes.withColumn(
        "is_head_to_head", (col("row_count") == 2) & (col("answers") == main_candidates)
    )
