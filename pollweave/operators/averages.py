"""Daily poll averages. All use sums and counts, so partial aggregation reduces skewed geographies before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    expr,
    inline,
    lit,
    sqrt,
    struct,
    when,
)

from pollweave.operators.polls import prepare_polls
from pollweave.operators.questions import QUESTION_KEYS, head_to_head
from pollweave.settings import DEFAULT_RACE, Race, Weighting
from pollweave.sources.schemas import require_columns


def _mean_share(pct: Column, weighting: Weighting) -> Column:
    """Average the non-null shares. The weighted mean only includes rows with a positive sample size."""
    if Weighting(weighting) is Weighting.PLAIN:
        return avg(pct)
    weight = when(pct.isNotNull() & (col("sample_size") > 0), sqrt("sample_size"))
    return F.sum(pct * weight) / F.sum(weight)


def _daily_aggregates(is_a: Column, weighting: Weighting) -> list[Column]:
    """Build the daily ``a``, ``b`` and ``poll_count`` aggregates, ignoring rows where ``is_a`` is null."""
    pct = col("pct")
    return [
        _mean_share(when(is_a, pct), weighting).alias("a"),
        _mean_share(when(~is_a, pct), weighting).alias("b"),
        F.sum(when(is_a, pct.isNotNull().cast("int"))).alias("poll_count"),
    ]


def _aggregate_by_scenario(
    answers: DataFrame,
    keys: Sequence[str],
    is_a: Column,
    weighting: Weighting,
    scenarios: Sequence[str] = (),
) -> DataFrame:
    grouped = answers.groupBy(*keys, "mid_date")
    if not scenarios:
        return grouped.agg(*_daily_aggregates(is_a, weighting))

    def build_scenario_struct(scenario: str) -> Column:
        aggregates = _daily_aggregates(when(col(scenario), is_a), weighting)
        return when(
            bool_or(scenario), struct(*aggregates, lit(scenario).alias("scenario"))
        )

    # Shuffle all of a day's scenarios as a single row and explode them afterwards.
    return grouped.agg(inline(array(*map(build_scenario_struct, scenarios)))).filter(
        "scenario IS NOT NULL"
    )


def daily_average(
    answers: DataFrame,
    race: Race = DEFAULT_RACE,
    weighting: Weighting = Weighting.PLAIN,
    scenarios: Sequence[str] = (),
) -> DataFrame:
    """Average head-to-head answers into shares ``a`` and ``b`` per geography and ``mid_date``.

    ``poll_count`` counts A's non-null shares, which is one per question; it is null on days with only B's rows.
    ``scenarios`` lists boolean columns. The answers flagged by each are averaged as a ``scenario`` of that name.
    """
    return _aggregate_by_scenario(
        answers, ["geography"], col("answer") == race.candidate_a, weighting, scenarios
    )


def average_polls(
    polls: DataFrame,
    race: Race = DEFAULT_RACE,
    weighting: Weighting = Weighting.PLAIN,
    scenarios: Sequence[str] = (),
) -> DataFrame:
    """Compute :func:`daily_average` directly from a raw or cleaned poll table.

    A question may have several versions. All rows of a version must be flagged for the same ``scenarios``.
    """
    detail_columns = (
        ["sample_size"] if Weighting(weighting) is Weighting.SAMPLE_SIZE else []
    )
    require_columns(polls, detail_columns, "polls")
    answers = head_to_head(
        prepare_polls(polls, race.cutoff), race, detail_columns, by=scenarios
    )
    return daily_average(answers, race, weighting, scenarios)


def daily_weighted_average(answers: DataFrame) -> DataFrame:
    """Compute each candidate's daily share, weighting polls by the square root of their sample size."""
    return answers.groupBy("geography", "mid_date", "answer").agg(
        _mean_share(col("pct"), Weighting.SAMPLE_SIZE).alias("pct"),
        count("pct").alias("poll_count"),
        expr("count_if(pct IS NOT NULL AND sample_size > 0) AS weighted_count"),
    )


def daily_poll_count(prepared_polls: DataFrame) -> DataFrame:
    """Count how often each answer was polled per geography and day, across all question types."""
    non_null_answers = prepared_polls.filter("answer IS NOT NULL")
    return non_null_answers.groupBy("geography", "mid_date", "answer").agg(
        count("*").alias("poll_count")
    )


def all_matchup_averages(prepared_polls: DataFrame) -> DataFrame:
    """Compute :func:`daily_average` for every head-to-head pair; A is the first answer in code point order."""
    answer_struct = struct("answer", "mid_date", "pct")
    pairs = (
        prepared_polls.filter("question_id IS NOT NULL")
        .groupBy(*QUESTION_KEYS)
        .agg(
            count("*").alias("row_count"),
            F.min(answer_struct).alias("first"),
            F.max(answer_struct).alias("second"),
        )
        .filter("row_count = 2 AND first.answer < second.answer")
    )
    answers = pairs.selectExpr(
        "geography",
        "first.answer AS answer_a",
        "second.answer AS answer_b",
        "inline(array(first, second))",
    )
    return _aggregate_by_scenario(
        answers,
        ["geography", "answer_a", "answer_b"],
        expr("answer = answer_a"),
        Weighting.PLAIN,
    )
