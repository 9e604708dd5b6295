"""Deduplicate head-to-head questions into independent samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, when

from pollweave.execution import checkpoint
from pollweave.operators.joins import lookup_join
from pollweave.operators.questions import QUESTION_KEYS
from pollweave.operators.scans import scan

INDEPENDENCE_DETAIL_COLUMNS = (
    "poll_id",
    "pollster_id",
    "population",
    "start_date",
    "end_date",
)
_SERIES_KEYS = ["geography", "pollster_id"]


def classify_independence(margins: DataFrame) -> DataFrame:
    """Add ``first_day``, ``last_day`` and a ``status`` (``kept``, ``same_poll`` or ``overlap``) to each question.

    Questions in a poll share respondents, so one representative is selected, preferring likely voters, then registered
    voters, then others, with ties broken by lowest ID. Tracking poll waves also share some respondents. Each pollster's
    polls of a geography are scanned newest first, keeping a poll only if its fieldwork ended before that of the last
    kept poll began.
    """
    fieldwork_exprs = [
        "least(start_date, end_date) AS first_day",
        "greatest(start_date, end_date) AS last_day",
    ]
    population_rank = (
        "CASE population WHEN 'lv' THEN 0 WHEN 'rv' THEN 1 ELSE 2 END AS screen"
    )
    questions = checkpoint(
        margins.selectExpr(
            *QUESTION_KEYS,
            "poll_id",
            "pollster_id",
            *fieldwork_exprs,
            "margin",
            population_rank,
        )
    )

    by_poll = questions.groupBy(
        "geography", "poll_id", expr("IF(poll_id IS NULL, question_id, NULL)")
    )
    best_per_poll = by_poll.agg(
        expr(
            "min(struct(screen, question_id, pollster_id, first_day, last_day)) AS best"
        )
    )
    representatives = checkpoint(best_per_poll.select("geography", "best.*"))
    statuses = lookup_join(
        representatives, _select_non_overlapping_polls(representatives), QUESTION_KEYS
    ).selectExpr(
        *QUESTION_KEYS,
        "IF(separate OR pollster_id IS NULL, 'kept', 'overlap') AS status",
    )
    return lookup_join(questions.drop("screen"), statuses, QUESTION_KEYS).fillna(
        "same_poll", ["status"]
    )


def _select_non_overlapping_polls(polls: DataFrame) -> DataFrame:
    """Select non-overlapping polls. Only the shortest per end date can qualify, so a series has at most one row per day."""
    by_end_date = polls.filter("pollster_id IS NOT NULL").groupBy(
        *_SERIES_KEYS, expr("-unix_date(last_day) AS ended_ago")
    )
    waves = by_end_date.agg(
        expr("min(struct(-unix_date(first_day) AS began_ago, question_id)) AS wave")
    )

    def update_last_kept(last_kept, row):
        return when(
            last_kept.isNull() | (row["ended_ago"] > last_kept["began_ago"]),
            row["wave"],
        ).otherwise(last_kept)

    initial_state = lit(None).cast("struct<began_ago: int, question_id: long>")
    scanned = scan(waves, _SERIES_KEYS, "ended_ago", initial_state, update_last_kept)
    return scanned.filter("state = wave").selectExpr(
        "geography", "wave.question_id", "true AS separate"
    )
