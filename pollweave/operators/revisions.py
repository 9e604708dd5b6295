"""Corrections, withdrawals and late additions to published polls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, lit

from pollweave.execution import checkpoint
from pollweave.operators.joins import lookup_join, screened_join
from pollweave.sources.schemas import REVISION_METADATA

ANSWER_KEYS = ["question_id", "answer"]
HAS_ANSWER_KEYS = "question_id IS NOT NULL AND answer IS NOT NULL"


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return each answer's latest revision by ``revised_at``, then ``revision_id``, regardless of order or duplicates."""
    value_cols = [name for name in revisions.columns if name not in ANSWER_KEYS]
    latest_expr = expr(
        f"max_by(struct({', '.join(value_cols)}), struct(revised_at, revision_id)) AS latest"
    )
    latest = revisions.filter(HAS_ANSWER_KEYS).groupBy(*ANSWER_KEYS).agg(latest_expr)
    return latest.selectExpr(
        *(
            name if name in ANSWER_KEYS else f"latest.{name}"
            for name in revisions.columns
        )
    )


def overlay(polls: DataFrame, latest_revisions: DataFrame) -> DataFrame:
    """Upsert one revision per answer, replacing all of that answer's rows. A withdrawal deletes them instead."""
    unchanged = lookup_join(
        polls, latest_revisions.select(*ANSWER_KEYS), ANSWER_KEYS, "left_anti"
    )
    return (
        latest_revisions.filter("NOT withdrawn")
        .select(*polls.columns)
        .unionByName(unchanged)
    )


def apply_revisions(polls: DataFrame, revisions: DataFrame) -> DataFrame:
    """Apply the latest revision of each answer to the polls."""
    return overlay(
        polls,
        checkpoint(
            get_latest_revisions(revisions.select(*REVISION_METADATA, *polls.columns))
        ),
    )


def build_revision_scenarios(polls: DataFrame, revisions: DataFrame) -> DataFrame:
    """Union the published and revised polls, with ``before`` and ``after`` flags marking the version of each row.

    Questions without revisions appear once, with both flags set. Revised questions appear in full in each version.
    """
    revised_ids = (
        revisions.filter(HAS_ANSWER_KEYS)
        .select("question_id")
        .distinct()
        .withColumn("after", lit(False))
    )
    published = lookup_join(polls, revised_ids, ["question_id"], if_large=screened_join)
    revised = apply_revisions(
        published.filter("NOT after").select(*polls.columns), revisions
    )
    return published.withColumns(
        {"before": lit(True), "after": isnull("after")}
    ).unionByName(revised.withColumns({"before": lit(False), "after": lit(True)}))
