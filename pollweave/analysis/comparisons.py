"""Like-for-like comparisons of poll margins: between voter screens, question types and the weeks around an event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from pollweave.execution import checkpoint, collect_bounded
from pollweave.operators.questions import QUESTION_KEYS
from pollweave.settings import DEFAULT_RACE, Race
from pollweave.sources import schemas

EVENT_WINDOW_DAYS = 7


def _paired_means(questions: DataFrame, measure_cols: list[str]) -> DataFrame:
    """Average each measure per poll, then per geography over the polls where every measure is non-null."""
    mean_exprs = [expr(f"avg({name}) AS {name}") for name in measure_cols]
    polls = (
        questions.filter("poll_id IS NOT NULL")
        .groupBy("geography", "poll_id")
        .agg(*mean_exprs)
    )
    return (
        polls.dropna(subset=measure_cols)
        .groupBy("geography")
        .agg(count("*").alias("paired_polls"), *mean_exprs)
    )


def voter_screen_gap(margins: DataFrame) -> DataFrame:
    """Compare likely-voter and registered-voter margins in polls that report both."""
    screen_exprs = [
        f"IF(population = '{screen}', margin, NULL) AS {screen}_margin"
        for screen in ("lv", "rv")
    ]
    paired = _paired_means(
        margins.selectExpr("geography", "poll_id", *screen_exprs),
        ["lv_margin", "rv_margin"],
    )
    return paired.selectExpr("*", "lv_margin - rv_margin AS gap")


def full_field_gap(prepared_polls: DataFrame, race: Race = DEFAULT_RACE) -> DataFrame:
    """Compare full-field margins (including minor candidates) with head-to-head margins in polls that report both."""
    is_a = col("answer") == race.candidate_a
    is_b = col("answer") == race.candidate_b
    answers = prepared_polls.groupBy(*QUESTION_KEYS, "answer").agg(
        count("*").alias("copies"),
        F.max("pct").alias("pct"),
        F.max("poll_id").alias("poll_id"),
    )
    pct = col("pct")
    questions = (
        answers.groupBy(*QUESTION_KEYS)
        .agg(
            F.sum("copies").alias("row_count"),
            count("answer").alias("answers"),
            F.max(when(is_a, col("poll_id"))).alias("poll_id"),
            (F.max(when(is_a, pct)) - F.max(when(is_b, pct))).alias("margin"),
            F.sum(when(~is_a & ~is_b, pct)).alias("others"),
        )
        .filter(
            "question_id IS NOT NULL AND row_count = answers AND margin IS NOT NULL"
        )
        .selectExpr(
            "geography",
            "poll_id",
            "IF(answers = 2, margin, NULL) AS two_way_margin",
            "IF(answers > 2, margin, NULL) AS field_margin",
            "IF(answers > 2, coalesce(others, 0), NULL) AS minor_share",
        )
    )
    paired = _paired_means(questions, ["two_way_margin", "field_margin", "minor_share"])
    return paired.selectExpr("*", "field_margin - two_way_margin AS gap")


def event_impact(
    margins: DataFrame, events: DataFrame, window_days: int = EVENT_WINDOW_DAYS
) -> DataFrame:
    """Compare each geography's mean margin in the ``window_days`` days before and after each event."""
    events = schemas.enforce_schema(events, schemas.CALENDAR_EVENTS, "calendar_events")
    dates_sql = ", ".join(
        f"DATE '{row.event_date}'"
        for row in collect_bounded(events.select("event_date"), "event days")
    )
    event_dates = f"CAST(array({dates_sql}) AS array<date>)"

    agg_exprs = [count("*").alias("n"), F.sum("margin").alias("total")]
    daily = checkpoint(margins.groupBy("geography", "mid_date").agg(*agg_exprs))
    nearby_events = f"filter({event_dates}, event -> abs(datediff(event, mid_date)) <= {window_days})"
    period_filters = {
        "before": "mid_date < event_date",
        "after": "mid_date > event_date",
    }
    period_totals = (
        daily.selectExpr("*", f"explode({nearby_events}) AS event_date")
        .groupBy("event_date", "geography")
        .agg(
            *(
                expr(f"sum({name}) FILTER (WHERE {predicate}) AS {name}_{period}")
                for period, predicate in period_filters.items()
                for name in ("n", "total")
            )
        )
    )
    all_pairs = (
        daily.select("geography")
        .distinct()
        .selectExpr(f"explode({event_dates}) AS event_date", "geography")
    )
    return (
        all_pairs.join(period_totals, ["event_date", "geography"], "left")
        .join(events, "event_date", "left")
        .selectExpr(
            "event_date",
            "geography",
            "label",
            *(
                f"coalesce(n_{period}, 0) AS questions_{period}"
                for period in period_filters
            ),
            *(
                f"total_{period} / n_{period} AS margin_{period}"
                for period in period_filters
            ),
        )
        .selectExpr("*", "margin_after - margin_before AS shift")
    )
