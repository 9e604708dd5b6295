"""Aggregate stored model runs into the trend data for each geography's chart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, upper

from pollweave.functions.names import run_geography
from pollweave.functions.numbers import finite_or_null
from pollweave.functions.ratings import leader, format_share_label
from pollweave.operators.timeseries import rolling_mean
from pollweave.settings import DEFAULT_RACE, DEFAULT_STYLE, Race
from pollweave.sources import schemas


def run_envelope(runs: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum of both shares by geography and day. Supports streaming input."""
    shares = (
        schemas.enforce_schema(runs, schemas.RUNS, "runs")
        .filter("run_date IS NOT NULL")
        .select(
            run_geography("state").alias("geography"),
            col("run_date").alias("day"),
            *(finite_or_null(col(f"{side}_avg")).alias(side) for side in "ab"),
        )
    )
    agg_exprs = [
        f"{agg_func}({side}) AS {side}_{agg_func}"
        for side in "ab"
        for agg_func in ("mean", "min", "max")
    ]
    return shares.groupBy("geography", "day").agg(*map(expr, agg_exprs))


def smooth_envelope(envelope: DataFrame, days: int = DEFAULT_STYLE.days) -> DataFrame:
    """Add ``a_smooth`` and ``b_smooth``, the trailing means of the daily means. Min and max are not smoothed."""
    return envelope.withColumns(
        {
            f"{side}_smooth": rolling_mean(["geography"], f"{side}_mean", days)
            for side in "ab"
        }
    )


def summarise_trend(runs: DataFrame, days: int = DEFAULT_STYLE.days) -> DataFrame:
    """Compute the daily envelope of stored runs and add its trailing means."""
    return smooth_envelope(run_envelope(runs), days)


def get_latest_shares(trend: DataFrame) -> DataFrame:
    """Return the smoothed shares and their ``margin`` on each geography's latest day, even if they are null."""
    latest = trend.groupBy("geography").agg(
        expr("max(day) AS day"),
        expr("max_by(a_smooth, day) AS a"),
        expr("max_by(b_smooth, day) AS b"),
    )
    return latest.selectExpr("*", "a - b AS margin")


def build_headlines(trend: DataFrame, race: Race = DEFAULT_RACE) -> DataFrame:
    """Add each chart's leader, title and captions to the result of :func:`get_latest_shares`."""
    share_a, share_b = col("a"), col("b")
    return get_latest_shares(trend).withColumns(
        {
            "leader": leader(share_a, share_b, race.candidate_a, race.candidate_b),
            "title": upper("geography"),
            "a_caption": format_share_label(race.candidate_a, share_a),
            "b_caption": format_share_label(race.candidate_b, share_b),
        }
    )


def annotate_events(trend: DataFrame, events: DataFrame) -> DataFrame:
    """Add the ``label`` of the campaign event on each day, if there is one."""
    labels = schemas.enforce_schema(
        events, schemas.CALENDAR_EVENTS, "calendar_events"
    ).withColumnRenamed("event_date", "day")
    return trend.join(labels, "day", "left").select(*trend.columns, "label")
