"""Approval ratings, averaged and smoothed in the same way as the race polls."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr

from pollweave.functions.dates import parse_date
from pollweave.functions.names import poll_geography
from pollweave.operators.feeds import get_latest_records
from pollweave.operators.polls import clean_polls, filter_to_campaign
from pollweave.operators.timeseries import compute_daily_trend
from pollweave.settings import DEFAULT_PARAMETERS, DEFAULT_RACE
from pollweave.sources import schemas

LEADER_POLLS = "leader_approval_polls"
DEPUTY_POLLS = "deputy_approval_polls"
LEADER_TOPLINE = "leader_approval_topline"


def approval_trend(
    fetches: DataFrame,
    files: DataFrame,
    feeds: Sequence[str] = (LEADER_POLLS, DEPUTY_POLLS),
    cutoff: date = DEFAULT_RACE.cutoff,
    avg_alpha: float = DEFAULT_PARAMETERS.avg_alpha,
) -> DataFrame:
    """Compute smoothed daily approval per feed and geography from the latest snapshot of each feed."""
    share_cols = ["approve", "disapprove"]
    keys = ["feed", "geography"]
    records = get_latest_records(fetches, files, feeds, schemas.APPROVAL_POLLS).dropna(
        subset=share_cols
    )
    daily = (
        filter_to_campaign(clean_polls(records), cutoff)
        .groupBy(*keys, col("mid_date").alias("day"))
        .agg(
            count("*").alias("records"), *(avg(name).alias(name) for name in share_cols)
        )
    )
    return compute_daily_trend(daily, keys, share_cols, avg_alpha).selectExpr(
        *keys,
        "day",
        "coalesce(records, 0) AS records",
        *share_cols,
        "approve - disapprove AS net",
    )


def topline_gap(
    fetches: DataFrame,
    files: DataFrame,
    polls_feed: str = LEADER_POLLS,
    topline_feed: str = LEADER_TOPLINE,
) -> DataFrame:
    """Compare each published net approval estimate with the poll-based trend for that day, where available."""
    published = (
        get_latest_records(fetches, files, [topline_feed], schemas.APPROVAL_TOPLINE)
        .groupBy(
            poll_geography("state").alias("geography"),
            parse_date("model_date").alias("day"),
        )
        .agg(expr("avg(approve_estimate - disapprove_estimate) AS published_net"))
        .dropna()
    )
    joined = published.join(
        approval_trend(fetches, files, [polls_feed]), ["geography", "day"], "left"
    )
    return joined.selectExpr(
        "geography", "day", "net", "published_net", "net - published_net AS gap"
    )
