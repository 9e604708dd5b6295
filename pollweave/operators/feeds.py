"""Select the latest download of each feed and track changes to answers across snapshots."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    from_json,
    get,
    lead,
    lit,
    when,
)

from pollweave.execution import collect_bounded
from pollweave.sources import schemas
from pollweave.sources.csv_bodies import split_records, cast_accepted_records

POLL_FEED = "race_polls"
FETCH_SUCCEEDED = "status_code = 200"

_TRACKED_COLUMN_TYPES = {"question_id": "bigint", "answer": "string", "pct": "double"}


def get_fetch_log(fetches: DataFrame, feeds: Sequence[str] | None = None) -> DataFrame:
    """Return the download log with its schema enforced, optionally filtered to ``feeds``."""
    fetch_log = schemas.enforce_schema(fetches, schemas.FEED_FETCHES, "feed_fetches")
    return (
        fetch_log if feeds is None else fetch_log.filter(col("feed").isin(list(feeds)))
    )


def get_latest_downloads(
    fetches: DataFrame, feeds: Sequence[str] | None = None
) -> DataFrame:
    """Return each feed's latest successful download, if any, flagged ``stale`` unless it was also the latest attempt."""
    attempt = "struct(fetched_at, fetch_id)"
    return (
        get_fetch_log(fetches, feeds)
        .groupBy("feed")
        .agg(
            expr(f"max(IF({FETCH_SUCCEEDED}, {attempt}, NULL)) AS copy"),
            expr(f"max({attempt}) AS latest"),
        )
        .selectExpr(
            "feed",
            "copy.fetch_id",
            "copy.fetched_at",
            "copy IS DISTINCT FROM latest AS stale",
        )
    )


def list_latest_downloads(
    fetches: DataFrame, feeds: Sequence[str] | None = None
) -> list[Row]:
    """Collect :func:`get_latest_downloads` to the driver, for jobs that process one feed at a time."""
    return collect_bounded(get_latest_downloads(fetches, feeds), "feeds")


def list_snapshot_ids(fetches: DataFrame, feed: str) -> list[int]:
    """Return the IDs of a feed's successful downloads, oldest first."""
    successful_fetches = (
        get_fetch_log(fetches, [feed])
        .filter(FETCH_SUCCEEDED)
        .select("fetched_at", "fetch_id")
    )
    return [
        row.fetch_id
        for row in sorted(collect_bounded(successful_fetches, "downloads of one feed"))
    ]


def filter_files_by_fetch_ids(files: DataFrame, fetch_ids: Sequence[int]) -> DataFrame:
    """Filter files by fetch ID. Unlike a join, the predicate is pushed down to the scan and skips other file bodies."""
    return schemas.enforce_schema(files, schemas.FEED_FILES, "feed_files").filter(
        col("fetch_id").isin(list(fetch_ids))
    )


def get_files_with_feed(files: DataFrame, downloads: Sequence[Row]) -> DataFrame:
    """Return the files for the given download log rows, with their ``feed``. Avoids a shuffle and supports streaming."""
    feed_map_json = json.dumps(
        {download.fetch_id: download.feed for download in downloads}
    )
    feed = from_json(lit(feed_map_json), "map<string, string>")[
        col("fetch_id").cast("string")
    ]
    return filter_files_by_fetch_ids(
        files, [download.fetch_id for download in downloads]
    ).withColumn("feed", feed)


def get_latest_records(
    fetches: DataFrame, files: DataFrame, feeds: Sequence[str], schema: schemas.Schema
) -> DataFrame:
    """Return the accepted records of each feed's latest download, as ``feed`` followed by the ``schema`` columns."""
    latest_files = get_files_with_feed(
        files,
        [
            download
            for download in list_latest_downloads(fetches, feeds)
            if download.fetch_id is not None
        ],
    )
    return cast_accepted_records(split_records(latest_files), schema, "feed")


def answer_history(
    files: DataFrame, fetch_ids: Sequence[int], still_open: DataFrame | None = None
) -> DataFrame:
    """Build an SCD Type 2 history with one row per answer and interval of consecutive snapshots with the same ``pct``.

    To extend an existing history incrementally, pass its open intervals as ``still_open``. They replace the first
    snapshot in ``fetch_ids``, whose files are then not read again.
    """
    fetch_id_array = expr(
        f"CAST(array({', '.join(map(str, fetch_ids))}) AS array<bigint>)"
    )
    ids_to_read = fetch_ids if still_open is None else fetch_ids[1:]
    observations = (
        cast_accepted_records(
            split_records(filter_files_by_fetch_ids(files, ids_to_read)),
            _TRACKED_COLUMN_TYPES,
            "fetch_id",
        )
        .groupBy("question_id", "answer", "fetch_id")
        .agg(F.max("pct").alias("pct"))
        .filter("question_id IS NOT NULL AND answer IS NOT NULL")
        .withColumn(
            "snapshot", array_position(fetch_id_array, col("fetch_id")).cast("int") - 1
        )
        .selectExpr("*", "bigint(NULL) AS from_fetch_id", "string(NULL) AS opened_by")
    )
    if still_open is not None:
        open_intervals = still_open.selectExpr(
            "question_id",
            "answer",
            "pct",
            "from_fetch_id",
            "opened_by",
            "0 AS snapshot",
        )
        observations = observations.unionByName(
            open_intervals, allowMissingColumns=True
        )

    answer_window = Window.partitionBy("question_id", "answer").orderBy("snapshot")
    snapshot, pct = col("snapshot"), col("pct")

    def detect_change(offset: int, absent_label: str) -> Column:
        in_adjacent_snapshot = (
            lead(snapshot, offset).over(answer_window).eqNullSafe(snapshot + offset)
        )
        return when(~in_adjacent_snapshot, absent_label).when(
            ~lead(pct, offset).over(answer_window).eqNullSafe(pct), "changed"
        )

    with_boundaries = observations.withColumns(
        {
            "from_fetch_id": coalesce("from_fetch_id", "fetch_id"),
            "opened_by": coalesce("opened_by", detect_change(-1, "added")),
            "closed_by": detect_change(1, "removed"),
            "to_fetch_id": get(fetch_id_array, snapshot + 1),
        }
    )
    interval_start = expr(
        "last(IF(opened_by IS NULL, NULL, struct(from_fetch_id, opened_by)), true)"
    )
    return (
        with_boundaries.withColumn(
            "opening",
            interval_start.over(
                answer_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter("closed_by IS NOT NULL")
        .selectExpr(
            "question_id",
            "answer",
            "opening.from_fetch_id",
            "to_fetch_id",
            "pct",
            "opening.opened_by",
            "IF(to_fetch_id IS NULL, NULL, closed_by) AS closed_by",
        )
    )
