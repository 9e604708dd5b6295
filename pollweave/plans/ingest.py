"""Jobs that ingest downloaded feeds and clean the poll feed."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lit

from pollweave.execution import run_concurrently
from pollweave.operators.feeds import (
    POLL_FEED,
    get_latest_downloads,
    filter_files_by_fetch_ids,
    list_latest_downloads,
    list_snapshot_ids,
)
from pollweave.operators.polls import clean_polls
from pollweave.sources import schemas
from pollweave.sources.csv_blocks import read_csv_bodies
from pollweave.sources.csv_bodies import (
    disambiguate_column_names,
    split_records,
    cast_fields,
)
from pollweave.sources.csv_files import cast_columns, write_csv
from pollweave.sources.files import Folder
from pollweave.sources.tables import WRONG_FIELD_COUNT, report_issues, sort_out
from pollweave.stores.feeds import AnswerHistory, FeedSnapshot

log = logging.getLogger(__name__)


def _land_feed(files: DataFrame, destination: str, current: Row) -> FeedSnapshot:
    snapshot = FeedSnapshot(files.sparkSession, f"{destination}/feeds", current.feed)
    if current.stale:
        log.warning(
            "the last download of %s failed; its last good one is %s",
            current.feed,
            current.fetch_id,
        )
    if current.fetch_id is not None:
        snapshot.land(
            filter_files_by_fetch_ids(files, [current.fetch_id]),
            current.fetch_id,
            current.fetched_at,
        )
    return snapshot


def ingest_feeds(
    fetches: DataFrame,
    files: DataFrame,
    destination: str,
    feeds: Sequence[str] | None = None,
) -> DataFrame:
    """Store each feed's latest successful download under ``feeds/<name>``, and return one status row per feed.

    A feed whose latest download failed keeps its older snapshot and is marked ``stale``, without blocking the others.
    """
    downloads = list_latest_downloads(fetches, feeds)
    snapshots = run_concurrently(
        files.sparkSession,
        *(partial(_land_feed, files, destination, current) for current in downloads),
    )
    snapshots_by_fetch_id = {
        current.fetch_id: snapshot
        for current, snapshot in zip(downloads, snapshots)
        if current.fetch_id is not None
    }

    counts = filter_files_by_fetch_ids(files, list(snapshots_by_fetch_id)).selectExpr(
        "fetch_id", "1 AS files", "0 AS records", "0 AS rejected"
    )
    for fetch_id, snapshot in snapshots_by_fetch_id.items():
        counts = counts.unionByName(
            snapshot.counts().selectExpr(f"{fetch_id}L AS fetch_id", "0 AS files", "*")
        )
    count_columns = ["files", "records", "rejected"]
    totals = counts.groupBy("fetch_id").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    status = get_latest_downloads(fetches, feeds)
    return (
        status.join(totals, "fetch_id", "left")
        .select(*status.columns, *count_columns)
        .fillna(0, count_columns)
    )


def ingest_csv_files(
    spark: SparkSession, paths: Mapping[str, str], destination: str
) -> list[str]:
    """Ingest each feed's CSV file or folder from ``paths`` into ``feeds/<name>``.

    Large files are split across tasks. A feed whose path does not exist keeps its previous snapshot and does not
    block the others. Return the names of those missing feeds.
    """

    def ingest_feed(feed: str) -> None:
        FeedSnapshot(spark, f"{destination}/feeds", feed).replace(
            read_csv_bodies(spark, paths[feed])
        )

    missing_feeds = [
        feed for feed, path in paths.items() if not Folder(spark, path).exists()
    ]
    for feed in missing_feeds:
        log.warning("%s does not exist, so %s keeps its old copy", paths[feed], feed)
    run_concurrently(
        spark,
        *(partial(ingest_feed, feed) for feed in paths if feed not in missing_feeds),
    )
    return missing_feeds


def profile_feeds(
    spark: SparkSession, destination: str, feeds: Sequence[str]
) -> DataFrame:
    """Count the records, non-null values, characters and distinct values in each column of the stored feeds."""
    cells = spark.createDataFrame(
        [],
        "column_name string, occurrence int, value string, record boolean, feed string",
    )
    for feed in feeds:
        if (snapshot := FeedSnapshot(spark, f"{destination}/feeds", feed)).exists():
            cells = cells.union(snapshot.cells().withColumn("feed", lit(feed)))
    group_keys = ["feed", "column_name", "occurrence"]
    value_counts = cells.groupBy(*group_keys, "value").agg(
        count_if("record").alias("n")
    )
    return value_counts.groupBy(*group_keys).agg(
        expr("sum(n) AS records"),
        expr("sum(IF(value IS NULL, 0, n)) AS filled"),
        expr("sum(n * zeroifnull(length(value))) AS characters"),
        expr("count(value) AS distinct_values"),
    )


def read_stored_polls(
    spark: SparkSession, destination: str, feed: str = POLL_FEED
) -> DataFrame:
    """Read the poll feed snapshot, cast it to the model's input schema, and add any missing columns as nulls."""
    snapshot = FeedSnapshot(spark, f"{destination}/feeds", feed)
    raw_polls = snapshot.records() if snapshot.exists() else spark.range(0).select()
    missing_columns = {
        name: expr("string(NULL)")
        for name in schemas.MODEL_POLLS
        if name not in raw_polls.columns
    }
    aligned_polls = raw_polls.toDF(
        *disambiguate_column_names(raw_polls.columns, reserved=missing_columns)
    ).withColumns(missing_columns)
    return cast_columns(aligned_polls, schemas.MODEL_POLLS)


def refresh_poll_feed(
    fetches: DataFrame, files: DataFrame, destination: str, feed: str = POLL_FEED
) -> DataFrame:
    """Land the poll feed, then rewrite ``clean_polls.csv`` from the stored copy, new or old, with all its columns."""
    for current in list_latest_downloads(fetches, [feed]):
        _land_feed(files, destination, current)
    return write_csv(
        clean_polls(read_stored_polls(files.sparkSession, destination, feed)),
        f"{destination}/clean_polls.csv",
    )


def scan_poll_downloads(
    fetches: DataFrame, files: DataFrame, destination: str, feed: str = POLL_FEED
) -> DataFrame:
    """Parse every successful download of the poll feed once into ``scanned_polls``, and return the typed records.

    Malformed records are reported in ``rejected_records``.
    """
    lineage_columns = ("fetch_id", "file_id", "record_no")
    raw_if_rejected = expr("IF(accepted, NULL, record) AS record")
    records = split_records(
        filter_files_by_fetch_ids(files, list_snapshot_ids(fetches, feed))
    )
    typed_records = cast_fields(
        records, schemas.MODEL_POLLS, *lineage_columns, raw_if_rejected
    )
    accepted, rejected = sort_out(
        typed_records, "record", f"{destination}/scanned_polls"
    )
    report_issues(
        rejected.select(*lineage_columns, "record"),
        f"{destination}/rejected_records",
        WRONG_FIELD_COUNT,
    )
    return accepted


def update_feed_history(
    fetches: DataFrame, files: DataFrame, destination: str, feed: str = POLL_FEED
) -> DataFrame:
    """Incrementally update ``answer_history`` with the successful downloads that have not been processed yet."""
    return AnswerHistory(files.sparkSession, f"{destination}/answer_history").catch_up(
        files, list_snapshot_ids(fetches, feed)
    )
