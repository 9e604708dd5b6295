"""Queries over the downloaded feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pollweave.analysis import approval
from pollweave.plans import ingest
from pollweave.queries.inputs import InputTables
from pollweave.sources.files import create_scratch_folder
from pollweave.sources.schemas import MODEL_POLLS


def _read_feed_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return InputTables(spark, data_dir).tables("feed_fetches", "feed_files")


def ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each feed's latest successful download, and report the size and freshness of each snapshot."""
    return ingest.ingest_feeds(
        *_read_feed_tables(spark, data_dir), create_scratch_folder(spark, "ingest")
    )


def refresh_poll_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and clean the latest successful poll feed download, and read the model's columns back from the CSV."""
    cleaned = ingest.refresh_poll_feed(
        *_read_feed_tables(spark, data_dir), create_scratch_folder(spark, "poll-feed")
    )
    return cleaned.select(*MODEL_POLLS)


def scan_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every successful download of the poll feed into typed rows with file and record lineage."""
    return ingest.scan_poll_downloads(
        *_read_feed_tables(spark, data_dir),
        create_scratch_folder(spark, "poll-downloads"),
    )


def poll_feed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change history of the poll feed: when each answer was inserted, updated and deleted."""
    return ingest.update_feed_history(
        *_read_feed_tables(spark, data_dir),
        create_scratch_folder(spark, "feed-history"),
    )


def approval_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed daily approval and disapproval, per approval feed and geography."""
    return approval.approval_trend(*_read_feed_tables(spark, data_dir))


def approval_topline_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the leader's net approval computed from the polls with the publisher's own estimate."""
    return approval.topline_gap(*_read_feed_tables(spark, data_dir))
