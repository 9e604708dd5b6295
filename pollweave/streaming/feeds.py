"""Streaming ingestion of downloaded feed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from pollweave.execution import collect_bounded
from pollweave.operators.feeds import (
    FETCH_SUCCEEDED,
    get_latest_downloads,
    get_fetch_log,
    get_files_with_feed,
)
from pollweave.sources.csv_bodies import split_records
from pollweave.streaming.runner import build_stream_writer

_LANDED_SCHEMA = (
    "file_id bigint, record_no bigint, header array<string>, fields array<string>, rejected_record string, "
    "verdict string, feed string, fetch_id bigint"
)


def start_landing_stream(
    files: DataFrame, fetches: DataFrame, destination: str, every: str | None = None
) -> StreamingQuery:
    """Append records of successful downloads to ``landed`` exactly once, partitioned by verdict, feed and fetch.

    ``verdict`` is ``accepted`` or ``quarantined``; a file without records produces one ``empty`` marker row.
    The fetch log is read once at startup, so log a download before its files are delivered to the stream.
    """
    successful_fetches = collect_bounded(
        get_fetch_log(fetches).filter(FETCH_SUCCEEDED).select("fetch_id", "feed"),
        "downloads",
    )
    records_df = split_records(
        get_files_with_feed(files, successful_fetches), keep_empty_files=True
    ).selectExpr(
        "file_id",
        "record_no",
        "header",
        "IF(accepted, fields, NULL) AS fields",
        "IF(accepted, NULL, record) AS rejected_record",
        "CASE accepted WHEN true THEN 'accepted' WHEN false THEN 'quarantined' ELSE 'empty' END AS verdict",
        "feed",
        "fetch_id",
    )
    output_path = f"{destination}/landed"
    return (
        build_stream_writer(records_df, output_path, every)
        .partitionBy("verdict", "feed", "fetch_id")
        .format("parquet")
        .start(output_path)
    )


def read_landed_records(spark: SparkSession, destination: str) -> DataFrame:
    """Read the records committed so far by :func:`start_landing_stream`."""
    return spark.read.schema(_LANDED_SCHEMA).parquet(f"{destination}/landed")


def get_landing_status(fetches: DataFrame, destination: str) -> DataFrame:
    """Return landed file and record counts per download, and whether it is its feed's current snapshot."""
    counts_df = (
        read_landed_records(fetches.sparkSession, destination)
        .groupBy("fetch_id")
        .agg(
            expr("count_if(coalesce(record_no, 1) = 1) AS files"),
            expr("count_if(verdict = 'accepted') AS records"),
            expr("count_if(verdict = 'quarantined') AS rejected"),
        )
    )
    latest_downloads_df = get_latest_downloads(fetches).selectExpr(
        "feed", "fetch_id AS current_fetch_id"
    )
    return (
        counts_df.join(get_fetch_log(fetches), "fetch_id")
        .join(latest_downloads_df, "feed")
        .selectExpr(
            "fetch_id",
            "feed",
            "files",
            "records",
            "rejected",
            "fetch_id <=> current_fetch_id AS is_current",
        )
    )
