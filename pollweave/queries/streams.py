"""Queries that run a stream until all available input is processed, then return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pollweave.operators.revisions import ANSWER_KEYS
from pollweave.queries.inputs import InputTables
from pollweave.sources.files import create_scratch_folder
from pollweave.sources.schemas import REVISION_METADATA
from pollweave.stores.averages import DailyAverageStore
from pollweave.stores.revisions import RevisionLedger
from pollweave.streaming import feeds, forecast, polls, trend
from pollweave.streaming.runner import await_all


def stream_feed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest feed files and return each successful download's landing status, flagging the current one per feed."""
    inputs = InputTables(spark, data_dir)
    destination = create_scratch_folder(spark, "landing")
    fetches = inputs.table("feed_fetches")
    feeds.start_landing_stream(
        inputs.stream("feed_files"), fetches, destination
    ).awaitTermination()
    return feeds.get_landing_status(fetches, destination)


def stream_prepare_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming answers to the model's input table and return it."""
    destination = create_scratch_folder(spark, "prepared")
    await_all(
        polls.start_poll_preparation_streams(
            InputTables(spark, data_dir).stream("polls"), destination
        )
    )
    return polls.read_prepared_polls(spark, destination)


def stream_poll_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated new answers and late arrivals per geography and publication day."""
    destination = create_scratch_folder(spark, "arrivals")
    polls.start_arrival_count_stream(
        InputTables(spark, data_dir).stream("polls"), destination
    ).awaitTermination()
    return polls.get_arrivals_table(spark, destination).read()


def stream_daily_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily head-to-head averages as answers arrive and return them."""
    store = DailyAverageStore(
        spark, f"{create_scratch_folder(spark, 'live-averages')}/daily_average"
    )
    forecast.start_daily_average_stream(
        InputTables(spark, data_dir).stream("polls"), store
    ).awaitTermination()
    return store.read()


def stream_poll_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of every revised answer, including withdrawals."""
    ledger = RevisionLedger(
        spark, f"{create_scratch_folder(spark, 'live-revisions')}/ledger"
    )
    polls.start_revision_stream(
        InputTables(spark, data_dir).stream("poll_revisions"), ledger
    ).awaitTermination()
    value_columns = ("poll_id", "state", "start_date", "end_date", "pct", "sample_size")
    return ledger.read().select(*ANSWER_KEYS, *REVISION_METADATA, *value_columns)


def stream_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the daily forecast as polls arrive and return the latest version."""
    inputs = InputTables(spark, data_dir)
    destination = create_scratch_folder(spark, "live-forecast")
    forecast.start_forecast_stream(
        inputs.stream("polls"), inputs.table("state_leans"), destination
    ).awaitTermination()
    return forecast.get_forecast_table(spark, destination).read()


def stream_trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the trend chart data as runs arrive and return it."""
    destination = create_scratch_folder(spark, "live-trend")
    trend.start_trend_stream(
        InputTables(spark, data_dir).stream("archived_runs"), destination
    ).awaitTermination()
    return trend.get_trend_table(spark, destination).read()
