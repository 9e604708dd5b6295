"""Test that streaming results match the batch definitions across micro-batches, crashes and restarts."""

from __future__ import annotations

import random
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pollweave.sources.files import Folder
from pollweave.sources.published import PublishedTable
from pollweave.sources.tables import read_table
from pollweave.stores.averages import DailyAverageStore
from pollweave.stores.revisions import RevisionLedger
from pollweave.streaming import feeds, forecast, polls
from pollweave.streaming.runner import await_all, read_stream
from tests.awkward import make_edge_case_tables
from tests.support import (
    A,
    B,
    SimulatedCrash,
    answer,
    make_arrow_table,
    assert_same_rows,
    run_reference_sql,
    make_input_df,
    july_date,
    lean,
    make_question,
    stopping_at,
)


class FileStreamSource:
    """Test helper that writes a table's rows to an input directory and runs the stream that reads it."""

    def __init__(self, spark, base_dir: Path, table: str, start):
        self._folder = base_dir / "inbox"
        self._table = table
        self._folder.mkdir()
        self._start = lambda: start(
            read_stream(spark, str(self._folder), table, files_per_batch=1)
        )

    def deliver(self, *batches: list) -> None:
        """Write one Parquet file per batch, then restart the stream and wait for it to process them."""
        for rows in batches:
            file_index = len(list(self._folder.iterdir()))
            pq.write_table(
                make_arrow_table(self._table, rows),
                self._folder / f"{file_index}.parquet",
            )
        queries = self._start()
        await_all(queries if isinstance(queries, list) else [queries])

    def deliver_awkward_table(self, crash_after_commits: int | None = None) -> None:
        rows = make_edge_case_tables()[self._table]
        random.Random(1).shuffle(rows)
        self.deliver(rows[0::3])
        if crash_after_commits is None:
            self.deliver(rows[1::3])
        else:
            with stopping_at(
                Folder,
                "create_text",
                crash_after_commits,
                seen_as=StreamingQueryException,
            ):
                self.deliver(rows[1::3])
        self.deliver(rows[2::3], [])


def test_landing_stream_matches_batch(spark, tmp_path, destination, awkward_dir):
    fetches_df = read_table(spark, awkward_dir, "feed_fetches")
    source = FileStreamSource(
        spark,
        tmp_path,
        "feed_files",
        lambda df: feeds.start_landing_stream(df, fetches_df, destination),
    )
    source.deliver_awkward_table()
    assert_same_rows(
        feeds.get_landing_status(fetches_df, destination),
        run_reference_sql(awkward_dir, "stream_feed_landing"),
    )
    quarantined_df = feeds.read_landed_records(spark, destination).filter(
        "verdict = 'quarantined'"
    )
    assert (
        quarantined_df.count()
        == quarantined_df.dropna(subset=["file_id", "rejected_record"]).count()
        > 0
    )


def test_poll_preparation_streams_match_batch(
    spark, tmp_path, destination, awkward_dir
):
    FileStreamSource(
        spark,
        tmp_path,
        "polls",
        lambda df: polls.start_poll_preparation_streams(df, destination),
    ).deliver_awkward_table()
    assert_same_rows(
        polls.read_prepared_polls(spark, destination),
        run_reference_sql(awkward_dir, "prepare_polls"),
    )
    cleaned_rows = run_reference_sql(awkward_dir, "clean_polls").to_pylist()
    undated_count = sum(
        row["start_date"] is None or row["end_date"] is None for row in cleaned_rows
    )
    assert (
        spark.read.parquet(f"{destination}/undated_polls").count() == undated_count > 0
    )


def test_arrival_count_stream_matches_batch(spark, tmp_path, destination, awkward_dir):
    source = FileStreamSource(
        spark,
        tmp_path,
        "polls",
        lambda df: polls.start_arrival_count_stream(df, destination),
    )
    source.deliver_awkward_table(crash_after_commits=0)
    assert_same_rows(
        polls.get_arrivals_table(spark, destination).read(),
        run_reference_sql(awkward_dir, "stream_poll_arrivals"),
    )


def test_batch_replayed_after_merge_is_not_double_counted(spark, tmp_path, destination):
    source = FileStreamSource(
        spark,
        tmp_path,
        "polls",
        lambda df: polls.start_arrival_count_stream(df, destination),
    )
    rows = make_question(1, "X", 5, 45.0, 44.0, created_at=datetime(2024, 7, 20))
    source.deliver(rows[:1])
    original_merge = PublishedTable.merge

    def merge_then_crash(*args):
        original_merge(*args)
        raise SimulatedCrash

    with patch.object(PublishedTable, "merge", merge_then_crash), pytest.raises(
        StreamingQueryException
    ):
        source.deliver(rows)
    source.deliver(rows * 2)
    assert_same_rows(
        polls.get_arrivals_table(spark, destination).read(),
        [("x", july_date(20), 2, 2, 0)],
    )


def test_revision_stream_matches_batch(spark, tmp_path, destination, awkward_dir):
    ledger = RevisionLedger(spark, destination)
    source = FileStreamSource(
        spark,
        tmp_path,
        "poll_revisions",
        lambda df: polls.start_revision_stream(df, ledger),
    )
    source.deliver_awkward_table(crash_after_commits=0)
    assert_same_rows(ledger.read(), run_reference_sql(awkward_dir, "winning_revisions"))


@pytest.mark.parametrize("crash_after_commits", [0, 1])
def test_forecast_stream_matches_batch(
    spark, tmp_path, destination, awkward_dir, crash_after_commits
):
    leans_df = read_table(spark, awkward_dir, "state_leans")
    source = FileStreamSource(
        spark,
        tmp_path,
        "polls",
        lambda df: forecast.start_forecast_stream(df, leans_df, destination),
    )
    source.deliver_awkward_table(crash_after_commits)
    assert_same_rows(
        forecast.get_forecast_table(spark, destination).read(),
        run_reference_sql(awkward_dir, "forecast"),
    )


def test_question_is_included_only_while_it_has_exactly_two_rows(
    spark, tmp_path, destination
):
    store = DailyAverageStore(spark, destination)
    source = FileStreamSource(
        spark,
        tmp_path,
        "polls",
        lambda df: forecast.start_daily_average_stream(df, store),
    )
    for candidate, expected in [
        (A, []),
        (B, [("x", july_date(5), 45.0, 45.0, 1)]),
        (B, []),
    ]:
        source.deliver([answer(1, "X", 5, candidate, 45.0)])
        assert_same_rows(store.read(), expected)


def test_forecast_is_empty_until_national_poll_arrives(spark, tmp_path, destination):
    leans_df = make_input_df(spark, "state_leans", [lean("X", 0.0)])
    source = FileStreamSource(
        spark,
        tmp_path,
        "polls",
        lambda df: forecast.start_forecast_stream(df, leans_df, destination),
    )
    for state, expected_count in [("X", 0), (None, 2)]:
        source.deliver(make_question(1, state, 5, 45.0, 44.0))
        assert (
            forecast.get_forecast_table(spark, destination).read().count()
            == expected_count
        )


def test_processing_time_trigger_picks_up_new_files(spark, tmp_path, destination):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    store = DailyAverageStore(spark, destination)
    query = forecast.start_daily_average_stream(
        read_stream(spark, str(input_dir), "polls"), store, every="100 milliseconds"
    )
    try:
        for candidate in (A, B):
            pq.write_table(
                make_arrow_table("polls", [answer(1, "X", 5, candidate, 45.0)]),
                tmp_path / "draft",
            )
            (tmp_path / "draft").rename(input_dir / f"{candidate}.parquet")
            query.processAllAvailable()
        assert_same_rows(store.read(), [("x", july_date(5), 45.0, 45.0, 1)])
    finally:
        query.stop()


def test_await_all_stops_other_queries_when_one_fails():
    healthy_query, failing_query = Mock(), Mock()
    healthy_query.awaitTermination.return_value = False
    failing_query.awaitTermination.side_effect = [False, SimulatedCrash]
    with pytest.raises(SimulatedCrash):
        await_all([healthy_query, failing_query])
    healthy_query.stop.assert_called_once()
