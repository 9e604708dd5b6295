"""Test that applying revisions is order-independent, idempotent and safe to retry after a failure."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import xxhash64

from pollweave.operators.averages import daily_average
from pollweave.plans.revisions import merge_revisions, refresh_daily_average
from pollweave.sources.files import Folder
from pollweave.sources.layered import LayeredTables
from pollweave.sources.tables import read_table
from pollweave.stores.averages import DailyAverageStore
from pollweave.stores.revisions import RevisionLedger
from tests.support import (
    MANY_FILES_CONF,
    A,
    B,
    answer,
    assert_same_rows,
    list_data_files,
    run_reference_sql,
    inject_failure,
    make_input_df,
    july_date,
    make_question,
    make_revision,
    session_settings,
    stopping_at,
)

BATCH_FILTERS = [
    "hour(revised_at) = 2",
    "hour(revised_at) = 0",
    "hour(revised_at) <= 1",
]
POLLS = (
    make_question(1, "X", 5, 40.0, 50.0)
    + make_question(2, "X", 6, 41.0, 51.0)
    + make_question(3, "X", 70, 42.0, 52.0)
)
# Move the first question to August and add a third answer to the second.
REVISIONS = [
    *(
        make_revision(revision_id, 0, row)
        for revision_id, row in enumerate(make_question(1, "X", 40, 45.0, 46.0))
    ),
    make_revision(2, 0, answer(2, "X", 6, "Cole", 3.0)),
]
REVISED_AVERAGES = [
    ("x", july_date(40), 45.0, 46.0, 1),
    ("x", july_date(70), 42.0, 52.0, 1),
]


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (merge_revisions, "merge_poll_revisions"),
        (refresh_daily_average, "refresh_daily_average"),
    ],
)
def test_overlapping_out_of_order_batches_match_single_batch(
    spark, awkward_dir, destination, job, name
):
    polls, revisions = (
        read_table(spark, awkward_dir, table) for table in ("polls", "poll_revisions")
    )
    for batch_filter in BATCH_FILTERS:
        actual = job(polls, revisions.filter(batch_filter), destination)
    assert_same_rows(actual, run_reference_sql(awkward_dir, name))


def test_withdrawal_supersedes_only_older_revisions(spark, destination):
    polls = make_input_df(spark, "polls", [answer(1, "X", 5, A, 40.0)] * 2)
    for hour, withdrawn, expected in [
        (5, True, []),
        (4, False, []),
        (6, False, [(6.0,)]),
    ]:
        batch = make_input_df(
            spark,
            "poll_revisions",
            [make_revision(hour, hour, answer(1, "X", 5, A, hour), withdrawn)],
        )
        assert_same_rows(
            merge_revisions(polls, batch, destination).select("pct"), expected
        )


def test_revisions_with_null_keys_are_quarantined_once(spark, destination):
    ledger = RevisionLedger(spark, destination)
    null_question = make_revision(1, 0, answer(None, "X", 5, A, 1.0))
    null_answer = make_revision(2, 0, answer(1, "X", 5, None, 1.0))
    for batch in ([null_question] * 2, [null_answer], [null_question]):
        ledger.record(make_input_df(spark, "poll_revisions", batch))
    assert_same_rows(ledger.quarantine().select("revision_id"), [(1,), (2,)])
    assert ledger.read().count() == 0


def test_interrupted_merge_preserves_polls_until_retry(spark, destination):
    polls = make_input_df(spark, "polls", POLLS)
    batch = make_input_df(spark, "poll_revisions", REVISIONS)
    with stopping_at(Folder, "create_text", after=2):
        merge_revisions(polls, batch, destination)
    assert_same_rows(LayeredTables(spark, f"{destination}/polls").read(), polls)
    assert_same_rows(
        merge_revisions(polls, batch, destination),
        make_input_df(spark, "polls", POLLS[2:] + REVISIONS),
    )


@pytest.mark.parametrize("job", [merge_revisions, refresh_daily_average])
def test_small_batch_writes_small_delta_without_rewriting_files(
    spark, large_dir, destination, job
):
    def snapshot_files() -> set[tuple]:
        return {
            (file, file.stat().st_mtime_ns, file.stat().st_size)
            for file in Path(destination).rglob("*.parquet")
        }

    polls, revisions = (
        read_table(spark, large_dir, table) for table in ("polls", "poll_revisions")
    )
    job(polls, revisions.limit(0), destination)
    before = snapshot_files()
    job(
        inject_failure(polls),
        revisions.orderBy(xxhash64("revision_id")).limit(40),
        destination,
    )
    after = snapshot_files()
    assert before < after
    assert sum(size for *_, size in after - before) < 0.02 * sum(
        size for *_, size in before
    )


def test_upserting_recent_questions_reads_small_fraction_of_store(
    spark, destination, monkeypatch
):
    def make_answers_df(start: int, end: int, share: float):
        date_expr = "date_add('2024-07-02', int(id div 2000)) AS mid_date"
        answers_expr = (
            f"stack(2, '{A}', {share}D + id % 7, '{B}', 44D) AS (answer, pct)"
        )
        return spark.range(start, end).selectExpr(
            "string(id % 50) AS geography", "id AS question_id", date_expr, answers_expr
        )

    def read_spy(*args, **kwargs):
        df = original_read(*args, **kwargs)
        read_file_sizes.extend(path.stat().st_size for path, _ in list_data_files(df))
        return df

    store = DailyAverageStore(spark, destination)
    original_read = LayeredTables.read
    read_file_sizes = []
    with session_settings(spark, MANY_FILES_CONF):
        store.load(make_answers_df(0, 200_000, 40))
    stored_bytes = sum(
        file.stat().st_size for file in Path(destination).rglob("*.parquet")
    )
    batch = make_answers_df(196_000, 201_000, 50)
    with monkeypatch.context() as patcher:
        patcher.setattr(LayeredTables, "read", read_spy)
        store.update(batch.select("question_id", "geography"), batch)
    assert 0 < sum(read_file_sizes) < 0.1 * stored_bytes
    assert_same_rows(
        store.read(), daily_average(make_answers_df(0, 196_000, 40).union(batch))
    )


def test_withdrawn_outlier_leaves_no_rounding_error_in_average(spark, destination):
    polls = make_input_df(
        spark,
        "polls",
        make_question(1, "X", 5, 40.1, 50.0)
        + make_question(2, "X", 5, 1e200, 999_999.9),
    )
    batch = make_input_df(
        spark,
        "poll_revisions",
        [make_revision(1, 0, answer(2, "X", 5, A, None), withdrawn=True)],
    )
    assert refresh_daily_average(polls, batch, destination).collect() == [
        ("x", july_date(5), 40.1, 50.0, 1)
    ]


@pytest.mark.parametrize("finished_commits", [1, 2, 3])
def test_interrupted_refresh_can_be_retried(spark, destination, finished_commits):
    inputs = make_input_df(spark, "polls", POLLS), make_input_df(
        spark, "poll_revisions", REVISIONS
    )
    with stopping_at(Folder, "create_text", after=finished_commits):
        refresh_daily_average(*inputs, destination)
    assert_same_rows(refresh_daily_average(*inputs, destination), REVISED_AVERAGES)


@pytest.mark.parametrize(
    "stopped", [(RevisionLedger, "store"), (DailyAverageStore, "update")]
)
def test_partially_committed_refresh_can_be_retried_after_newer_batch(
    spark, destination, stopped
):
    polls = make_input_df(spark, "polls", POLLS)
    batch = make_input_df(spark, "poll_revisions", REVISIONS)
    with stopping_at(*stopped):
        refresh_daily_average(polls, batch, destination)
    newer_batch = make_input_df(
        spark, "poll_revisions", [make_revision(9, 5, answer(1, "X", 40, A, 47.0))]
    )
    refresh_daily_average(polls, newer_batch, destination)
    expected = [("x", july_date(40), 47.0, 46.0, 1), REVISED_AVERAGES[1]]
    assert_same_rows(refresh_daily_average(polls, batch, destination), expected)
