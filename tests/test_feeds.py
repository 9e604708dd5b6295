"""Tests for parsing and ingesting feed downloads and tracking poll feed history.

The error pages and corrupt CSV data in these tests are synthetic.
"""

from __future__ import annotations

import csv
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pollweave.plans import ingest
from pollweave.sources.csv_bodies import split_records
from pollweave.sources.csv_files import write_csv
from pollweave.sources.files import Folder
from pollweave.sources.tables import read_table_from_path, read_table
from pollweave.stores.feeds import FeedSnapshot
from tests.awkward import make_csv_body
from tests.support import (
    assert_same_rows,
    list_data_files,
    run_reference_sql,
    make_input_df,
    july_date,
    collect_rows,
    stopping_at,
)

FIELD_STRATEGY = st.text(' ,"\n\ra\\#é調', max_size=6)


def make_download_dfs(spark, *downloads):
    """Build the fetch log and file DataFrames from (feed, status, body) tuples, fetched one day apart."""
    fetches = [
        (day, feed, datetime(2024, 10, day), status)
        for day, (feed, status, _) in enumerate(downloads, 1)
    ]
    files = [(100 + day, day, body) for day, (*_, body) in enumerate(downloads, 1)]
    return make_input_df(spark, "feed_fetches", fetches), make_input_df(
        spark, "feed_files", files
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(FIELD_STRATEGY, min_size=1, max_size=4), min_size=40, max_size=40
    ),
    st.booleans(),
)
def test_parses_any_csv_module_output(spark, records, has_trailing_newline):
    body = make_csv_body(["x", "y", "z"], records, "\r\n")
    files_df = make_input_df(
        spark,
        "feed_files",
        [(1, 1, body if has_trailing_newline else body.removesuffix("\r\n"))],
    )
    expected = [
        (record_no, fields, len(fields) == 3)
        for record_no, fields in enumerate(records, 1)
    ]
    assert (
        collect_rows(split_records(files_df).select("record_no", "fields", "accepted"))
        == expected
    )


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(*[FIELD_STRATEGY.map(lambda text: text or None)] * 2),
        min_size=60,
        max_size=60,
    )
)
def test_write_csv_round_trips(spark, tmp_path_factory, rows):
    path = str(tmp_path_factory.mktemp("csv") / "table.csv")
    assert_same_rows(
        write_csv(spark.createDataFrame(rows, "x string, y string"), path), rows
    )


def test_long_fields_are_not_truncated(spark):
    note = 'a "quoted",\n' * 100_000
    body = make_csv_body(["id", "note"], [[1, note], [2, "x" * 10**6]])
    records_df = split_records(make_input_df(spark, "feed_files", [(1, 1, body)]))
    assert collect_rows(records_df.selectExpr("length(fields[1])")) == [
        (len(note),),
        (10**6,),
    ]


def test_stray_quote_does_not_corrupt_other_records(spark):
    records_df = split_records(
        make_input_df(
            spark, "feed_files", [(1, 1, 'size,id\n5" nail,1\n"unclosed,2\nfine,3')]
        )
    )
    assert collect_rows(records_df.selectExpr("fields[1]")) == [("1",), ("2",), ("3",)]


def test_lookup_csv_columns_are_matched_by_header_name(spark, tmp_path):
    leans_csv = b"state, year ,ewma_lean,state_lean_factor_gop,state_lean_factor_dem\r\nOAKMOOR,2020,n/a,0.9,1.1\r\n"
    (tmp_path / "leans.csv").write_bytes(leans_csv)
    assert collect_rows(
        read_table_from_path(spark, str(tmp_path / "leans.csv"), "state_leans")
    ) == [(2020, "OAKMOOR", None, 1.1, 0.9)]
    (tmp_path / "votes.csv").write_text('EC,StateName,StateAbbv\n3,"Oak, moor",OM\n')
    allocations_df = read_table_from_path(
        spark, str(tmp_path / "votes.csv"), "allocations"
    )
    assert allocations_df.first().asDict() == {
        "ec": 3,
        "state_name": "Oak, moor",
        "state_abbv": "OM",
    }


def test_only_successful_download_replaces_snapshot(spark, destination, caplog):
    first_batch = [("kept", 200, "n\n1"), ("replaced", 200, "old\n1\n2")]
    ingest.ingest_feeds(*make_download_dfs(spark, *first_batch), destination)
    second_batch = [
        ("kept", 503, "<html>\nsorry"),
        ("replaced", 200, "new, more \n007,\ntoo,many,fields"),
    ]
    status_df = ingest.ingest_feeds(
        *make_download_dfs(spark, *first_batch, *second_batch), destination
    )

    assert_same_rows(
        status_df.drop("fetched_at"),
        [("kept", 1, True, 1, 1, 0), ("replaced", 4, False, 1, 1, 1)],
    )
    assert "the last download of kept failed" in caplog.text
    kept_snapshot, replaced_snapshot = (
        FeedSnapshot(spark, f"{destination}/feeds", feed)
        for feed in ("kept", "replaced")
    )
    assert collect_rows(kept_snapshot.records()) == [("1",)]
    assert replaced_snapshot.records().first().asDict() == {"new": "007", "more": None}
    assert collect_rows(replaced_snapshot.quarantine()) == [(104, 2, "too,many,fields")]


def test_columns_with_duplicate_names_are_preserved(spark, destination):
    download = ("race_polls", 200, "pct,notes,notes,pct\n1,first,second,2")
    cleaned_df = ingest.refresh_poll_feed(
        *make_download_dfs(spark, download), destination
    )
    snapshot_df = FeedSnapshot(spark, f"{destination}/feeds", "race_polls").records()
    assert snapshot_df.first().asDict() == {
        "pct": "1",
        "notes": "first",
        "notes_": "second",
        "pct_": "2",
    }
    assert collect_rows(cleaned_df.select(*snapshot_df.columns)) == [
        (1.0, "first", "second", "2")
    ]


def test_csv_ingest_replaces_snapshot_unless_path_is_missing(
    spark, tmp_path, destination
):
    (tmp_path / "old.csv").write_text("n\nold")
    (tmp_path / "new.csv").write_text("n,n\nné,\ntoo,many,fields", encoding="utf-8")
    old_path, new_path, missing_path = (
        str(tmp_path / f"{name}.csv") for name in ("old", "new", "gone")
    )
    ingest.ingest_csv_files(
        spark, {"kept": old_path, "replaced": old_path}, destination
    )
    assert ingest.ingest_csv_files(
        spark,
        {"kept": missing_path, "replaced": new_path, "never": missing_path},
        destination,
    ) == ["kept", "never"]

    expected = [
        ("kept", "n", 1, 1, 1, 3, 1),
        ("replaced", "n", 1, 1, 1, 2, 1),
        ("replaced", "n", 2, 1, 0, 0, 0),
    ]
    assert_same_rows(
        ingest.profile_feeds(spark, destination, ["kept", "replaced", "never"]),
        expected,
    )
    assert collect_rows(
        FeedSnapshot(spark, f"{destination}/feeds", "replaced").quarantine()
    ) == [(f"file:{new_path}", 2, "too,many,fields")]


def test_only_requested_feeds_are_ingested(spark, destination):
    ingest.ingest_feeds(
        *make_download_dfs(spark, ("wanted", 200, "n\n1"), ("other", 200, "n\n1")),
        destination,
        ["wanted"],
    )
    assert Folder(spark, destination).entries("feeds") == ["wanted"]


def test_stale_fetch_log_does_not_roll_back_snapshot(spark, destination):
    old_download = ("feed", 200, "n\nold")
    new_download = ("feed", 200, "n\nnew")
    ingest.ingest_feeds(
        *make_download_dfs(spark, old_download, new_download), destination
    )
    ingest.ingest_feeds(*make_download_dfs(spark, old_download), destination)
    assert collect_rows(
        FeedSnapshot(spark, f"{destination}/feeds", "feed").records()
    ) == [("new",)]


def test_interrupted_ingest_preserves_previous_snapshot(spark, destination):
    old_download = ("feed", 200, "n\nold")
    new_download = ("feed", 200, "n\nnew")
    ingest.ingest_feeds(*make_download_dfs(spark, old_download), destination)
    with stopping_at(Folder, "create_text"):
        ingest.ingest_feeds(
            *make_download_dfs(spark, old_download, new_download), destination
        )
    assert collect_rows(
        FeedSnapshot(spark, f"{destination}/feeds", "feed").records()
    ) == [("old",)]


def test_refresh_reprocesses_previous_snapshot_when_no_download_succeeds(
    spark, destination
):
    ingest.refresh_poll_feed(
        *make_download_dfs(
            spark, ("race_polls", 200, "cycle,end_date,State\n2024,7/4/24,x")
        ),
        destination,
    )
    cleaned_df = ingest.refresh_poll_feed(
        *make_download_dfs(spark, ("race_polls", 500, "sorry")), destination
    )
    assert collect_rows(cleaned_df.select("cycle", "end_date", "state")) == [
        ("2024", july_date(4), None)
    ]
    (output_path,) = Path(destination, "clean_polls.csv").glob("*.csv")
    (record,) = csv.DictReader(output_path.read_text().splitlines())
    assert (record["cycle"], record["end_date"], record["State_"]) == (
        "2024",
        "2024-07-04",
        "x",
    )


@pytest.mark.parametrize(
    "logs",
    [[[9], [9, 3, 4], [4, 5], [6]], [[9, 5], [9, 3, 4, 5, 6]]],
    ids=["in order, with old entries expiring", "out of order"],
)
def test_incremental_history_matches_full_rebuild(
    spark, awkward_dir, destination, logs
):
    fetches_df, files_df = (
        read_table(spark, awkward_dir, name) for name in ("feed_fetches", "feed_files")
    )
    for fetch_ids in logs:
        history_df = ingest.update_feed_history(
            fetches_df.filter(fetches_df.fetch_id.isin(fetch_ids)),
            files_df,
            destination,
        )
    assert_same_rows(history_df, run_reference_sql(awkward_dir, "poll_feed_history"))
    data_files_before = list_data_files(history_df)
    assert (
        list_data_files(ingest.update_feed_history(fetches_df, files_df, destination))
        == data_files_before
    )


def test_scan_quarantines_malformed_records(spark, destination):
    scanned_df = ingest.scan_poll_downloads(
        *make_download_dfs(spark, ("race_polls", 200, "pct,url\n1\n2,x")), destination
    )
    assert collect_rows(scanned_df.select("record_no", "pct")) == [(2, 2.0)]
    assert collect_rows(spark.read.parquet(f"{destination}/rejected_records")) == [
        (1, 101, 1, "1")
    ]
