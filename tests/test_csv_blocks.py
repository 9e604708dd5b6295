"""Compare CSV reads split across tasks with whole-file reads. The corrupt CSV data is synthetic."""

from __future__ import annotations

import csv
import gzip
import random

import pytest

from pollweave.plans import ingest
from pollweave.sources import csv_blocks
from pollweave.sources.csv_blocks import read_csv_bodies
from pollweave.sources.csv_bodies import split_records
from pollweave.sources.tables import read_table_from_path
from pollweave.stores.feeds import FeedSnapshot
from tests.support import assert_same_rows, collect_rows, session_settings


def override_split_size(spark, size_bytes: int):
    settings = {
        "spark.sql.files.maxPartitionBytes": str(size_bytes),
        "spark.sql.files.openCostInBytes": "0",
    }
    return session_settings(spark, settings)


@pytest.mark.parametrize(
    ("block_bytes", "range_bytes"), [(1, 900), (25, 700), (10**6, 10**6)]
)
def test_records_are_independent_of_block_and_split_size(
    spark, tmp_path, monkeypatch, block_bytes, range_bytes
):
    monkeypatch.setattr(csv_blocks, "BLOCK_BYTES", block_bytes)
    rng = random.Random(block_bytes)
    tokens = ["a", "é", "調", ",", ",", '"', '""', ',"', "\n", "\n", "\r\n", "\r", " "]
    bodies = [
        "".join(rng.choices(tokens, k=length)) for length in [*range(60), 1200, 1200]
    ]
    bodies += [
        "\n\r\n",
        "\n\n\nh\n1",
        '"head\n\ner",x\n1,2\n',
        '"never,closed\n1,2\n\n3,4',
        'h\n"a\nb""c\nd\ne\r',
    ]
    input_dir = tmp_path / "two words+%41"
    input_dir.mkdir()
    for i, body in enumerate(bodies):
        (input_dir / f"{i}.csv").write_bytes(body.encode())
    whole_files = [(f"file:{input_dir}/{i}.csv", body) for i, body in enumerate(bodies)]
    with override_split_size(spark, range_bytes):
        blocks_df = read_csv_bodies(spark, str(input_dir))
    assert_same_rows(
        split_records(blocks_df),
        split_records(
            spark.createDataFrame(whole_files, "file_id string, body string")
        ),
    )


def test_multiline_csv_file_is_ingested_by_multiple_tasks(spark, tmp_path, destination):
    # The notes contain text that looks like CSV records, and one note spans several splits.
    notes = [f'{i},"looks like"\n\n{i + 1},a record\r\n' * (i % 4) for i in range(3000)]
    notes[1500] = "1,2\n" * 20_000
    records = [
        [i, note] + ["too many"] * (i % 500 == 3) for i, note in enumerate(notes)
    ]
    with (path := tmp_path / "polls.csv").open("w", newline="") as file:
        csv.writer(file).writerows([["id", " notes"], *records])
    with override_split_size(spark, 25_000):
        ingest.ingest_csv_files(spark, {"feed": str(path)}, destination)

    snapshot = FeedSnapshot(spark, f"{destination}/feeds", "feed")
    assert_same_rows(
        snapshot.records(),
        [(str(fields[0]), fields[1] or None) for fields in records if len(fields) == 2],
    )
    assert_same_rows(
        snapshot.quarantine().drop("record"),
        [(f"file:{path}", i + 1) for i in range(3, 3000, 500)],
    )
    assert len(snapshot.records().inputFiles()) > 3


def test_casts_polls_and_quarantines_malformed_records_with_mixed_headers(
    spark, tmp_path, destination, caplog
):
    (input_dir := tmp_path / "polls.csv").mkdir()
    (input_dir / "a.csv").write_bytes(
        b'\xef\xbb\xbfpct,answer\n1.5,"two\nlines"\nshort\nn/a,\xff\n'
    )
    (input_dir / "b.csv.gz").write_bytes(gzip.compress(b"answer,cycle,pct\nx,2024,3\n"))
    polls_df = read_table_from_path(spark, str(input_dir), "polls", destination).select(
        "pct", "answer", "cycle"
    )
    assert_same_rows(
        polls_df, [(1.5, "two\nlines", None), (None, "�", None), (3.0, "x", "2024")]
    )
    assert collect_rows(spark.read.parquet(f"{destination}/rejected_polls")) == [
        (f"file:{input_dir}/a.csv", 2, "short")
    ]
    assert "wrong number of fields: 1" in caplog.text


def test_stray_quote_raises_only_when_closed_beyond_max_record_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_blocks, "BLOCK_BYTES", 100)
    monkeypatch.setattr(csv_blocks, "MAX_RECORD_BYTES", 1000)
    (path := tmp_path / "feed.csv").write_text(
        body := 'x,y\n1,2\n"stray,3\n' + "4,5\n" * 500
    )
    assert (
        split_records(read_csv_bodies(spark, str(path))).filter("accepted").count()
        == 502
    )
    path.write_text(f'{body}6",7\n')
    with pytest.raises(ValueError, match="record 2 of .*feed.csv is longer"):
        read_csv_bodies(spark, str(path))


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert read_csv_bodies(spark, str(tmp_path)).count() == 0
