"""Test run storage: parameter sweeps, appends and the text-file run folder."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pollweave.operators.campaign import Campaign
from pollweave.operators.lookups import build_lean_lookup
from pollweave.settings import Grid
from pollweave.sources.run_folder import read_run_folder, write_run_folder
from tests.support import (
    SPARK_EXCEPTIONS,
    assert_same_rows,
    make_input_df,
    july_date,
    lean,
    make_question,
    collect_rows,
)

GRID = Grid((0.4,), (0.5, 0.6), (1.5, 2.5))
STATES = ["x", "y", "z"]


def make_model_inputs(spark, states=STATES):
    polls = [
        row
        for state in [None, *states]
        for day in (2, 4)
        for row in make_question(day, state, day, 41.0 + day, 44.0)
    ]
    return make_input_df(spark, "polls", polls), make_input_df(
        spark, "state_leans", [lean(state, 1.0) for state in STATES]
    )


def make_runs_df(spark, *states):
    return make_input_df(
        spark,
        "archived_runs",
        [(state, july_date(2), 1 / 3, None, "0.4-0.5-2.5") for state in states],
    )


def read_states_from_files(destination) -> list[str]:
    """Return the state of every row in the stored sweep's Parquet files, including files that no commit references."""
    files = Path(destination, "runs").rglob("*.parquet")
    return sorted(
        state
        for file in files
        for state in pq.ParquetFile(file).read().column(0).to_pylist()
    )


def test_state_names_round_trip_through_file_names(spark, tmp_path):
    plain_names = [
        "National",
        "national",
        "l'anse cd-1",
        "st. oak",
        "québec",
        "washington, d.c.",
        "maine (cd-1)",
        "я" * 53,
    ]
    edge_case_names = [
        "",
        " ",
        "%",
        "%41",
        "a+b",
        "../up",
        "_x",
        ".x",
        "a:b",
        "*",
        "élan 調",
        "x.txt",
        "a\\b",
        "[a]?#",
    ]
    path = tmp_path / "two words"
    runs = make_runs_df(spark, *plain_names, *edge_case_names, *plain_names)
    write_run_folder(runs, str(path))
    assert_same_rows(read_run_folder(spark, str(path)).select(*runs.columns), runs)
    for state in plain_names:
        lines = (path / f"{state}.txt").read_text().splitlines()
        assert (
            lines
            == ["run_date,a_avg,b_avg,parameters"]
            + ["2024-07-02,0.3333333333333333,,0.4-0.5-2.5"] * 2
        )
    with pytest.raises(FileExistsError):
        write_run_folder(make_runs_df(spark, "x"), str(path))


def test_reads_custom_padded_headers_and_ignores_unrelated_files(spark, tmp_path):
    (tmp_path / "two words-2.txt").write_bytes(
        b"Day, A ,B,Set \r\n2024-07-02,,44.5,0.35-0.5-1.5\r\n"
    )
    (tmp_path / "notes").write_text("not,a,run\n1,2,3\n")
    runs = read_run_folder(spark, str(tmp_path), header=["Day", "A", "B", "Set"])
    assert collect_rows(runs) == [
        ("two words-2", july_date(2), None, 44.5, "0.35-0.5-1.5", 0.35, 0.5, 1.5)
    ]
    with pytest.raises(SPARK_EXCEPTIONS):
        read_run_folder(spark, str(tmp_path), header=["Day", "B", "A", "Set"]).collect()
