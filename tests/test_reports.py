"""Test report export, election odds and independent poll selection."""

from __future__ import annotations

import csv
from datetime import datetime
from pathlib import Path
from statistics import NormalDist

import numpy as np
import pytest

from pollweave.analysis.odds import QUANTILES, election_odds
from pollweave.operators.averages import average_polls
from pollweave.plans.cleaning import store_independent_polls
from pollweave.plans.reporting import export_report
from pollweave.sources import csv_files
from tests.support import (
    assert_same_rows,
    make_input_df,
    july_date,
    lean,
    make_question,
    stopping_at,
)


def records(path: Path) -> list[dict]:
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.DictReader(file))


def test_export_writes_csv_to_fixed_paths_and_drops_stale_geographies(
    spark, destination
):
    allocations = make_input_df(spark, "allocations", [("X", 'a,"é"', 3)])
    root = Path(destination, "export")
    for states in (["x", "gone"], ["x", "québec"]):
        runs = [
            (state, july_date(day), 48.0, 44.0, "p")
            for state in states
            for day in range(5, 0, -1)
        ]
        export_report(
            make_input_df(spark, "archived_runs", runs), allocations, destination
        )

    (scoreboard_row,) = records(root / "scoreboard/scoreboard.csv")
    assert (
        scoreboard_row["geography"],
        scoreboard_row["rating"],
        scoreboard_row["caption"],
    ) == ("x", "lean A", 'a,"é"\n3\nA+4.0')
    assert [row["a_smooth"] for row in records(root / "charts/states=x/trend.csv")] == [
        "",
        "",
        "",
        "",
        "48.0",
    ]
    assert {records(file)[0]["geography"] for file in root.glob("charts/*/*.csv")} == {
        "x",
        "québec",
    }
    assert datetime.fromisoformat(
        records(root / "status/exported_at.csv")[0]["exported_at"]
    ).tzinfo


def test_interrupted_export_preserves_charts_and_retry_publishes_all(
    spark, destination
):
    def export(a_share: float, *states: str) -> None:
        runs = make_input_df(
            spark,
            "archived_runs",
            [(state, july_date(1), a_share, 44.0, "p") for state in states],
        )
        export_report(runs, make_input_df(spark, "allocations", []), destination)

    def read_charts() -> dict[str, str]:
        files = Path(destination, "export/charts").rglob("*.csv")
        return {
            row["geography"]: row["a_mean"]
            for file in files
            for row in records(file.with_name("trend.csv"))
        }

    export(48.0, "x", "st. o'hare 5%")
    with stopping_at(csv_files, "_move_files", after=1):
        export(40.0, "x", "st. o'hare 5%", "new")
    assert read_charts() == dict.fromkeys(["x", "st. o'hare 5%"], "48.0")
    export(40.0, "x", "st. o'hare 5%", "new")
    assert read_charts() == dict.fromkeys(["x", "st. o'hare 5%", "new"], "40.0")


def test_move_files_is_idempotent(spark, tmp_path):
    (tmp_path / "draft.csv").write_text("whole")
    files = spark.createDataFrame([(f"file:{tmp_path}/draft.csv",)], "path string")
    for _ in range(2):
        csv_files._move_files(
            files, lambda file: file.replace("draft.csv", "new/final.csv")
        )
    assert (tmp_path / "new/final.csv").read_text() == "whole"


def test_odds_approximate_exact_distribution(spark):
    rng = np.random.default_rng(0)
    races = {
        1: [(0.0, 4), (0.0, 4)],
        2: list(zip(rng.normal(1, 6, 30).tolist(), rng.integers(0, 40, 30).tolist())),
    }
    rows = [
        (str(state), july_date(day), *race)
        for day, states in races.items()
        for state, race in enumerate(states)
    ]
    margins = spark.createDataFrame(
        rows, "geography string, day date, margin double, ec int"
    )
    days = spark.createDataFrame([(july_date(day),) for day in (1, 2, 3)], "day date")
    odds = {row.day.day: row for row in election_odds(margins, days).collect()}
    assert tuple(odds[3]) == (july_date(3), *[0] * 8)
    assert_same_rows(
        election_odds(margins.repartition(5), days), map(tuple, odds.values())
    )

    error_dist = NormalDist(0, 3)
    for day, states in races.items():
        pmf = 0
        for shared_error in map(error_dist.inv_cdf, (np.arange(400) + 0.5) / 400):
            conditional_pmf = np.ones(1)
            for margin, ec in states:
                p_win = error_dist.cdf(margin + shared_error)
                conditional_pmf = (1 - p_win) * np.pad(
                    conditional_pmf, (0, ec)
                ) + p_win * np.pad(conditional_pmf, (ec, 0))
            pmf += conditional_pmf / 400
        votes, actual = np.arange(len(pmf)), odds[day]
        assert actual.p_a == pytest.approx(pmf[2 * votes > votes[-1]].sum(), abs=0.01)
        assert actual.p_b == pytest.approx(pmf[2 * votes < votes[-1]].sum(), abs=0.01)
        assert actual.ec_mean == pytest.approx(pmf @ votes, abs=0.05)
        for name, level in QUANTILES.items():
            low, high = np.searchsorted(pmf.cumsum(), [level - 0.01, level + 0.01])
            assert low <= actual[name] <= high


def test_only_kept_waves_exclude_older_overlapping_waves(spark, destination):
    def make_wave(question_id: int, end_day: int, **overrides) -> list:
        details = {"pollster_id": 1, "start_date": f"7/{end_day - 2}/24", **overrides}
        return make_question(
            question_id, "X", end_day, 40.0 + question_id, 40.0, **details
        )

    rows = (
        make_wave(1, 12, population="rv")
        + make_wave(2, 12, poll_id=1, population="lv")
        + make_wave(3, 10)
        + make_wave(4, 9)
    )
    classified = store_independent_polls(
        make_input_df(
            spark, "polls", rows + make_wave(5, 9) + make_wave(6, 9, pollster_id=None)
        ),
        destination,
    )
    expected = ["same_poll", "kept", "overlap", "kept", "overlap", "kept"]
    assert_same_rows(
        classified.select("question_id", "status"), enumerate(expected, start=1)
    )
    averages = average_polls(spark.read.parquet(f"{destination}/independent_polls"))
    assert_same_rows(
        averages,
        [("x", july_date(11), 42.0, 40.0, 1), ("x", july_date(8), 45.0, 40.0, 2)],
    )
