"""End-to-end tests for the CLI, invoked as a scheduler would invoke it."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from pollweave.cli import main
from pollweave.queries.catalog import all_queries
from tests.support import assert_same_rows, run_reference_sql

GRID_ARGS = "--count-alphas 0.4 --avg-alphas 0.5 0.8 --mixes 2.5"
STYLE_ARGS = "--days 3 --thresholds 1 2 4 --label-prefixes D R"


@pytest.fixture
def run(spark, awkward_dir):
    def run_command(command: str, *tables: str) -> None:
        main(
            command.split()
            + [
                f"--{name.replace('_', '-')}={awkward_dir}/{name}.parquet"
                for name in tables
            ]
        )

    return run_command


def test_pipeline_exports_scoreboard_from_csv_inputs(run, tmp_path):
    shares = [
        ("", "Alderwick", 48),
        ("", "Brannoch", 44),
        ("Oak", "Alderwick", 48),
        ("Oak", "Brannoch", 44),
    ]
    rows = [
        f"{day},{state},7/{day}/24,7/{day}/24,{name},{pct}"
        for day in (2, 8)
        for state, name, pct in shares
    ]
    csv_inputs = {
        "polls": ["question_id,state,start_date,end_date,answer,pct", *rows],
        "leans": [
            "year,state,ewma_lean,state_lean_factor_dem,state_lean_factor_gop",
            "2020,OAK,0,1,1",
        ],
        "votes": ["StateName,StateAbbv,EC", "Oak,OK,7"],
    }
    for name, lines in csv_inputs.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))

    run(f"ingest --csv race_polls={tmp_path}/polls.csv --to {tmp_path}")
    run(
        f"sweep --polls {tmp_path}/clean_polls --state-leans {tmp_path}/leans.csv --to {tmp_path} {GRID_ARGS}"
    )
    run(
        f"export-report --runs {tmp_path}/runs --allocations {tmp_path}/votes.csv --to {tmp_path}"
    )
    with (tmp_path / "export/scoreboard/scoreboard.csv").open(newline="") as file:
        assert [
            (row["state_abbv"], row["ec"], row["label"]) for row in csv.DictReader(file)
        ] == [("OK", "7", "A+4.0")]


@pytest.mark.parametrize(
    ("command", "tables", "output"),
    [
        (
            "ingest --feeds race_polls",
            ["feed_fetches", "feed_files"],
            "feeds/race_polls",
        ),
        ("refresh-feed", ["feed_fetches", "feed_files"], "clean_polls.csv"),
        ("feed-history", ["feed_fetches", "feed_files"], "answer_history"),
        ("validate", ["polls", "state_leans"], "checked_polls"),
        ("revise", ["polls", "poll_revisions"], "polls"),
        ("refresh-averages", ["polls", "poll_revisions"], "daily_average"),
        ("leans --alpha 0.5 --year 2016", ["election_results"], "state_leans"),
        (
            "forecast --cutoff 2024-07-05 --mix 3 --weighting sample-size",
            ["polls", "state_leans"],
            "forecast_run",
        ),
        ("append --name monday", ["polls", "state_leans"], "run_store/addition=monday"),
        (f"envelope {GRID_ARGS}", ["polls", "election_results"], "envelope"),
        (
            f"odds {GRID_ARGS} --own-error 2",
            ["polls", "state_leans", "allocations"],
            "odds",
        ),
        (
            "reconcile",
            ["polls", "state_leans", "allocations", "election_results"],
            "reconciled_polls",
        ),
        ("independent", ["polls"], "independent_polls"),
        ("follow-feeds", ["feed_fetches", "feed_files"], "landed"),
        ("follow-polls", ["polls"], "arrivals"),
        ("follow-revisions --files-per-batch 1", ["poll_revisions"], "live_ledger"),
        ("follow-forecast", ["polls", "state_leans"], "forecast"),
        ("follow-runs", ["archived_runs"], "live_trend"),
        ("house-effects", ["polls"], "house_effects"),
        (
            f"tune {GRID_ARGS}",
            ["polls", "state_leans", "election_results"],
            "chosen_parameters",
        ),
        (
            "train-outcomes",
            ["polls", "state_leans", "election_results"],
            "outcome_model",
        ),
        ("opinion", ["polls", "state_leans", "election_results"], "opinion"),
    ],
)
def test_each_command_writes_its_output_table(
    run, destination, command, tables, output
):
    run(f"{command} --to {destination}", *tables)
    assert any(Path(destination, output).rglob("part-*"))


def test_queries_can_be_listed_and_run(spark, run, awkward_dir, destination, capsys):
    run("queries")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    run(f"query daily_average --data {awkward_dir} --output {destination}")
    assert_same_rows(
        spark.read.parquet(destination), run_reference_sql(awkward_dir, "daily_average")
    )
