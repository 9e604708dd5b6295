"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pollweave.analysis.odds import OWN_ERROR, SHARED_ERROR_STD
from pollweave.operators.feeds import POLL_FEED
from pollweave.operators.leans import LEAN_ALPHA, TARGET_YEAR
from pollweave.plans import (
    cleaning,
    fitting,
    ingest,
    model,
    reporting,
    restart,
    revisions,
)
from pollweave.plans.daily_update import run_daily_update
from pollweave.queries.catalog import all_queries
from pollweave.session import build_session
from pollweave.settings import (
    DEFAULT_PARAMETERS,
    DEFAULT_RACE,
    DEFAULT_STYLE,
    FULL_GRID,
    Grid,
    Parameters,
    Race,
    ReportStyle,
    Weighting,
)
from pollweave.sources import run_folder
from pollweave.sources.commits import last_commit
from pollweave.sources.files import Folder
from pollweave.sources.layered import LayeredTables
from pollweave.sources.published import PublishedTable
from pollweave.sources.tables import read_table_from_path
from pollweave.stores.revisions import RevisionLedger
from pollweave.stores.runs import holds_sweep, read_runs
from pollweave.streaming.feeds import start_landing_stream, get_landing_status
from pollweave.streaming.forecast import start_forecast_stream
from pollweave.streaming.polls import (
    start_arrival_count_stream,
    start_revision_stream,
    start_poll_preparation_streams,
)
from pollweave.streaming.runner import await_all, read_stream
from pollweave.streaming.trend import start_trend_stream

Options = dict[str, dict[str, Any]]


def _path(flag: str, description: str, required: bool = True) -> Options:
    return {flag: {"required": required, "metavar": "PATH", "help": description}}


_DESTINATION = _path("--to", "the folder under which the job keeps its tables")
_POLLS = _path("--polls", "raw or cleaned polls, as Parquet or .csv")
_REVISIONS = _path("--poll-revisions", "a batch of revisions")
_LEANS = _path("--state-leans", "the lean table")
_RESULTS = _path("--election-results", "votes by election, state and party")
_ALLOCATIONS = _path("--allocations", "electoral votes by state")
_FEED_INPUTS = _path("--feed-fetches", "the download log") | _path(
    "--feed-files", "the downloaded files"
)
_RUNS = _path("--runs", "stored runs: Parquet, or a folder of <state>.txt files") | {
    "--run-header": {
        "nargs": 4,
        "default": run_folder.DEFAULT_HEADER,
        "metavar": "NAME",
        "help": "header of the text files",
    }
}
_DAYS: Options = {
    "--days": {
        "type": int,
        "default": DEFAULT_STYLE.days,
        "help": "days in the trailing average",
    }
}
_STYLE: Options = _DAYS | {
    "--thresholds": {
        "type": float,
        "nargs": 3,
        "metavar": "POINTS",
        "default": DEFAULT_STYLE.thresholds,
    },
    "--label-prefixes": {
        "nargs": 2,
        "metavar": "TEXT",
        "default": DEFAULT_STYLE.label_prefixes,
    },
}
_BATCH: Options = {
    "--files-per-batch": {
        "type": int,
        "help": "work off a backlog in batches of at most so many files",
    }
}
_TRIGGER: Options = _BATCH | {
    "--every": {
        "help": "how often to look for new files, as '5 minutes'; default: just once"
    }
}
_WEIGHTING: Options = {
    "--weighting": {
        "choices": [kind.value for kind in Weighting],
        "default": Weighting.PLAIN.value,
    }
}
_RACE: Options = {
    "--candidates": {
        "nargs": 2,
        "metavar": "NAME",
        "default": [DEFAULT_RACE.candidate_a, DEFAULT_RACE.candidate_b],
    },
    "--parties": {
        "nargs": 2,
        "metavar": "NAME",
        "default": [DEFAULT_RACE.party_a, DEFAULT_RACE.party_b],
    },
    "--cutoff": {
        "type": date.fromisoformat,
        "default": DEFAULT_RACE.cutoff,
        "help": "polls count after this day",
    },
    "--election-day": {
        "type": date.fromisoformat,
        "default": DEFAULT_RACE.election_day,
    },
}
_PARAMETERS: Options = {
    "--count-alpha": {"type": float, "default": DEFAULT_PARAMETERS.count_alpha},
    "--avg-alpha": {"type": float, "default": DEFAULT_PARAMETERS.avg_alpha},
    "--mix": {"type": float, "default": DEFAULT_PARAMETERS.mix},
}
_GRID: Options = {
    "--count-alphas": {"type": float, "nargs": "+", "default": FULL_GRID.count_alphas},
    "--avg-alphas": {"type": float, "nargs": "+", "default": FULL_GRID.avg_alphas},
    "--mixes": {"type": float, "nargs": "+", "default": FULL_GRID.mixes},
}


@dataclass
class _CommandContext:
    """Builds the Spark session, input DataFrames and job settings from the parsed arguments."""

    args: argparse.Namespace

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session(self.args.master)

    def tables(self, *names: str) -> list[DataFrame]:
        return [
            read_table_from_path(
                self.spark, getattr(self.args, name), name, self.args.to
            )
            for name in names
        ]

    def stream(self, name: str) -> DataFrame:
        return read_stream(
            self.spark, getattr(self.args, name), name, self.args.files_per_batch
        )

    def runs(self) -> DataFrame:
        if holds_sweep(self.spark, self.args.runs):
            return read_runs(self.spark, self.args.runs)
        if run_folder.has_run_files(self.spark, self.args.runs):
            return run_folder.read_run_folder(
                self.spark, self.args.runs, self.args.run_header
            )
        return read_table_from_path(self.spark, self.args.runs, "archived_runs")

    @property
    def race(self) -> Race:
        return Race(
            *self.args.candidates,
            *self.args.parties,
            self.args.cutoff,
            self.args.election_day,
        )

    @property
    def parameters(self) -> Parameters:
        return Parameters(self.args.count_alpha, self.args.avg_alpha, self.args.mix)

    @property
    def grid(self) -> Grid:
        return Grid(
            tuple(self.args.count_alphas),
            tuple(self.args.avg_alphas),
            tuple(self.args.mixes),
        )

    @property
    def weighting(self) -> Weighting:
        return Weighting(self.args.weighting)

    @property
    def style(self) -> ReportStyle:
        return ReportStyle(
            self.args.days, tuple(self.args.thresholds), tuple(self.args.label_prefixes)
        )


Command = Callable[[_CommandContext], None]
_COMMANDS: dict[str, tuple[Command, Options]] = {}


def _command(name: str, options: Options) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _parse_named_path(text: str) -> tuple[str, str]:
    name, path = text.split("=", 1)
    return name, path


@_command(
    "ingest",
    {
        "--csv": {
            "nargs": "+",
            "type": _parse_named_path,
            "metavar": "FEED=PATH",
            "help": "a CSV file or folder per feed",
        }
    }
    | _path("--feed-fetches", "or the download log", required=False)
    | _path("--feed-files", "and the downloaded files", required=False)
    | {"--feeds": {"nargs": "+", "help": "default: all in the log"}}
    | _DESTINATION,
)
def _ingest(call: _CommandContext) -> None:
    """Ingest each feed from CSV files or its latest successful download. Polls from CSV files are also cleaned."""
    args = call.args
    if args.csv:
        ingest.ingest_csv_files(call.spark, dict(args.csv), args.to)
        if POLL_FEED in dict(args.csv):
            cleaning.store_clean_polls(
                ingest.read_stored_polls(call.spark, args.to), args.to
            )
    elif args.feed_fetches and args.feed_files:
        ingest.ingest_feeds(
            *call.tables("feed_fetches", "feed_files"), args.to, args.feeds
        ).show(truncate=False)
    else:
        raise SystemExit("ingest needs --csv, or both --feed-fetches and --feed-files")


@_command("refresh-feed", _FEED_INPUTS | _DESTINATION)
def _refresh_feed(call: _CommandContext) -> None:
    """Ingest the poll feed and overwrite the cleaned CSV."""
    ingest.refresh_poll_feed(*call.tables("feed_fetches", "feed_files"), call.args.to)


@_command("feed-history", _FEED_INPUTS | _DESTINATION)
def _update_feed_history(call: _CommandContext) -> None:
    """Update the change history of the poll feed's answers."""
    ingest.update_feed_history(*call.tables("feed_fetches", "feed_files"), call.args.to)


@_command(
    "clean",
    _POLLS
    | _DESTINATION
    | {"--csv": {"action": "store_true", "help": "instead of Parquet"}},
)
def _clean(call: _CommandContext) -> None:
    """Parse the date columns and write the cleaned polls."""
    cleaning.store_clean_polls(*call.tables("polls"), call.args.to, call.args.csv)


@_command("validate", _POLLS | _LEANS | _DESTINATION)
def _validate(call: _CommandContext) -> None:
    """Count data quality violations in the raw polls and quarantine the invalid rows."""
    cleaning.validate_polls(*call.tables("polls", "state_leans"), call.args.to).show(
        truncate=False
    )


@_command("reconcile", _POLLS | _LEANS | _ALLOCATIONS | _RESULTS | _DESTINATION | _RACE)
def _reconcile(call: _CommandContext) -> None:
    """Correct misspelt state names and write the polls."""
    inputs = call.tables("polls", "state_leans", "allocations", "election_results")
    cleaning.reconcile_state_names(*inputs, call.args.to, call.race).groupBy(
        "status"
    ).count().show()


@_command("independent", _POLLS | _DESTINATION | _RACE)
def _deduplicate_polls(call: _CommandContext) -> None:
    """Deduplicate polls by dropping extra questions from the same poll and overlapping waves."""
    cleaning.store_independent_polls(
        *call.tables("polls"), call.args.to, call.race
    ).groupBy("status").count().show()


@_command("revise", _POLLS | _REVISIONS | _DESTINATION)
def _apply_revisions(call: _CommandContext) -> None:
    """Apply revisions to the stored polls."""
    revisions.merge_revisions(*call.tables("polls", "poll_revisions"), call.args.to)


@_command("refresh-averages", _POLLS | _REVISIONS | _DESTINATION | _RACE)
def _refresh_averages(call: _CommandContext) -> None:
    """Apply revisions to the stored daily averages."""
    revisions.refresh_daily_average(
        *call.tables("polls", "poll_revisions"), call.args.to, call.race
    )


@_command(
    "leans",
    _RESULTS
    | _DESTINATION
    | _RACE
    | {
        "--alpha": {"type": float, "default": LEAN_ALPHA},
        "--year": {"type": int, "default": TARGET_YEAR},
    },
)
def _build_leans(call: _CommandContext) -> None:
    """Build the state lean table from past election results."""
    model.build_lean_table(
        *call.tables("election_results"),
        call.args.to,
        call.race,
        call.args.alpha,
        call.args.year,
    )


@_command("forecast", _POLLS | _LEANS | _DESTINATION | _RACE | _PARAMETERS | _WEIGHTING)
def _forecast(call: _CommandContext) -> None:
    """Compute and write the forecast for one parameter set."""
    model.run_forecast(
        *call.tables("polls", "state_leans"),
        call.args.to,
        call.race,
        call.parameters,
        call.weighting,
    )


@_command(
    "append",
    _POLLS
    | _LEANS
    | _DESTINATION
    | _RACE
    | _PARAMETERS
    | {"--name": {"required": True}},
)
def _append_run(call: _CommandContext) -> None:
    """Append a named forecast to the run store if it does not already exist."""
    inputs = call.tables("polls", "state_leans")
    model.append_forecast(
        *inputs, call.args.to, call.args.name, call.race, call.parameters
    )


@_command("sweep", _POLLS | _LEANS | _DESTINATION | _RACE | _GRID | _WEIGHTING)
def _sweep(call: _CommandContext) -> None:
    """Run a forecast for every parameter set in the grid and overwrite the stored runs."""
    model.run_sweep(
        *call.tables("polls", "state_leans"),
        call.args.to,
        call.race,
        call.grid,
        call.weighting,
    )


@_command(
    "envelope",
    _POLLS
    | _path("--state-leans", "the lean table", required=False)
    | _path("--election-results", "or results to derive leans from", required=False)
    | _DESTINATION
    | _RACE
    | _GRID
    | _WEIGHTING,
)
def _envelope(call: _CommandContext) -> None:
    """Write the daily mean and range across a parameter grid without storing the individual runs."""
    input_names = [
        name
        for name in ("polls", "state_leans", "election_results")
        if getattr(call.args, name)
    ]
    inputs = dict(zip(input_names, call.tables(*input_names)))
    model.run_envelope(
        **inputs,
        destination=call.args.to,
        race=call.race,
        grid=call.grid,
        weighting=call.weighting,
    )


@_command(
    "odds",
    _POLLS
    | _LEANS
    | _ALLOCATIONS
    | _DESTINATION
    | _RACE
    | _GRID
    | {
        "--shared-error": {
            "type": float,
            "default": SHARED_ERROR_STD,
            "help": "standard deviation common to all states",
        },
        "--own-error": {
            "type": float,
            "default": OWN_ERROR,
            "help": "standard deviation of each state's own error",
        },
    },
)
def _odds(call: _CommandContext) -> None:
    """Write each candidate's daily probability of winning an electoral majority."""
    inputs = call.tables("polls", "state_leans", "allocations")
    model.estimate_odds(
        *inputs,
        call.args.to,
        call.race,
        call.grid,
        call.args.shared_error,
        call.args.own_error,
    )


@_command("export-runs", _RUNS | _path("--to", "a new folder for the text files"))
def _export_runs(call: _CommandContext) -> None:
    """Export stored runs as one text file per state."""
    run_folder.write_run_folder(call.runs(), call.args.to, call.args.run_header)


@_command("check-runs", _RUNS | _DESTINATION)
def _check_runs(call: _CommandContext) -> None:
    """List the runs of an interrupted sweep that must be recomputed."""
    restart.plan_restart(call.runs(), call.args.to).groupBy("status").count().show()


@_command("resume", _RUNS | _POLLS | _LEANS | _DESTINATION | _RACE | _GRID | _WEIGHTING)
def _resume(call: _CommandContext) -> None:
    """Resume an interrupted sweep, recomputing only the incomplete runs."""
    inputs = call.runs(), *call.tables("polls", "state_leans")
    restart.resume_sweep(*inputs, call.args.to, call.race, call.grid, call.weighting)


@_command("trend", _RUNS | _DESTINATION | _DAYS)
def _trend(call: _CommandContext) -> None:
    """Publish the trend chart data for stored runs."""
    reporting.publish_trend(call.runs(), call.args.to, call.args.days)


@_command("scoreboard", _RUNS | _ALLOCATIONS | _DESTINATION | _STYLE)
def _scoreboard(call: _CommandContext) -> None:
    """Publish the scoreboard for stored runs."""
    reporting.publish_scoreboard(
        call.runs(), *call.tables("allocations"), call.args.to, call.style
    )


@_command("export-report", _RUNS | _ALLOCATIONS | _DESTINATION | _STYLE)
def _export_report(call: _CommandContext) -> None:
    """Export the scoreboard and trend chart data for stored runs as plain CSV files."""
    reporting.export_report(
        call.runs(), *call.tables("allocations"), call.args.to, call.style
    )


@_command(
    "daily-update",
    _POLLS | _LEANS | _ALLOCATIONS | _DESTINATION | _RACE | _GRID | _WEIGHTING | _STYLE,
)
def _daily_update(call: _CommandContext) -> None:
    """Clean the polls, run the model and publish the scoreboard."""
    paths = (call.args.polls, call.args.state_leans, call.args.allocations)
    settings = (call.race, call.grid, call.weighting, call.style)
    run_daily_update(call.spark, *paths, call.args.to, *settings)


@_command("follow-feeds", _FEED_INPUTS | _DESTINATION | _BATCH)
def _stream_feeds(call: _CommandContext) -> None:
    """Incrementally ingest the feed files that have arrived since the last invocation."""
    (fetches,) = call.tables("feed_fetches")
    start_landing_stream(
        call.stream("feed_files"), fetches, call.args.to
    ).awaitTermination()
    get_landing_status(fetches, call.args.to).filter("is_current").show(truncate=False)


@_command("follow-polls", _POLLS | _DESTINATION | _RACE | _TRIGGER)
def _stream_polls(call: _CommandContext) -> None:
    """Prepare polls as they arrive and count them by publication date."""
    polls = call.stream("polls")
    preparation_queries = start_poll_preparation_streams(
        polls, call.args.to, call.race.cutoff, call.args.every
    )
    await_all(
        [
            *preparation_queries,
            start_arrival_count_stream(polls, call.args.to, call.args.every),
        ]
    )


@_command("follow-revisions", _REVISIONS | _DESTINATION | _TRIGGER)
def _stream_revisions(call: _CommandContext) -> None:
    """Keep the latest revision of each answer as revisions arrive."""
    ledger = RevisionLedger(call.spark, f"{call.args.to}/live_ledger")
    start_revision_stream(
        call.stream("poll_revisions"), ledger, call.args.every
    ).awaitTermination()


@_command(
    "follow-forecast", _POLLS | _LEANS | _DESTINATION | _RACE | _PARAMETERS | _TRIGGER
)
def _stream_forecast(call: _CommandContext) -> None:
    """Update the daily averages and republish the forecast as polls arrive."""
    inputs = call.stream("polls"), *call.tables("state_leans")
    start_forecast_stream(
        *inputs, call.args.to, call.race, call.parameters, call.args.every
    ).awaitTermination()


@_command(
    "follow-runs",
    _path("--archived-runs", "a folder of Parquet runs")
    | _DESTINATION
    | _DAYS
    | _TRIGGER,
)
def _stream_runs(call: _CommandContext) -> None:
    """Update the trend chart data as runs arrive."""
    runs = call.stream("archived_runs")
    start_trend_stream(
        runs, call.args.to, call.args.days, every=call.args.every
    ).awaitTermination()


@_command("house-effects", _POLLS | _DESTINATION | _RACE)
def _house_effects(call: _CommandContext) -> None:
    """Estimate and write each pollster's house effect."""
    fitting.estimate_house_effects(*call.tables("polls"), call.args.to, call.race)


@_command("tune", _POLLS | _LEANS | _RESULTS | _DESTINATION | _RACE | _GRID)
def _tune(call: _CommandContext) -> None:
    """Run a grid search and save the parameter set with the lowest error against the election results."""
    inputs = call.tables("polls", "state_leans", "election_results")
    fitting.tune_parameters(*inputs, call.args.to, call.race, call.grid)


@_command("train-outcomes", _POLLS | _LEANS | _RESULTS | _DESTINATION | _RACE)
def _train_outcomes(call: _CommandContext) -> None:
    """Train and save the model that predicts state results and win probabilities."""
    fitting.train_outcome_model(
        *call.tables("polls", "state_leans", "election_results"),
        call.args.to,
        call.race,
    )


@_command("opinion", _POLLS | _LEANS | _RESULTS | _DESTINATION | _RACE)
def _opinion(call: _CommandContext) -> None:
    """Fit the joint opinion model and write its daily estimates and their uncertainty."""
    fitting.fit_opinion_model(
        *call.tables("polls", "state_leans", "election_results"),
        call.args.to,
        call.race,
    )


@_command(
    "show", {"table": {"help": "its folder"}, "--rows": {"type": int, "default": 60}}
)
def _show(call: _CommandContext) -> None:
    """Print a published table, such as a scoreboard, and its last commit time."""
    spark, path = call.spark, call.args.table
    commit = last_commit(Folder(spark, path)) or {}
    if holds_sweep(spark, path):
        df = read_runs(spark, path)
    else:
        df = (LayeredTables if "tables" in commit else PublishedTable)(
            spark, path
        ).read()
    df.show(call.args.rows, truncate=False)
    print(f"last updated {commit['committed_at']}")


@_command("queries", {})
def _list_queries(_call: _CommandContext) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name:30}{query.__doc__}")


@_command(
    "query",
    {"name": {"choices": list(all_queries()), "metavar": "NAME"}}
    | _path("--data", "a folder with one <name>.parquet per input table")
    | _path(
        "--output",
        "a new Parquet table for the result; without it, the first rows are printed",
        required=False,
    ),
)
def _query(call: _CommandContext) -> None:
    """Run a built-in query."""
    result = all_queries()[call.args.name](call.spark, call.args.data)
    if call.args.output:
        result.write.parquet(call.args.output)
    else:
        result.show()


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="pollweave", description="Poll aggregation and forecasting on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag, kwargs in options.items():
            subparser.add_argument(flag, **kwargs)
    args = parser.parse_args(arguments)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pollweave").setLevel(logging.INFO)
    args.run(_CommandContext(args))
