"""Jobs that publish the trend and scoreboard from stored model runs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pollweave.execution import checkpoint
from pollweave.operators.lookups import build_allocation_lookup
from pollweave.operators.scoreboard import build_scoreboard
from pollweave.operators.trend import summarise_trend
from pollweave.settings import DEFAULT_STYLE, ReportStyle
from pollweave.sources.csv_files import replace_csv_file, replace_partitioned_csv
from pollweave.sources.published import PublishedTable
from pollweave.sources.state_folders import STATE_FOLDER, with_state_folder
from pollweave.sources.tables import write_table


def publish_trend(
    runs: DataFrame, destination: str, days: int = DEFAULT_STYLE.days
) -> DataFrame:
    """Overwrite ``trend``. Smoothing clusters rows by geography and sorts them by day; the write keeps that order."""
    return write_table(summarise_trend(runs, days), f"{destination}/trend")


def publish_scoreboard(
    runs: DataFrame,
    allocations: DataFrame,
    destination: str,
    style: ReportStyle = DEFAULT_STYLE,
) -> DataFrame:
    """Replace ``scoreboard`` atomically, so that readers never find it missing."""
    scoreboard = build_scoreboard(
        summarise_trend(runs, style.days), build_allocation_lookup(allocations), style
    )
    return PublishedTable(runs.sparkSession, f"{destination}/scoreboard").replace(
        scoreboard
    )


def export_report(
    runs: DataFrame,
    allocations: DataFrame,
    destination: str,
    style: ReportStyle = DEFAULT_STYLE,
) -> tuple[DataFrame, DataFrame]:
    """Write the report as CSV under ``export`` for external tools, and return the trend and scoreboard as read back.

    Files are written in this order: ``charts/states=<geography>/trend.csv`` for only the geographies in ``runs``,
    ``scoreboard/scoreboard.csv``, and ``status/exported_at.csv`` with the UTC export time. Each file is replaced
    atomically, so an interrupted export leaves them readable. The charts are overwritten in place only when an export
    drops a geography.
    """
    spark = runs.sparkSession
    export_dir = f"{destination}/export"
    trend = checkpoint(summarise_trend(runs, style.days))
    scoreboard = build_scoreboard(trend, build_allocation_lookup(allocations), style)
    charts = replace_partitioned_csv(
        with_state_folder(trend, "geography"),
        f"{export_dir}/charts",
        STATE_FOLDER,
        "trend.csv",
    )
    scoreboard = replace_csv_file(
        scoreboard, f"{export_dir}/scoreboard", "scoreboard.csv"
    )
    exported_at = lit(datetime.now(timezone.utc).isoformat(timespec="seconds")).alias(
        "exported_at"
    )
    replace_csv_file(
        spark.range(1).select(exported_at), f"{export_dir}/status", "exported_at.csv"
    )
    return charts.drop(STATE_FOLDER).fillna("", ["geography"]), scoreboard.fillna(
        "", ["geography"]
    )
