"""Streaming job that updates the trend chart data as runs arrive from a parameter sweep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pollweave.operators.trend import run_envelope, smooth_envelope
from pollweave.settings import DEFAULT_STYLE
from pollweave.sources.layered import ChangeSet, LayeredTables
from pollweave.streaming.runner import start_foreach_batch


def get_trend_table(spark: SparkSession, destination: str) -> LayeredTables:
    """Return the table maintained by :func:`start_trend_stream`."""
    return LayeredTables(spark, f"{destination}/live_trend", trend=["geography"])


def start_trend_stream(
    runs: DataFrame,
    destination: str,
    days: int = DEFAULT_STYLE.days,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``live_trend``. A late run also changes later rolling means, so its whole geography is re-smoothed."""
    table = get_trend_table(runs.sparkSession, destination)

    def upsert_trend(changed_df: DataFrame, _batch_id: int) -> None:
        envelope_df = changed_df
        if table.exists():
            stored_df = table.read(matching=changed_df.select("geography"))
            unchanged_df = stored_df.join(changed_df, ["geography", "day"], "left_anti")
            envelope_df = changed_df.unionByName(
                unchanged_df.select(*changed_df.columns)
            )
        table.update(trend=ChangeSet(changed_df, smooth_envelope(envelope_df, days)))

    return start_foreach_batch(run_envelope(runs), table.path, every, upsert_trend)
