"""Stores for the latest snapshot of each downloaded feed and the change history of the poll feed."""

from __future__ import annotations

import json
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, from_json, lit

from pollweave.operators.feeds import answer_history
from pollweave.sources.csv_bodies import LINEAGE_COLUMNS, parse_string_records
from pollweave.sources.files import safe_name
from pollweave.sources.published import PublishedTable


class FeedSnapshot:
    """A feed's latest successful download, stored under the feed name with all columns as strings.

    Accepted and rejected records are written in one pass and published atomically.
    """

    def __init__(self, spark: SparkSession, base_dir: str, feed: str):
        partition_expr = expr("IF(_rejected_record IS NULL, 'records', 'quarantine')")
        self._table = PublishedTable(
            spark, f"{base_dir}/{safe_name(feed)}", partition_expr, rebalance=False
        )

    def exists(self) -> bool:
        return self._table.exists()

    def land(self, files: DataFrame, fetch_id: int, fetched_at: datetime) -> None:
        """Overwrite the snapshot with the files of one download, unless the stored snapshot is newer."""
        download = [fetched_at.isoformat(timespec="microseconds"), fetch_id]
        if (self._table.note().get("download") or download) <= download:
            self.replace(files, download)

    def replace(self, files: DataFrame, download: list | None = None) -> None:
        """Overwrite the snapshot with ``files``. The schema is the union of their headers, duplicate names included."""
        parsed_df, columns = parse_string_records(files)
        self._table.replace(parsed_df, {"download": download, "columns": columns})

    def cells(self) -> DataFrame:
        """Unpivot the accepted records to ``column_name``, ``occurrence``, ``value`` and a ``record`` flag.

        Each column also gets a placeholder row with ``record`` false, so an empty snapshot still lists its columns.
        """
        columns = self._table.note()["columns"]
        records_df = self.records()
        positional_df = records_df.toDF(*map(str, range(len(columns))))
        values_df = positional_df.select(
            array(*positional_df.columns).cast("array<string>"), lit(True)
        ).toDF("values", "record")
        placeholder_df = records_df.sparkSession.range(1).selectExpr(
            f"array_repeat(string(NULL), {len(columns)})", "false"
        )
        columns_json = json.dumps(
            [
                {"column_name": name, "occurrence": occurrence}
                for name, occurrence in columns
            ]
        )
        column_info = from_json(
            lit(columns_json), "array<struct<column_name: string, occurrence: int>>"
        )[col("place")]
        cells_df = values_df.union(placeholder_df).selectExpr(
            "record", "posexplode(values) AS (place, value)"
        )
        return cells_df.withColumn("column", column_info).select(
            "column.*", "value", "record"
        )

    def records(self) -> DataFrame:
        """Return the accepted records without the lineage columns."""
        return self._table.read(["records"]).drop(*LINEAGE_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return the raw text of each rejected record with its file ID and record number."""
        rejected_df = self._table.read(["quarantine"])
        return rejected_df.selectExpr(
            "_file_id AS file_id",
            "_record_no AS record_no",
            "_rejected_record AS record",
        )

    def counts(self) -> DataFrame:
        """Return one row with the counts of accepted (``records``) and ``rejected`` records."""
        return self._table.read().selectExpr(
            "count_if(_rejected_record IS NULL) AS records",
            "count(_rejected_record) AS rejected",
        )


class AnswerHistory:
    """Change history of the poll feed: when each answer was added, updated and removed.

    Closed validity intervals are immutable, so they are partitioned by their closing snapshot and never rewritten.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = PublishedTable(
            spark, path, expr("coalesce(string(to_fetch_id), 'open')"), rebalance=False
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def catch_up(self, files: DataFrame, snapshot_ids: list[int]) -> DataFrame:
        """Incrementally load the new snapshots in ``snapshot_ids`` (oldest first). Loaded ones may be omitted.

        A new snapshot listed before an already loaded one triggers a full rebuild from ``snapshot_ids``.
        """
        loaded_ids = self._table.note().get("snapshots", [])
        new_ids = [fetch_id for fetch_id in snapshot_ids if fetch_id not in loaded_ids]
        if loaded_ids and not new_ids:
            return self.read()
        if not loaded_ids or snapshot_ids[-len(new_ids) :] != new_ids:
            return self._table.replace(
                answer_history(files, snapshot_ids), {"snapshots": snapshot_ids}
            )
        extend_history = partial(answer_history, files, [loaded_ids[-1], *new_ids])
        return self._table.rewrite(
            ["open"], extend_history, {"snapshots": loaded_ids + new_ids}
        )
