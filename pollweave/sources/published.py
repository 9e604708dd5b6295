"""Parquet tables with atomic commits, so readers always see a consistent snapshot."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from pollweave.execution import collect_bounded
from pollweave.sources import commits
from pollweave.sources.commits import Commit
from pollweave.sources.files import Folder
from pollweave.sources.tables import overwrite_table

# Partition key for the single partition of an unpartitioned table.
_UNPARTITIONED_KEY = ""

CommitMetadata = Mapping[str, Any]


class PublishedTable:
    """A single-writer, copy-on-write table.

    Data is written to an unused ``copy-N`` directory, then a small commit file in ``_commits`` records the directories
    that make up the table. A writer that fails before committing leaves the table unchanged. A superseded copy remains
    readable until the next write reuses its directory.

    ``part`` is a low-cardinality partition expression with short values. Updates rewrite only the affected partitions,
    so every writer of the table must use the same expression. ``rebalance`` shuffles rows before writing, which
    produces a single file for each small partition and splits large partitions across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        part: Column | None = None,
        rebalance: bool = True,
    ):
        self.spark = spark
        self.path = path
        self._part = part
        self._rebalance = rebalance
        self._folder = Folder(spark, path)

    def last_commit(self) -> Commit | None:
        """Return the latest commit (``version``, ``committed_at``, ``parts``, ``note``), or None if there is none."""
        return commits.last_commit(self._folder)

    def exists(self) -> bool:
        return self.last_commit() is not None

    def note(self) -> CommitMetadata:
        """Return the writer-supplied metadata from the latest commit, such as the source of the data."""
        return (self.last_commit() or {}).get("note", {})

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the table as of its latest commit, optionally limited to the given partitions."""
        commit = self.last_commit()
        if commit is None:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return self._read(commit, parts)

    def replace(self, rows: DataFrame, note: CommitMetadata | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and read the result back."""
        return self._publish(rows, self.last_commit(), {}, note)

    def rewrite(
        self,
        parts: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        note: CommitMetadata | None = None,
    ) -> DataFrame:
        """Rewrite the given partitions by applying ``transform`` to their rows. Other partitions are not rewritten."""
        commit = self.last_commit()
        if not parts:
            return self._read(commit)
        retained_partitions = {
            partition: copy_id
            for partition, copy_id in commit["parts"].items()
            if partition not in parts
        }
        return self._publish(
            transform(self._read(commit, parts)),
            commit,
            retained_partitions,
            note or commit["note"],
        )

    def merge(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        note: CommitMetadata | None = None,
    ) -> DataFrame:
        """Rewrite the partitions affected by ``rows``, applying ``merge_fn`` to the union of existing and new rows."""
        if not self.exists():
            return self.replace(merge_fn(rows), note)
        return self.rewrite(
            self._parts_of(rows),
            lambda existing_df: merge_fn(existing_df.unionByName(rows)),
            note,
        )

    def _parts_of(self, rows: DataFrame) -> set[str]:
        if self._part is None:
            return {_UNPARTITIONED_KEY}
        return {
            row[0]
            for row in collect_bounded(
                rows.select(self._part.cast("string")).distinct(), "table parts"
            )
        }

    def _read(self, commit: Commit, parts: Collection[str] | None = None) -> DataFrame:
        schema = StructType.fromJson(commit["schema"])
        partition_paths = [
            f"{self.path}/copy-{copy_id}"
            + (f"/_part={partition}" if partition != _UNPARTITIONED_KEY else "")
            for partition, copy_id in commit["parts"].items()
            if parts is None or partition in parts
        ]
        return self.spark.read.schema(schema).parquet(*partition_paths)

    def _publish(
        self,
        rows: DataFrame,
        previous_commit: Commit | None,
        retained_partitions: Mapping[str, int],
        note: CommitMetadata | None,
    ) -> DataFrame:
        copy_id = commits.first_unused_number(
            previous_commit["parts"].values() if previous_commit else ()
        )
        partitions = {
            **retained_partitions,
            **dict.fromkeys(self._write(rows, f"copy-{copy_id}"), copy_id),
        }
        manifest = {
            "parts": partitions,
            "note": dict(note or {}),
            "schema": rows.schema.jsonValue(),
        }
        return self._read(commits.write_commit(self._folder, previous_commit, manifest))

    def _write(self, rows: DataFrame, copy_dir: str) -> list[str]:
        """Write ``rows`` to ``copy_dir`` and return the partition values written."""
        if self._part is None:
            overwrite_table(rows, f"{self.path}/{copy_dir}")
            return [_UNPARTITIONED_KEY]
        partitioned_df = rows.withColumn("_part", self._part)
        if self._rebalance:
            partitioned_df = partitioned_df.hint("rebalance", "_part")
        overwrite_table(partitioned_df, f"{self.path}/{copy_dir}", folder_per="_part")
        return [
            name.removeprefix("_part=")
            for name in self._folder.entries(copy_dir)
            if name.startswith("_part=")
        ]
