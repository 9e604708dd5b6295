"""Keyed merge-on-read Parquet tables whose update cost scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.types import StructType

from pollweave.execution import run_concurrently, task_count_for_bytes
from pollweave.operators.joins import lookup_join, screened_join, size_in_bytes
from pollweave.sources import commits, key_ranges
from pollweave.sources.files import Folder
from pollweave.sources.key_ranges import KeySet
from pollweave.sources.tables import overwrite_table

MAX_LAYERS = 8

# A table's ``key``, ``schema`` and ``layers`` (oldest first), as recorded in a commit.
_TableMetadata = Mapping[str, Any]


class ChangeSet(NamedTuple):
    """Replaces all stored rows matching ``keys`` with ``rows``. Every key in ``rows`` must also be in ``keys``."""

    keys: DataFrame
    rows: DataFrame


class LayeredTables:
    """Single-writer tables that are committed together atomically. ``keys`` maps table names to their key columns.

    An update appends a layer without modifying existing files, and readers resolve each key from the newest layer
    that contains it. When a table exceeds ``MAX_LAYERS``, its newest layers are compacted. The oldest layers are
    retained as long as each is larger than all newer layers combined.
    """

    def __init__(self, spark: SparkSession, path: str, **keys: Sequence[str]):
        self.spark = spark
        self.path = path
        self._keys = keys
        self._folder = Folder(spark, path)

    def exists(self) -> bool:
        return commits.last_commit(self._folder) is not None

    def read(
        self,
        name: str | None = None,
        matching: DataFrame | KeySet | None = None,
        few_per_key: bool = False,
    ) -> DataFrame:
        """Read a table (the first by default), optionally filtered to the leading key column values in ``matching``.

        Files and pages are pruned by the first key column, regardless of how many values are requested. Set
        ``few_per_key`` only if keys are non-null and have few rows each; layers are then merged without an extra scan.
        """
        commit = commits.last_commit(self._folder)
        if commit is None:
            raise FileNotFoundError(f"nothing has been stored at {self.path}")
        name = name or next(iter(commit["tables"]))
        return (
            self._resolve(name, commit["tables"][name], matching, few_per_key)
            .filter("NOT _deleted")
            .drop("_deleted")
        )

    def replace(self, **tables: DataFrame) -> None:
        """Overwrite all tables with the given rows."""
        self._commit(
            {
                name: df.withColumn("_deleted", lit(False))
                for name, df in tables.items()
            },
            afresh=True,
        )

    def update(self, **changes: ChangeSet) -> None:
        """Apply one change set to each table, creating the tables on the first update."""
        if not self.exists():
            self.replace(**{name: change.rows for name, change in changes.items()})
            return
        layers = {}
        for name, (keys_df, upserts_df) in changes.items():
            tombstones_df = (
                keys_df.select(*self._keys[name])
                .distinct()
                .withColumn("_deleted", lit(True))
            )
            layers[name] = upserts_df.withColumn("_deleted", lit(False)).unionByName(
                tombstones_df, allowMissingColumns=True
            )
        self._commit(layers, afresh=False)

    def _commit(self, layers: Mapping[str, DataFrame], afresh: bool) -> None:
        previous_commit = commits.last_commit(self._folder)

        def add_layer(name: str) -> _TableMetadata:
            active_layer_ids = (
                previous_commit["tables"][name]["layers"] if previous_commit else []
            )
            new_layer_id = self._write(
                name, layers[name], active_layer_ids, whole_table=afresh
            )
            if afresh:
                return {
                    "key": list(self._keys[name]),
                    "schema": layers[name].schema.jsonValue(),
                    "layers": [new_layer_id],
                }
            return self._compacted(
                name,
                previous_commit["tables"][name]
                | {"layers": [*active_layer_ids, new_layer_id]},
            )

        table_metadata = run_concurrently(
            self.spark, *(partial(add_layer, name) for name in self._keys)
        )
        commits.write_commit(
            self._folder,
            previous_commit,
            {"tables": dict(zip(self._keys, table_metadata))},
        )

    def _write(
        self,
        name: str,
        df: DataFrame,
        active_layer_ids: Sequence[int],
        whole_table: bool,
    ) -> int:
        """Write a layer sorted by key and return its ID. Salting by input partition ID spreads hot keys across tasks."""
        layer_id = commits.first_unused_number(active_layer_ids)
        key_columns = self._keys[name]
        salted_df = df.withColumn("_source", spark_partition_id())
        partitioned_df = salted_df.repartitionByRange(*key_columns, "_source")
        # Use more partitions when the table is too large for the session default, so the sort does not spill to disk.
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        default_partitions = max(
            shuffle_partitions, self.spark.sparkContext.defaultParallelism
        )
        if (
            whole_table
            and (num_partitions := task_count_for_bytes(self.spark, size_in_bytes(df)))
            > default_partitions
        ):
            partitioned_df = salted_df.repartitionByRange(
                num_partitions, *key_columns, "_source"
            )
        overwrite_table(
            partitioned_df.drop("_source").sortWithinPartitions(*key_columns),
            path := f"{self.path}/{name}/layer-{layer_id}",
        )
        key_ranges.write_key_range_index(self.spark, path, df.schema, key_columns[0])
        return layer_id

    def _compacted(self, name: str, metadata: _TableMetadata) -> _TableMetadata:
        layer_ids = metadata["layers"]
        if len(layer_ids) <= MAX_LAYERS:
            return metadata
        sizes = [
            self._folder.size(f"{name}/layer-{layer_id}") for layer_id in layer_ids
        ]
        num_retained = next(
            (i for i, size in enumerate(sizes[:-2]) if size <= sum(sizes[i + 1 :])),
            len(layer_ids) - 2,
        )
        merged_df = self._resolve(
            name, {**metadata, "layers": layer_ids[num_retained:]}
        )
        # Tombstones are only needed while an older layer remains.
        merged_df = merged_df if num_retained else merged_df.filter("NOT _deleted")
        return {
            **metadata,
            "layers": [
                *layer_ids[:num_retained],
                self._write(name, merged_df, layer_ids, whole_table=not num_retained),
            ],
        }

    def _resolve(
        self,
        name: str,
        metadata: _TableMetadata,
        matching: DataFrame | KeySet | None = None,
        few_per_key: bool = False,
    ) -> DataFrame:
        """Return the rows and tombstones that are not superseded by a newer layer."""
        schema = StructType.fromJson(metadata["schema"])
        key_columns = metadata["key"]
        key_set = (
            KeySet(matching, key_columns[0])
            if isinstance(matching, DataFrame)
            else matching
        )
        if key_set and key_set.column != key_columns[0]:
            raise ValueError(
                f"{name} is sorted by {key_columns[0]}, not by {key_set.column}"
            )
        layer_dirs = [
            f"{self.path}/{name}/layer-{layer_id}" for layer_id in metadata["layers"]
        ]
        paths_by_layer = [
            key_set.files(layer_dir) if key_set else [layer_dir]
            for layer_dir in layer_dirs
        ]
        layers = [
            self.spark.read.schema(schema).parquet(*paths) for paths in paths_by_layer
        ]
        df = reduce(
            DataFrame.union,
            (layer.withColumn("_layer", lit(i)) for i, layer in enumerate(layers)),
        )
        if key_set:
            df = key_set.pick(df)
        if len(layers) > 1 and few_per_key:
            df = df.withColumn(
                "_newest", F.max("_layer").over(Window.partitionBy(*key_columns))
            ).filter("_layer = _newest")
        elif len(layers) > 1:
            latest_layer_df = (
                df.filter("_layer > 0")
                .groupBy(*key_columns)
                .agg(F.max("_layer").alias("_newest"))
            )
            df = lookup_join(
                df, latest_layer_df, key_columns, if_large=screened_join
            ).filter("_layer >= zeroifnull(_newest)")
        return df.select(*(f"`{column}`" for column in schema.names))
