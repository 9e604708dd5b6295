"""Data skipping for key lookups in sorted Parquet files, for batches with any number of keys.

The keys are summarized as ranges. A per-file min/max index prunes files that do not overlap the ranges, and predicate
pushdown lets the Parquet reader skip row groups and pages in the remaining files.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from datetime import date
from itertools import pairwise
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from pollweave.execution import collect_table
from pollweave.operators.joins import lookup_join, checkpoint_with_size, size_in_bytes
from pollweave.sources.files import Folder

# Larger batches group adjacent keys into ranges to keep the collected ranges within roughly this size.
_RANGE_BYTES = 4 * 1024 * 1024
_MAX_LISTED_KEYS = 2_000_000
_MAX_FILTER_RANGES = 48
_INDEX_NAME = "_key_ranges"


class KeyRange(NamedTuple):
    least: Any
    greatest: Any


class KeySet:
    """A batch's distinct keys and their ranges, computed once and reusable across tables sorted by ``key_column``."""

    def __init__(self, keys: DataFrame, key_column: str):
        self.column = key_column
        self._keys = checkpoint_with_size(keys.distinct())
        self._ranges = compute_covering_ranges(self._keys, key_column)
        self._filter = within(key_column, self._ranges)

    def files(self, path: str) -> list[str]:
        """Return the paths in a directory that may contain any of the keys."""
        return find_files_in_ranges(self._keys.sparkSession, path, self._ranges)

    def pick(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the rows that match one of the keys."""
        return lookup_join(
            df.filter(self._filter), self._keys, self._keys.columns, "left_semi"
        )


def compute_covering_ranges(keys: DataFrame, key_column: str) -> list[KeyRange]:
    """Return sorted, disjoint ranges that cover every non-null value of ``key_column``."""
    values_df = keys.select(col(key_column).alias("key")).dropna()
    if (keys_per_range := math.ceil(size_in_bytes(keys) / _RANGE_BYTES)) > 1:
        bucketed_df = (
            values_df.distinct()
            .sort("key")
            .withColumn(
                "run", expr(f"monotonically_increasing_id() div {keys_per_range}")
            )
        )
        bounds_df = (
            bucketed_df.groupBy("run").agg(F.min("key"), F.max("key")).drop("run")
        )
    else:
        bounds_df = values_df.selectExpr("key AS least", "key AS greatest")
    columns = collect_table(bounds_df, "key ranges", _MAX_LISTED_KEYS).columns
    return sorted(set(map(KeyRange, *(column.to_pylist() for column in columns))))


def within(key_column: str, ranges: Sequence[KeyRange]) -> Column:
    """Build a Parquet pushdown predicate that covers all ``ranges``.

    Adjacent ranges are merged to limit the predicate's size, so it may also match other keys. For integer and date
    keys, the widest gaps remain excluded.
    """
    if not ranges:
        return lit(False)
    gap_indices = range(1, len(ranges))
    if isinstance(ranges[0].least, (int, date)):
        split_points = sorted(
            gap_indices, key=lambda i: ranges[i].least - ranges[i - 1].greatest
        )[1 - _MAX_FILTER_RANGES :]
    else:
        split_points = gap_indices[:: math.ceil(len(ranges) / _MAX_FILTER_RANGES)]
    groups = pairwise([0, *sorted(split_points), len(ranges)])
    return _build_range_predicate(
        col(key_column),
        [
            KeyRange(ranges[start].least, ranges[end - 1].greatest)
            for start, end in groups
        ],
    )


def _build_range_predicate(key: Column, ranges: Sequence[KeyRange]) -> Column:
    if len(ranges) > 1:
        mid = len(ranges) // 2
        return _build_range_predicate(key, ranges[:mid]) | _build_range_predicate(
            key, ranges[mid:]
        )
    min_key, max_key = ranges[0]
    return key == min_key if min_key == max_key else key.between(min_key, max_key)


def write_key_range_index(
    spark: SparkSession, path: str, schema: StructType, key_column: str
) -> None:
    """Write a per-file min/max key index for a newly written directory. A single file relies on its footer instead."""
    folder = Folder(spark, path)
    if folder.count_matches("*.parquet") > 1:
        grouped_by_file = (
            spark.read.schema(schema).parquet(path).groupBy("_metadata.file_name")
        )
        bounds_df = grouped_by_file.agg(
            F.min(key_column).alias("least"), F.max(key_column).alias("greatest")
        )
        buffer = pa.BufferOutputStream()
        pq.write_table(
            collect_table(bounds_df.dropna(), "files", _MAX_LISTED_KEYS), buffer
        )
        folder.create_file(_INDEX_NAME, buffer.getvalue().to_pybytes())


def find_files_in_ranges(
    spark: SparkSession, path: str, ranges: Sequence[KeyRange]
) -> list[str]:
    """Return the files whose key range overlaps ``ranges``, or the directory itself if it has no index."""
    folder = Folder(spark, path)
    if not folder.exists(_INDEX_NAME):
        return [path]
    index = pq.read_table(pa.BufferReader(folder.read_file(_INDEX_NAME)))
    upper_bounds = [max_key for _, max_key in ranges]
    return [
        f"{path}/{name}"
        for name, min_key, max_key in zip(
            *(column.to_pylist() for column in index.columns)
        )
        if (i := bisect_left(upper_bounds, min_key)) < len(ranges)
        and ranges[i].least <= max_key
    ]
