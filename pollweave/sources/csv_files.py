"""Utilities for casting CSV fields to their declared types and writing CSV files."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from pollweave.functions.numbers import parse_decimal, parse_integer
from pollweave.shipping import ship_package_to_executors
from pollweave.sources.files import Folder, task_file_system
from pollweave.sources.schemas import Schema

# Quotes are escaped by doubling, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_MICROSECOND_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Alternative header names used in manually maintained state lean and electoral vote spreadsheets.
HEADER_ALIASES = {
    "year": "election_year",
    "StateName": "state_name",
    "StateAbbv": "state_abbv",
    "EC": "ec",
}


def try_cast_field(text: Column, data_type: str) -> Column:
    """Cast a CSV field to ``data_type``, returning null if it cannot be parsed."""
    if data_type in ("int", "bigint"):
        return parse_integer(text, data_type)
    if data_type == "double":
        return parse_decimal(text)
    return text.try_cast(data_type)


def cast_columns(text: DataFrame, schema: Schema) -> DataFrame:
    """Cast the columns of an all-string DataFrame to their types in ``schema``. Undeclared columns remain strings."""
    columns_to_cast = [
        name for name in text.columns if schema.get(name, "string") != "string"
    ]
    return text.withColumns(
        {name: try_cast_field(col(name), schema[name]) for name in columns_to_cast}
    )


def rename_and_cast_columns(text: DataFrame, schema: Schema) -> DataFrame:
    """Rename known header aliases to their schema names, then apply :func:`cast_columns`."""
    aliases = {
        alias: name
        for alias, name in HEADER_ALIASES.items()
        if name in schema and name not in text.columns
    }
    return cast_columns(
        text.toDF(*(aliases.get(name, name) for name in text.columns)), schema
    )


def write_csv(
    rows: DataFrame,
    path: str,
    folder_per: str | None = None,
    file_name: str | None = None,
) -> DataFrame:
    """Overwrite the CSV directory at ``path``, writing a header in each file, and read the result back.

    ``folder_per`` is the column to partition the output by. If ``file_name`` is set, the directory or each partition
    contains a single file with that name, which must be written by a single task.
    """
    if file_name:
        rows = rows.repartition(folder_per) if folder_per else rows.repartition(1)
        rows = rows.sortWithinPartitions(*filter(None, [folder_per]), *rows.columns)
    writer = rows.write.options(
        **_CSV_OPTIONS, quoteAll=True, timestampNTZFormat=_MICROSECOND_TIMESTAMP_FORMAT
    ).format("csv")
    writer.save(
        path, mode="overwrite", partitionBy=folder_per, partitionOverwriteMode="static"
    )
    if file_name:
        _rename_part_files(rows.sparkSession, path, file_name)
    return _read_written_csv(rows, path)


def replace_csv_file(rows: DataFrame, path: str, file_name: str) -> DataFrame:
    """Replace one CSV file in the directory at ``path`` and read it back. The file is written by a single task.

    The new file is written to a staging directory and then replaces the old one in a single rename. On a local disk
    or object store, readers always see a complete file, old or new, even if the writer is interrupted.
    """
    folder = Folder(rows.sparkSession, path)
    staging_dir = folder.create_own_folder("_draft")
    try:
        write_csv(rows, f"{path}/{staging_dir}", file_name=file_name)
        file_system, root = task_file_system(folder.uri())
        file_system.move(f"{root}/{staging_dir}/{file_name}", f"{root}/{file_name}")
    finally:
        folder.remove_own_folder(staging_dir)
    return _read_written_csv(rows, f"{path}/{file_name}")


def replace_partitioned_csv(
    rows: DataFrame, path: str, folder_per: str, file_name: str
) -> DataFrame:
    """Like :func:`replace_csv_file`, but for a table with one file per partition. Renames run on the executors.

    Each partition keeps a complete file, old or new, even if the writer is interrupted. The exception is when an
    existing partition is absent from ``rows``: the whole table is then overwritten to remove the stale partitions.
    """
    spark = rows.sparkSession
    folder = Folder(rows.sparkSession, path)
    if not folder.exists():
        return write_csv(rows, path, folder_per, file_name)
    staging_dir = folder.create_own_folder("_draft")
    try:
        write_csv(rows, f"{path}/{staging_dir}", folder_per, file_name)
        existing_files = _list_matching_files(spark, path, file_name)
        staged_files = _list_matching_files(spark, f"{path}/{staging_dir}", file_name)
        relative_path = substring_index("path", "/", -2)
        if (
            not existing_files.select(relative_path)
            .subtract(staged_files.select(relative_path))
            .isEmpty()
        ):
            return write_csv(rows, path, folder_per, file_name)
        _move_files(
            staged_files, lambda file_path: file_path.replace(f"/{staging_dir}/", "/")
        )
    finally:
        folder.remove_own_folder(staging_dir)
    return _read_written_csv(rows, path)


def _read_written_csv(rows: DataFrame, path: str) -> DataFrame:
    return (
        rows.sparkSession.read.options(**_CSV_OPTIONS, multiLine=True, lineSep="\n")
        .schema(rows.schema)
        .csv(path)
    )


def _rename_part_files(spark: SparkSession, path: str, file_name: str) -> None:
    """Rename part files to ``file_name`` on the executors, since Spark's writer does not support custom file names."""
    _move_files(
        _list_matching_files(spark, path, "part-*.csv"),
        lambda file_path: f"{file_path.rpartition('/')[0]}/{file_name}",
    )


def _list_matching_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    return spark.read.load(
        path, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    ).select("path")


def _move_files(files_df: DataFrame, get_target_path: Callable[[str], str]) -> None:
    """Move each file in the ``path`` column. A retried task skips files already moved by an earlier attempt."""

    def move_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_system, file_path in map(
                task_file_system, batch["path"].to_pylist()
            ):
                source, target = file_system.get_file_info(
                    [file_path, get_target_path(file_path)]
                )
                if source.is_file or not target.is_file:
                    file_system.create_dir(target.path.rpartition("/")[0])
                    file_system.move(source.path, target.path)
            yield batch

    ship_package_to_executors(files_df.sparkSession)
    files_df.mapInArrow(move_partition, "path string").write.format("noop").mode(
        "append"
    ).save()
