"""Read input tables and write plain Parquet output tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pollweave.operators.joins import unique_column_name
from pollweave.sources import schemas
from pollweave.sources.csv_blocks import read_csv_bodies
from pollweave.sources.csv_bodies import LINEAGE_COLUMNS, parse_string_records
from pollweave.sources.csv_files import rename_and_cast_columns
from pollweave.sources.files import create_scratch_folder

log = logging.getLogger(__name__)

WRONG_FIELD_COUNT = "records with the wrong number of fields"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` from the ``<name>.parquet`` file or directory in ``data_dir``."""
    return read_table_from_path(spark, table_path(data_dir, name), name)


def read_table_from_path(
    spark: SparkSession, path: str, name: str, output_dir: str | None = None
) -> DataFrame:
    """Read the input table ``name`` as CSV if ``path`` ends in ``.csv``, otherwise as Parquet.

    The declared schema is enforced except on poll tables, where jobs pass through extra feed columns and validate the
    ones they need. CSV records that do not match their header are quarantined in ``rejected_<name>`` under
    ``output_dir``, which defaults to a scratch directory.
    """
    schema = schemas.TABLES[name]
    if path.rstrip("/").endswith(".csv"):
        df = scan_csv(
            spark,
            path,
            schema,
            f"{output_dir or create_scratch_folder(spark, 'review')}/rejected_{name}",
        )
    else:
        df = spark.read.parquet(path)
    return (
        df
        if name in ("polls", "poll_revisions")
        else schemas.enforce_schema(df, schema, name)
    )


def scan_csv(
    spark: SparkSession, path: str, schema: schemas.Schema, quarantine_path: str
) -> DataFrame:
    """Read CSV files of any size using each file's own header, writing malformed records to ``quarantine_path``."""
    raw_df, _ = parse_string_records(read_csv_bodies(spark, path))
    valid_df, rejected_df = sort_out(
        rename_and_cast_columns(raw_df, schema),
        LINEAGE_COLUMNS[-1],
        create_scratch_folder(spark, "records"),
    )
    report_issues(
        rejected_df.select(*LINEAGE_COLUMNS).toDF("file_id", "record_no", "record"),
        quarantine_path,
        WRONG_FIELD_COUNT,
    )
    return valid_df.drop(*LINEAGE_COLUMNS)


def sort_out(
    records: DataFrame, complaint: str, path: str
) -> tuple[DataFrame, DataFrame]:
    """Split records into ``(valid, rejected)``, rejecting those with a non-null value in the ``complaint`` column.

    The records are materialized once at ``path``, partitioned by whether they were rejected.
    """
    rejected_column = unique_column_name("rejected", records)
    stored_df = write_table(
        records.withColumn(rejected_column, col(complaint).isNotNull()),
        path,
        folder_per=rejected_column,
    )
    return stored_df.filter(~col(rejected_column)).drop(
        rejected_column, complaint
    ), stored_df.filter(rejected_column).drop(rejected_column)


def overwrite_table(df: DataFrame, path: str, folder_per: str | None = None) -> None:
    """Overwrite the entire Parquet table at ``path``, optionally partitioning by the ``folder_per`` column."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=folder_per)


def write_table(df: DataFrame, path: str, folder_per: str | None = None) -> DataFrame:
    """Write a table with :func:`overwrite_table` and read it back."""
    overwrite_table(df, path, folder_per)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def report_issues(issues_df: DataFrame, path: str, description: str) -> int:
    """Write rows that need manual review, log a warning if there are any, and return the row count."""
    count = write_table(issues_df, path).count()
    if count:
        log.warning("%s: %d, listed in %s", description, count, path)
    return count
