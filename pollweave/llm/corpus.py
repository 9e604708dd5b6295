"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct

from pollweave.execution import checkpoint
from pollweave.llm.memory import release_freed_memory
from pollweave.llm.sieve import sparse_join
from pollweave.llm.words import iter_byte_slices
from pollweave.operators.joins import unique_column_name
from pollweave.shipping import ship_package_to_executors
from pollweave.sources.files import create_scratch_folder
from pollweave.sources.tables import write_table


def text_or_empty(name: str = "text") -> Column:
    """Return the column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns, backtick-quoted so that names with special characters resolve correctly."""
    return [col(f"`{name.replace('`', '``')}`") for name in df.columns]


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to a table in the shared scratch folder and return it, for use in iterative algorithms.

    A checkpoint would inherit Spark's size estimate, which blows up as each iteration's joins multiply it.
    """
    return write_table(df, create_scratch_folder(df.sparkSession, "pass"))


def deduplicate_by_key(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null ``key`` and keep the greatest row per key, comparing columns from left to right.

    Only the keys are shuffled to detect duplicates, so input without duplicates avoids a full shuffle.
    """
    df = df.filter(col(key).isNotNull())
    duplicate_keys_df = checkpoint(
        df.groupBy(key).count().filter("count > 1").select(key)
    )
    if duplicate_keys_df.count() == 0:
        return df
    duplicates_df = sparse_join(df, duplicate_keys_df, [key], "left_semi")
    deduplicated_df = (
        duplicates_df.groupBy(key)
        .agg(F.max(struct("*")).alias("winner"))
        .select("winner.*")
    )
    return (
        sparse_join(df, duplicate_keys_df, [key], "left_anti")
        .unionByName(deduplicated_df)
        .select(*quoted_columns(df))
    )


def select_unique_texts(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per document, with ``key`` cast to long and a non-null ``text``."""
    return deduplicate_by_key(
        documents.select(
            col(key).cast("long").alias(key), text_or_empty().alias("text")
        ),
        key,
    )


def with_text_columns(
    documents: DataFrame, batch_fn: Callable[[pa.Array], pa.StructArray], schema: str
) -> DataFrame:
    """Add the columns in ``schema``, computed by applying ``batch_fn`` to batches of about 1 MB of text."""
    ship_package_to_executors(documents.sparkSession)

    @arrow_udf(schema)
    def compute_columns(texts: pa.Array) -> pa.Array:
        columns = pa.concat_arrays(
            [batch_fn(texts[row_slice]) for row_slice in iter_byte_slices(texts)]
        )
        release_freed_memory()
        return columns

    result_col = unique_column_name("result", documents)
    result_df = documents.withColumn(result_col, compute_columns(text_or_empty()))
    field_names = result_df.schema[result_col].dataType.names
    return result_df.withColumns(
        {name: col(result_col)[name] for name in field_names}
    ).drop(result_col)


def map_text_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``batch_fn`` to record batches holding about 1 MB of ``text`` each and return the resulting rows."""
    ship_package_to_executors(df.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_byte_slices(batch["text"]):
                yield batch_fn(batch[row_slice])
        release_freed_memory()

    return df.mapInArrow(process_batches, schema)
