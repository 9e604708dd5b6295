"""Shared streaming helpers for sources, triggers and checkpoint locations."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pollweave.sources import schemas
from pollweave.sources.tables import overwrite_table


def read_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or single file as a stream, using the declared schema of input ``table_name``."""
    reader = spark.readStream.schema(schemas.to_ddl(schemas.TABLES[table_name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a literal path to be a directory, but accepts a glob that matches only that path.
    return reader.parquet(re.sub(r"(\w)/*$", r"[\1]", path))


def build_stream_writer(
    stream_df: DataFrame, output_path: str, every: str | None
) -> DataStreamWriter:
    """Build a checkpointed writer with trigger interval ``every``, such as ``"5 minutes"``.

    Without an interval, the query processes all available input and then stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return stream_df.writeStream.option(
        "checkpointLocation", f"{output_path}_progress"
    ).trigger(**trigger)


def start_foreach_batch(
    stream_df: DataFrame,
    output_path: str,
    every: str | None,
    batch_fn: Callable[[DataFrame, int], object],
) -> StreamingQuery:
    """Call ``batch_fn`` with each micro-batch's new or updated rows and its ID. A restart may replay a batch."""
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialise the batch so it can be read repeatedly without accessing the state store again. Read it back in
        # the application's session, because the stream's session has adaptive query execution disabled.
        staging_path = f"{output_path}_progress/current_batch"
        overwrite_table(batch_df, staging_path)
        batch_fn(spark.read.schema(batch_df.schema).parquet(staging_path), batch_id)

    return (
        build_stream_writer(stream_df, output_path, every)
        .outputMode("update")
        .foreachBatch(process_batch)
        .start()
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all streaming queries to terminate. As soon as one fails, stop the others and raise its error."""
    try:
        active_queries = queries
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
