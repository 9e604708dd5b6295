"""Streaming reads and writes of binary shard files on shared storage, one file per partition."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollweave.shipping import ship_package_to_executors
from pollweave.sources.files import Folder, task_file_system

Encoder = Callable[[Iterator[pa.RecordBatch]], Iterator[bytes]]
Decoder = Callable[[pa.NativeFile, str], Iterator[pa.RecordBatch]]


def write_shards(df: DataFrame, path: str, suffix: str, encode: Encoder) -> int:
    """Serialize each partition to its own file with ``encode`` and return the total number of bytes written.

    The directory must not already contain files ending in ``suffix``. File names sort in partition order. Each file is
    written to a temporary path and renamed once complete, and a retried task overwrites it, so executor failures leave
    no partial or duplicate shards.
    """
    folder = Folder(df.sparkSession, path)
    if folder.has_match(f"*{suffix}"):
        raise FileExistsError(f"{path} already holds {suffix} files")
    folder.create()
    uri = folder.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = encode(batches)
        if (first_chunk := next(chunks, None)) is None:
            return
        file_system, root = task_file_system(uri)
        temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
        with file_system.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
            bytes_written = sum(
                stream.write(chunk) for chunk in chain([first_chunk], chunks)
            )
        file_system.move(
            temp_path, f"{root}/part-{TaskContext.get().partitionId():08d}{suffix}"
        )
        yield pa.record_batch({"written": [bytes_written]})

    ship_package_to_executors(df.sparkSession)
    return (
        df.mapInArrow(write_partition, "written long").agg(F.sum("written")).first()[0]
        or 0
    )


def read_shards(
    spark: SparkSession, path: str, pattern: str, decode: Decoder, schema: str
) -> DataFrame:
    """Read matching files by passing each one's stream and name to ``decode``. ``.gz`` files are decompressed."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            file_system, file_path = task_file_system(uri)
            with file_system.open_input_stream(file_path) as stream:
                yield from decode(stream, file_path.rpartition("/")[2])

    ship_package_to_executors(spark)
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
    )
    return files_df.select("path").mapInArrow(read_partition, schema)
