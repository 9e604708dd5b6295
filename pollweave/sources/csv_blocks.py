"""Split CSV files of any size into chunks of complete records, including records with multiline quoted fields.

Tasks read byte ranges of a file and split them into blocks of lines. A block may start inside a quoted field, which
cannot be detected locally, so its stats are computed for both cases. Window functions over these small per-block stats
then propagate the quote state and record count through the file. Only the first and last record of each block are
shuffled for reassembly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lead,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pollweave.execution import checkpoint, observed_checkpoint
from pollweave.operators.joins import lookup_join
from pollweave.shipping import ship_package_to_executors
from pollweave.sources.csv_bodies import extract_first_record
from pollweave.sources.files import create_scratch_folder

BLOCK_BYTES = 2 * 1024 * 1024
MAX_RECORD_BYTES = 64 * 1024 * 1024

# A quote counts as an opening quote only at the start of a field.
_QUOTED_FIELD_PATTERN = re.compile(rb'("(?<![^,\n]")[^"]*(?:""[^"]*)*"?)')
_EMPTY_LINES_PATTERN = re.compile(rb"(?:\r?\n)*")
# Block stats for a given initial quote state: the end offset of the first record, the start offset of the trailing
# partial record, the number of records that start in the block, and whether it ends inside quotes.
_BLOCK_STATS_TYPE = pa.struct(
    {"head": pa.int32(), "tail": pa.int32(), "records": pa.int32(), "open": pa.bool_()}
)
_BLOCK_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "file_size": pa.int64(),
        "range_start": pa.int64(),
        "text": pa.binary(),
        "size": pa.int32(),
        "plain": _BLOCK_STATS_TYPE,
        "quoted": _BLOCK_STATS_TYPE,
        "lines_after_quote": pa.int32(),
    }
)
# Parquet buffers whole row groups in memory and by default checks their size only every 100 rows.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 4,
    "parquet.enable.dictionary#text": False,
    "parquet.column.statistics.enabled#text": False,
}


def read_csv_bodies(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 CSV file, or a folder of them, as input for ``split_records``. Each file is scanned once.

    Each row has a ``body`` of a few megabytes, the file path as ``file_id``, the file's ``header_record``, and the
    number of preceding records, including the header, as ``records_before``. An unclosed quote is treated as literal
    text. A record larger than ``MAX_RECORD_BYTES``, which can result from two stray quotes far apart, raises an error
    that reports where the record starts.
    """
    blocks = _materialize_blocks(spark, path)
    boundaries = _resolve_block_boundaries(blocks.drop("text"))
    block_texts = blocks.select("block", "text")
    boundary_records = checkpoint(
        _reassemble_boundary_records(
            lookup_join(block_texts, boundaries, ["block"], "inner")
        )
    )
    headers = boundary_records.where("records_before = 0").select(
        "file_id", extract_first_record("body").alias("header_record")
    )
    interior_records = lookup_join(
        block_texts,
        boundaries.where("head < tail").join(headers, "file_id"),
        ["block"],
        "inner",
    ).selectExpr(
        "file_id",
        "header_record",
        "first_record + 1 AS records_before",
        "make_valid_utf8(string(substring(text, head + 1, tail - head))) AS body",
    )
    return interior_records.unionByName(boundary_records.join(headers, "file_id"))


def _materialize_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Materialize the blocks to Parquet, since a rescan could use different splits if the executor count changes."""
    ship_package_to_executors(spark)
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_block_start",
        "binary(value) || X'0A' AS line",
    )
    blocks = lines.mapInArrow(
        partial(_iter_blocks, BLOCK_BYTES), from_arrow_schema(_BLOCK_SCHEMA)
    )
    blocks_with_id = blocks.withColumn("block", monotonically_increasing_id())
    folder = create_scratch_folder(spark, "csv")
    blocks_with_id.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(f"{folder}/blocks")
    return spark.read.schema(blocks_with_id.schema).parquet(f"{folder}/blocks")


def _resolve_block_boundaries(block_stats: DataFrame) -> DataFrame:
    """Resolve each block's ``head`` and ``tail`` offsets and its ``first_record`` and ``last_record`` numbers."""
    file_window = Window.partitionBy("file")
    ordered_window = file_window.orderBy("range_start", "block")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    position = struct("range_start", "block")

    # A block preserves, flips or sets the quote state, so the state is the last value set with later flips applied.
    flipped = (
        expr("count_if(plain.open AND NOT quoted.open)").over(preceding_window) % 2 == 1
    )
    last_set_state = expr(
        "last(IF(plain.open = quoted.open, plain.open <> flipped, NULL), true)"
    ).over(preceding_window)
    last_quote = F.max(when(col("lines_after_quote").isNotNull(), position)).over(
        file_window
    )
    starts_in_quotes = (coalesce(last_set_state, lit(False)) != col("flipped")) & (
        position <= col("last_quote")
    )
    lines_after_unclosed_quote = when(
        col("survey.open") & (position == col("last_quote")), col("lines_after_quote")
    )
    # A newline was appended to every line on read, but the file's last line may not have had one.
    has_extra_newline = lead("block").over(ordered_window).isNull() & (
        F.sum("size").over(file_window) == col("file_size") + 1
    )
    last_record_offset = expr("size_before + IF(survey.tail < size, survey.tail, 0)")
    resolved = (
        block_stats.withColumns(
            {
                "flipped": flipped,
                "last_quote": last_quote,
                "end": col("size") - has_extra_newline.cast("int"),
            }
        )
        .withColumn("within", starts_in_quotes)
        .withColumn("survey", expr("IF(within, quoted, plain)"))
        .withColumn(
            "records", col("survey.records") + zeroifnull(lines_after_unclosed_quote)
        )
        .withColumns(
            {
                f"{name}_before": zeroifnull(F.sum(name).over(preceding_window))
                for name in ("records", "size")
            }
        )
        .withColumn(
            "opened_at",
            F.max(when(col("records") > 0, last_record_offset)).over(preceding_window),
        )
        .selectExpr(
            "block",
            "url_decode(replace(file, '+', '%2B')) AS file_id",
            "least(survey.head, end) AS head",
            "least(survey.tail, end) AS tail",
            "end",
            "size_before",
            "records_before - int(within) AS first_record",
            "records_before + survey.records - 1 AS last_record",
            f"within AND size_before + survey.head - opened_at > {MAX_RECORD_BYTES} AS too_long",
        )
    )
    oversized_record = expr(
        "min(IF(too_long, format_string('record %d of %s', first_record, file_id), NULL))"
    )
    boundaries, metrics = observed_checkpoint(resolved, too_long=oversized_record)
    if metrics["too_long"]:
        raise ValueError(
            f"{metrics['too_long']} is longer than {MAX_RECORD_BYTES} bytes; look for a stray quote"
        )
    return boundaries.drop("too_long")


def _reassemble_boundary_records(blocks: DataFrame) -> DataFrame:
    """Reassemble each block's first record and trailing partial record by concatenating their fragments."""
    head_expr = "substring(text, 1, head)"
    tail_expr = "substring(text, tail + 1, end - tail)"
    stack_expr = f"stack(2, first_record, {head_expr}, last_record, {tail_expr}) AS (records_before, fragment)"
    fragments = blocks.selectExpr("file_id", "size_before", stack_expr).where(
        "length(fragment) > 0"
    )
    concat_expr = "array_join(sort_array(collect_list(struct(size_before, string(fragment) AS text))).text, '')"
    return fragments.groupBy("file_id", "records_before").agg(
        expr(f"make_valid_utf8({concat_expr}) AS body")
    )


def _iter_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for byte_range, chunks in groupby(
        _iter_line_chunks(batches, block_bytes), itemgetter(0)
    ):
        text = b""
        for _, chunk in chunks:
            text += chunk
            if len(text) >= block_bytes:
                yield _build_block_batch(byte_range, text)
                text = b""
        if text:
            yield _build_block_batch(byte_range, text)


def _iter_line_chunks(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[tuple[list, bytes]]:
    """Yield ``(byte range key, chunk)`` pairs, where each chunk concatenates consecutive lines from one byte range."""
    for batch in batches:
        *key_columns, lines = batch.columns
        offsets = np.append(0, pc.binary_length(lines).to_numpy().cumsum())
        split_mask = np.diff(offsets[:-1] // target_bytes) > 0
        for column in key_columns:
            split_mask |= pc.not_equal(column[1:], column[:-1]).to_numpy(
                zero_copy_only=False
            )
        for start, end in pairwise([0, *np.flatnonzero(split_mask) + 1, len(lines)]):
            chunk = pc.binary_join(
                pa.ListArray.from_arrays([start, end], lines),
                pa.scalar(b"", lines.type),
            )
            yield [column[start].as_py() for column in key_columns], chunk[0].as_py()


def _build_block_batch(byte_range: list, text: bytes) -> pa.RecordBatch:
    lines_after_quote = (
        _count_non_empty_lines(text[text.index(b"\n", text.rindex(b'"')) :])
        if b'"' in text
        else None
    )
    values = (
        *byte_range,
        text,
        len(text),
        _compute_block_stats(text, False),
        _compute_block_stats(text, True),
        lines_after_quote,
    )
    return pa.record_batch([[value] for value in values], _BLOCK_SCHEMA)


def _compute_block_stats(
    text: bytes, starts_in_quotes: bool
) -> tuple[int, int, int, bool]:
    segments = _QUOTED_FIELD_PATTERN.split(b'"' * starts_in_quotes + text)
    segments[1::2] = map(bytes, map(len, segments[1::2]))
    # With quoted fields masked by zero bytes, every remaining newline is a record delimiter.
    masked = b"".join(segments)[starts_in_quotes:]
    start = _EMPTY_LINES_PATTERN.match(masked).end()
    if start == len(text):
        return 0, len(text), 0, False
    head = masked.find(b"\n", start) + 1 or len(text)
    record_count = _count_non_empty_lines(masked) - starts_in_quotes
    return (
        head,
        max(head, masked.rfind(b"\n") + 1),
        record_count,
        not masked.endswith(b"\n"),
    )


def _count_non_empty_lines(text: bytes) -> int:
    lines = text.split(b"\n")
    return len(lines) - lines.count(b"") - lines.count(b"\r")
