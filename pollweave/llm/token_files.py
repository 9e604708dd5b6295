"""Store token ids in compressed binary files, sorted by document id.

A ``.tok`` file is a sequence of blocks, each holding whole documents. Blocks are verified and decoded independently:

====================  =========================================================================================
header                ``TOK1``, vocabulary size, document count, compressed size, CRC-32 of token ids (uint32)
document ids          int64 each
tokens per document   uint32 each
compressed token ids  see :mod:`pollweave.llm.range_coder`
checksum              CRC-32 of all of the above (uint32)
====================  =========================================================================================

All numbers are little-endian.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pollweave.execution import checkpoint
from pollweave.llm import range_coder
from pollweave.llm.arrays import to_binary_array, lengths_to_offsets
from pollweave.llm.corpus import select_unique_texts
from pollweave.llm.encoding import load_encoder
from pollweave.llm.shards import read_shards, write_shards
from pollweave.llm.words import iter_byte_slices
from pollweave.operators.ordering import with_running_totals

SUFFIX = ".tok"
_MAGIC = b"TOK1"
_HEADER = struct.Struct("<4s4I")
_CHECKSUM = struct.Struct("<I")
_INDEX_BYTES_PER_DOCUMENT = 12


class CorruptBlockError(ValueError):
    """Raised when a block is truncated or fails checksum validation."""


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    block_ids: int = 2_000_000,
) -> int:
    """Tokenize each ``text``, append ``end_id`` and write the ids sorted by ``doc_id``; return the bytes written.

    A block is flushed at the first document boundary once it holds ``block_ids`` tokens, so documents are never split.
    A null or empty text is encoded as just ``end_id``. Rows with a null id are dropped, and duplicate ids keep the
    lexicographically greatest text. Empty input writes no files. Other columns are ignored.
    """
    sorted_df = (
        select_unique_texts(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    encode = partial(
        _encode_blocks,
        tokenizer_file=tokenizer_file,
        end_id=end_id,
        block_ids=block_ids,
    )
    return write_shards(sorted_df, path, SUFFIX, encode)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files into one row per document.

    Columns: ``file``, ``place`` (index within the file), ``doc_id``, ``n_tokens`` and ``ids`` (little-endian uint32).
    """
    schema = "file string, place long, doc_id long, n_tokens long, ids binary"
    return read_shards(spark, path, f"*{SUFFIX}", _decode_blocks, schema)


def with_stream_offset(token_df: DataFrame) -> DataFrame:
    """Add ``start``, the number of tokens stored before each document. Drop ``ids`` first to avoid shuffling it."""
    totals_df = with_running_totals(
        checkpoint(token_df), [], ["file", "place"], {"start": col("n_tokens")}
    )
    return totals_df.withColumn("start", col("start") - col("n_tokens"))


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int, block_ids: int
) -> Iterator[bytes]:
    encoder = load_encoder(tokenizer_file)
    vocabulary_size = max(encoder.vocabulary_size, end_id + 1)
    buffered_docs, buffered_tokens = [], 0
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_byte_slices(batch["text"])
    ):
        token_ids, offsets = encoder.encode(rows["text"], end_id)
        for doc_id, doc_tokens in zip(
            rows["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1])
        ):
            buffered_docs.append((doc_id, doc_tokens))
            buffered_tokens += len(doc_tokens)
            if buffered_tokens >= block_ids:
                yield _encode_block(buffered_docs, vocabulary_size)
                buffered_docs, buffered_tokens = [], 0
    if buffered_docs:
        yield _encode_block(buffered_docs, vocabulary_size)


def _encode_block(
    documents: list[tuple[int, np.ndarray]], vocabulary_size: int
) -> bytes:
    doc_ids, token_arrays = zip(*documents)
    token_ids = np.concatenate(token_arrays)
    compressed = range_coder.compress(token_ids, vocabulary_size)
    header = _HEADER.pack(
        _MAGIC, vocabulary_size, len(documents), len(compressed), zlib.crc32(token_ids)
    )
    body = (
        header
        + np.array(doc_ids, "<i8").tobytes()
        + np.array(list(map(len, token_arrays)), "<u4").tobytes()
        + compressed
    )
    return body + _CHECKSUM.pack(zlib.crc32(body))


def _decode_blocks(stream: pa.NativeFile, name: str) -> Iterator[pa.RecordBatch]:
    docs_read = 0
    while header := stream.read(_HEADER.size):
        try:
            doc_ids, offsets, token_ids = _read_block(header, stream)
        except CorruptBlockError as error:
            raise CorruptBlockError(
                f"{name}, after {docs_read} documents: {error}"
            ) from None
        metadata = {
            "file": pa.repeat(name, len(doc_ids)),
            "place": docs_read + np.arange(len(doc_ids)),
            "doc_id": doc_ids,
        }
        yield pa.record_batch(
            {
                **metadata,
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(token_ids, offsets),
            }
        )
        docs_read += len(doc_ids)


def _read_block(
    header: bytes, stream: pa.NativeFile
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if len(header) < _HEADER.size or not header.startswith(_MAGIC):
        raise CorruptBlockError("no block header")
    _, vocabulary_size, num_docs, compressed_size, ids_checksum = _HEADER.unpack(header)
    index = stream.read(_INDEX_BYTES_PER_DOCUMENT * num_docs)
    compressed = stream.read(compressed_size)
    if stream.read(_CHECKSUM.size) != _CHECKSUM.pack(
        zlib.crc32(header + index + compressed)
    ):
        raise CorruptBlockError("the block fails its checksum")
    offsets = lengths_to_offsets(np.frombuffer(index, "<u4", offset=8 * num_docs))
    token_ids = range_coder.decompress(compressed, int(offsets[-1]), vocabulary_size)
    if zlib.crc32(token_ids) != ids_checksum:
        raise CorruptBlockError("the decoded ids fail their checksum")
    return np.frombuffer(index, "<i8", num_docs), offsets, token_ids
