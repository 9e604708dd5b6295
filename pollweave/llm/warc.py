"""Read and write deduplicated web archives (WARC 1.1, ISO 28500), and resolve their revisit records.

A payload shared by several pages is stored once, in a ``response`` record. The other pages get ``revisit`` records
that refer to it. Only headers are shuffled by payload digest to identify the duplicates.
"""

from __future__ import annotations

import hashlib
import io
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha1,
    struct,
    unhex,
)

from pollweave.execution import checkpoint
from pollweave.llm.corpus import deduplicate_by_key
from pollweave.llm.shards import read_shards, write_shards
from pollweave.llm.sieve import sparse_join
from pollweave.operators.joins import lookup_join

SUFFIX = ".warc.gz"
# Standard WARC profile URI for revisits detected by an identical payload digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_BATCH_BYTES, _BATCH_RECORDS = 4 << 20, 4096
_RECORD_FIELDS = {
    "page_id": pa.int64(),
    "record_type": pa.string(),
    "record_id": pa.string(),
    "refers_to_id": pa.string(),
    "url": pa.string(),
    "date": pa.string(),
    "payload_digest": pa.string(),
    "payload_bytes": pa.int64(),
    "payload": pa.binary(),
}


class CorruptArchiveError(ValueError):
    """Raised when a record is malformed, is truncated or does not match its digest."""


def find_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Return ``page_id``, ``original_id`` and ``original_url`` for pages that duplicate a lower id's ``payload``."""
    eligible_df = pages.filter(octet_length("payload") >= min_bytes)
    headers_df = checkpoint(
        eligible_df.select("page_id", "url", unhex(sha1("payload")).alias("digest"))
    )
    groups_df = headers_df.groupBy("digest").agg(
        F.min(struct("page_id", "url")).alias("first"), count("*").alias("n")
    )
    originals_df = groups_df.filter("n > 1").selectExpr(
        "digest", "first.page_id AS original_id", "first.url AS original_url"
    )
    duplicates_df = lookup_join(
        headers_df.drop("url"), originals_df, ["digest"], "inner"
    )
    return duplicates_df.filter("page_id <> original_id").drop("digest")


def write_archives(
    pages: DataFrame,
    path: str,
    min_bytes: int = 0,
    date: datetime | None = None,
    compression_level: int = 3,
) -> int:
    """Write each page (``page_id``, ``url``, ``html``) as a record in its own gzip member; return the bytes written.

    Identical payloads of at least ``min_bytes`` are deduplicated, and the lowest ``page_id`` gets the response record.
    Every record gets a new id, digests and ``date`` (default: now), and stores its page id in ``WARC-Page-ID``.

    Null html becomes an empty payload, a null URL becomes ``about:blank``, and invalid URL characters are
    percent-encoded. Rows with a null id are dropped, and duplicate ids keep the lexicographically greatest html. Empty
    input writes no files. Other columns are ignored.
    """
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    pages = deduplicate_by_key(
        pages.select(col("page_id").cast("long"), payload, col("url").cast("string")),
        "page_id",
    )
    annotated_df = sparse_join(pages, find_revisits(pages, min_bytes), ["page_id"])
    timestamp = (
        (date or datetime.now()).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    encode = partial(
        _encode_records, crawl=uuid.uuid4(), date=timestamp, level=compression_level
    )
    return write_shards(annotated_df, path, SUFFIX, encode)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Stream and verify the ``.warc`` and ``.warc.gz`` files in a directory, returning one row per record.

    The columns are ``page_id``, ``record_type``, ``record_id``, ``refers_to_id``, ``url``, ``date``,
    ``payload_digest`` (without the algorithm prefix), ``payload_bytes`` (the stored size) and, if ``payloads`` is
    true, ``payload``. Missing fields are null.
    """
    schema = pa.schema(
        {
            name: data_type
            for name, data_type in _RECORD_FIELDS.items()
            if payloads or name != "payload"
        }
    )
    ddl_schema = ", ".join(
        f"{field.name} {str(field.type).replace('int64', 'long')}" for field in schema
    )
    return read_shards(
        spark,
        path,
        "*.{warc,warc.gz}",
        partial(_decode_records, schema=schema),
        ddl_schema,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from its response record, and add the response's page id as ``refers_to``.

    These columns are null if the response is not in ``records``. Other records keep their own payload columns.
    """
    records = checkpoint(records)
    payload_columns = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits_df = records.filter(is_revisit).drop(*payload_columns, "refers_to")
    responses_df = records.filter("record_type = 'response'")
    lookup_df = responses_df.selectExpr(
        "record_id AS refers_to_id", "page_id AS refers_to", *payload_columns
    )
    referenced_df = lookup_join(
        lookup_df,
        revisits_df.select("refers_to_id").distinct(),
        ["refers_to_id"],
        "left_semi",
    )
    resolved_df = lookup_join(
        revisits_df, referenced_df.dropDuplicates(["refers_to_id"]), ["refers_to_id"]
    )
    return (
        records.filter(~is_revisit)
        .withColumn("refers_to", lit(None).cast("long"))
        .unionByName(resolved_df)
    )


def _digest(content: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(content).digest()).decode()


def _encode_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=punctuation)


def _encode_records(
    batches: Iterator[pa.RecordBatch], crawl: uuid.UUID, date: str, level: int
) -> Iterator[bytes]:
    for batch in batches:
        for page in batch.to_pylist():
            compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
            yield compressor.compress(
                _serialize_record(page, crawl, date)
            ) + compressor.flush()


def _serialize_record(page: dict, crawl: uuid.UUID, date: str) -> bytes:
    def make_record_id(page_id: int) -> str:
        return f"<{uuid.uuid5(crawl, str(page_id)).urn}>"

    payload = page["payload"]
    is_revisit = page["original_id"] is not None
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + _BLANK_LINE + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = make_record_id(page["original_id"])
        fields["WARC-Refers-To-Target-URI"] = _encode_uri(page["original_url"])
        fields["WARC-Refers-To-Date"] = date
    warc_header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return warc_header.encode() + _BLANK_LINE + block + _BLANK_LINE


def _decode_records(
    stream: pa.NativeFile, name: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    reader = io.BufferedReader(stream, 1 << 20)
    rows = []
    buffered_bytes = 0
    for line in reader:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"{name}: expected a record, found {line[:40]!r}")
        rows.append(_read_record(reader, name))
        buffered_bytes += rows[-1]["payload_bytes"]
        if buffered_bytes >= _BATCH_BYTES or len(rows) == _BATCH_RECORDS:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _read_record(reader: io.BufferedReader, name: str) -> dict:
    fields = {}
    while line := reader.readline().strip():
        field, _, value = line.decode(errors="replace").partition(":")
        fields[field.lower()] = value.strip()
    record_id = fields.get("warc-record-id")
    length = fields.get("content-length", "")
    if not length.isdecimal() or len(block := reader.read(int(length))) < int(length):
        raise CorruptArchiveError(f"{name}: record {record_id} is cut short")

    payload = (
        block.partition(_BLANK_LINE)[2]
        if "application/http" in fields.get("content-type", "")
        else block
    )
    digest = fields.get("warc-payload-digest", "")
    if fields.get("warc-type") == "response":
        expected_digest, digest = digest, _digest(payload)
        if (
            len(expected_digest) == len(digest)
            and expected_digest.upper() != digest.upper()
            and "warc-truncated" not in fields
        ):
            raise CorruptArchiveError(
                f"{name}: record {record_id} does not match its payload digest"
            )
    return {
        "page_id": int(fields["warc-page-id"]) if "warc-page-id" in fields else None,
        "record_type": fields.get("warc-type"),
        "record_id": record_id,
        "refers_to_id": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "payload_digest": digest.rpartition(":")[2] or None,
        "payload_bytes": len(payload),
        "payload": payload,
    }
