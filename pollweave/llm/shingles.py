"""Document shingling, and prefix filtering to group potentially similar documents into neighbourhoods.

Almost all document pairs share no shingles and lie at Jaccard distance 1 from each other and from any pivot, so pivots
alone cannot separate them. Neighbourhoods restrict each document to the pivots that it could be close to.

Shingles are ordered by document frequency, and a shingle's pivot is the smallest id among the documents containing it.
If two sets are similar enough, their first shared shingle falls in the prefix of both, so both documents are in the
neighbourhood of that shingle's pivot.
"""

from __future__ import annotations

import hashlib
import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, pmod, xxhash64

from pollweave.execution import checkpoint, task_count_for_rows
from pollweave.llm.arrays import to_binary_array, lengths_to_offsets, run_offsets
from pollweave.llm.corpus import map_text_batches
from pollweave.llm.sieve import sparse_join
from pollweave.llm.words import Words, hash_windows
from pollweave.operators.joins import lookup_join

SHINGLES_PER_BUCKET = 1_000_000
_MIN_BUCKETS = 128
# To avoid skew, shingles that are frequent in a sample are counted there instead of being shuffled to one bucket. This
# affects shingle order and load balance but not results: any order is correct as long as all documents use it.
_SAMPLED_SHARE = 1 / 256
_MIN_SAMPLED = 8
_COMMON_SHINGLES = 100_000


def compute_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``size``-word shingles, and the per-text offsets.

    A text with fewer than ``size`` words forms a single shingle, and a text with no words has none.
    """
    words = Words.between_spaces(texts)
    hashes, counts = words.ngrams(size)
    short_rows = np.flatnonzero((counts == 0) & (np.diff(words.offsets) > 0))
    sequences = (
        words.hashes[words.offsets[row] : words.offsets[row + 1]] for row in short_rows
    )
    short_hashes = np.array(
        [hash_windows(sequence, len(sequence))[0] for sequence in sequences], np.uint64
    )
    hashes = np.insert(hashes, lengths_to_offsets(counts)[short_rows], short_hashes)
    counts[short_rows] = 1

    offsets = lengths_to_offsets(counts)
    for doc_hashes in np.split(hashes, offsets[1:-1]):
        doc_hashes.sort()
    is_run_start = np.zeros(len(hashes) + 1, bool)
    is_run_start[1:-1] = hashes[1:] != hashes[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return hashes[run_starts[:-1]], np.searchsorted(run_starts, offsets)


def compute_shingle_profiles(texts_df: DataFrame, size: int) -> DataFrame:
    """Return ``n_shingles`` and a ``fingerprint`` per ``doc_id``. Equal shingle sets have the same fingerprint."""

    def profile_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, offsets = compute_shingle_sets(batch["text"], size)
        fingerprints = [
            hashlib.blake2b(doc_hashes, digest_size=16).digest()
            for doc_hashes in np.split(hashes, offsets[1:-1])
        ]
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "fingerprint": fingerprints,
            }
        )

    return map_text_batches(
        texts_df, profile_batch, "doc_id long, n_shingles long, fingerprint binary"
    )


def with_shingles(texts_df: DataFrame, size: int) -> DataFrame:
    """Replace the ``text`` column with ``shingles``, its shingle set serialized as bytes."""

    def replace_text(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.drop_columns("text").append_column(
            "shingles", to_binary_array(*compute_shingle_sets(batch["text"], size))
        )

    return map_text_batches(
        texts_df,
        replace_text,
        f"{texts_df.drop('text').schema.toDDL()}, shingles binary",
    )


def assign_neighbourhoods(
    texts_df: DataFrame,
    duplicates_df: DataFrame,
    sizes_df: DataFrame,
    size: int,
    percent: int,
) -> DataFrame:
    """Return each row of ``sizes_df`` (``doc_id``, ``n_shingles``, ...) once per ``pivot`` whose neighbourhood it is in.

    Any two texts with a similarity of at least ``percent`` share a pivot, unless their ids are in ``duplicates_df``. A
    document with too many unshared shingles gets no pivot, which prunes most of a corpus at this stage. ``neighbours``
    is the number of documents in the pivot's neighbourhood.
    """
    exclude_duplicates = partial(
        sparse_join, lookup=duplicates_df, keys=["doc_id"], how="left_anti"
    )
    # Unlike random sampling, hash-based sampling does not depend on how the table is partitioned.
    is_sampled = pmod(xxhash64("doc_id"), lit(1 << 16)) < _SAMPLED_SHARE * (1 << 16)
    common = _estimate_common_shingles(
        exclude_duplicates(texts_df.filter(is_sampled)), size
    )
    total_shingles = sizes_df.agg(F.sum("n_shingles")).first()[0] or 0
    bucket_batch = partial(
        _bucket_shingles,
        size,
        max(_MIN_BUCKETS, math.ceil(total_shingles / SHINGLES_PER_BUCKET)),
        common,
    )
    packed_df = map_text_batches(
        exclude_duplicates(texts_df),
        bucket_batch,
        "bucket long, tags binary, owner_steps binary",
    )
    by_bucket = packed_df.repartition(
        task_count_for_rows(texts_df.sparkSession, total_shingles), "bucket"
    ).groupBy("bucket")
    schema = "doc_id long, holders long, pivot long, shingles long"
    shared_df = by_bucket.applyInArrow(
        lambda bucket: _count_shared_shingles(bucket, common), schema
    )

    counts_df = shared_df.groupBy("doc_id", "holders", "pivot").agg(
        F.sum("shingles").alias("shingles")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        desc("holders"), desc("pivot")
    )
    cumulative_df = counts_df.withColumn(
        "from_here_on", F.sum("shingles").over(frequency_window)
    ).join(sizes_df, "doc_id")
    prefix_df = cumulative_df.filter(
        100 * col("from_here_on") >= percent * col("n_shingles")
    )
    members_df = checkpoint(prefix_df.select(*sizes_df.columns, "pivot").distinct())
    member_counts_df = members_df.groupBy("pivot").agg(count("*").alias("neighbours"))
    return lookup_join(
        members_df, member_counts_df.filter("neighbours > 1"), ["pivot"], "inner"
    )


class _CommonShingles(NamedTuple):
    """Sorted hashes of frequent shingles, with estimated document frequencies (``holders``) and pivots (``leaders``).

    ``beginnings`` is a boolean lookup table of the 16-bit prefixes that occur in ``hashes``.
    """

    hashes: np.ndarray
    holders: np.ndarray
    leaders: np.ndarray
    beginnings: np.ndarray


def _estimate_common_shingles(sample_df: DataFrame, size: int) -> _CommonShingles:
    def explode_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, offsets = compute_shingle_sets(batch["text"], size)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
        return pa.record_batch({"shingle": hashes.view(np.int64), "doc_id": doc_ids})

    shingles_df = map_text_batches(
        sample_df, explode_shingles, "shingle long, doc_id long"
    )
    counts_df = shingles_df.groupBy("shingle").agg(
        count("*").alias("seen"), F.min("doc_id")
    )
    frequent_df = (
        counts_df.filter(col("seen") >= _MIN_SAMPLED)
        .orderBy(desc("seen"), "shingle")
        .limit(_COMMON_SHINGLES)
    )
    signed_hashes, counts, pivots = (
        column.to_numpy() for column in frequent_df.toArrow().columns
    )
    order = np.argsort(hashes := signed_hashes.view(np.uint64))
    prefix_mask = np.isin(np.arange(1 << 16, dtype=np.uint64), hashes >> 48)
    return _CommonShingles(
        hashes[order],
        (counts[order] / _SAMPLED_SHARE).astype(np.int64),
        pivots[order],
        prefix_mask,
    )


def _bucket_shingles(
    size: int, buckets: int, common: _CommonShingles, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Pack a batch's shingles by bucket as four-byte tags, with document ids delta-encoded to compress well.

    Shingles that collide on both bucket and tag are ordered as one shingle, which never drops a similar pair. Common
    shingles go to negative buckets, chosen by document id, and use their index in ``common`` as their tag.
    """
    hashes, offsets = compute_shingle_sets(batch["text"], size)
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
    bucket_ids = ((hashes >> 32) * buckets >> 32).view(np.int64)
    tags = hashes.astype(np.uint32)

    candidates = np.flatnonzero(common.beginnings.take((hashes >> 48).view(np.int64)))
    common_indices = np.searchsorted(common.hashes, hashes[candidates])
    is_common = common.hashes.take(common_indices, mode="clip") == hashes[candidates]
    bucket_ids[candidates[is_common]], tags[candidates[is_common]] = (
        -1 - doc_ids[candidates[is_common]] % buckets,
        common_indices[is_common],
    )

    order = np.argsort(bucket_ids.astype(np.min_scalar_type(-buckets)), kind="stable")
    bucket_ids = bucket_ids[order]
    doc_ids = doc_ids[order]
    runs = run_offsets(bucket_ids)
    deltas = np.diff(doc_ids, prepend=0)
    deltas[runs[:-1]] = doc_ids[runs[:-1]]
    packed_columns = {
        "tags": to_binary_array(tags[order], runs),
        "owner_steps": to_binary_array(deltas, runs),
    }
    return pa.record_batch({"bucket": bucket_ids[runs[:-1]], **packed_columns})


def _count_shared_shingles(bucket: pa.Table, common: _CommonShingles) -> pa.Table:
    """Count the bucket's shingles that each document shares with others, grouped by document frequency and pivot."""
    tags = np.frombuffer(b"".join(bucket["tags"].to_pylist()), np.uint32)
    doc_ids = np.concatenate(
        [
            np.frombuffer(deltas, np.int64).cumsum()
            for deltas in bucket["owner_steps"].to_pylist()
        ]
    )
    if bucket["bucket"][0].as_py() < 0:
        doc_freqs = common.holders[tags]
        pivots = common.leaders[tags]
    else:
        sorted_keys = np.sort(tags.astype(np.int64) << 32 | np.arange(len(tags)))
        is_duplicate = np.diff(sorted_keys >> 32) == 0
        sorted_keys = sorted_keys[
            np.append(is_duplicate, False) | np.insert(is_duplicate, 0, False)
        ]
        doc_ids = doc_ids[sorted_keys & 0xFFFFFFFF]
        runs = run_offsets(sorted_keys >> 32)
        counts = np.diff(runs)
        doc_freqs = np.repeat(counts, counts)
        pivots = np.repeat(np.minimum.reduceat(doc_ids, runs[:-1]), counts)
    table = pa.table({"doc_id": doc_ids, "holders": doc_freqs, "pivot": pivots})
    aggregated = table.group_by(table.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return aggregated.rename_columns({"count_all": "shingles"})
