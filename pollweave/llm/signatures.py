"""Bit-sliced Bloom signatures of documents (Goodwin et al., 2017), which give upper bounds on term frequencies.

A document's signature is a Bloom filter with one entry for each term and each threshold in ``FREQUENCY_STEPS`` that the
term's count reaches. Signatures of equal width are stored transposed, in blocks: a *slice* is the bitmap of documents
that have a given bit set. ANDing a few slices tests a term against thousands of documents and can only overestimate.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, size

from pollweave.execution import checkpoint, observed_checkpoint
from pollweave.llm.arrays import GOLDEN_RATIO_64, mix, concat_ranges
from pollweave.llm.corpus import select_unique_texts
from pollweave.llm.memory import release_freed_memory
from pollweave.llm.words import Words, iter_byte_slices
from pollweave.shipping import ship_package_to_executors

FREQUENCY_STEPS = np.array([1, 2, 3, 6, 17])
# Widths are rounded up to powers of two, giving 12 to 24 bits per entry and a false positive rate of at most 1 in 250.
_BITS_PER_ENTRY, _PROBES = 12, 6
# A document too long for the widest signature is still indexed, with looser bounds.
_MIN_WIDTH, _MAX_WIDTH = 1 << 10, 1 << 22
_BLOCK_BITS = 1 << 23
_TERMS_PER_FLUSH = 2_000_000


class TermCounts(NamedTuple):
    """The sorted hashes of each text's distinct terms with their ``counts``, and each text's length in terms."""

    terms: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TermCounts:
        words = Words.search_terms(texts)
        for doc_hashes in np.split(words.hashes, words.offsets[1:-1]):
            doc_hashes.sort()
        is_run_start = np.zeros(len(words.hashes) + 1, bool)
        is_run_start[1:-1] = words.hashes[1:] != words.hashes[:-1]
        is_run_start[words.offsets] = True
        runs = np.flatnonzero(is_run_start)
        return cls(
            words.hashes[runs[:-1]],
            np.diff(runs),
            np.searchsorted(runs, words.offsets),
            np.diff(words.offsets),
        )


@dataclass(frozen=True)
class SignatureIndex:
    """A searchable index of document signatures and corpus statistics.

    ``blocks`` has the columns ``doc_ids``, ``lengths`` and ``slices``. ``vocabulary`` has each ``term`` and its
    document frequency (``holders``). ``n_documents`` is the number of ``texts`` with at least one term, and ``n_terms``
    is their total number of term occurrences.
    """

    texts: DataFrame
    blocks: DataFrame
    vocabulary: DataFrame
    n_documents: int
    n_terms: int


def build_index(documents_df: DataFrame) -> SignatureIndex:
    """Build a reusable search index of each full ``text``, keyed by ``doc_id``, without shuffling the texts.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased, and are compared by 64-bit
    hash. Null and empty texts have no terms and are not counted. Rows with a null id are dropped, duplicate ids keep
    the greatest text, and other columns are ignored. Empty input produces an empty index.
    """
    ship_package_to_executors(documents_df.sparkSession)
    texts_df = select_unique_texts(documents_df)
    blocks_df, totals = observed_checkpoint(
        texts_df.mapInArrow(
            _build_signature_blocks,
            "doc_ids array<long>, lengths array<long>, slices binary",
        ),
        documents=F.sum(size("doc_ids")),
        terms=F.sum(expr("aggregate(lengths, 0L, (total, length) -> total + length)")),
    )
    partial_counts_df = texts_df.select("text").mapInArrow(
        _count_document_frequencies, "term long, holders long"
    )
    vocabulary_df = checkpoint(
        partial_counts_df.groupBy("term").agg(F.sum("holders").alias("holders"))
    )
    return SignatureIndex(
        texts_df,
        blocks_df,
        vocabulary_df,
        totals["documents"] or 0,
        totals["terms"] or 0,
    )


def compute_probe_hashes(terms: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Return the probe hashes of each (term, step) entry along a new first axis, not yet masked to a signature width."""
    entry_hashes = mix(terms + steps.astype(np.uint64) * GOLDEN_RATIO_64)
    base = entry_hashes.astype(np.uint32)
    stride = (entry_hashes >> 32).astype(np.uint32) | 1
    return base + np.multiply.outer(np.arange(_PROBES, dtype=np.uint32), stride)


class SignatureBlock(NamedTuple):
    doc_ids: np.ndarray
    lengths: np.ndarray
    slices: np.ndarray

    @classmethod
    def all_of(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[SignatureBlock]:
        for batch in batches:
            for doc_ids, lengths, slices in zip(*batch.columns):
                bitmaps = np.frombuffer(slices.as_buffer(), np.uint8).reshape(
                    -1, (len(doc_ids) + 7) // 8
                )
                yield cls(doc_ids.values.to_numpy(), lengths.values.to_numpy(), bitmaps)

    def may_reach(self, term_probes: np.ndarray) -> np.ndarray:
        """Return a (step, term, document) array: 0 where the term count is definitely below the step, otherwise 1."""
        matches = np.bitwise_and.reduce(
            self.slices.take(term_probes & (len(self.slices) - 1), axis=0)
        )
        for step in range(1, len(matches)):
            matches[step] &= matches[step - 1]
        return np.unpackbits(matches, axis=-1, count=len(self.doc_ids))


def _build_signature_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Buffer signatures by width and emit a block whenever a buffer fills, flushing partial blocks at the end."""
    buffers = defaultdict(list)
    for batch in batches:
        for row_slice in iter_byte_slices(batch["text"]):
            for chunk in _compute_signatures(
                batch["doc_id"][row_slice].to_numpy(),
                TermCounts.of(batch["text"][row_slice]),
            ):
                width = chunk[-1].shape[1]
                buffers[width].append(chunk)
                if sum(bits.size for *_, bits in buffers[width]) >= _BLOCK_BITS:
                    yield _transpose_to_bit_slices(buffers.pop(width))
    yield from map(_transpose_to_bit_slices, buffers.values())
    release_freed_memory()


def _compute_signatures(
    doc_ids: np.ndarray, term_counts: TermCounts
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield document ids, lengths and signatures, grouped by signature width in chunks of at most one block."""
    steps_reached = np.searchsorted(FREQUENCY_STEPS, term_counts.counts, side="right")
    terms = np.repeat(term_counts.terms, steps_reached)
    steps = concat_ranges(0, steps_reached)
    offsets = np.concatenate([[0], steps_reached.cumsum()])[term_counts.offsets]
    entry_counts = np.diff(offsets)
    widths = 1 << np.ceil(
        np.log2(np.clip(entry_counts * _BITS_PER_ENTRY, _MIN_WIDTH, _MAX_WIDTH))
    ).astype(np.int64)
    for width in np.unique(widths).tolist():
        same_width_rows = np.flatnonzero((widths == width) & (entry_counts > 0))
        for start in range(0, len(same_width_rows), _BLOCK_BITS // width):
            rows = same_width_rows[start : start + _BLOCK_BITS // width]
            entry_indices = concat_ranges(offsets[rows], entry_counts[rows])
            bits = np.zeros(len(rows) * width, bool)
            bit_offsets = np.repeat(np.arange(len(rows)) * width, entry_counts[rows])
            bits[
                bit_offsets
                + (
                    compute_probe_hashes(terms[entry_indices], steps[entry_indices])
                    & (width - 1)
                )
            ] = True
            yield doc_ids[rows], term_counts.lengths[rows], bits.reshape(-1, width)


def _transpose_to_bit_slices(pieces: list[tuple]) -> pa.RecordBatch:
    doc_ids, lengths, bits = map(np.concatenate, zip(*pieces))
    slices = np.zeros(((len(bits) + 7) // 8, bits.shape[1]), np.uint8)
    for bit_index in range(8):
        strided_rows = bits[bit_index::8].view(np.uint8)
        slices[: len(strided_rows)] |= strided_rows * np.uint8(128 >> bit_index)
    return pa.record_batch(
        {"doc_ids": [doc_ids], "lengths": [lengths], "slices": [slices.T.tobytes()]}
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies per term, pre-aggregated on the worker over thousands of documents."""

    def flush() -> pa.RecordBatch:
        terms, doc_freqs = np.unique(np.concatenate(buffer), return_counts=True)
        buffer.clear()
        return pa.record_batch({"term": terms.view(np.int64), "holders": doc_freqs})

    buffer = []
    for batch in batches:
        for row_slice in iter_byte_slices(batch["text"]):
            buffer.append(TermCounts.of(batch["text"][row_slice]).terms)
            if sum(map(len, buffer)) >= _TERMS_PER_FLUSH:
                yield flush()
    if buffer:
        yield flush()
    release_freed_memory()
