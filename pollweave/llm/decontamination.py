"""Detect benchmark items in training documents, including edited or paraphrased copies.

Rare word bigrams from the items serve as seeds (:mod:`pollweave.llm.seeds`), the join keys between document passages
and items. Passages with enough seed hits are scored by word-level Smith-Waterman alignment. Case and punctuation are
ignored, and in scripts without spaces each character is treated as a word.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    min_by,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from pollweave.execution import checkpoint
from pollweave.llm.alignment import MatchThresholds, score_upper_bound, smith_waterman
from pollweave.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from pollweave.llm.corpus import quoted_columns, map_text_batches, text_or_empty
from pollweave.llm.seeds import find_seed_hits, build_item_seeds, tokenize_batch
from pollweave.llm.sieve import sparse_join
from pollweave.llm.words import Words, lower_case, get_text_bytes
from pollweave.operators import joins
from pollweave.operators.joins import (
    lookup_join,
    checkpoint_with_size,
    size_in_bytes,
    unique_column_name,
)

log = logging.getLogger(__name__)

LEAK_FIELDS = {
    "item_id": "long",
    "score": "double",
    "span_start": "long",
    "span_end": "long",
}
_KEYED_LEAK_FIELDS = {"row_key": "long", **LEAK_FIELDS}
# An alignment with a positive score spans fewer than this many document words per item word.
_MAX_SPAN_FACTOR = 3
_MATCHES_PER_BATCH = 1_000_000


class _SeedIndex(NamedTuple):
    """Inverted index from seeds to items. ``seeds`` is sorted; ``gains`` and ``holders`` (item indices) align with it."""

    items: list[dict]
    n_words: np.ndarray
    seed_points: np.ndarray
    seeds: np.ndarray
    gains: np.ndarray
    holders: np.ndarray


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    sensitivity: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Return one row per matching ``doc_id`` and ``item_id``, with the ``score`` of their best alignment.

    The alignment covers code points ``[span_start, span_end)``; ties go to the earliest one. Both inputs need a
    ``text`` column; extra columns are ignored. Null texts and items reported by :func:`find_short_items` never match.
    Each row of ``documents`` is checked independently, even if its id is null or duplicated. Items with a null id are
    dropped, and rows that share an id count as one item. An empty input gives an empty result.
    """
    doc_keys = documents.select("doc_id", _row_key().alias("row_key"))
    return lookup_join(
        doc_keys,
        _find_keyed_leaks(documents, benchmark, sensitivity),
        ["row_key"],
        "inner",
    ).drop("row_key")


def with_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    sensitivity: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Add or replace ``contaminated``, ``n_items`` and each row's top-scoring leak (lowest ``item_id`` on a tie)."""
    key = unique_column_name("key", documents)
    ordering = struct(-col("score"), "item_id")
    leaks = _find_keyed_leaks(documents, benchmark, sensitivity).groupBy(
        col("row_key").alias(key)
    )
    best = leaks.agg(
        count("*").alias("n_items"),
        *(min_by(name, ordering).alias(name) for name in LEAK_FIELDS),
    )
    annotated = sparse_join(
        documents.withColumn(key, _row_key()).drop("n_items", *LEAK_FIELDS), best, [key]
    ).drop(key)
    zero_filled = {"n_items": zeroifnull("n_items"), "score": zeroifnull("score")}
    return annotated.withColumns(
        {"contaminated": col("n_items").isNotNull(), **zero_filled}
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    sensitivity: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Return the documents that match no benchmark item, with all columns unchanged."""
    key = unique_column_name("key", documents)
    contaminated_keys = _find_keyed_leaks(documents, benchmark, sensitivity).select(
        col("row_key").alias(key)
    )
    clean = sparse_join(
        documents.withColumn(key, _row_key()), contaminated_keys, [key], "left_anti"
    )
    return clean.select(*quoted_columns(documents))


def find_short_items(
    benchmark: DataFrame, sensitivity: MatchThresholds = MatchThresholds()
) -> DataFrame:
    """Return the ``item_id`` and ``n_words`` of items that are too short to match reliably."""
    return _filter_too_short(
        build_item_seeds(benchmark, sensitivity), sensitivity
    ).select("item_id", "n_words")


def _filter_too_short(items: DataFrame, sensitivity: MatchThresholds) -> DataFrame:
    return items.filter(col("n_words") < sensitivity.shortest_item)


def _row_key() -> Column:
    return xxhash64("doc_id", "text")


def _find_keyed_leaks(
    documents: DataFrame, benchmark: DataFrame, sensitivity: MatchThresholds
) -> DataFrame:
    """Find leaks by ``row_key``. Most texts share a seed with some item, so the benchmark is broadcast if it fits."""
    texts = documents.select(_row_key().alias("row_key"), text_or_empty().alias("text"))
    items = checkpoint_with_size(build_item_seeds(benchmark, sensitivity))
    if n_short := _filter_too_short(items, sensitivity).count():
        log.warning(
            "items that are too short to judge: %d; unjudged_items lists them", n_short
        )
    seeds = items.selectExpr(
        "item_id",
        "n_words",
        "seed_points",
        "inline(arrays_zip(seeds, gains)) AS (seed, most)",
    )
    bitmap = _build_seed_bitmap(seeds, sensitivity.filter_bits)
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _KEYED_LEAK_FIELDS.items())
    if size_in_bytes(items) <= joins.MAX_BROADCAST_BYTES:
        index = documents.sparkSession.sparkContext.broadcast(
            _build_seed_index(items.toArrow())
        )
        return map_text_batches(
            texts, partial(_search_batch, sensitivity, bitmap, index), schema
        ).distinct()
    pairs = lookup_join(
        _candidate_pairs_by_join(texts, seeds, bitmap),
        items.drop("seeds", "gains"),
        ["item_id"],
        "inner",
    )
    passages = sparse_join(texts, pairs, ["row_key"], "inner")
    return map_text_batches(
        passages, partial(_align_batch, sensitivity), schema
    ).distinct()


def _build_seed_index(items: pa.Table) -> _SeedIndex:
    seeds, gains = (
        pc.list_flatten(items[name]).to_numpy() for name in ("seeds", "gains")
    )
    item_indices = np.repeat(
        np.arange(len(items)), pc.list_value_length(items["seeds"])
    )
    order = np.argsort(seeds)
    item_records = items.drop_columns(["seeds", "gains"]).to_pylist()
    item_stats = items["n_words"].to_numpy(), items["seed_points"].to_numpy()
    return _SeedIndex(
        item_records, *item_stats, seeds[order], gains[order], item_indices[order]
    )


def _build_seed_bitmap(seeds: DataFrame, bits: int) -> np.ndarray:
    """Build a membership filter with a fixed size of ``2 ** bits`` bits, regardless of the number of seeds."""
    seeds_by_slot = seeds.groupBy(expr(f"shiftright(seed & {(1 << bits) - 1}L, 6)"))
    slots, masks = (
        seeds_by_slot.agg(expr("bit_or(shiftleft(1L, int(seed & 63)))"))
        .toArrow()
        .columns
    )
    bitmap = np.zeros(1 << bits - 6, np.int64)
    bitmap[slots.to_numpy()] = masks.to_numpy()
    return bitmap


def _candidate_pairs_by_join(
    texts: DataFrame, seeds: DataFrame, bitmap: np.ndarray
) -> DataFrame:
    """Return candidate document-item pairs with their ``anchors``: positions that start a window with enough seed points."""

    def find_batch_hits(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, *hits = find_seed_hits(tokenize_batch(batch), bitmap)
        return pa.record_batch(
            [batch["row_key"].take(rows), *hits],
            ["row_key", "seed", "position", "gain"],
        )

    hits = checkpoint(
        map_text_batches(
            texts, find_batch_hits, "row_key long, seed long, position long, gain byte"
        )
    )
    pair_key = ["row_key", "item_id"]
    by_position = lookup_join(hits, seeds, ["seed"], "inner").groupBy(
        *pair_key, "n_words", "seed_points", "position"
    )
    # Window frame bounds must be constant, so normalize positions by the item length.
    window = (
        Window.partitionBy(*pair_key)
        .orderBy(col("position") / col("n_words"))
        .rangeBetween(0, _MAX_SPAN_FACTOR)
    )
    scored = by_position.agg(expr("max(least(gain, most)) AS gain")).withColumn(
        "points", F.sum("gain").over(window)
    )
    anchors = sort_array(collect_list("position")).alias("anchors")
    return scored.filter("points >= seed_points").groupBy(*pair_key).agg(anchors)


def _candidate_pairs_by_index(
    words: Words, bitmap: np.ndarray, index: _SeedIndex
) -> Iterator[tuple[int, dict, list[int]]]:
    """Yield ``(row, item, anchors)`` for each candidate; the map-side equivalent of :func:`_candidate_pairs_by_join`."""
    hits = find_seed_hits(words, bitmap)
    order = np.argsort(hits[0], kind="stable")
    rows, hashes, positions, gains = (column[order] for column in hits)
    starts = np.searchsorted(index.seeds, hashes)
    counts = np.searchsorted(index.seeds, hashes, side="right") - starts
    # Each hit fans out to every item that contains its seed, so process the texts in chunks to limit memory use.
    chunk_ids = (
        lengths_to_offsets(counts)[np.searchsorted(rows, rows)] // _MATCHES_PER_BATCH
    )
    for start, end in pairwise(run_offsets(chunk_ids)):
        hit = np.repeat(np.arange(start, end), counts[start:end])
        entry = concat_ranges(starts[start:end], counts[start:end])
        pairs = rows[hit] * len(index.items) + index.holders[entry]
        yield from _iter_anchored_pairs(
            pairs, positions[hit], np.minimum(gains[hit], index.gains[entry]), index
        )


def _iter_anchored_pairs(
    pairs: np.ndarray, positions: np.ndarray, gains: np.ndarray, index: _SeedIndex
) -> Iterator[tuple]:
    order = np.lexsort((-gains, positions, pairs))
    position_keys = (
        np.cumsum(np.diff(pairs[order], prepend=0) != 0) << 36 | positions[order]
    )
    best_per_position = run_offsets(position_keys)[:-1]
    position_keys = position_keys[best_per_position]
    order = order[best_per_position]

    prefix_sums = lengths_to_offsets(gains[order])
    items = pairs[order] % len(index.items)
    window_ends = np.searchsorted(
        position_keys,
        position_keys + _MAX_SPAN_FACTOR * index.n_words[items],
        side="right",
    )
    anchors = order[
        prefix_sums[window_ends] - prefix_sums[:-1] >= index.seed_points[items]
    ]
    for start, end in pairwise(run_offsets(pairs[anchors])):
        row, item = divmod(int(pairs[anchors[start]]), len(index.items))
        yield row, index.items[item], positions[anchors[start:end]].tolist()


def _merge_anchor_windows(anchors: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Yield the word ranges within ``radius`` of the anchors, merging any that overlap."""
    start, end = anchors[0] - radius, anchors[0]
    for anchor in anchors:
        if anchor - radius > end:
            yield max(start, 0), end
            start = anchor - radius
        end = anchor + radius
    yield max(start, 0), end


def _best_alignment(
    words: np.ndarray, item: dict, anchors: list[int], sensitivity: MatchThresholds
) -> tuple | None:
    """Return the score and word range of the item's best alignment, or ``None`` if none meets the thresholds."""
    item_words = np.frombuffer(item["words"], np.uint64)
    own_words = item["own_words"]
    matches = []
    min_points = sensitivity.needed_points(len(item_words))
    for start, end in _merge_anchor_windows(
        anchors, _MAX_SPAN_FACTOR * len(item_words)
    ):
        passage = words[start:end]
        if score_upper_bound(item_words, passage) < min_points:
            continue
        if (
            own_words
            and smith_waterman(np.frombuffer(own_words, np.uint64), passage)[0]
            < item["own_points"]
        ):
            continue
        if (alignment := smith_waterman(item_words, passage))[0] >= min_points:
            matches.append((*alignment, start))
    if not matches:
        return None
    points, item_end, passage_end, start = max(matches, key=lambda match: match[0])
    _, _, span_length = smith_waterman(
        item_words[:item_end][::-1], words[start : start + passage_end][::-1]
    )
    return (
        sensitivity.score(points, len(item_words)),
        start + passage_end - span_length,
        start + passage_end,
    )


def _search_batch(
    sensitivity: MatchThresholds,
    bitmap: np.ndarray,
    index: Broadcast[_SeedIndex],
    batch: pa.RecordBatch,
) -> pa.RecordBatch:
    texts = lower_case(batch["text"])
    words = Words.without_punctuation(texts)
    return _align_pairs(
        batch["row_key"],
        texts,
        words,
        _candidate_pairs_by_index(words, bitmap, index.value),
        sensitivity,
    )


def _align_batch(sensitivity: MatchThresholds, batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = lower_case(batch["text"])
    pairs = (
        (row, pair, pair["anchors"])
        for row, pair in enumerate(batch.drop_columns("text").to_pylist())
    )
    return _align_pairs(
        batch["row_key"], texts, Words.without_punctuation(texts), pairs, sensitivity
    )


def _align_pairs(
    keys: pa.Array,
    texts: pa.Array,
    words: Words,
    pairs: Iterable[tuple],
    sensitivity: MatchThresholds,
) -> pa.RecordBatch:
    (data, text_offsets), leaks = get_text_bytes(texts), []
    for row, item, anchors in pairs:
        row_slice = slice(words.offsets[row], words.offsets[row + 1])
        if match := _best_alignment(
            words.hashes[row_slice], item, anchors, sensitivity
        ):
            score, start, end = match
            byte_span = (
                words.byte_starts[row_slice][start],
                words.byte_ends[row_slice][end - 1],
            )
            span = (
                len(data[text_offsets[row] : offset].tobytes().decode())
                for offset in byte_span
            )
            leaks.append(
                dict(
                    zip(
                        _KEYED_LEAK_FIELDS,
                        (keys[row].as_py(), item["item_id"], score, *span),
                    )
                )
            )
    schema = pa.schema(
        {
            name: pa.float64() if dtype == "double" else pa.int64()
            for name, dtype in _KEYED_LEAK_FIELDS.items()
        }
    )
    return pa.RecordBatch.from_pylist(leaks, schema)
