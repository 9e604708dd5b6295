"""Rare seed selection for benchmark items, keeping the corpus join small without missing any copy of an item.

A seed is a pair of words that are adjacent or separated by one word. After an alignment's first match, each further
match adds two points if it directly follows the previous one in both texts, one if at most one word lies between them,
and none otherwise. The seeds that a passage shares with an item therefore give an upper bound on their alignment score.

Each item prunes the seeds shared by the most items, as long as they could contribute at most half of a copy's score.
Its rare seeds must then contribute the rest. Template words are excluded entirely, since a copy must also contain the
item's non-template words.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, count, struct

from pollweave.execution import checkpoint
from pollweave.llm.alignment import MATCH, MatchThresholds
from pollweave.llm.arrays import GOLDEN_RATIO_64, run_offsets
from pollweave.llm.corpus import select_unique_texts, map_text_batches
from pollweave.llm.words import Words, lower_case, hash_windows
from pollweave.operators.joins import lookup_join

# Maximum points a seed can add to an alignment score, keyed by the distance between its words.
SEED_GAINS = {1: MATCH, 2: MATCH - 1}
# Length in words of the n-grams used to detect templates.
_PHRASE_WORDS = 3
# Lower scores are often reached by chance, so pruning never takes the required score below this value.
_MIN_DISTINCTIVE_POINTS = 8
_ITEM_SCHEMA = pa.schema(
    {
        "item_id": pa.int64(),
        "n_words": pa.int64(),
        "words": pa.binary(),
        "own_words": pa.binary(),
        "own_points": pa.int64(),
        "seed_points": pa.int64(),
        "seeds": pa.list_(pa.int64()),
        "gains": pa.list_(pa.int8()),
    }
)
_ITEM_DDL = (
    "item_id long, n_words long, words binary, own_words binary, own_points long, seed_points long, "
    "seeds array<long>, gains array<byte>"
)


def tokenize_batch(batch: pa.RecordBatch) -> Words:
    return Words.without_punctuation(lower_case(batch["text"]))


def build_item_seeds(
    benchmark_df: DataFrame, sensitivity: MatchThresholds
) -> DataFrame:
    """Return each item's hashed ``words``, rare ``seeds`` and ``gains``, and the minimum ``seed_points`` of a copy.

    Items with a template also have ``own_words``, with the template masked out, and ``own_points``, the score a copy
    must reach against those words. Items too short to evaluate have no seeds.
    """
    items_df = checkpoint(select_unique_texts(benchmark_df, "item_id"))
    phrases_df = checkpoint(
        map_text_batches(items_df, _extract_phrases, "item_id long, phrase long")
    )
    phrase_counts_df = (
        phrases_df.groupBy("phrase").agg(count("*").alias("items")).filter("items > 1")
    )
    phrases_by_item = lookup_join(
        phrases_df, phrase_counts_df, ["phrase"], "inner"
    ).groupBy("item_id")
    shared_df = phrases_by_item.agg(
        collect_list(struct("phrase", "items")).alias("shared")
    )
    return map_text_batches(
        items_df.join(shared_df, "item_id", "left"),
        partial(_build_seed_batch, sensitivity),
        _ITEM_DDL,
    )


def find_seed_hits(words: Words, bitmap: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the text index, hash, second word's position and gain of each word pair whose bit is set in ``bitmap``."""
    hits = []
    for distance, gain in SEED_GAINS.items():
        pair_hashes = _pairs(words.hashes, distance)
        bit_indices = pair_hashes & (64 * len(bitmap) - 1)
        starts = np.flatnonzero(bitmap.take(bit_indices >> 6) >> (bit_indices & 63) & 1)
        rows = np.searchsorted(words.offsets, starts + distance, side="right") - 1
        columns = (
            rows,
            pair_hashes[starts],
            starts + distance - words.offsets[rows],
            np.full(len(rows), gain, np.int8),
        )
        hits.append([column[starts >= words.offsets[rows]] for column in columns])
    return tuple(map(np.concatenate, zip(*hits)))


def _pairs(hashes: np.ndarray, distance: int) -> np.ndarray:
    return (hashes[:-distance] * GOLDEN_RATIO_64 + hashes[distance:]).view(np.int64)


def _extract_phrases(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return the distinct hashes of each item's word pairs and n-grams."""
    words = tokenize_batch(batch)
    phrases = [
        np.unique(
            np.concatenate(
                [
                    *map(partial(_pairs, hashes), SEED_GAINS),
                    hash_windows(hashes, _PHRASE_WORDS).view(np.int64),
                ]
            )
        )
        for hashes in np.split(words.hashes, words.offsets[1:-1])
    ]
    item_ids = np.repeat(batch["item_id"].to_numpy(), list(map(len, phrases)))
    return pa.record_batch({"item_id": item_ids, "phrase": np.concatenate(phrases)})


def _build_seed_batch(
    sensitivity: MatchThresholds, batch: pa.RecordBatch
) -> pa.RecordBatch:
    words = tokenize_batch(batch)
    items = batch.drop_columns("text").to_pylist()
    for item, hashes in zip(items, np.split(words.hashes, words.offsets[1:-1])):
        item |= {
            "n_words": len(hashes),
            "words": hashes.tobytes(),
            "seed_points": 0,
            "seeds": [],
            "gains": [],
        }
        if len(hashes) < sensitivity.shortest_item:
            continue
        phrase_counts = {
            entry["phrase"]: entry["items"] for entry in item["shared"] or ()
        }
        min_score = sensitivity.needed_points(len(hashes))
        if (
            template_mask := _compute_template_mask(hashes, phrase_counts, sensitivity)
        ).any():
            runs = run_offsets(template_mask)
            min_score = sensitivity.needed_points(
                np.diff(runs)[~template_mask[runs[:-1]]].max(), verbatim_words=2
            )
            # Invert the hashes of template words so that they never match.
            hashes = np.where(template_mask, ~hashes, hashes)
            item |= {"own_words": hashes.tobytes(), "own_points": min_score}
        item |= _select_rare_seeds(
            hashes, template_mask, phrase_counts, min_score - MATCH
        )
    return pa.RecordBatch.from_pylist(items, _ITEM_SCHEMA)


def _compute_template_mask(
    hashes: np.ndarray, phrase_counts: dict[int, int], sensitivity: MatchThresholds
) -> np.ndarray:
    """Return a boolean mask of the words that belong to an item's template."""
    frequencies = np.zeros(len(hashes), np.int64)
    for start, phrase in enumerate(
        hash_windows(hashes, _PHRASE_WORDS).view(np.int64).tolist()
    ):
        if (n_items := phrase_counts.get(phrase, 1)) > sensitivity.template_items:
            frequencies[start : start + _PHRASE_WORDS] = np.maximum(
                frequencies[start : start + _PHRASE_WORDS], n_items
            )
    is_frequent = (
        frequencies
        > sliding_window_view(frequencies, min(len(hashes), sensitivity.min_words))
        .max(axis=1)
        .min()
    )
    run_lengths = np.diff(run_offsets(is_frequent))
    return is_frequent & np.repeat(run_lengths >= sensitivity.min_words, run_lengths)


def _select_rare_seeds(
    hashes: np.ndarray,
    template_mask: np.ndarray,
    phrase_counts: dict[int, int],
    min_score: int,
) -> dict:
    """Prune shared seeds, most frequent first, and subtract their maximum contribution from ``min_score``."""
    gains, contributions = {}, {}
    for distance, gain in SEED_GAINS.items():
        for seed in _pairs(hashes, distance)[
            ~(template_mask[:-distance] | template_mask[distance:])
        ].tolist():
            gains[seed], contributions[seed] = (
                max(gains.get(seed, 0), gain),
                contributions.get(seed, 0) + gain,
            )
    score_floor = max(_MIN_DISTINCTIVE_POINTS, min_score / 2)
    for seed in sorted(
        gains.keys() & phrase_counts.keys(),
        key=lambda seed: (-phrase_counts[seed], seed),
    ):
        if min_score - contributions[seed] >= score_floor:
            min_score -= contributions[seed]
            del gains[seed]
    return {
        "seed_points": min_score,
        "seeds": list(gains),
        "gains": list(gains.values()),
    }
