"""Local alignment of word sequences, and the thresholds for classifying an alignment as a match."""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


@dataclass(frozen=True)
class MatchThresholds:
    """Thresholds for deciding whether a passage matches a test item.

    Scores are alignment points normalised by the points of a verbatim copy of the item, capped at ``passage_words``
    words. A match must reach ``min_score`` and earn at least the points of ``min_words`` verbatim words (or of the
    whole item, if it is shorter). Items under ``shortest_item`` words are skipped because they can match by chance.

    An n-gram of ``min_words`` words shared by more than ``template_items`` items is treated as template text, provided
    the item also has a less common n-gram. A shared preamble is therefore a template, but a question whose variants
    differ only in a name is not. With the template excluded, a match must still reach ``min_score`` relative to the
    item's longest run of non-template words.

    ``filter_bits`` sizes the prefilter bitmap that skips lookups of bigrams found in no item: 2**24 bits suit about
    100,000 seeds. A saturated bitmap slows matching down but does not affect results.
    """

    template_items: int = 8
    min_score: float = 0.4
    min_words: int = 8
    shortest_item: int = 6
    passage_words: int = 64
    filter_bits: int = 24

    def __post_init__(self) -> None:
        if min(self.min_words, self.shortest_item) < 2:
            raise ValueError("a copy must take at least two words")

    def score(self, points: int, item_words: int) -> float:
        return min(1.0, points / (MATCH * min(item_words, self.passage_words)))

    def needed_points(self, num_words: int, verbatim_words: int | None = None) -> int:
        """Return the minimum points needed to match ``num_words`` words. ``verbatim_words`` overrides ``min_words``."""
        points_for_min_score = math.ceil(
            round(self.min_score * MATCH * min(num_words, self.passage_words), 9)
        )
        return max(
            points_for_min_score,
            MATCH * min(num_words, verbatim_words or self.min_words),
        )


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment score and its exclusive end offsets in ``item`` and ``passage``.

    The gap penalty is linear, so gaps within a row reduce to a cumulative maximum and each row can be vectorised.
    """
    gap_costs = -GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for item_end, word in enumerate(item, start=1):
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
        )
        row = np.maximum.accumulate(np.maximum(row, 0) + gap_costs) - gap_costs
        if row[passage_end := int(row.argmax())] > best[0]:
            best = int(row[passage_end]), item_end, passage_end
    return best


@lru_cache(maxsize=1024)
def _position_bitmasks(item: bytes) -> dict[int, int]:
    """Map each word hash to a bitmask of its positions in the item."""
    masks = defaultdict(int)
    for position, word in enumerate(np.frombuffer(item, np.uint64).tolist()):
        masks[word] |= 1 << position
    return masks


def score_upper_bound(item: np.ndarray, passage: np.ndarray) -> int:
    """Return an upper bound on the alignment score using bit-parallel longest common subsequence (Hyyrö, 2004)."""
    unmatched = full_mask = (1 << len(item)) - 1
    for word_mask in filter(
        None, map(_position_bitmasks(item.tobytes()).get, passage.tolist())
    ):
        matched = unmatched & word_mask
        unmatched = (unmatched + matched) | (unmatched - matched)
    return MATCH * (full_mask & ~unmatched).bit_count()
