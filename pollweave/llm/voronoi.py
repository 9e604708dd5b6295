"""Voronoi partitioning and exact Jaccard comparison of the shingle sets within a single task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from pollweave.llm.arrays import lengths_to_offsets, concat_ranges
from pollweave.llm.components import local_connected_components

NUM_PIVOTS = 8
MAX_LEAF_SETS = 12
# Split a region only if at most this fraction of its pairs remains to compare. This also bounds the recursion depth.
MAX_REMAINING_PAIR_RATIO = 0.75
_MAX_MATRIX_CELLS = 4_000_000
# Floating-point tolerance for distances: windows are widened and cores narrowed by this amount.
_EPSILON = 1e-9


@dataclass(frozen=True)
class PackedSets:
    """Sets in CSR layout with elements re-indexed from 0. Set ``i`` is ``elements[offsets[i] : offsets[i + 1]]``."""

    elements: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, sizes: np.ndarray) -> PackedSets:
        return cls(np.unique(values, return_inverse=True)[1], lengths_to_offsets(sizes))

    @classmethod
    def from_bytes(cls, rows: Sequence[bytes]) -> PackedSets:
        return cls.of(
            np.frombuffer(b"".join(rows), np.uint64),
            np.array([len(row) // 8 for row in rows]),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, indices: np.ndarray) -> PackedSets:
        return PackedSets.of(
            self.elements[concat_ranges(self.offsets[indices], self.sizes[indices])],
            self.sizes[indices],
        )

    def distances_to(self, pivot: int) -> np.ndarray:
        """Return the Jaccard distance from every set to the set at index ``pivot``. All sets must be non-empty."""
        return self._distances(
            self.elements[self.offsets[pivot] : self.offsets[pivot + 1]]
        )

    def distances_to_consensus(self, indices: np.ndarray) -> np.ndarray:
        """Return the Jaccard distance from every set to the majority-vote consensus of the sets at ``indices``."""
        votes = np.bincount(
            self.elements[concat_ranges(self.offsets[indices], self.sizes[indices])]
        )
        return self._distances(np.flatnonzero(2 * votes > len(indices)))

    def _distances(self, centre: np.ndarray) -> np.ndarray:
        in_centre = np.zeros(len(self.elements), bool)
        in_centre[centre] = True
        overlaps = np.add.reduceat(
            in_centre[self.elements], self.offsets[:-1], dtype=np.int64
        )
        return 1 - overlaps / (self.sizes + len(centre) - overlaps)

    def intersections(self) -> np.ndarray:
        """Return the intersection size of every pair of distinct sets, using blockwise incidence matrix products."""
        is_shared = np.bincount(self.elements) > 1
        shared_mask = is_shared[self.elements]
        rows = np.repeat(np.arange(len(self)), self.sizes)[shared_mask]
        columns = (np.cumsum(is_shared) - 1)[self.elements[shared_mask]]
        overlaps = np.zeros((len(self),) * 2, np.int32)
        num_columns = int(is_shared.sum())
        block_width = _MAX_MATRIX_CELLS // len(self)
        for start in range(0, num_columns, block_width):
            in_block = (columns >= start) & (columns < start + block_width)
            block = np.zeros(
                (len(self), min(block_width, num_columns - start)), np.float32
            )
            block[rows[in_block], columns[in_block] - start] = 1
            overlaps += (block @ block.T).astype(np.int32)
        return overlaps


def assign_windowed_regions(
    distances: Sequence[np.ndarray], percent: int
) -> np.ndarray:
    """Return a set-by-region mask assigning each set to its nearest pivot and to every pivot within its window.

    ``distances`` has one array per pivot. Given two sets at distance r or less, take the one closer to its nearest
    pivot. By the triangle inequality the other is at most r farther from that pivot than from its own, so a window of
    width r guarantees that the two share a region.
    """
    distance_matrix = np.stack(distances, axis=1)
    return (
        distance_matrix
        <= distance_matrix.min(axis=1, keepdims=True) + (1 - percent / 100) + _EPSILON
    )


def find_dense_core(
    sets: PackedSets, distances: Sequence[np.ndarray], percent: int, all_linked: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the core (sets known to form one cluster without comparison) and the sets that may link to it.

    The leading sets are the pivots, and ``distances`` has one array per pivot. The core contains the sets within the
    link distance r of a connected component of pivots. With ``all_linked`` it contains the sets within r / 2 of that
    component's consensus, so by the triangle inequality every pair in the core is linked.
    """
    distance_matrix = np.stack(distances)
    link_distance = 1 - percent / 100
    components = local_connected_components(
        len(distance_matrix),
        *np.nonzero(
            distance_matrix[:, : len(distance_matrix)] <= link_distance - _EPSILON
        ),
    )
    # Break ties between equally large components by the most central pivot, which has the most sets in range.
    largest_component = np.flatnonzero(
        components
        == components[
            (
                np.bincount(components)[components]
                - distance_matrix[:, : len(distance_matrix)].mean(1)
            ).argmax()
        ]
    )
    if all_linked:
        distance = sets.distances_to_consensus(largest_component)
        radius = link_distance / 2
    else:
        distance = distance_matrix[largest_component].min(axis=0)
        radius = link_distance
    return distance <= radius - _EPSILON, distance <= radius + link_distance + _EPSILON


def _farthest_first_pivot_distances(sets: PackedSets) -> list[np.ndarray]:
    """Choose pivots by farthest-first traversal and return each pivot's distances to all sets."""
    distances = [sets.distances_to(0)]
    while len(distances) < NUM_PIVOTS:
        distances.append(sets.distances_to(int(np.min(distances, axis=0).argmax())))
    return distances


def find_similar_pairs(sets: PackedSets, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique index pairs ``first < second`` whose Jaccard similarity is at least ``percent``."""
    if len(sets) > MAX_LEAF_SETS:
        region_mask = assign_windowed_regions(
            _farthest_first_pivot_distances(sets), percent
        )
        if (
            np.square(region_mask.sum(axis=0)).sum()
            <= MAX_REMAINING_PAIR_RATIO * len(sets) ** 2
        ):
            return _join_regions(sets, region_mask, percent)
    overlaps, sizes = sets.intersections(), sets.sizes
    first, second = np.nonzero(
        np.triu(overlaps >= (percent * sizes // 100).astype(np.int32), 1)
    )
    pair_overlaps = overlaps[first, second].astype(np.int64)
    is_similar = 100 * pair_overlaps >= percent * (
        sizes[first] + sizes[second] - pair_overlaps
    )
    return first[is_similar], second[is_similar]


def _join_regions(
    sets: PackedSets, inside: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find similar pairs within each region, emitting each pair only from the first region that contains both sets."""
    pairs = []
    for region in np.flatnonzero(inside.sum(axis=0) > 1):
        members = np.flatnonzero(inside[:, region])
        first, second = (
            members[local_indices]
            for local_indices in find_similar_pairs(sets.take(members), percent)
        )
        is_new = ~(inside[first, :region] & inside[second, :region]).any(axis=1)
        pairs.append((first[is_new], second[is_new]))
    first, second = map(np.concatenate, zip(*pairs))
    return first, second
