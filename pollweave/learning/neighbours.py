"""Exact k-nearest-neighbour search over voting histories, without a cross join.

A k-d tree partitions the profiles into leaves (boxes) of similar size. A profile's neighbours within its own leaf give
an upper bound on the distance to its true neighbours, so only the leaves within that radius are searched.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, row_number

from pollweave.execution import checkpoint, collect_table, task_count_for_rows
from pollweave.operators.joins import lookup_join
from pollweave.shipping import ship_package_to_executors

NUM_NEIGHBOURS = 5
LEAF_SIZE = 512
_SAMPLES_PER_LEAF = 32
_MAX_DEPTH = 17
# The sample is only used to choose tree splits, so its size affects performance but not results.
MAX_SAMPLED_PROFILES = 1_000_000
# Estimated matches per profile before top-k selection. Only used to size tasks.
_MATCHES_PER_PROFILE = 50
_DISTANCES_PER_BATCH = 16_000


@dataclass(frozen=True)
class _KDTree:
    """A k-d tree in heap layout: node ``i`` routes points above its threshold to ``2i + 1``, the rest to ``2i``."""

    depth: int
    axis: np.ndarray
    threshold: np.ndarray

    @classmethod
    def halving(cls, sample: np.ndarray, depth: int) -> _KDTree:
        axis = np.zeros(2**depth, dtype=int)
        threshold = np.full(2**depth, np.inf)
        stack = [(1, sample)]
        while stack:
            node, points = stack.pop()
            if node < 2 ** depth and len(points) > 1:
                medians = np.median(points, axis=0)
                split_balance = np.minimum(
                    (points > medians).mean(axis=0), (points <= medians).mean(axis=0)
                )
                axis[node] = np.argmax(split_balance * points.std(axis=0))
                threshold[node] = medians[axis[node]]
                above = points[:, axis[node]] > threshold[node]
                stack += [(2 * node, points[~above]), (2 * node + 1, points[above])]
        return cls(depth, axis, threshold)

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the leaf containing each point."""
        node = np.ones(len(points), dtype=int)
        for _ in range(self.depth):
            node = 2 * node + (
                points[np.arange(len(points)), self.axis[node]] > self.threshold[node]
            )
        return node

    def within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of point indices and leaf ids, pairing each point with every leaf in its radius."""
        point_idx = np.arange(len(points))
        node = np.ones(len(points), dtype=int)
        axis_offsets = np.zeros(points.shape)
        for _ in range(self.depth):
            offset = points[point_idx, self.axis[node]] - self.threshold[node]
            far_offsets = axis_offsets.copy()
            far_offsets[np.arange(len(point_idx)), self.axis[node]] = offset
            # The tolerance prevents rounding error from pruning a neighbour that lies exactly on the radius.
            crosses = np.linalg.norm(far_offsets, axis=1) <= radius[point_idx] * (
                1 + 1e-12
            )
            point_idx = np.concatenate([point_idx, point_idx[crosses]])
            node = np.concatenate(
                [2 * node + (offset > 0), (2 * node + (offset <= 0))[crosses]]
            )
            axis_offsets = np.concatenate([axis_offsets, far_offsets[crosses]])
        return point_idx, node


def _local_knn(queries: pd.DataFrame, leaf_rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Return each query's ``k`` nearest leaf rows within its ``radius``, ordered by distance and then by name."""
    points = np.stack(queries["profile"])
    candidates = np.stack(leaf_rows["profile"])
    radius = queries["radius"].to_numpy()
    names = leaf_rows["geography"].to_numpy()
    kth = min(k, len(candidates)) - 1
    results = []
    for block in np.array_split(
        np.arange(len(points)),
        math.ceil(len(points) * len(candidates) / _DISTANCES_PER_BATCH),
    ):
        distances = np.sqrt(
            sum((x[:, None] - y) ** 2 for x, y in zip(points[block].T, candidates.T))
        )
        max_distance = np.minimum(np.partition(distances, kth)[:, kth], radius[block])
        row, column = np.nonzero(distances <= max_distance[:, None])
        results.append((block[row], distances[row, column], names[column]))
    columns = ["searcher", "distance", "neighbour"]
    matches = pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*results)))))
    return matches.sort_values(columns).groupby("searcher").head(k)


def _build_kd_tree(points: DataFrame, box_size: int) -> _KDTree:
    count = points.count()
    depth = min(math.ceil(math.log2(max(count / box_size, 1))), _MAX_DEPTH)
    if depth == 0:
        return _KDTree.halving(np.empty(0), depth)
    sample_size = min(_SAMPLES_PER_LEAF * 2**depth, MAX_SAMPLED_PROFILES // 2)
    sample = collect_table(
        points.sample(min(sample_size / count, 1.0), seed=0),
        "sampled profiles",
        MAX_SAMPLED_PROFILES,
    )
    return _KDTree.halving(np.stack(sample["profile"].to_numpy()), depth)


def _search_leaves(candidates: DataFrame, tree: _KDTree, k: int) -> DataFrame:
    """Return each distinct profile's ``k`` nearest candidates in every leaf that could contain a true neighbour."""

    def assign_leaves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(box=tree.home(np.stack(batch["profile"])))

    def route_queries(leaf_rows: pd.DataFrame) -> pd.DataFrame:
        queries = leaf_rows.loc[leaf_rows["twin"] == 1, ["profile"]].assign(
            radius=np.inf
        )
        if len(leaf_rows) >= k:
            queries["radius"] = (
                _local_knn(queries, leaf_rows, k)
                .groupby("searcher")["distance"]
                .max()
                .to_numpy()
            )
        query_idx, leaf_ids = tree.within(
            np.stack(queries["profile"]), queries["radius"].to_numpy()
        )
        return queries.iloc[query_idx].assign(visited=leaf_ids)

    def search_leaf(queries: pd.DataFrame, leaf_rows: pd.DataFrame) -> pd.DataFrame:
        if leaf_rows.empty:
            return pd.DataFrame()
        matches = _local_knn(queries, leaf_rows, k)
        return matches.assign(
            profile=queries["profile"].to_numpy()[matches["searcher"]]
        ).drop(columns="searcher")

    ship_package_to_executors(candidates.sparkSession)
    num_leaves = 2**tree.depth
    num_tasks = min(
        task_count_for_rows(
            candidates.sparkSession, num_leaves * LEAF_SIZE * _MATCHES_PER_PROFILE
        ),
        num_leaves,
    )
    assigned = candidates.mapInPandas(
        assign_leaves, "geography string, profile array<double>, twin int, box bigint"
    )
    by_leaf = assigned.repartition(num_tasks, "box").groupBy("box")
    routed_queries = by_leaf.applyInPandas(
        route_queries, "profile array<double>, radius double, visited bigint"
    )
    cogrouped = (
        routed_queries.repartition(num_tasks, "visited")
        .groupBy("visited")
        .cogroup(by_leaf)
    )
    return cogrouped.applyInPandas(
        search_leaf, "profile array<double>, neighbour string, distance double"
    )


def nearest_geographies(
    profiles: DataFrame, count: int = NUM_NEIGHBOURS, box_size: int = LEAF_SIZE
) -> DataFrame:
    """Return each geography's ``count`` nearest neighbours by Euclidean ``profile`` distance, breaking ties by name."""
    profiles = checkpoint(profiles.select("geography", "profile"))
    # Fetch one extra neighbour, because a geography can match itself. Duplicate profiles are queried only once, and
    # only the first k of them by name can appear in any result.
    k = count + 1
    name_window = Window.partitionBy("profile").orderBy("geography")
    candidates = checkpoint(
        profiles.withColumn("twin", row_number().over(name_window)).where(
            f"twin <= {k}"
        )
    )
    tree = _build_kd_tree(candidates.where("twin = 1").select("profile"), box_size)

    distance_window = Window.partitionBy("profile").orderBy("distance", "neighbour")
    nearest = (
        _search_leaves(candidates, tree, k)
        .withColumn("rank", row_number().over(distance_window))
        .where(f"rank <= {k}")
        .groupBy("profile")
        .agg(expr("sort_array(collect_list(struct(distance, neighbour))) AS nearest"))
    )
    neighbours_sql = (
        f"slice(filter(nearest, found -> found.neighbour <> geography), 1, {count})"
    )
    return (
        lookup_join(profiles, nearest, ["profile"])
        .selectExpr("geography", f"posexplode({neighbours_sql}) AS (index, found)")
        .selectExpr(
            "geography", "index + 1 AS position", "found.neighbour", "found.distance"
        )
    )
