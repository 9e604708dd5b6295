"""K-means clustering of states into blocs with similar lean histories.

A single k-means run often converges to a poor local optimum, so many restarts are run together: each pass over the data
either samples one more k-means++ centre or performs one Lloyd iteration for every restart. The best restart is then
refined until convergence. Sampling is seeded by profile hashes, so the result does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    expr,
    max_by,
    posexplode,
    shiftrightunsigned,
    size,
    xxhash64,
)

from pollweave.execution import checkpoint, collect_bounded, collect_table
from pollweave.functions.numbers import doubles
from pollweave.shipping import ship_package_to_executors

NUM_BLOCS = 6
NUM_RESTARTS = 256
_WARMUP_ITERATIONS = 5
_ROWS_PER_BATCH = 512
# Refinement stops once at most this fraction of states would be reassigned to another cluster.
_REASSIGNMENT_TOLERANCE = 0.005


@dataclass(frozen=True)
class BlocClustering:
    """K-means result.

    ``members`` has each row's ``cluster`` and ``distance`` to its centre. ``centres`` has one row per cluster.
    """

    members: DataFrame
    centres: DataFrame


def cluster_blocs(
    profiles: DataFrame, num_clusters: int = NUM_BLOCS, num_restarts: int = NUM_RESTARTS
) -> BlocClustering:
    """Cluster rows by their ``profile`` array. ``num_clusters`` is capped at the number of distinct profiles."""
    profiles = checkpoint(profiles)
    initial_centres = _select_initial_centres(profiles, num_clusters, num_restarts)
    centres = []
    cluster_sql = "int(NULL)"
    distance_sql = "double(NULL)"
    if initial_centres is not None:
        assignment_centres, centres = _refine_centres(profiles, initial_centres)
        cluster_sql = f"{_nearest_centre_sql(assignment_centres)}.cluster"
        distance_sql = (
            f"sqrt(array({', '.join(map(_squared_distance_sql, centres))})[cluster])"
        )
    members = profiles.selectExpr("*", f"{cluster_sql} AS cluster").selectExpr(
        "*", f"{distance_sql} AS distance"
    )
    centres_array = array(*map(doubles, centres)).cast("array<array<double>>")
    centres_df = profiles.sparkSession.range(1, numPartitions=1).select(
        posexplode(centres_array)
    )
    return BlocClustering(members.drop("profile"), centres_df.toDF("cluster", "centre"))


def _squared_distance_sql(centre: np.ndarray) -> str:
    return " + ".join(
        f"pow(profile[{dim}] - ({value!r}D), 2)"
        for dim, value in enumerate(centre.tolist())
    )


def _nearest_centre_sql(centres: np.ndarray) -> str:
    costs = map(_squared_distance_sql, centres)
    candidates = ", ".join(
        f"struct({cost} AS cost, {cluster_id} AS cluster)"
        for cluster_id, cost in enumerate(costs)
    )
    return f"array_min(array({candidates}))"


def _select_initial_centres(
    profiles: DataFrame, num_clusters: int, num_restarts: int
) -> np.ndarray | None:
    """Return the centres of the lowest-cost restart, or ``None`` for empty input. Ties go to the first restart."""
    profile_counts = profiles.groupBy("profile").agg(count("*").alias("copies"))
    profile_counts = checkpoint(
        profile_counts.withColumn("seed", shiftrightunsigned(xxhash64("profile"), 1))
    )
    num_distinct, num_dims = profile_counts.agg(
        count("*"), F.max(size("profile"))
    ).first()
    if not num_distinct:
        return None
    ship_package_to_executors(profiles.sparkSession)
    centres = np.empty((num_restarts, 0, num_dims))
    for _ in range(min(num_clusters, num_distinct)):
        centres = np.concatenate(
            [centres, _sample_centres(profile_counts, centres)[:, None]], axis=1
        )
    for _ in range(_WARMUP_ITERATIONS):
        centres, costs = _lloyd_step(profile_counts, centres)
    return centres[np.argmax(costs <= costs.min() * (1 + 1e-9) + 1e-9)]


def _iter_batch_distances(
    batches: Iterator[pa.RecordBatch], centres: np.ndarray
) -> Iterator[tuple]:
    """Yield ``(chunk, points, squared distances)`` in small chunks. Distances are indexed by point, restart and centre."""
    for chunk in (
        batch.slice(i, _ROWS_PER_BATCH)
        for batch in batches
        for i in range(0, len(batch), _ROWS_PER_BATCH)
    ):
        points = chunk["profile"].flatten().to_numpy().reshape(len(chunk), -1)
        yield chunk, points, sum(
            (coords[:, None, None] - centres[..., dim]) ** 2
            for dim, coords in enumerate(points.T)
        )


def _sample_centres(profile_counts: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Sample the next k-means++ centre for each restart, with probability proportional to each profile's cost.

    Uses weighted reservoir sampling: each weight is divided by an exponential variate and the largest key is selected.
    """
    num_restarts, num_centres, _ = centres.shape

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, points, costs in _iter_batch_distances(batches, centres):
            weights = chunk["copies"].to_numpy()[:, None] * (
                costs.min(axis=2) if num_centres else 1
            )
            variates = [
                np.random.default_rng([seed, num_centres]).exponential(1, num_restarts)
                for seed in chunk["seed"].tolist()
            ]
            keys = weights / variates
            candidates = list(points[keys.argmax(axis=0)])
            yield pa.record_batch(
                {
                    "run": np.arange(num_restarts),
                    "speed": keys.max(axis=0),
                    "profile": candidates,
                }
            )

    candidates_df = profile_counts.mapInArrow(
        sample_partition, "run long, speed double, profile array<double>"
    )
    samples = collect_bounded(
        candidates_df.groupBy("run").agg(max_by("profile", "speed")),
        "centres",
        num_restarts,
    )
    return np.array([profile for _, profile in sorted(samples)])


def _lloyd_step(
    profile_counts: DataFrame, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one Lloyd iteration per restart and return the updated centres and within-cluster sums of squares."""
    shape = (*centres.shape[:2], centres.shape[2] + 2)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for chunk, points, costs in _iter_batch_distances(batches, centres):
            is_nearest = costs.argmin(axis=2)[..., None] == np.arange(shape[1])
            weights = is_nearest * chunk["copies"].to_numpy()[:, None, None]
            sums += np.dstack(
                [
                    weights.sum(0),
                    (weights * costs).sum(0),
                    np.tensordot(weights, points, (0, 0)),
                ]
            )
        yield pa.record_batch({"entry": np.flatnonzero(sums), "part": sums[sums != 0]})

    sums_df = (
        profile_counts.mapInArrow(aggregate_partition, "entry long, part double")
        .groupBy("entry")
        .sum("part")
    )
    indices, values = (
        column.to_numpy()
        for column in collect_table(sums_df, "sums", int(np.prod(shape))).columns
    )
    sizes, costs, totals = np.split(
        np.bincount(indices, values, np.prod(shape)).reshape(shape), [1, 2], axis=2
    )
    means = np.where(sizes > 0, totals / np.maximum(sizes, 1), centres)
    return means, costs.sum(axis=(1, 2)) - (sizes * (means - centres) ** 2).sum(
        axis=(1, 2)
    )


def _refine_centres(
    profiles: DataFrame, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd iterations until convergence, which is guaranteed because each iteration lowers the cost.

    Returns the centres used to assign rows to clusters, and the means of those clusters.
    """
    mean_sql = f"array({', '.join(f'avg(profile[{dim}])' for dim in range(centres.shape[1]))}) AS mean"
    agg_exprs = [
        mean_sql,
        "count(*) AS size",
        "count_if(moved) AS moved",
        "max(struct(near.cost, profile)) AS farthest",
    ]
    prev_centres = None
    while True:
        moved_sql = (
            "true"
            if prev_centres is None
            else f"near.cluster <> {_nearest_centre_sql(prev_centres)}.cluster"
        )
        assigned = profiles.selectExpr(
            "profile", f"{_nearest_centre_sql(centres)} AS near"
        ).selectExpr("*", f"{moved_sql} AS moved")
        clusters = collect_bounded(
            assigned.groupBy("near.cluster").agg(*map(expr, agg_exprs)), "clusters"
        )
        all_nonempty = len(clusters) == len(centres)
        if all_nonempty and sum(
            row.moved for row in clusters
        ) <= _REASSIGNMENT_TOLERANCE * sum(row.size for row in clusters):
            return prev_centres, centres
        # Reinitialise empty clusters with the profile farthest from its assigned centre.
        means = np.tile(
            max(row.farthest for row in clusters).profile, (len(centres), 1)
        )
        means[[row.cluster for row in clusters]] = [row.mean for row in clusters]
        if all_nonempty and np.allclose(means, centres, rtol=0, atol=1e-12):
            return centres, means
        prev_centres, centres = centres, means
