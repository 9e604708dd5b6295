"""Near-duplicate detection for embeddings, using binary codes to select the pairs that need an exact cosine.

1. Each vector gets a binary code and a bucket (``cell``) in each LSH table (:mod:`pollweave.llm.binary_codes`).
2. Many vectors in one fine-grained bucket form a *dense cluster*: those so close to their centroid that the triangle
   inequality guarantees they all match. A cluster is a single row, with a centroid and radius, in its members' buckets.
3. Only codes are shuffled into the buckets, and oversized buckets are split into tiles. Similarity estimates and their
   confidence bounds prune nearly all pairs; only vectors in the remaining pairs are fetched and compared exactly.
4. A vector or cluster that may match only some members of a cluster is compared with its members, tile by tile.

Tasks emit link counts and a spanning forest, never the full list of pairs. A pair is counted only in the first table
where it collides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    posexplode,
)

from pollweave.execution import checkpoint, observed_checkpoint
from pollweave.llm import binary_codes
from pollweave.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from pollweave.llm.binary_codes import DIGIT_BITS, CrossPolytopeLSH, l2_normalize
from pollweave.llm.components import connected_components, local_connected_components
from pollweave.llm.corpus import quoted_columns, deduplicate_by_key
from pollweave.llm.sieve import sparse_join
from pollweave.operators.joins import lookup_join, checkpoint_with_size
from pollweave.shipping import ship_package_to_executors

# Fraction of the threshold angle. Below 0.5 so that clusters formed from one group of duplicates also fully match.
_CLUSTER_RADIUS = 0.4
# Recovering a near-zero angle from its cosine loses about half the significant digits.
_ANGLE_EPSILON = 1e-6
_COMPONENTS_PER_BATCH = 1 << 20
# The bucket count is chosen so that the average bucket holds at most this many vectors.
_ROWS_PER_BUCKET = 1024
# A row adds ``links`` to ``node`` and puts its ``unit`` (cluster id, or vector id if unclustered) in the same component
# as ``other``. Rows with a ``verdict`` instead say that the unit matches ``all`` or possibly ``some`` of cluster ``other``.
_COMPARISON_SCHEMA = pa.schema(
    dict.fromkeys(("node", "links", "unit", "other"), pa.int64())
    | {"verdict": pa.string()}
)
_COMPARISON_DDL = "node long, links long, unit long, other long, verdict string"


@dataclass(frozen=True)
class MatchConfig:
    """Near-duplicate search settings. Vectors match only if their cosine similarity is at least ``min_cosine``.

    A pair exactly at the threshold shares a bucket with probability ``recall``, and is then compared unless its estimate
    is off by more than ``deviations`` standard deviations; closer pairs are missed far less often. ``tile_rows`` is the
    approximate maximum number of vectors per task, and ``crowd_size`` is the bucket size needed to form a dense cluster.
    Neither causes missed matches.
    """

    min_cosine: float = 0.9
    recall: float = 0.98
    deviations: float = 3.0
    tile_rows: int = 2048
    crowd_size: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.min_cosine < 1 and 0 < self.recall < 1):
            raise ValueError("min_cosine and recall must lie strictly between 0 and 1")

    @property
    def angle(self) -> float:
        return math.acos(self.min_cosine)


def cluster_embeddings(
    embeddings: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Group near-duplicate ``embedding`` vectors into connected components by double-precision cosine similarity.

    Returns one row per ``vec_id`` with ``n_links`` (its number of matches), ``component_id`` (the lowest id in its
    component) and ``kept`` (whether it has that id). The threshold is inclusive. Vectors that are null, empty or zero, or
    contain a null or non-finite value, never match, nor do vectors of different lengths. Rows with a null id are dropped,
    duplicate ids keep the greatest vector, and other columns are ignored. An empty input gives an empty result.
    """
    ship_package_to_executors(embeddings.sparkSession)
    vectors = deduplicate_by_key(
        embeddings.select(col("vec_id").cast("long").alias("vec_id"), "embedding"),
        "vec_id",
    )
    bits = max(DIGIT_BITS, (vectors.count() // _ROWS_PER_BUCKET).bit_length())
    lsh = CrossPolytopeLSH.for_recall(
        bits, matching.min_cosine, matching.recall, matching.seed
    )
    encoded = checkpoint(_encode_vectors(vectors, lsh))
    members, clusters = _build_dense_clusters(vectors, encoded, matching)

    tiles = _assign_tiles(_entries(encoded, members, clusters, lsh), matching.tile_rows)
    schema = "vec_id long, radius double, table int, tile long, side int"
    candidates = checkpoint(
        tiles.groupBy("tile").applyInArrow(
            lambda tile: _filter_candidates(tile, matching), schema
        )
    )
    fetched = sparse_join(
        vectors, candidates.filter("radius IS NULL").drop("radius"), ["vec_id"], "inner"
    )
    centroids = candidates.filter("radius IS NOT NULL").join(
        clusters.select("vec_id", "centre"), "vec_id"
    )
    comparisons = checkpoint(
        _compared(
            fetched.unionByName(centroids, allowMissingColumns=True), matching, lsh
        )
    )

    # If rounding makes two tables disagree, max() picks "some", which is the conservative result.
    verdicts = (
        comparisons.filter("verdict IS NOT NULL")
        .groupBy("unit", "other")
        .agg(F.max("verdict").alias("verdict"))
    )
    verdicts, metrics = observed_checkpoint(
        verdicts, unsettled=count_if(col("verdict") == "some")
    )
    comparisons = comparisons.filter("verdict IS NULL")
    if metrics["unsettled"]:
        boundary_tiles = _build_boundary_tiles(
            verdicts.filter("verdict = 'some'"),
            vectors,
            members,
            clusters,
            matching.tile_rows,
        )
        comparisons = comparisons.union(
            checkpoint(_compared(boundary_tiles, matching, lsh))
        )
    return _assign_components(
        vectors, members, clusters, comparisons, verdicts.filter("verdict = 'all'")
    )


def drop_near_duplicate_embeddings(
    embeddings: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Keep the row with the lowest ``vec_id`` in each connected component, with all columns unchanged."""
    other_columns = [
        column
        for name, column in zip(embeddings.columns, quoted_columns(embeddings))
        if name != "embedding"
    ]
    unique = deduplicate_by_key(
        embeddings.select("embedding", *other_columns), "vec_id"
    )
    duplicate_ids = (
        cluster_embeddings(embeddings, matching).filter("NOT kept").select("vec_id")
    )
    return sparse_join(unique, duplicate_ids, ["vec_id"], "left_anti").select(
        *quoted_columns(embeddings)
    )


def _iter_valid_vectors(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and matrix of the finite, non-zero vectors, in bounded chunks of equal-length vectors."""
    lengths = pc.list_value_length(embeddings).fill_null(0).to_numpy()
    starts = embeddings.offsets.to_numpy()
    values = embeddings.values.to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]).tolist():
        same_length = np.flatnonzero(lengths == length)
        for rows in np.array_split(
            same_length, math.ceil(len(same_length) * length / _COMPONENTS_PER_BATCH)
        ):
            matrix = (
                values[concat_ranges(starts[rows], lengths[rows])]
                .reshape(-1, length)
                .astype(np.float64)
            )
            if (is_valid := np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)).any():
                yield rows[is_valid], matrix[is_valid]


def _encode_vectors(vectors: DataFrame, cells: CrossPolytopeLSH) -> DataFrame:
    """Compute each valid vector's ``code``, LSH buckets (``cells``) and ``spot``, a bucket too fine for chance collisions."""
    fine_lsh = CrossPolytopeLSH(cells.bits + 2 * DIGIT_BITS, 1, cells.seed)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in _iter_valid_vectors(batch[1]):
                normalized, offsets = l2_normalize(matrix), np.arange(len(rows) + 1)
                buckets = np.stack(
                    [cells.of(normalized, table) for table in range(cells.tables)],
                    axis=1,
                )
                codes = to_binary_array(
                    binary_codes.encode(normalized, cells.seed), offsets
                )
                bucket_lists = pa.ListArray.from_arrays(
                    offsets * cells.tables, buckets.ravel()
                )
                bucket_columns = {
                    "cells": bucket_lists,
                    "spot": fine_lsh.of(normalized, 0),
                }
                yield pa.record_batch(
                    {"vec_id": batch[0].take(rows), "code": codes, **bucket_columns}
                )

    return vectors.mapInArrow(
        encode_batches, "vec_id long, code binary, cells array<long>, spot long"
    )


def _build_dense_clusters(
    vectors: DataFrame, encoded: DataFrame, matching: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each member's cluster id (``unit``), and each cluster's id (``vec_id``), ``centre``, ``radius`` and ``size``."""

    @arrow_udf("array<double>")
    def normalize(embeddings: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(pc.list_value_length(embeddings).to_numpy())
        values = np.zeros(offsets[-1])
        for rows, matrix in _iter_valid_vectors(embeddings):
            values[offsets[rows, None] + np.arange(matrix.shape[1])] = l2_normalize(
                matrix
            )
        return pa.ListArray.from_arrays(offsets, values)

    dense_buckets = (
        encoded.groupBy("spot")
        .count()
        .filter(col("count") >= matching.crowd_size)
        .select("spot")
    )
    dense_ids = lookup_join(
        encoded.select("vec_id", "spot"), dense_buckets, ["spot"], "left_semi"
    )
    fetched = sparse_join(vectors, dense_ids, ["vec_id"], "inner")
    normalized = checkpoint(
        fetched.select("vec_id", "spot", normalize("embedding").alias("direction"))
    )
    by_axis = normalized.select(
        "spot", posexplode("direction").alias("axis", "value")
    ).groupBy("spot", "axis")
    means = by_axis.agg(avg("value").alias("value")).groupBy("spot")
    centroid_exprs = (
        "sort_array(collect_list(struct(axis, value))).value AS centre",
        "sqrt(sum(value * value)) AS length",
    )
    centroids = checkpoint_with_size(
        means.agg(*map(expr, centroid_exprs)).filter("length > 0")
    )

    dot_product = "aggregate(zip_with(direction, centre, (x, y) -> x * y), 0D, (total, x) -> total + x)"
    with_centroid = lookup_join(normalized, centroids, ["spot"], "inner")
    angles = checkpoint(
        with_centroid.selectExpr(
            "vec_id", "spot", f"acos(least({dot_product} / length, 1)) AS angle"
        )
    )
    within_radius = angles.filter(
        col("angle") + _ANGLE_EPSILON <= _CLUSTER_RADIUS * matching.angle
    )
    radius = (F.max("angle") + _ANGLE_EPSILON).alias("radius")
    clusters = within_radius.groupBy("spot").agg(
        F.min("vec_id").alias("vec_id"), count("*").alias("size"), radius
    )
    clusters = checkpoint(clusters.join(centroids.drop("length"), "spot"))
    members = lookup_join(
        within_radius, clusters.selectExpr("spot", "vec_id AS unit"), ["spot"], "inner"
    )
    return checkpoint_with_size(members.select("vec_id", "unit")), clusters.drop("spot")


def _entries(
    encoded: DataFrame, members: DataFrame, clusters: DataFrame, cells: CrossPolytopeLSH
) -> DataFrame:
    """Return one row per ``table`` and ``cell`` for each unclustered vector, and for each cluster with a member there."""
    buckets = posexplode("cells").alias("table", "cell")
    unclustered = lookup_join(encoded, members, ["vec_id"], "left_anti").select(
        "vec_id", "code", buckets
    )
    cluster_buckets = lookup_join(encoded, members, ["vec_id"], "inner").select(
        col("unit").alias("vec_id"), buckets
    )
    centroid_codes = _encode_vectors(clusters.select("vec_id", "centre"), cells).select(
        "vec_id", "code"
    )
    cluster_rows = cluster_buckets.distinct().join(
        centroid_codes.join(clusters.select("vec_id", "radius"), "vec_id"), "vec_id"
    )
    return unclustered.unionByName(checkpoint(cluster_rows), allowMissingColumns=True)


def _assign_tiles(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Assign one ``tile`` per bucket. Oversized buckets get one per pair of blocks, with each block on its own ``side``."""
    oversized = entries.groupBy("cell").count().filter(col("count") > tile_rows)
    with_blocks = lookup_join(
        entries,
        oversized.selectExpr("cell", f"ceil(2 * count / {tile_rows}) AS blocks"),
        ["cell"],
    )
    replicated = with_blocks.fillna(1, ["blocks"]).selectExpr(
        "*",
        "pmod(xxhash64(vec_id), blocks) AS own",
        "explode(sequence(0, blocks - 1)) AS opposite",
    )
    tile = "xxhash64(cell, least(own, opposite), greatest(own, opposite)) AS tile"
    return replicated.selectExpr(
        "vec_id", "code", "radius", "table", tile, "int(sign(own - opposite)) AS side"
    )


def _build_boundary_tiles(
    unsettled: DataFrame,
    vectors: DataFrame,
    members: DataFrame,
    clusters: DataFrame,
    tile_rows: int,
) -> DataFrame:
    """Build tiles pairing each block of a cluster's members with each block of vectors that may match only some of them."""
    probe_units = lookup_join(
        unsettled, clusters.selectExpr("vec_id AS unit", "size"), ["unit"]
    )
    probe_counts = probe_units.groupBy("other").agg(
        expr("sum(coalesce(size, 1)) AS visitors")
    )
    blocks = probe_counts.join(
        clusters.selectExpr("vec_id AS other", "size"), "other"
    ).selectExpr(
        "other",
        f"ceil(2 * visitors / {tile_rows}) AS visitor_blocks",
        f"ceil(2 * size / {tile_rows}) AS host_blocks",
    )
    unclustered = probe_units.filter("size IS NULL").selectExpr(
        "unit", "unit AS vec_id", "other"
    )
    probes = lookup_join(
        members, unsettled.select("unit", "other"), ["unit"], "inner"
    ).unionByName(unclustered)
    both_sides = probes.withColumn("side", lit(-1)).unionByName(
        members.selectExpr("*", "unit AS other", "1 AS side")
    )
    replicated = (
        lookup_join(both_sides, blocks, ["other"], "inner")
        .join(vectors, "vec_id")
        .selectExpr(
            "*",
            "pmod(xxhash64(vec_id), IF(side < 0, visitor_blocks, host_blocks)) AS own",
            "explode(sequence(0, IF(side < 0, host_blocks, visitor_blocks) - 1)) AS opposite",
        )
    )
    tile = "xxhash64(other, IF(side < 0, own, opposite), IF(side < 0, opposite, own)) AS tile"
    return replicated.selectExpr(
        "vec_id", "unit", "embedding", "0 AS table", tile, "side"
    )


def _compared(
    tiles: DataFrame, matching: MatchConfig, cells: CrossPolytopeLSH
) -> DataFrame:
    defaults = {
        "unit": "vec_id",
        "radius": "double(NULL)",
        "centre": "CAST(NULL AS array<double>)",
    }
    with_defaults = tiles.withColumns(
        {
            name: expr(value)
            for name, value in defaults.items()
            if name not in tiles.columns
        }
    )
    return with_defaults.groupBy("tile").applyInArrow(
        lambda tile: _compare_tile(tile, matching, cells), _COMPARISON_DDL
    )


def _tile_candidate_pairs(
    tile: pa.Table, codes: np.ndarray, matching: MatchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of pairs the codes cannot prune. Side 0 is self-joined; other rows pair across sides."""
    sides = tile["side"].to_numpy()
    radii = matching.angle / 2 + tile["radius"].fill_null(0).to_numpy()
    left = np.flatnonzero(sides <= 0)
    right = np.flatnonzero(sides >= 0)
    if not len(left) or not len(right):
        return left[:0], right[:0]
    pairs = binary_codes.find_candidate_pairs(
        codes[left], codes[right], radii[left], radii[right], matching.deviations
    )
    first, second = left[pairs[0]], right[pairs[1]]
    is_canonical = (sides[first] != 0) | (first < second)
    return first[is_canonical], second[is_canonical]


def _filter_candidates(tile: pa.Table, matching: MatchConfig) -> pa.Table:
    pairs = _tile_candidate_pairs(
        tile, binary_codes.from_bytes(tile["code"].to_pylist()), matching
    )
    return tile.drop_columns("code").filter(
        np.bincount(np.concatenate(pairs), minlength=len(tile)) > 0
    )


def _compare_tile(
    tile: pa.Table, matching: MatchConfig, cells: CrossPolytopeLSH
) -> pa.Table:
    tile = tile.sort_by("unit")
    points = pc.coalesce(tile["centre"], tile["embedding"].cast(tile["centre"].type))
    vectors = binary_codes.rescale_vectors(
        pc.list_flatten(points).to_numpy().reshape(len(tile), -1)
    )
    normalized = l2_normalize(vectors)
    is_cluster = tile["radius"].is_valid().to_numpy()
    first, second = _tile_candidate_pairs(
        tile, binary_codes.encode(normalized, cells.seed), matching
    )

    has_cluster = is_cluster[first] | is_cluster[second]
    verdicts = _classify_cluster_pairs(
        tile, vectors, first[has_cluster], second[has_cluster], matching.angle
    )
    first = first[~has_cluster]
    second = second[~has_cluster]
    for table in range(tile["table"][0].as_py()):
        earlier_buckets = cells.of(normalized, table)
        no_collision = earlier_buckets[first] != earlier_buckets[second]
        first = first[no_collision]
        second = second[no_collision]
    is_match = _cosine_similarities(vectors, first, second) >= matching.min_cosine
    first = first[is_match]
    second = second[is_match]
    units = tile["unit"].to_numpy()

    links = np.bincount(np.concatenate([first, second]), minlength=len(tile))
    roots = units[local_connected_components(len(tile), first, second)]
    forest = pa.table(
        [tile["vec_id"], links, units, roots, pa.nulls(len(tile), pa.string())],
        schema=_COMPARISON_SCHEMA,
    )
    return pa.concat_tables([forest.filter(links > 0), verdicts])


def _cosine_similarities(
    vectors: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1)
    dot_products = np.empty(len(first))
    chunk_size = max(1, _COMPONENTS_PER_BATCH // vectors.shape[1])
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(first), chunk_size)
    ):
        dot_products[chunk] = np.vecdot(vectors[first[chunk]], vectors[second[chunk]])
    return dot_products / (norms[first] * norms[second])


def _classify_cluster_pairs(
    tile: pa.Table,
    vectors: np.ndarray,
    first: np.ndarray,
    second: np.ndarray,
    limit: float,
) -> pa.Table:
    """Classify pairs involving a cluster using the triangle inequality. For two clusters, ``other`` is the higher id."""
    ids = tile["vec_id"].to_numpy()
    radii = tile["radius"].fill_null(0).to_numpy()
    angles = np.arccos(np.clip(_cosine_similarities(vectors, first, second), -1, 1))
    margin = radii[first] + radii[second]
    swap = (radii[second] == 0) | ((radii[first] > 0) & (ids[first] > ids[second]))
    unit = ids[np.where(swap, second, first)]
    other = ids[np.where(swap, first, second)]
    verdict = np.where(angles + margin <= limit, "all", "some")
    nulls = pa.nulls(len(first), pa.int64())
    return pa.table(
        [nulls, nulls, unit, other, verdict], schema=_COMPARISON_SCHEMA
    ).filter(angles - margin <= limit)


def _assign_components(
    vectors: DataFrame,
    members: DataFrame,
    clusters: DataFrame,
    forest: DataFrame,
    full_matches: DataFrame,
) -> DataFrame:
    """Assign component ids and sum each vector's links: direct, via its unit's ``full_matches``, and within its cluster."""
    unit_pairs = (
        forest.select("unit", "other")
        .union(full_matches.select("unit", "other"))
        .filter("unit <> other")
    )
    edges = unit_pairs.selectExpr(
        "greatest(unit, other) AS node", "least(unit, other) AS parent"
    )
    neighbors = full_matches.select("unit", "other").union(
        full_matches.select("other", "unit")
    )
    neighbor_sizes = lookup_join(
        neighbors, clusters.selectExpr("vec_id AS other", "size"), ["other"]
    )
    unit_rows = (
        connected_components(edges)
        .selectExpr("node AS unit", "component", "0L AS links")
        .union(neighbor_sizes.selectExpr("unit", "NULL", "coalesce(size, 1)"))
        .union(clusters.selectExpr("vec_id", "NULL", "size - 1"))
    )
    unit_stats = unit_rows.groupBy("unit").agg(
        F.min("component").alias("component"), F.sum("links").alias("shared")
    )
    vector_rows = (
        members.selectExpr("vec_id", "unit", "0L AS links")
        .union(vectors.selectExpr("vec_id", "NULL", "0"))
        .union(forest.selectExpr("node", "NULL", "links"))
    )
    vector_stats = vector_rows.groupBy("vec_id").agg(
        expr("coalesce(min(unit), vec_id) AS unit"), F.sum("links").alias("links")
    )
    return lookup_join(vector_stats, unit_stats, ["unit"]).selectExpr(
        "vec_id",
        "links + zeroifnull(shared) AS n_links",
        "coalesce(component, unit) AS component_id",
        "vec_id = coalesce(component, unit) AS kept",
    )
