"""Tests for embedding deduplication against brute-force all-pairs cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from pollweave.llm import binary_codes, embedding_dedup, queries
from pollweave.llm.binary_codes import CrossPolytopeLSH, l2_normalize
from pollweave.llm.embedding_dedup import (
    MatchConfig,
    drop_near_duplicate_embeddings,
    cluster_embeddings,
)
from tests.llm.support import collect_by_id, table, with_conflicting_columns
from tests.support import INF, NAN, assert_same_rows, collect_rows

SCHEMA = "vec_id long, embedding array<double>"
HIGH_RECALL_OPTIONS = {"recall": 0.999999, "deviations": 5.0}


def make_vectors_df(spark, vectors: np.ndarray):
    return spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    )


def sample_vectors_at_cosine(
    rng: np.random.Generator, unit_vectors: np.ndarray, cosine
) -> np.ndarray:
    """For each unit vector, sample a random unit vector with exactly the given cosine similarity to it."""
    noise = rng.standard_normal(unit_vectors.shape)
    cosine = np.reshape(cosine, (-1, 1))
    orthogonal = l2_normalize(
        noise - unit_vectors * np.vecdot(noise, unit_vectors)[:, None]
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def sample_vectors_at_angles(
    rng: np.random.Generator, centre: np.ndarray, degrees: np.ndarray
) -> np.ndarray:
    return sample_vectors_at_cosine(
        rng, np.tile(centre, (len(degrees), 1)), np.cos(np.radians(degrees))
    )


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    labels = np.arange(len(vectors))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, len(labels)).min(axis=1), labels
    ):
        labels = new_labels
    rows = enumerate(zip((adjacency.sum(axis=1) - 1).tolist(), labels.tolist()))
    return [
        (vec_id, n_links, component, vec_id == component)
        for vec_id, (n_links, component) in rows
    ]


def test_dense_clusters_boundaries_and_oversized_buckets_count_each_link_once(
    spark, either_join
):
    rng = np.random.default_rng(0)
    background = l2_normalize(rng.standard_normal((200, 48)))
    neighbour = sample_vectors_at_angles(rng, background[0], np.array([25]))[0]
    arc = np.radians(np.arange(0, 170, 9))
    groups = [
        sample_vectors_at_angles(rng, background[0], rng.uniform(0, 4, 120)),
        sample_vectors_at_angles(rng, neighbour, rng.uniform(0, 4, 80)),
        sample_vectors_at_angles(rng, background[0], rng.uniform(20, 32, 60)),
        sample_vectors_at_angles(rng, background[1], rng.uniform(16, 20, 90)),
        np.tile(background[2], (70, 1)),
        np.pad(np.stack([np.cos(arc), np.sin(arc)], axis=1), ((0, 0), (0, 46))),
    ]
    vectors = rng.permutation(np.concatenate([background, *groups]))
    vectors *= rng.uniform(0.1, 10, (len(vectors), 1))
    result_df = cluster_embeddings(
        make_vectors_df(spark, vectors),
        MatchConfig(tile_rows=40, crowd_size=8, **HIGH_RECALL_OPTIONS),
    )
    assert_same_rows(result_df, brute_force_dedup(vectors))


def test_high_recall_just_above_threshold_and_no_false_positives_just_below(spark):
    rng = np.random.default_rng(1)
    unit_vectors = l2_normalize(rng.standard_normal((2000, 64)))
    vectors = np.concatenate(
        [
            unit_vectors,
            sample_vectors_at_cosine(
                rng, unit_vectors, np.repeat([0.90001, 0.89999], 1000)
            ),
        ]
    ).astype(np.float32)
    results = collect_by_id(
        cluster_embeddings(make_vectors_df(spark, vectors)), "vec_id"
    )
    links = [results[vec_id]["n_links"] for vec_id in range(4000)]
    true_links = [row[1] for row in brute_force_dedup(vectors)]
    assert (
        np.less_equal(links, true_links).all()
        and sum(links) >= 0.96 * sum(true_links) == 0.96 * 2000
    )


def test_large_dense_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    original_compare = embedding_dedup._compared
    comparison_counts = []

    def counting_compare(tiles_df, *args):
        comparison_counts.append(
            tiles_df.groupBy("tile").count().selectExpr("sum(count * count)").first()[0]
        )
        return original_compare(tiles_df, *args)

    monkeypatch.setattr(embedding_dedup, "_compared", counting_compare)
    rng = np.random.default_rng(2)
    background = l2_normalize(rng.standard_normal((20_001, 64)))
    vectors = np.concatenate(
        [
            sample_vectors_at_angles(rng, background[0], rng.uniform(0, 6, 10_000)),
            background[1:],
        ]
    )
    expected = [(n, 9999, 0, n == 0) for n in range(10_000)] + [
        (n, 0, n, True) for n in range(10_000, 30_000)
    ]
    assert_same_rows(cluster_embeddings(make_vectors_df(spark, vectors)), expected)
    assert sum(comparison_counts) < 0.02 * 10_000**2


def test_edge_case_vectors_ties_and_duplicate_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [3.0, None],
        [3.0, NAN],
        [INF, 4.0],
        [INF, 4.0],
    ]
    rows = [
        (1, [3.0, 4.0]),
        (1, [3.0, 4.0]),
        (2, [-1.0, 0.0]),
        (2, [0.0, 1e300]),
        (3, [3.0, 4.0, 0.0]),
    ]
    rows += [
        (4, [-1e-320]),
        (5, [-2.0]),
        (None, [3.0, 4.0]),
        *enumerate(invalid_vectors, 10),
    ]
    input_df = with_conflicting_columns(
        table(spark, rows, SCHEMA), "unit", "code", "kept"
    )
    config = MatchConfig(0.8, **HIGH_RECALL_OPTIONS)
    expected = [(1, 1, 1, True), (2, 1, 1, False), (4, 1, 4, True), (5, 1, 4, False)]
    assert_same_rows(
        cluster_embeddings(input_df, config),
        expected + [(n, 0, n, True) for n in (3, *range(10, 18))],
    )
    deduped_df = drop_near_duplicate_embeddings(input_df, config)
    assert deduped_df.columns == input_df.columns and sorted(
        collect_by_id(deduped_df, "vec_id")
    ) == [1, 3, 4, *range(10, 18)]


def test_empty_input(spark):
    assert cluster_embeddings(table(spark, [], SCHEMA)).count() == 0


@pytest.mark.parametrize("cosine", [0.0, 0.5, 0.9])
def test_estimates_are_unbiased_over_rotations(cosine):
    pair = np.pad([[1.0, 0.0], [cosine, math.sqrt(1 - cosine**2)]], ((0, 0), (0, 62)))
    codes = (binary_codes.encode(pair, seed) for seed in range(600))
    estimates = [
        binary_codes.estimates(pair_codes[:1], pair_codes[1:]).item()
        for pair_codes in codes
    ]
    assert abs(np.mean(estimates) - cosine) < 3.5 * np.std(estimates) / math.sqrt(600)


@pytest.mark.parametrize("dimension", [20, 64, 300])
def test_confidence_bounds_keep_similar_pairs_and_prune_nearly_all_others(dimension):
    rng = np.random.default_rng(dimension)
    unit_vectors = l2_normalize(rng.standard_normal((1000, dimension)))
    radii = np.full(1000, math.acos(0.9) / 2)
    left, right = (
        binary_codes.encode(side, 0)
        for side in (unit_vectors, sample_vectors_at_cosine(rng, unit_vectors, 0.9))
    )
    left_idx, right_idx = binary_codes.find_candidate_pairs(
        left, right, radii, radii, deviations=3
    )
    assert (left_idx == right_idx).sum() >= 997 and (left_idx != right_idx).sum() < 1000


@pytest.mark.parametrize("bits", [7, 17, 28])
def test_lsh_uses_enough_tables_to_maintain_recall_as_bits_increase(bits):
    rng = np.random.default_rng(bits)
    lsh = CrossPolytopeLSH.for_recall(bits, 0.9, 0.98, seed=0)
    unit_vectors = l2_normalize(rng.standard_normal((2000, 64)))
    neighbours = sample_vectors_at_cosine(rng, unit_vectors, 0.9)
    collisions = [
        lsh.of(unit_vectors, table_idx) == lsh.of(neighbours, table_idx)
        for table_idx in range(lsh.tables)
    ]
    assert np.any(collisions, axis=0).mean() >= 0.96


def test_query_matches_brute_force(spark, small_dir):
    rows = sorted(
        collect_rows(
            queries.read(spark, small_dir, "embeddings").select("vec_id", "embedding")
        )
    )
    expected = brute_force_dedup(np.array([embedding for _, embedding in rows]))
    assert_same_rows(queries.near_duplicate_embeddings(spark, small_dir), expected)
