"""Tests for the metric-space Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import math
import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from pollweave.llm import core_growth, jaccard_join, queries, shingles, voronoi
from pollweave.llm.components import connected_components, local_connected_components
from pollweave.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def brute_force_jaccard_join(
    rows, shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
    link_counts, components = dict.fromkeys(shingle_sets, 0), {
        doc_id: {doc_id} for doc_id in shingle_sets
    }
    for (x, left), (y, right) in combinations(shingle_sets.items(), 2):
        if left and 100 * (overlap := len(left & right)) >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            link_counts[x], link_counts[y] = link_counts[x] + 1, link_counts[y] + 1
            components |= dict.fromkeys(merged := components[x] | components[y], merged)
    return [
        (doc_id, len(doc_shingles), min(components[doc_id]), link_counts[doc_id])
        for doc_id, doc_shingles in shingle_sets.items()
    ]


def make_sliding_windows(
    seed: int, count: int, window_size: int, step: int
) -> list[str]:
    """Return sliding windows over one text. Adjacent windows are similar; the first and last do not overlap."""
    source = generate_text(seed, window_size + count * step).split()
    return [" ".join(source[i * step : i * step + window_size]) for i in range(count)]


def test_duplicates_similarity_chains_and_edge_case_texts(
    spark, either_join, monkeypatch
):
    monkeypatch.setattr(shingles, "_SAMPLED_SHARE", 0.5)
    base = generate_text(1, 120)
    long_text = generate_text(2, 60_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "two words",
        "ONE",
        base.upper(),
        *[base] * 30,
        long_text,
        apply_random_edits(long_text, 0, 500),
    ]
    texts += [
        apply_random_edits(base, seed, seed % 5) for seed in range(40)
    ] + make_sliding_windows(3, 40, 60, 3)
    texts += [f"{base} {generate_text(seed, 4 * seed)}" for seed in range(30)]
    random.Random(0).shuffle(texts)
    rows = [(2**40 * (i - 50), text) for i, text in enumerate(texts)]
    assert_same_rows(
        cluster_by_jaccard(with_conflicting_columns(table(spark, rows)), 4, 85),
        brute_force_jaccard_join(rows, 4, 85),
    )


@pytest.mark.parametrize(
    ("partitions", "sampled"), [(1, 1.0), (2, 0.0), (3, 0.0), (4, 1.0)]
)
def test_splitting_and_tiling_oversized_regions_counts_each_link_once(
    spark, monkeypatch, partitions, sampled
):
    monkeypatch.setattr(shingles, "_SAMPLED_SHARE", sampled)
    # The first text contains every passage, so it is the leader for their shingles and all groups land in its region.
    passages = [generate_text(seed, 90) for seed in range(4)]
    texts = [
        " ".join(passages),
        *(
            apply_random_edits(passages[seed % 4], seed, seed % 3)
            for seed in range(160)
        ),
    ]
    with patch.object(
        jaccard_join, "_with_cells", wraps=jaccard_join._with_cells
    ) as split_spy:
        result_df = cluster_by_jaccard(
            make_documents_df(spark, texts).repartition(partitions),
            5,
            80,
            region_capacity=12,
        )
    assert split_spy.call_count >= 2
    assert_same_rows(result_df, brute_force_jaccard_join(enumerate(texts), 5, 80))


@pytest.mark.parametrize("count_links", [True, False])
def test_dense_cores_and_their_boundaries_count_each_link_once(spark, count_links):
    base = generate_text(0, 200)
    texts = [apply_random_edits(base, seed, 1) for seed in range(120)] + [
        apply_random_edits(base, 200 + n, 2 + n % 7) for n in range(35)
    ]
    # Increasingly long suffixes form a similarity chain that starts in the core and extends past its boundary.
    texts += [f"{base} {generate_text(1, 9 * step)}" for step in range(1, 16)] + texts[
        :10
    ]
    random.Random(0).shuffle(texts)
    result_df = cluster_by_jaccard(
        make_documents_df(spark, texts),
        4,
        85,
        region_capacity=20,
        count_links=count_links,
    )
    assert_same_rows(
        result_df,
        [
            row[: 3 + count_links]
            for row in brute_force_jaccard_join(enumerate(texts), 4, 85)
        ],
    )


@pytest.mark.parametrize(("words", "count_links"), [(300, True), (100, False)])
def test_dense_cluster_of_near_duplicates_avoids_all_pairs_comparison(
    spark, monkeypatch, words, count_links
):
    original_split = jaccard_join._split_until_small
    row_counts = []

    def counting_split(*args):
        small_regions_df, cores = original_split(*args)
        row_counts.append(small_regions_df.count())
        return small_regions_df, cores

    monkeypatch.setattr(jaccard_join, "_split_until_small", counting_split)
    texts = [
        apply_random_edits(generate_text(0, words), seed, 1) for seed in range(2000)
    ]
    result_df = cluster_by_jaccard(
        make_documents_df(spark, texts),
        5,
        80,
        region_capacity=50,
        count_links=count_links,
    )
    assert_same_rows(
        result_df,
        [(doc_id, words - 4, 0, 1999)[: 3 + count_links] for doc_id in range(2000)],
    )
    # Tiling would replicate every text 80 times.
    assert row_counts[0] <= len(texts)


def test_rows_compared_scale_linearly_when_clustering_a_loose_group(spark, monkeypatch):
    original_split = jaccard_join._split_until_small
    original_visits = core_growth._visits
    row_counts = []

    def record_row_count(df):
        row_counts[-1] += df.count()
        return df

    def counting_split(*args):
        small_regions_df, cores = original_split(*args)
        return record_row_count(small_regions_df), cores

    monkeypatch.setattr(jaccard_join, "_split_until_small", counting_split)
    monkeypatch.setattr(
        core_growth, "_visits", lambda *args: record_row_count(original_visits(*args))
    )
    base = generate_text(0, 200)
    for num_docs in (3000, 6000):
        row_counts.append(0)
        texts = [
            apply_random_edits(base, seed, 2 + seed % 3) for seed in range(num_docs)
        ]
        result_df = cluster_by_jaccard(
            make_documents_df(spark, texts), 5, 80, count_links=False
        )
        assert_same_rows(
            result_df.select("doc_id", "component_id"),
            enumerate(reference_edit_clusters(base, texts, 5, 80)),
        )
    assert row_counts[1] <= 2.3 * row_counts[0]


def reference_edit_clusters(
    base: str, texts: list[str], shingle_size: int, threshold_pct: int
) -> list[int]:
    """Return each text's component ID by comparing all pairs.

    Edits substitute unique words, so the texts can only share shingles of ``base``.
    """
    unchanged = np.array([text.split() for text in texts]) == np.array(base.split())
    intact_shingles = (
        np.lib.stride_tricks.sliding_window_view(unchanged, shingle_size, axis=1)
        .all(axis=2)
        .astype(np.float32)
    )
    adjacency, labels = (100 + threshold_pct) * (
        intact_shingles @ intact_shingles.T
    ) >= threshold_pct * 2 * intact_shingles.shape[1], np.arange(len(texts))
    np.fill_diagonal(adjacency, True)
    while not np.array_equal(
        new_labels := np.array([labels[row].min() for row in adjacency]), labels
    ):
        labels = new_labels
    return labels.tolist()


@pytest.mark.parametrize("all_linked", [True, False])
@pytest.mark.parametrize("seed", range(5))
def test_dense_core_is_connected_and_links_only_within_its_neighbourhood(
    seed, all_linked
):
    rng = np.random.default_rng(seed)
    members = [
        np.arange(start, start + rng.integers(58, 62))
        for start in (*rng.geometric(0.2, 300), *range(60))
    ]
    sets = voronoi.PackedSets.of(np.concatenate(members), list(map(len, members)))
    in_core, in_neighbourhood = voronoi.find_dense_core(
        sets, [sets.distances_to(pivot) for pivot in range(8)], 80, all_linked
    )
    left_idx, right_idx = voronoi.find_similar_pairs(sets, 80)
    assert 1 < in_core.sum() < in_neighbourhood.sum() < len(sets)
    assert (
        in_neighbourhood[right_idx[in_core[left_idx]]].all()
        and in_neighbourhood[left_idx[in_core[right_idx]]].all()
    )
    assert (
        len(set(local_connected_components(len(sets), left_idx, right_idx)[in_core]))
        == 1
    )
    assert not all_linked or (
        in_core[left_idx] & in_core[right_idx]
    ).sum() == math.comb(in_core.sum(), 2)


def test_threshold_is_inclusive_and_duplicate_ids_count_as_one_document(spark):
    words = generate_text(0, 20, vocabulary=10**9).split()
    full_text, at_threshold, below_threshold = (
        " ".join(part) for part in (words, words[:17], words[4:])
    )
    rows = [
        (1, full_text),
        (1, full_text),
        (2, at_threshold),
        (2, "a"),
        (3, below_threshold),
        (None, full_text),
    ]
    assert_same_rows(
        cluster_by_jaccard(table(spark, rows), 1, 85),
        [(1, 20, 1, 1), (2, 17, 1, 1), (3, 16, 3, 0)],
    )
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(table(spark, rows)), 1, 85
    )
    assert_same_rows(
        deduped_df,
        with_conflicting_columns(table(spark, [(1, full_text), (3, below_threshold)])),
    )


def test_empty_input(spark):
    assert cluster_by_jaccard(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("percent", [50, 85, 100])
def test_local_recursive_join_finds_each_pair_once(percent):
    rng = np.random.default_rng(percent)
    members = [
        np.arange(start, start + rng.integers(20, 26))
        for start in rng.integers(0, 60, 400)
    ]
    with patch.object(
        voronoi, "_join_regions", wraps=voronoi._join_regions
    ) as join_regions_spy:
        pairs = voronoi.find_similar_pairs(
            voronoi.PackedSets.of(np.concatenate(members), list(map(len, members))),
            percent,
        )
    sets = [set(elements.tolist()) for elements in members]
    expected = [
        (i, j)
        for (i, x), (j, y) in combinations(enumerate(sets), 2)
        if 100 * len(x & y) >= percent * len(x | y)
    ]
    assert sorted(zip(*pairs)) == expected
    assert join_regions_spy.called or percent == 50


def test_connected_components_on_long_path_and_star_graph(spark):
    path = random.Random(0).sample(range(2000), 2000)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (9999, leaf) for leaf in range(3000, 4000)
    ]
    expected = [(node, 0) for node in range(1, 2000)] + [
        (node, 3000) for node in (*range(3001, 4000), 9999)
    ]
    assert_same_rows(
        connected_components(table(spark, edges, "node long, parent long")), expected
    )


def test_query_matches_brute_force(spark, small_dir):
    rows = collect_rows(
        queries.read(spark, small_dir, "documents").select("doc_id", "text")
    )
    assert_same_rows(
        queries.near_duplicate_classes(spark, small_dir),
        brute_force_jaccard_join(rows, 4, 85),
    )
