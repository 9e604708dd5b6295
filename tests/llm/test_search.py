"""Test ranked search against brute-force BM25 scoring."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from pollweave.llm import queries, signatures
from pollweave.llm import search as searching
from pollweave.llm.search import Bm25, search
from pollweave.llm.signatures import (
    FREQUENCY_STEPS,
    SignatureBlock,
    TermCounts,
    build_index,
    compute_probe_hashes,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_bm25(
    rows, items, top_k: int = 10, k1: int = 8, b: int = 90
) -> list[tuple]:
    def count_terms(text: str | None) -> Counter:
        return Counter(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
                (text or "").encode().lower(),
            )
        )

    counts = {doc_id: terms for doc_id, text in rows if (terms := count_terms(text))}
    doc_freqs = Counter(term for terms in counts.values() for term in terms)
    total_terms = sum(map(Counter.total, counts.values()))
    length_norms = {
        doc_id: 100 - b + b * terms.total() * len(counts) // total_terms
        for doc_id, terms in counts.items()
    }
    results = []
    for item_id, text in items:
        idf = {
            t: math.floor(
                1000 * math.log((2 * len(counts) + 2) / (2 * doc_freqs[t] + 1))
            )
            for t in count_terms(text)
        }
        scores = {
            doc_id: sum(
                w * (10**9 * tf // (1000 * tf + k1 * length_norms[doc_id]))
                for t, w in idf.items()
                if (tf := term_freqs[t])
            )
            for doc_id, term_freqs in counts.items()
        }
        top_hits = sorted(
            (-score, doc_id) for doc_id, score in scores.items() if score > 0
        )[:top_k]
        results += [
            (item_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(top_hits, 1)
        ]
    return results


def make_corpus() -> tuple[list[tuple], list[tuple]]:
    texts = [
        generate_text(
            seed, random.Random(seed).choice([1, 5, 40, 300]), vocabulary=60 + seed
        )
        for seed in range(250)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *[generate_text(7, 30)] * 120,
        generate_text(8, 150_000, vocabulary=10**5),
    ]
    texts += ["uq " * 3000, "ÉCOLE École école_2"]
    query_texts = [
        *EDGE_CASE_TEXTS,
        generate_text(7, 30).upper(),
        generate_text(9, 900),
        "uq uq uq",
        "unheard",
        "École",
        "2,école",
    ]
    query_texts += [generate_text(seed, 8, vocabulary=200) for seed in range(10)]
    return [(2**40 * (i - 90), text) for i, text in enumerate(texts)], list(
        enumerate(query_texts)
    )


def test_handles_ties_edge_cases_and_long_texts(spark, either_join):
    rows, items = make_corpus()
    index = build_index(with_conflicting_columns(table(spark, rows), "queries", "term"))
    actual_df = search(
        index,
        with_conflicting_columns(
            table(spark, items, ITEMS_SCHEMA), "terms", "block", "rank"
        ),
    )
    assert_same_rows(actual_df, brute_force_bm25(rows, items))


@pytest.mark.parametrize(("top", "k1", "b"), [(1, 0, 100), (500, 12, 75)])
def test_custom_parameters_and_multiple_query_blocks(spark, top, k1, b):
    rows, items = make_corpus()
    actual_df = search(
        build_index(table(spark, rows)),
        table(spark, items, ITEMS_SCHEMA),
        top,
        Bm25(k1, b),
        block_terms=300,
    )
    assert_same_rows(actual_df, brute_force_bm25(rows, items, top, k1, b))


def test_signatures_have_no_false_negatives_and_few_false_positives(spark):
    documents = make_documents_df(
        spark,
        [generate_text(seed, 10 * seed + 1, vocabulary=100) for seed in range(150)],
    ).toArrow()
    (batch,) = documents.combine_chunks().to_batches()
    term_counts = TermCounts.of(batch["text"])
    false_positives = 0
    negatives = 0
    terms = np.append(np.unique(term_counts.terms), np.arange(500, dtype=np.uint64))
    for block in SignatureBlock.all_of(
        signatures._build_signature_blocks(iter([batch]))
    ):
        predicted = block.may_reach(
            compute_probe_hashes(terms, np.arange(len(FREQUENCY_STEPS))[:, None])
        )
        for column, doc_id in enumerate(block.doc_ids):
            doc_slice = slice(*term_counts.offsets[doc_id : doc_id + 2])
            counts = Counter(
                dict(zip(term_counts.terms[doc_slice], term_counts.counts[doc_slice]))
            )
            expected = (
                np.array([counts[term] for term in terms]) >= FREQUENCY_STEPS[:, None]
            )
            assert (predicted[..., column] >= expected).all()
            false_positives = false_positives + predicted[0, ~expected[0], column].sum()
            negatives = negatives + (~expected[0]).sum()
    assert false_positives < negatives / 200


def test_handles_duplicate_ids_null_ids_and_empty_tables(spark):
    index = build_index(
        table(
            spark,
            [(1, "a b"), (1, "a b"), (2, "b"), (2, "c c"), (None, "a"), (3, None)],
        )
    )
    items_df = table(spark, [(1, "a"), (1, "c"), (None, "b"), (2, "b a")], ITEMS_SCHEMA)
    assert_same_rows(
        search(index, items_df),
        brute_force_bm25([(1, "a b"), (2, "c c")], [(1, "c"), (2, "b a")]),
    )
    assert (
        search(index, items_df.limit(0)).count()
        == search(build_index(make_documents_df(spark, [])), items_df).count()
        == 0
    )


def test_query_matches_brute_force_and_prunes_candidate_pairs(
    spark, medium_dir, monkeypatch
):
    original_join = searching.sparse_join
    pair_counts = []

    def counting_join(texts_df, candidates_df, *args):
        pair_counts.append(candidates_df.selectExpr("sum(size(queries))").first()[0])
        return original_join(texts_df, candidates_df, *args)

    monkeypatch.setattr(searching, "sparse_join", counting_join)
    rows = collect_rows(
        queries.read(spark, medium_dir, "documents").select("doc_id", "text")
    )
    items = collect_rows(queries.read(spark, medium_dir, "benchmark"))
    assert_same_rows(
        queries.best_documents(spark, medium_dir), brute_force_bm25(rows, items)
    )
    assert sum(pair_counts) < 0.1 * len(rows) * len(items)
