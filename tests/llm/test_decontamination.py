"""Tests for decontamination, using injected benchmark leaks and all-pairs alignment as the reference."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pollweave.llm import decontamination, queries, seeds
from pollweave.llm.alignment import MatchThresholds, score_upper_bound, smith_waterman
from pollweave.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    find_short_items,
    with_contamination,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

ITEMS_SCHEMA = "item_id long, text string"
ITEM = generate_text(1, 40)
OTHER = generate_text(2, 30)


def reference_alignment(item: list, passage: list) -> int:
    best, row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        prev_row, row = row, [0]
        for j, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if item_word == passage_word else -1),
                    prev_row[j + 1] - 1,
                    row[-1] - 1,
                )
            )
        best = max(best, *row)
    return best


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 4), max_size=15), st.lists(st.integers(0, 4), max_size=25)
)
def test_smith_waterman_matches_reference(item, passage):
    score, item_end, passage_end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment(item, passage)
        == reference_alignment(item[:item_end], passage[:passage_end])
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 4), max_size=80)
)
def test_alignment_score_never_exceeds_upper_bound(item, passage):
    bound = score_upper_bound(np.array(item, np.uint64), np.array(passage, np.uint64))
    assert (
        reference_alignment(item, passage) <= bound <= 2 * min(len(item), len(passage))
    )


@pytest.mark.parametrize("copies", [1, 1000])
def test_heavily_edited_item_score_is_independent_of_copy_count(
    spark, either_join, copies
):
    item = generate_text(6, 16)
    # Synthetic corruption that leaves three trigrams intact.
    leak = " ".join(
        "changed" if i % 4 == 2 else word for i, word in enumerate(item.split())
    )
    leaks_df = find_leaks(
        make_documents_df(spark, [leak, item] * copies),
        table(spark, [(1, item)], ITEMS_SCHEMA),
    )
    assert_same_rows(
        leaks_df.select("doc_id", "score"), list(enumerate([20 / 32, 1.0] * copies))
    )


def test_flags_edited_copies_but_not_clean_texts(spark, either_join):
    words = ITEM.split()
    copies = [
        f"É İ 調 {ITEM} tail",
        "“" + "”, ".join(words).upper(),
        f"{generate_text(3, 150_000)} {apply_random_edits(ITEM, 0, 10)} {OTHER}",
        " ".join(word for i, word in enumerate(words) if i % 5),
        " ".join(
            f"{word} filler" if i % 4 == 0 else word for i, word in enumerate(words)
        ),
        " ".join(words[22:] + words[:22]),
    ]
    clean = [
        *EDGE_CASE_TEXTS,
        " ".join(words[:10]),
        " ".join(reversed(words)),
        generate_text(4, 500),
    ]
    items_df = table(
        spark,
        [
            (7, ITEM),
            (7, ITEM),
            (8, OTHER),
            (9, None),
            (10, "one"),
            (None, generate_text(4, 20)),
        ],
        ITEMS_SCHEMA,
    )
    results = collect_by_id(
        with_contamination(
            with_conflicting_columns(
                make_documents_df(spark, copies + clean), "item_id"
            ),
            with_conflicting_columns(items_df),
        )
    )
    assert [
        doc_id for doc_id in sorted(results) if results[doc_id]["contaminated"]
    ] == list(range(len(copies)))
    assert len(results) == len(copies + clean)
    assert copies[0][results[0]["span_start"] : results[0]["span_end"]] == ITEM
    assert (results[1]["score"], results[2]["n_items"], results[2]["item_id"]) == (
        1.0,
        2,
        8,
    )
    assert results[3]["score"] == reference_alignment(words, copies[3].split()) / 80


def test_finds_frequently_leaked_item_and_ignores_preamble_only_matches(
    spark, either_join
):
    preamble = generate_text(5, 25)
    items_df = table(
        spark,
        [
            (item_id, f"{preamble} {generate_text(100 + item_id, 20)}")
            for item_id in range(12)
        ],
        ITEMS_SCHEMA,
    )
    leak = f"{preamble} {apply_random_edits(generate_text(103, 20), 0, 2)}"
    rows = [
        *((doc_id, leak) for doc_id in (*range(200), 0, None)),
        (0, preamble),
        (500, preamble),
    ]
    leaks_df = find_leaks(table(spark, rows), items_df, MatchThresholds(filter_bits=6))
    assert_same_rows(
        leaks_df.select("doc_id", "item_id"), [(doc_id, 3) for doc_id, _ in rows[:-2]]
    )
    assert_same_rows(
        drop_contaminated(with_conflicting_columns(table(spark, rows)), items_df),
        with_conflicting_columns(table(spark, rows[-2:])),
    )


@pytest.mark.parametrize("variants", [8, 9])
def test_finds_question_regardless_of_variant_count(spark, either_join, variants):
    head = generate_text(7, 20)
    tail = generate_text(8, 19)
    items_df = table(
        spark, [(i, f"{head} {i} {tail}") for i in range(variants)], ITEMS_SCHEMA
    )
    leaks_df = find_leaks(
        make_documents_df(spark, [f"{head} 999 {tail}", f"{head} {tail}", OTHER]),
        items_df,
    )
    expected = [
        (doc_id, item_id, 77 / 80) for doc_id in (0, 1) for item_id in range(variants)
    ]
    assert_same_rows(leaks_df.select("doc_id", "item_id", "score"), expected)


def test_shared_preamble_matches_only_items_whose_question_also_matches(
    spark, either_join
):
    preamble = generate_text(5, 40)
    head = generate_text(7, 10)
    tail = generate_text(8, 9)
    questions = [
        *(f"{head} {i} {tail}" for i in range(9)),
        *(generate_text(seed, 20) for seed in range(100, 103)),
    ]
    items_df = table(
        spark,
        enumerate(f"{preamble} {question}" for question in questions),
        ITEMS_SCHEMA,
    )
    # Synthetic corruption that leaves no trigram of the question intact.
    reworded = " ".join(
        word if i % 3 else "changed" for i, word in enumerate(questions[10].split())
    )
    leaks_df = find_leaks(
        make_documents_df(
            spark, [f"{preamble} {head} {tail}", f"{preamble} {reworded}", preamble]
        ),
        items_df,
    )
    assert_same_rows(
        leaks_df.select("doc_id", "item_id"),
        [*((0, item_id) for item_id in range(9)), (1, 10)],
    )


def corrupt_words(words: list[str], rng: random.Random) -> list[str]:
    """Apply replacements, insertions, deletions or a mix of all three, at regular or random positions."""
    step = rng.choice([1, 2, 3, 4])
    edit_types = rng.choice(
        ["replace", "insert", "delete", "replace insert delete"]
    ).split()
    evenly_spaced, result = rng.random() < 0.5, []
    for i, word in enumerate(words):
        edit_type = (
            rng.choice(edit_types)
            if (i % step == 0 if evenly_spaced else rng.random() < 1 / (step + 1))
            else None
        )
        result += {
            None: [word],
            "replace": ["changed"],
            "insert": [word, "added"],
            "delete": [],
        }[edit_type]
    return result


def test_seeded_search_has_no_false_negatives_on_edited_copies(spark, either_join):
    # With such a small vocabulary, many word pairs are shared between items and get dropped as seeds.
    items = [
        generate_text(seed, 6 + 5 * seed, vocabulary=45).split() for seed in range(16)
    ]
    rng = random.Random(0)
    texts = [
        generate_text(100 + n, n % 9, vocabulary=45).split()
        + corrupt_words(items[n % 16], rng)
        for n in range(200)
    ]
    expected = [
        (doc_id, item_id, min(1.0, raw_score / min(2 * len(item), 128)))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if 10 * (raw_score := reference_alignment(item, text))
        >= max(8 * min(len(item), 64), 20 * min(len(item), 8))
    ]
    assert 100 < len(expected) < 200
    leaks_df = find_leaks(
        make_documents_df(spark, map(" ".join, texts)),
        table(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA),
    )
    assert_same_rows(leaks_df.select("doc_id", "item_id", "score"), expected)


@pytest.mark.parametrize("family", [20, 400])
def test_candidate_pairs_do_not_grow_with_items_sharing_a_template(spark, family):
    preamble = generate_text(5, 40)
    items_df = table(
        spark,
        [
            (item_id, f"{preamble} {generate_text(100 + item_id, 15)}")
            for item_id in range(family)
        ],
        ITEMS_SCHEMA,
    )
    index = decontamination._build_seed_index(
        seeds.build_item_seeds(items_df, MatchThresholds()).toArrow()
    )
    texts = [
        f"{preamble} {generate_text(seed, 15)}" for seed in (103, *range(1000, 1150))
    ]
    pairs = decontamination._candidate_pairs_by_index(
        seeds.tokenize_batch(pa.record_batch({"text": texts})), np.array([-1]), index
    )
    assert [(row, item["item_id"]) for row, item, _ in pairs] == [(0, 3)]


def test_unsegmented_scripts_short_items_and_ties(spark, caplog):
    chinese = "一个水池有两个进水管，单开甲管六小时注满，两管齐开几小时注满"
    thai = "แม่น้ำสายใดยาวที่สุดในโลก"
    items_df = table(
        spark,
        [(5, chinese), (1, chinese), (2, thai), (3, "what is it"), (4, None)],
        ITEMS_SCHEMA,
    )
    texts = [
        f"请问：{chinese}？",
        chinese.replace("，", " ").replace("六", "八"),
        f"ถาม{thai}",
        "So what is it for?",
    ]
    result_df = with_contamination(make_documents_df(spark, texts), items_df).select(
        "doc_id", "n_items", "item_id", "span_start"
    )
    assert_same_rows(
        result_df, [(0, 2, 1, 3), (1, 2, 1, 0), (2, 1, 2, 3), (3, 0, None, None)]
    )
    assert_same_rows(find_short_items(items_df), [(3, 3), (4, 0)])
    assert "too short to judge: 2" in caplog.text


def test_empty_inputs(spark):
    assert (
        find_leaks(
            make_documents_df(spark, []), table(spark, [(1, ITEM)], ITEMS_SCHEMA)
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, [ITEM]), table(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )


def test_query_matches_all_pairs_alignment(spark, small_dir):
    def load_word_hashes(table_name: str, id_col: str) -> dict:
        rows = collect_rows(
            queries.read(spark, small_dir, table_name).select(id_col, "text")
        )
        return {
            row_id: np.array(
                [hash(word) for word in re.findall(r"[^\W_]+", text.lower())]
            )
            for row_id, text in rows
        }

    def is_leak(item: np.ndarray, text: np.ndarray) -> bool:
        return smith_waterman(item, text)[0] >= max(0.8 * min(len(item), 64), 16)

    items = load_word_hashes("benchmark", "item_id").values()
    texts = load_word_hashes("documents", "doc_id")
    expected = [
        (doc_id, any(is_leak(item, text) for item in items))
        for doc_id, text in texts.items()
    ]
    assert any(contaminated for _, contaminated in expected)
    assert_same_rows(
        queries.benchmark_contamination(spark, small_dir).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
