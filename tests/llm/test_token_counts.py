"""Test the token-counting transducer against SentencePiece."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from pollweave.llm import queries, token_counts
from pollweave.llm.encoding import tokenizer_path
from pollweave.llm.token_counts import count_tokens, load_transducer, with_token_counts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def model_file() -> str:
    return tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def check(model_file, library):
    def assert_counts_match(texts: list[str]) -> None:
        assert count_tokens(load_transducer(model_file), texts).tolist() == list(
            map(len, library.encode(texts))
        )

    return assert_counts_match


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.text(
            st.sampled_from(" \n\r▁theing=-.") | st.characters(codec="utf-8"),
            max_size=200,
        ),
        min_size=1,
    )
)
def test_counts_match_for_arbitrary_text(check, texts):
    check(texts)


def test_counts_match_for_concatenated_vocabulary_pieces(check, library):
    rng = random.Random(0)
    check(
        [
            "".join(library.id_to_piece(rng.randrange(len(library))) for _ in range(40))
            for _ in range(150)
        ]
    )


def test_runs_without_state_reset_are_composed_across_chunks(check):
    runs = [
        unit * count
        for unit in (" ", "a", "-", "ab", "▁ ")
        for count in range(55, 400, 17)
    ]
    check(runs + [f"x{run}" for run in runs])


def test_counts_match_with_small_chunks_and_state_cache_eviction(check, monkeypatch):
    monkeypatch.setattr(token_counts, "CHUNK_CHARACTERS", 3)
    monkeypatch.setattr(token_counts, "MAX_STATES", 10)
    for _ in range(2):
        check(
            ["internationalisation " + " " * 90 + "understanding", generate_text(0, 50)]
        )


def test_handles_edge_case_rows(spark, model_file, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "twice")] * 2,
        (99, generate_text(0, 300_000)),
    ]
    counts_df = with_token_counts(
        with_conflicting_columns(table(spark, rows), "n_tokens"), model_file
    )
    expected = [
        (doc_id, len(library.encode(text or "")), "mine") for doc_id, text in rows
    ]
    assert_same_rows(counts_df.select("doc_id", "n_tokens", "_result"), expected)
    assert with_token_counts(make_documents_df(spark, []), model_file).collect() == []


def test_query_matches_sentencepiece(spark, medium_dir, library):
    texts = dict(
        collect_rows(
            queries.read(spark, medium_dir, "documents").select("doc_id", "text")
        )
    )
    counts = {doc_id: len(library.encode(text)) for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 4096)
        for doc_id, count in counts.items()
    ]
    assert_same_rows(queries.token_counts(spark, medium_dir), expected)
