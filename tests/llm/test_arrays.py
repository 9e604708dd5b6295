"""Tests comparing the executor-side helpers with plain Python reference implementations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from pollweave.llm import encoding, words
from pollweave.llm.arrays import IntHashMap
from pollweave.llm.words import Words
from tests.llm.support import EDGE_CASE_TEXTS, reference_token_ids, generate_text

EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from(" \n\t\r\x85\xa0 　aAéè's1.#<|>\x7f調")
    | st.characters(codec="utf-8"),
    max_size=40,
)


def test_hash_map_preserves_entries_on_resize():
    keys = np.random.default_rng(0).permutation(400_000) - 200_000
    hash_map = IntHashMap()
    for chunk in np.array_split(keys[:300_000], 7):
        hash_map.add(chunk, np.abs(chunk))
    assert np.array_equal(
        hash_map.get(keys),
        np.where(np.arange(len(keys)) < 300_000, np.abs(keys), IntHashMap.ABSENT),
    )


@settings(deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    actual = Words.between_spaces(pa.array(["skipped", *texts])[1:])
    expected = [text.encode().lower().split() for text in texts]
    assert np.diff(actual.offsets).tolist() == [
        len(text_words) for text_words in expected
    ]
    all_words = [word for text_words in expected for word in text_words]
    hashes = actual.hashes.tolist()
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


def test_byte_slices_cover_each_text_exactly_once(monkeypatch):
    monkeypatch.setattr(words, "SLICE_BYTES", 10)
    texts = ["", "a" * 25, "", "b", "c" * 9, "", ""]
    assert [
        text
        for batch_slice in words.iter_byte_slices(pa.array(texts))
        for text in texts[batch_slice]
    ] == texts


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_CACHED_IDS", 2000)
    path = encoding.tokenizer_path(name)
    encoder = encoding.TextEncoder(path)
    reference_tokenizer = Tokenizer.from_file(path)
    sample_texts = [*EDGE_CASE_TEXTS[1:], generate_text(0, 3000)]
    assert encoder.encode(pa.array(sample_texts), 7)[0].tolist() == sum(
        reference_token_ids(name, sample_texts, 7), []
    )

    @settings(deadline=None, max_examples=300)
    @given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=5))
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts), 7)
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids + [7]
            for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_matches_reference()


def test_encodes_whole_texts_when_tokenizer_merges_across_words(tmp_path):
    Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")])).save(
        str(tmp_path / "joining.json")
    )
    ids, _ = encoding.TextEncoder(str(tmp_path / "joining.json")).encode(
        pa.array(["a a"]), 9
    )
    assert ids.tolist() == [2, 0, 9]
