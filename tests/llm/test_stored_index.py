"""Test the incrementally stored index against brute-force BM25 scoring."""

from __future__ import annotations

import pytest

from pollweave.llm.search import search
from pollweave.llm.stored_index import StoredIndex
from pollweave.sources.files import Folder
from tests.llm.support import table, with_conflicting_columns
from tests.llm.test_search import ITEMS_SCHEMA, brute_force_bm25, make_corpus
from tests.support import assert_same_rows, list_data_files, stopping_at


def test_overlapping_batches_match_full_corpus_without_rewriting_files(
    spark, destination
):
    rows, items = make_corpus()
    corpus_df = with_conflicting_columns(table(spark, rows), "doc_ids")
    index = StoredIndex(spark, destination)
    assert index.extend(table(spark, rows[:100])) == 100
    initial_files = list_data_files(index.load(corpus_df).blocks)
    assert index.extend(table(spark, rows[50:200] * 2 + [(None, "uq")])) == 100
    assert index.extend(corpus_df) > 0 == index.extend(corpus_df)
    loaded_index = StoredIndex(spark, destination).load(corpus_df)
    assert initial_files < list_data_files(loaded_index.blocks)
    assert_same_rows(
        search(loaded_index, table(spark, items, ITEMS_SCHEMA)),
        brute_force_bm25(rows, items),
    )


def test_interrupted_batch_is_not_visible_until_retried(spark, destination):
    rows = [(1, "a b"), (2, "b c"), (3, "a a c"), (4, None)]
    items = [(1, "a c")]
    corpus_df = table(spark, rows)
    items_df = table(spark, items, ITEMS_SCHEMA)
    index = StoredIndex(spark, destination)
    index.extend(table(spark, rows[:2]))
    with stopping_at(Folder, "create_text"):
        index.extend(corpus_df)
    assert_same_rows(
        search(index.load(corpus_df), items_df), brute_force_bm25(rows[:2], items)
    )
    assert index.extend(corpus_df) == 1
    assert_same_rows(
        search(index.load(corpus_df), items_df), brute_force_bm25(rows, items)
    )


def test_missing_index_raises_and_empty_index_returns_no_results(spark, destination):
    index = StoredIndex(spark, destination)
    empty_df = table(spark, [])
    with pytest.raises(FileNotFoundError):
        index.load(empty_df)
    assert index.extend(empty_df) == 0
    assert (
        search(index.load(empty_df), table(spark, [(1, "a")], ITEMS_SCHEMA)).count()
        == 0
    )
