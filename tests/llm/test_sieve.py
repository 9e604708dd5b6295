"""Test the bitmap-prefiltered join against Spark's built-in join."""

from __future__ import annotations

import pytest

from pollweave.llm import sieve
from pollweave.operators import joins
from tests.llm.support import table, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(autouse=True)
def nothing_is_small(monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)


@pytest.mark.parametrize(
    "how, facts",
    [("inner", 40), ("left_semi", 40), ("left_anti", 40), ("left", 40), ("left", 70)],
)
def test_bitmap_collisions_do_not_change_results(spark, monkeypatch, how, facts):
    monkeypatch.setattr(sieve, "SIEVE_CELLS", 1)
    rows = [(doc_id, "text") for doc_id in [*range(-50, 250), 3, None, None]]
    df = with_conflicting_columns(
        table(spark, rows, "doc_id int, text string"), "_cell", "_bits"
    )
    lookup_df = table(
        spark,
        [(3 * n - 30, n) for n in range(facts)] + [(3, -1), (None, -2)],
        "doc_id long, fact int",
    )
    actual_df = sieve.sparse_join(df, lookup_df, ["doc_id"], how)
    expected_df = df.join(lookup_df, "doc_id", how)
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df, collect_rows(expected_df))


def test_unmatched_rows_are_not_shuffled(spark, monkeypatch):
    shuffled_counts = []

    def counting_join(df, *args):
        shuffled_counts.append(df.count())
        return joins.salted_join(df, *args)

    monkeypatch.setattr(sieve, "salted_join", counting_join)
    assert (
        sieve.sparse_join(
            spark.range(10_000), spark.range(100), ["id"], "left_anti"
        ).count()
        == 9900
    )
    assert 100 <= sum(shuffled_counts) < 105
