"""Test prefix scans that propagate state across blocks."""

from __future__ import annotations

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import concat, lit

from pollweave.operators import scans
from tests.support import assert_same_rows


@pytest.mark.parametrize("fan_in", [5, 4096])
def test_carry_combines_all_preceding_effects_in_order(spark, monkeypatch, fan_in):
    monkeypatch.setattr(scans, "FAN_IN", fan_in)
    block_ids_by_key = {
        "dense": range(100),
        None: sorted(random.Random(0).sample(range(100), 20)),
        "lone": [77],
    }
    rows = [
        (key, block, f"{block},")
        for key, blocks in block_ids_by_key.items()
        for block in blocks
    ]
    blocks = spark.createDataFrame(rows[::-1], "key string, block long, effect string")
    expected = [
        (
            *row,
            "".join(
                f"{block}," for block in block_ids_by_key[row[0]] if block < row[1]
            ),
        )
        for row in rows
    ]
    assert_same_rows(
        scans.with_carry(blocks, ["key"], 100, lit(""), lambda x, y: concat(x, y)),
        expected,
    )


def test_entry_state_matches_previous_block_exit_state(spark, monkeypatch):
    monkeypatch.setattr(scans, "FAN_IN", 8)
    transitions = [random.Random(seed).sample(range(5), 5) for seed in range(60)]
    blocks = spark.createDataFrame(
        enumerate(transitions), "block long, effect array<int>"
    )
    expected = accumulate(
        transitions[:-1], lambda state, transition: transition[state], initial=0
    )
    assert_same_rows(
        scans.with_entry_state(blocks, [], 60, states=5).select("block", "entry"),
        enumerate(expected),
    )
