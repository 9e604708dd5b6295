"""Test fuzzy state name matching against a brute-force pairwise comparison, using synthetic names."""

from __future__ import annotations

import random
from collections import Counter

from pollweave.operators.spelling import match_names
from pollweave.plans.cleaning import reconcile_state_names
from tests.support import A, answer, assert_same_rows, make_input_df, lean, collect_rows


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[i] + (source_char != target_char),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_match_names_equals_brute_force(spark):
    rng, alphabet = random.Random(0), "abé調🙂"

    def add_typos(name: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(name) + 1)
            name = (
                name[:pos]
                + rng.choice(["", *alphabet])
                + name[pos + rng.randrange(2) :]
            )
        return name or "x"

    known_names = sorted(
        {
            "National",
            *(
                "".join(rng.choices(alphabet, k=size))
                for size in [1, 4, 5, 6, 31, 33, 50] * 6
            ),
        }
    )
    name_counts = Counter(add_typos(name) for name in known_names[1:] * 6) + Counter(
        ["National", "nationl"]
    )
    expected = []
    for name, count in name_counts.items():
        distances = {
            candidate: edit_distance(name.lower(), candidate.lower())
            for candidate in known_names
        }
        nearest = [
            candidate
            for candidate in known_names
            if distances[candidate] == min(*distances.values(), 2)
        ]
        distance = distances[nearest[0]] if nearest else None
        status = (
            "known"
            if distance == 0
            else {0: "unknown", 1: "corrected"}.get(len(nearest), "ambiguous")
        )
        expected.append(
            (
                name,
                count,
                nearest,
                distance,
                status,
                nearest[0] if status == "corrected" else name,
            )
        )
    assert len({row[4] for row in expected}) == 4
    polls_df = spark.createDataFrame(zip(name_counts.elements()), "state string")
    assert_same_rows(
        match_names(
            polls_df, spark.createDataFrame(zip(known_names * 2), "geography string")
        ),
        expected,
    )


def test_reconcile_updates_only_corrected_states_and_reports_unresolved(
    spark, destination
):
    def make_polls_df(*states):
        return make_input_df(
            spark,
            "polls",
            [answer(i, state, 5, A, 40.0) for i, state in enumerate(states)],
        )

    lookup_dfs = (
        make_input_df(
            spark, "state_leans", [lean("OAKMOOR", 1.0), lean("Elm CD-1", 1.0)]
        ),
        make_input_df(spark, "allocations", [("Elm CD-2", "E2", 1)]),
        make_input_df(
            spark,
            "election_results",
            [(2020, "OAKMOOS", "c", False, party, 5) for party in ("DEM", "REP")],
        ),
    )
    unchanged_states = ["Oakmoor ", "Oakmoos", "Elm CD-3", "Nowhere", None]
    reconcile_state_names(
        make_polls_df(" AKMOOR", "Natonal", *unchanged_states), *lookup_dfs, destination
    )
    reconciled_df = spark.read.parquet(f"{destination}/reconciled_polls")
    assert_same_rows(
        reconciled_df, make_polls_df("oakmoor", "National", *unchanged_states)
    )
    unresolved_df = spark.read.parquet(f"{destination}/unresolved_names").select(
        "geography", "candidates"
    )
    assert_same_rows(
        unresolved_df, [("elm cd-3", ["elm cd-1", "elm cd-2"]), ("nowhere", [])]
    )
    rerun_df = reconcile_state_names(reconciled_df, *lookup_dfs, f"{destination}/again")
    assert collect_rows(rerun_df.filter("status = 'corrected'")) == []
