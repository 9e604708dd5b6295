"""Validate poll contribution weights by rerunning the reference SQL on perturbed vote shares."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from pollweave.queries.analysis import poll_contributions
from tests.support import (
    A,
    B,
    run_reference_sql,
    july_date,
    lean,
    make_question,
    write_tables,
)

POLL_DAYS_BY_STATE = {
    None: [4, 4, 9, 15, 20],
    "X": [2, 6, 6, 7, 13, 18, 25],
    "Late": [19],
    "Unleaned": [5],
    "Once": [10],
}


def test_weights_predict_headline_change_for_perturbed_shares(spark, tmp_path):
    rng = random.Random(0)
    state_days = [
        (state, day) for state, days in POLL_DAYS_BY_STATE.items() for day in days
    ]
    polls = [
        row
        for question_id, state_day in enumerate(state_days)
        for row in make_question(question_id, *state_day, *rng.sample(range(60), 2))
    ]
    polls += make_question(99, "X", 11, None, 45.0)
    leans = [lean(state, 3.0) for state in ("X", "Late", "Once")]

    def compute_headlines(name: str, rows: list[dict]) -> dict:
        envelope = run_reference_sql(
            write_tables(tmp_path / name, polls=rows, state_leans=leans),
            "forecast_envelope",
        )
        last_day_rows = [
            row for row in envelope.to_pylist() if row["day"] == july_date(20)
        ]
        return {
            (row["geography"], candidate): row[f"{prefix}_smooth"]
            for row in last_day_rows
            for candidate, prefix in ((A, "a"), (B, "b"))
        }

    before = compute_headlines("given", polls)
    contributions = poll_contributions(spark, str(tmp_path / "given")).collect()
    assert len(contributions) == len(polls) - 2
    for row in contributions:
        assert row.headline == pytest.approx(
            before[row.geography, row.answer], abs=1e-9
        )
        assert (row.weight is None) == (row.pct is None or row.geography == "late")
        assert (row.weight == 0) == (row.mid_date in (july_date(2), july_date(25)))
        assert row.contribution == (row.weight and row.weight * row.pct)
    assert sum(
        row.weight for row in contributions if row.geography == "National"
    ) == pytest.approx(2)

    # Perturb national and state polls separately: a state's headline also depends on the
    # national polls, which its own weights do not cover.
    for is_national in (True, False):
        selected_rows = [
            row
            for row in polls
            if row["pct"] is not None and (row["state"] is None) == is_national
        ]
        deltas = defaultdict(
            float,
            {
                (row["question_id"], row["answer"]): rng.uniform(-9, 9)
                for row in selected_rows
            },
        )
        perturbed_rows = [
            row | {"pct": row["pct"] + deltas[row["question_id"], row["answer"]]}
            for row in selected_rows
        ]
        after = compute_headlines(
            f"national-{is_national}",
            [row for row in polls if row not in selected_rows] + perturbed_rows,
        )
        predicted = defaultdict(float)
        for row in contributions:
            if row.weight and (row.geography == "National") == is_national:
                predicted[row.geography, row.answer] += (
                    row.weight * deltas[row.question_id, row.answer]
                )
        assert len(predicted) == (2 if is_national else 4)
        assert predicted == pytest.approx(
            {key: after[key] - before[key] for key in predicted}, abs=1e-9
        )
