"""Test single-pass computation of poll averages before and after revisions."""

from __future__ import annotations

from unittest.mock import patch

import pytest

from pollweave.analysis import scenarios
from pollweave.operators import joins
from pollweave.operators.averages import average_polls
from pollweave.operators.lookups import build_lean_lookup
from pollweave.operators.revisions import apply_revisions
from tests.support import (
    NAN,
    A,
    B,
    answer,
    assert_same_rows,
    make_input_df,
    lean,
    make_question,
    make_revision,
    count_shuffled_rows,
)

POLLS = [
    *(
        row
        for question_id in range(1, 8)
        for row in make_question(
            question_id, "X", 2 + question_id // 2, 40.0 + question_id, 45.0
        )
    ),
    *make_question(8, None, 2, 48.0, 46.0),
    *make_question(8, "Y", 2, NAN, 46.0),
    *make_question(9, None, 6, 47.0, 46.0) * 2,
    *make_question(10, None, 7, None, None),
    *make_question(11, "X", 3, 30.0, 31.0) * 2,
    *make_question(12, "X", 3, 32.0, 33.0),
    answer(12, "X", 3, None, 1.0),
    *make_question(None, "X", 3, 1.0, 2.0),
]
REVISIONS = [
    make_revision(1, 0, answer(1, "X", 2, A, 41.0), withdrawn=True),
    make_revision(2, 0, answer(2, "X", 3, A, 10.0)),
    *[make_revision(3, 1, answer(2, "X", 3, A, 60.0))] * 2,
    make_revision(4, 0, answer(4, "X", 4, "Cole", 3.0)),
    *(
        make_revision(5 + offset, 0, row)
        for offset, row in enumerate(make_question(5, "Z", 4, 45.0, 45.0))
    ),
    make_revision(7, 0, answer(6, "X", 9, B, None)),
    make_revision(8, 0, answer(7, "X", -5, A, 47.0)),
    make_revision(9, 0, answer(8, None, 2, A, 49.0)),
    *(
        make_revision(10 + offset, 0, row)
        for offset, row in enumerate(make_question(9, None, 6, 47.0, 46.0))
    ),
    make_revision(12, 0, answer(12, "X", 3, A, 34.0)),
    *(
        make_revision(13 + offset, 0, row)
        for offset, row in enumerate(make_question(13, None, 12, 50.0, 44.0))
    ),
    make_revision(15, 0, answer(None, "X", 3, A, 5.0)),
    make_revision(16, 0, answer(3, "X", 3, None, 5.0)),
]


def capture_model_averages(polls, revisions):
    """Return the daily averages that `revision_impact` passes to the model."""
    leans = build_lean_lookup(
        make_input_df(polls.sparkSession, "state_leans", [lean("X", 1.0)])
    )
    with patch.object(scenarios, "Campaign", wraps=scenarios.Campaign) as campaign_spy:
        scenarios.revision_impact(polls, revisions, leans)
    return campaign_spy.call_args.args[0].select(
        "geography", "mid_date", "a", "b", "poll_count", "variant"
    )


@pytest.fixture(
    params=[joins.MAX_BROADCAST_BYTES, 0],
    ids=["broadcast", "too large to broadcast"],
    autouse=True,
)
def either_join(request, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", request.param)


@pytest.mark.parametrize(
    ("published", "changes"), [(POLLS, REVISIONS), (POLLS, []), ([], REVISIONS)]
)
def test_variants_match_averages_before_and_after_revisions(spark, published, changes):
    polls = make_input_df(spark, "polls", published)
    revisions = make_input_df(spark, "poll_revisions", changes)
    before = average_polls(polls)
    after = average_polls(apply_revisions(polls, revisions))
    expected = before.selectExpr("*", "false").union(after.selectExpr("*", "true"))
    assert_same_rows(capture_model_averages(polls, revisions), expected)


def test_unrevised_questions_are_shuffled_once(spark):
    num_questions = 2000
    polls = make_input_df(
        spark,
        "polls",
        [
            row
            for question_id in range(num_questions)
            for row in make_question(question_id, None, 5, 48.0, 46.0)
        ],
    )
    revisions = make_input_df(
        spark, "poll_revisions", [make_revision(1, 0, answer(1, None, 5, A, 50.0))]
    )
    assert (
        count_shuffled_rows(capture_model_averages(polls, revisions))
        < 1.1 * num_questions
    )
