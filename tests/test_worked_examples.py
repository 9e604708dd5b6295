"""Test queries on small tables against hand-computed rows that are independent of the reference SQL."""

from __future__ import annotations

from datetime import date, datetime
from math import sqrt

import pytest

from pollweave.queries.catalog import all_queries
from pollweave.sources import schemas
from tests.support import (
    NAN,
    A,
    B,
    answer,
    assert_same_rows,
    july_date,
    lean,
    make_question,
    make_revision,
    write_tables,
)

# The weight of a state's own polls at a smoothed count of 1 is (mix * tanh 1 + (4 - mix) * (2 - 1 / e) / 3) / 4.
WEIGHT = 0.6800114173259228
WEIGHT_PER_MIX = 0.0543884924198947
# With these inputs, the forecast for X is 45 + 5 * weight for A and 45 - 5 * weight for B.
TIED_NATION = make_question(1, None, 5, 45.0, 45.0)
X_AHEAD = make_question(2, "X", 5, 50.0, 40.0)
NO_LEAN = [lean("X", 0.0)]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, **tables):
        return all_queries()[name](
            spark, write_tables(tmp_path, **dict.fromkeys(schemas.TABLES, []) | tables)
        )

    return run_query


def make_download_tables(**body_by_feed: str) -> dict:
    fetches = [
        (i, feed, datetime(2024, 10, 1), 200) for i, feed in enumerate(body_by_feed)
    ]
    return {
        "feed_fetches": fetches,
        "feed_files": [(i, i, body) for i, body in enumerate(body_by_feed.values())],
    }


def runs(state: str, *margins: float) -> list[tuple]:
    return [
        (state, july_date(day), 40.0 + margin, 40.0, "p")
        for day, margin in enumerate(margins, start=1)
    ]


def votes(year: int, state: str, votes_a: int, votes_b: int) -> list[tuple]:
    return [
        (year, state, "county", False, "DEM", votes_a),
        (year, state, "county", False, "REP", votes_b),
    ]


def make_results_with_lean(year: int, lean_points: int) -> list[tuple]:
    """Return results for a tied election in which X leans towards A and Y towards B, each by `lean_points`."""
    return votes(year, "X", 100 + lean_points, 100 - lean_points) + votes(
        year, "Y", 100 - lean_points, 100 + lean_points
    )


APPROVAL_CSV = """state,start_date,end_date,approve,disapprove
,7/1/24,7/1/24,1,1
,7/2/24,7/2/24,38,50
,7/2/24,7/2/24,42,50
,7/3/24,7/3/24,n/a,1
,7/4/24,7/4/24,48,42"""


def test_approval_trend(run):
    result_df = run(
        "approval_trend", **make_download_tables(leader_approval_polls=APPROVAL_CSV)
    ).drop("feed", "geography")
    assert_same_rows(
        result_df,
        [
            (july_date(2), 2, 40.0, 50.0, -10.0),
            (july_date(3), 0, 42.0, 48.0, -6.0),
            (july_date(4), 1, 45.0, 45.0, 0.0),
        ],
    )


def test_approval_topline_gap(run):
    topline_csv = "state,model_date,approve_estimate,disapprove_estimate\n,7/3/24,41,49\n,7/9/24,50,40\n,7/4/24,,40"
    result_df = run(
        "approval_topline_gap",
        **make_download_tables(
            leader_approval_polls=APPROVAL_CSV, leader_approval_topline=topline_csv
        ),
    )
    assert_same_rows(
        result_df,
        [
            ("National", july_date(3), -6.0, -8.0, 2.0),
            ("National", july_date(9), None, 10.0, None),
        ],
    )


def test_date_spellings(run):
    polls = [
        {"start_date": date_str}
        for date_str in ("7/4/24", "7/9/24", "7/0/24", "2024-07-05", None)
    ]
    result_df = (
        run("date_spellings", polls=polls)
        .filter("column_name = 'start_date'")
        .drop("column_name")
    )
    expected = [
        ("9/9/99", 3, 1, july_date(4), july_date(9)),
        ("9999-99-99", 1, 0, july_date(5), july_date(5)),
        (None, 1, 1, None, None),
    ]
    assert_same_rows(result_df, expected)


def test_distinct_poll_rows(run):
    polls = [
        {"state": state, "pct": pct}
        for state, pct in [("X", NAN)] * 2 + [("X", None)] * 3 + [("x", NAN)]
    ]
    result_df = run("distinct_poll_rows", polls=polls).select("state", "pct", "copies")
    assert_same_rows(result_df, [("X", NAN, 2), ("X", None, 3), ("x", NAN, 1)])


def test_question_sizes(run):
    polls = [
        *X_AHEAD,
        *make_question(2, "Y", 5, None, 1.0) * 2,
        answer(3, "X", 5, None, 1.0),
        answer(2, "X", 1, "Cole", 1.0),
    ]
    expected = [
        ("x", 2, 2, [A, B], True),
        ("y", 2, 4, [A, B], False),
        ("x", 3, 1, [], False),
    ]
    assert_same_rows(
        run("question_sizes", polls=polls + make_question(None, "X", 5, 1.0, 1.0)),
        expected,
    )


def test_daily_weighted_average(run):
    questions = [
        (5, 40.0, 50.0, 100.0),
        (5, 48.0, None, 900.0),
        (5, 99.0, 99.0, 0.0),
        (6, 1.0, None, None),
    ]
    polls = [
        row
        for i, (day, a, b, size) in enumerate(questions)
        for row in make_question(i, "X", day, a, b, sample_size=size)
    ]
    expected = [
        (july_date(5), A, 46.0, 3, 2),
        (july_date(5), B, 50.0, 2, 1),
        (july_date(6), A, None, 1, 0),
        (july_date(6), B, None, 0, 0),
    ]
    assert_same_rows(
        run("daily_weighted_average", polls=polls).drop("geography"), expected
    )


def test_daily_poll_count(run):
    polls = [
        answer(None, "X", day, name, None)
        for day, name in [(2, A), (2, A), (2, "alderwick"), (2, None), (1, A)]
    ]
    assert_same_rows(
        run("daily_poll_count", polls=polls),
        [("x", july_date(2), A, 2), ("x", july_date(2), "alderwick", 1)],
    )


def test_all_matchup_averages(run):
    polls = [
        *X_AHEAD,
        answer(3, "X", 6, "abel", 30.0),
        answer(3, "X", 5, "Zed", 35.0),
        *[answer(4, "X", 5, A, 1.0)] * 2,
    ]
    expected = [
        (A, B, july_date(5), 50.0, 40.0, 1),
        ("Zed", "abel", july_date(5), 35.0, None, 1),
        ("Zed", "abel", july_date(6), None, 30.0, None),
    ]
    assert_same_rows(
        run("all_matchup_averages", polls=polls).drop("geography"), expected
    )


def test_sample_weights(run):
    polls = [
        answer(1, "X", 5, A, 10.0, sample_size=size)
        for size in (-1.0, 4.0, 196.0, 900.0, None)
    ]
    result_df = run("sample_weights", polls=polls).select(
        "median_size", "weight", "weighted_pct"
    )
    assert_same_rows(
        result_df,
        [
            (100.0, 0.2, 2.0),
            (100.0, 1.4, 14.0),
            (100.0, 3.0, 30.0),
            *[(100.0, None, None)] * 2,
        ],
    )


def test_geography_coverage(run):
    polls = [
        *TIED_NATION,
        *X_AHEAD,
        *make_question(3, "Y", 6, 1.0, 1.0),
        answer(4, "Z", 5, A, 1.0),
    ]
    expected = [
        ("National", 2, 1, july_date(5), july_date(5), False, None, "modelled"),
        ("x", 2, 1, july_date(5), july_date(5), True, None, "modelled"),
        ("y", 2, 1, july_date(6), july_date(6), False, None, "no_lean"),
        ("z", 1, 0, None, None, False, None, "no_head_to_head"),
        ("w", 0, 0, None, None, False, 3, "unpolled"),
    ]
    assert_same_rows(
        run(
            "geography_coverage",
            polls=polls,
            state_leans=NO_LEAN,
            allocations=[("W", "W", 3)],
        ),
        expected,
    )


def test_lean_table_drift(run):
    result_df = run(
        "lean_table_drift",
        state_leans=[lean("X", -2.0), lean("Z", 1.0)],
        election_results=make_results_with_lean(2020, 10),
    )
    assert_same_rows(
        result_df,
        [
            ("x", -2.0, 10.0, 12.0, True),
            ("y", None, -10.0, None, None),
            ("z", 1.0, None, None, None),
        ],
    )


def test_national_calendar(run):
    questions = [
        (None, 5),
        (None, 7),
        (None, 7),
        ("X", 5),
        ("X", 5),
        ("Y", 5),
        ("X", 8),
    ]
    polls = [
        row
        for i, (state, day) in enumerate(questions)
        for row in make_question(i, state, day, 1.0, 1.0)
    ]
    assert_same_rows(
        run("national_calendar", polls=polls),
        [(july_date(5), 1, 3, 2), (july_date(6), 0, 0, 0), (july_date(7), 2, 0, 0)],
    )


def test_forecast_breakdown(run):
    polls = TIED_NATION + make_question(3, None, 4, 45.0, 45.0) + X_AHEAD
    result_df = run("forecast_breakdown", polls=polls, state_leans=[lean("X", 10.0)])
    assert_same_rows(
        result_df,
        [
            ("x", july_date(4), 10.0, 9.0, None, None),
            ("x", july_date(5), 10.0, 9.0, WEIGHT, 9 + WEIGHT),
        ],
    )


def test_forecast_revision_impact(run):
    polls = TIED_NATION + X_AHEAD + make_question(3, "Y", 5, 45.0, 45.0)
    revisions = [
        make_revision(1, 0, answer(2, "X", 5, A, 60.0)),
        make_revision(2, 0, polls[-1], withdrawn=True),
    ]
    revisions += [
        make_revision(3 + i, 0, row)
        for i, row in enumerate(make_question(4, "Z", 5, 45.0, 45.0))
    ]
    leans = [lean(state, 0.0) for state in "XYZ"]
    result_df = run(
        "forecast_revision_impact",
        polls=polls,
        poll_revisions=revisions,
        state_leans=leans,
    ).drop("day")
    expected = [
        ("National", 0.0, 0.0, "same"),
        ("x", 10 * WEIGHT, 20 * WEIGHT, "changed"),
    ]
    assert_same_rows(
        result_df, [*expected, ("y", 0.0, None, "removed"), ("z", None, 0.0, "added")]
    )


def test_weighting_impact(run):
    polls = make_question(1, None, 5, 41.0, 45.0, sample_size=100.0) + make_question(
        3, None, 5, 49.0, 45.0, sample_size=900.0
    )
    result_df = run(
        "weighting_impact", polls=polls + X_AHEAD, state_leans=NO_LEAN
    ).drop("day")
    assert_same_rows(
        result_df,
        [("National", 47.0, 45.0, 0.0, 2.0), ("x", None, None, 10 * WEIGHT, None)],
    )


def test_parameter_sensitivity(run):
    result_df = run(
        "parameter_sensitivity", polls=TIED_NATION + X_AHEAD, state_leans=NO_LEAN
    )
    low, middle, high = (10 * (WEIGHT + step * WEIGHT_PER_MIX) for step in (-1, 0, 1))
    expected = [
        ("x", "count_alpha", 35, 198, middle, low, high, 0.0),
        ("x", "avg_alpha", 84, 121, middle, low, high, 0.0),
        ("x", "mix", 350, 198, high, high, high, 10 * WEIGHT_PER_MIX),
    ]
    assert_same_rows(
        result_df.filter("geography = 'x' AND value_pct IN (35, 84, 350)"), expected
    )


def test_forecast_accuracy(run):
    polls = [
        row
        for i, state in enumerate([None, "X", "Y", "Z"])
        for row in make_question(i, state, 5, 44.0, 36.0)
    ]
    result_df = run(
        "forecast_accuracy",
        polls=polls + make_question(9, None, 4, 44.0, 36.0),
        state_leans=[lean(state, 0.0) for state in "XYZ"],
        election_results=votes(2024, "X", 60, 40) + votes(2024, "Y", 45, 55),
    )
    assert_same_rows(
        result_df,
        [
            (july_date(4), 0, None, None, None, 0),
            (july_date(5), 2, 5.0, 15.0, sqrt(250), 1),
        ],
    )


def test_pollster_accuracy(run):
    window_start, window_end = (
        (day - july_date(0)).days for day in (date(2024, 10, 15), date(2024, 11, 4))
    )
    questions = [
        ("X", window_start, 44.0, 7),
        (None, window_end, 38.0, 7),
        ("X", window_start - 1, 1.0, 7),
        ("X", window_end + 1, 1.0, 7),
        ("X", window_end, 1.0, None),
    ]
    polls = [
        row
        for i, (state, day, a, pollster_id) in enumerate(questions)
        for row in make_question(i, state, day, a, 80 - a, pollster_id=pollster_id)
    ]
    result_df = run(
        "pollster_accuracy",
        polls=polls,
        election_results=make_results_with_lean(2024, 9),
    )
    assert_same_rows(result_df, [(7, 2, 2, -2.0, 3.0, sqrt(13))])


def test_poll_residuals(run):
    questions = [(2, 1.0, 7), (2, 3.0, 7), (9, 8.0, None), (17, 5.0, 8)]
    polls = [
        row
        for i, (day, margin, pollster_id) in enumerate(questions)
        for row in make_question(i, "X", day, margin, 0.0, pollster_id=pollster_id)
    ]
    result_df = run("poll_residuals", polls=polls).select(
        "question_id", "peers", "peer_margin", "residual"
    )
    assert_same_rows(
        result_df,
        [(0, 1, 8.0, -7.0), (1, 1, 8.0, -5.0), (2, 2, 2.0, 6.0), (3, 0, None, None)],
    )


def test_pollster_influence(run):
    # The trend is 0, 4, 2. Without the first pollster it is 8, 8, 4, and without the second 0, 0, 0.
    questions = [(2, 0.0, 7), (3, 8.0, 8), (4, 0.0, None)]
    polls = [
        row
        for day, margin, pollster_id in questions
        for row in make_question(
            day, None, day, 40 + margin, 40.0, pollster_id=pollster_id
        )
    ]
    assert_same_rows(
        run("pollster_influence", polls=polls),
        [(7, 1, 2.0, 14 / 3, 8.0), (8, 1, -2.0, -2.0, 4.0)],
    )


def test_voter_screen_gap(run):
    questions = [
        (1, "lv", 2.0),
        (1, "lv", 4.0),
        (1, "rv", 1.0),
        (2, "lv", 7.0),
        (2, "rv", 3.0),
        (3, "lv", 50.0),
        (3, "RV", 0.0),
    ]
    polls = [
        row
        for i, (poll_id, population, margin) in enumerate(questions)
        for row in make_question(
            i, "X", 5, margin, 0.0, poll_id=poll_id, population=population
        )
    ]
    assert_same_rows(run("voter_screen_gap", polls=polls), [("x", 2, 5.0, 2.0, 3.0)])


def test_full_field_gap(run):
    answers_by_question = {
        3: [(A, 44.0), (B, 38.0), ("Cole", 9.0), ("Dunn", None)],
        4: [(A, 9.0), (B, 1.0), ("Cole", 1.0), ("Cole", 1.0)],
    }
    polls = [
        answer(question_id, "X", 5, *candidate_pct, poll_id=2)
        for question_id, answers in answers_by_question.items()
        for candidate_pct in answers
    ]
    assert_same_rows(
        run("full_field_gap", polls=X_AHEAD + TIED_NATION + polls),
        [("x", 1, 10.0, 6.0, 9.0, -4.0)],
    )


def test_event_impact(run):
    margin_by_day = {2: 50.0, 3: 1.0, 9: 3.0, 10: 50.0, 17: 7.0, 18: 50.0}
    polls = [
        row
        for day, margin in margin_by_day.items()
        for row in make_question(day, "X", day, margin, 0.0)
    ]
    result_df = run(
        "event_impact",
        polls=polls,
        calendar_events=[(july_date(10), "debate"), (july_date(25), "rally")],
    )
    assert_same_rows(
        result_df,
        [
            (july_date(10), "x", "debate", 2, 1, 2.0, 7.0, 5.0),
            (july_date(25), "x", "rally", 1, 0, 50.0, None, None),
        ],
    )


def test_tune_forecast_parameters(run):
    election_results = votes(2024, "X", 50, 50)
    result_df = run(
        "tune_forecast_parameters",
        polls=TIED_NATION + X_AHEAD,
        state_leans=NO_LEAN,
        election_results=election_results,
    )
    expected_error = 100 * 10 * (WEIGHT - WEIGHT_PER_MIX) / 90
    assert_same_rows(
        result_df.filter("is_best"),
        [("0.35-0.5-1.5", 1, expected_error, expected_error, True)],
    )


def test_fit_lean_alpha(run):
    # X's leans are 0, 20 and 10; the last two are predicted as 0 and 20 * alpha.
    result_df = run(
        "fit_lean_alpha",
        election_results=make_results_with_lean(2004, 0)
        + make_results_with_lean(2016, 20)
        + make_results_with_lean(2020, 10)
        + make_results_with_lean(2024, 90),
    )
    assert_same_rows(
        result_df.filter("is_best OR alpha_pct = 100"),
        [(50, 4, sqrt(200), True), (100, 4, sqrt(250), False)],
    )


def test_fit_poll_implied_factors(run):
    polls = (
        make_question(1, None, 5, 40.0, 50.0)
        + X_AHEAD
        + make_question(3, "X", 6, 1.0, 1.0)
        + make_question(4, "Y", 6, 1.0, 1.0)
    )
    result_df = run(
        "fit_poll_implied_factors", polls=polls, state_leans=[lean("X", 2.5)]
    )
    assert_same_rows(
        result_df, [("x", 1, 1.25, 0.8, 22.5, 20.0), ("y", 0, None, None, None, None)]
    )
