"""Test the forecast model on small hand-checkable examples and against slower reference implementations."""

from __future__ import annotations

import logging
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, expr

from pollweave.analysis.electoral import votes_by_run
from pollweave.analysis.scenarios import BACKTEST_WEEKS, FIRST_BACKTEST_DAY
from pollweave.operators.campaign import Campaign
from pollweave.operators.ensemble import (
    Ensemble,
    compute_forecast,
    run_label,
    run_parameters,
)
from pollweave.operators.lookups import build_allocation_lookup, build_lean_lookup
from pollweave.operators.polls import prepare_polls
from pollweave.operators.questions import head_to_head
from pollweave.plans.reporting import publish_scoreboard
from pollweave.queries import analysis
from pollweave.queries.definitions import build_definition_sql
from pollweave.settings import Grid, Parameters, Race, Weighting
from tests.support import (
    A,
    B,
    answer,
    assert_same_rows,
    connect_duckdb,
    make_input_df,
    july_date,
    lean,
    make_question,
    collect_rows,
)

NATIONAL_POLLS = make_question(1, None, 2, 48.0, 46.0) + make_question(
    2, None, 7, 48.0, 46.0
)
STATE_POLLS = [
    *make_question(3, "X", 3, 38.0, 52.0, sample_size=400.0),
    *make_question(4, "X", 3, 42.0, 48.0, sample_size=1600.0),
    *make_question(5, "X", 6, 46.0, 44.0, sample_size=900.0),
]
UNEVEN_GRID = Grid((0.2, 0.9), (0.3, 0.5, 1.0), (4.0, 0.0, 0.5, 1.0))


@pytest.fixture(scope="module")
def polls(spark):
    return make_input_df(spark, "polls", NATIONAL_POLLS + STATE_POLLS)


@pytest.fixture(scope="module")
def state_leans(spark):
    return make_input_df(spark, "state_leans", [lean("X", 10.0)])


@pytest.fixture(scope="module")
def ensemble(polls, state_leans):
    return Ensemble.fit(
        Campaign.from_polls(polls), build_lean_lookup(state_leans), UNEVEN_GRID
    )


def test_weighting_by_sample_size(polls):
    daily_row = (
        Campaign.from_polls(polls, weighting=Weighting.SAMPLE_SIZE)
        .daily.filter(col("day") == july_date(3))
        .first()
    )
    assert daily_row.a == pytest.approx((38 * 20 + 42 * 40) / 60)


def test_head_to_head_requires_exactly_one_row_per_main_candidate(spark):
    answer_lists = [
        [A, B],
        [A, B, "Cole"],
        [A, "Cole"],
        [A],
        [A, A],
        [A, A, B],
        [A, B, None],
        [A.upper(), B],
    ]
    rows = [
        answer(question_id, "X", 5, name, None)
        for question_id, names in enumerate(answer_lists)
        for name in names
    ]
    head_to_head_df = head_to_head(
        prepare_polls(
            make_input_df(spark, "polls", rows + make_question(None, "X", 5, 1.0, 2.0))
        )
    )
    assert_same_rows(head_to_head_df.select("question_id", "answer"), [(0, A), (0, B)])


def test_candidate_columns_use_race_order_not_alphabetical_order(polls):
    reversed_race = Race(candidate_a=B, candidate_b=A, cutoff=july_date(2))
    assert_same_rows(
        Campaign.from_polls(polls, reversed_race).national_trend(),
        [(july_date(7), 46.0, 48.0, -2.0)],
    )


def test_state_converges_to_lean_adjusted_national_shares_after_last_poll(
    spark, state_leans
):
    polls = make_input_df(
        spark,
        "polls",
        NATIONAL_POLLS + STATE_POLLS + make_question(6, None, 80, 48.0, 46.0),
    )
    last_day_df = compute_forecast(
        Campaign.from_polls(polls), build_lean_lookup(state_leans)
    ).filter(col("day") == july_date(80))
    assert_same_rows(
        last_day_df.filter("geography = 'x'").select("a", "b"), [(52.8, 41.4)]
    )


def test_grid_run_matches_single_forecast(ensemble, state_leans):
    parameters = Parameters(0.9, 0.5, 0.5)
    assert_same_rows(
        ensemble.labelled_runs().filter(col("parameters") == parameters.label),
        compute_forecast(ensemble.campaign, build_lean_lookup(state_leans), parameters),
    )


def test_run_index_maps_to_label_and_parameters(spark):
    runs_df = spark.range(len(UNEVEN_GRID)).selectExpr("int(id) AS run")
    parameters_df = runs_df.withColumns(
        {"parameters": run_label(UNEVEN_GRID), **run_parameters(UNEVEN_GRID)}
    ).drop("run")
    assert collect_rows(parameters_df) == [
        (p.label, p.count_alpha, p.avg_alpha, p.mix)
        for p in UNEVEN_GRID.parameter_sets()
    ]


def test_envelope_matches_aggregation_over_all_runs(ensemble):
    agg_exprs = [
        expr(f"{agg_func}({side})")
        for side in "ab"
        for agg_func in ("avg", "min", "max")
    ]
    assert_same_rows(
        ensemble.envelope(), ensemble.runs().groupBy("geography", "day").agg(*agg_exprs)
    )


def test_exact_tie_awards_electoral_votes_to_candidate_b(spark):
    polls = make_input_df(
        spark,
        "polls",
        make_question(1, None, 2, 45.0, 45.0) + make_question(2, "Even", 2, 47.0, 47.0),
    )
    leans = build_lean_lookup(make_input_df(spark, "state_leans", [lean("Even", 0.0)]))
    allocations = build_allocation_lookup(
        make_input_df(spark, "allocations", [("Even", "EV", 5), ("Unpolled", "UN", 3)])
    )
    votes_df = votes_by_run(
        Ensemble.fit(Campaign.from_polls(polls), leans, UNEVEN_GRID), allocations
    )
    assert collect_rows(votes_df.select("ec_a", "ec_b", "ec_uncalled")) == [
        (0, 5, 3)
    ] * len(UNEVEN_GRID)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_backtest_matches_separate_weekly_forecasts(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    connection = connect_duckdb(data_dir)
    expected = []
    for week in range(BACKTEST_WEEKS):
        as_of_date = FIRST_BACKTEST_DAY + timedelta(weeks=week)
        connection.sql(
            f"CREATE OR REPLACE VIEW polls AS FROM '{data_dir}/polls.parquet' WHERE created_at < '{as_of_date}'"
        )
        latest_forecast_sql = f"SELECT geography, day, a, b FROM ({build_definition_sql('forecast')}) QUALIFY day = max(day) OVER ()"
        expected += [
            (as_of_date, *row) for row in connection.sql(latest_forecast_sql).fetchall()
        ]
    assert_same_rows(analysis.forecast_as_of(spark, data_dir), expected)
