"""Test the joint opinion model."""

from __future__ import annotations

import numpy as np
from pyspark.sql.functions import col, xxhash64

from pollweave.execution import checkpoint
from pollweave.learning.opinion import (
    DEFAULT_PRIORS,
    OPINION_DETAIL_COLUMNS,
    fit_opinion,
    poll_observations,
)
from pollweave.operators.polls import prepare_polls
from pollweave.operators.questions import question_margins
from pollweave.plans.fitting import fit_opinion_model
from pollweave.queries.inputs import InputTables
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    make_input_df,
    july_date,
    make_question,
)


def test_two_pass_fit_matches_dense_gaussian_process(spark):
    leans = {"east": 10.0, "west": -5.0, "unpolled": 3.0, "loner": 0.0}
    blocs = {"east": 0, "unpolled": 0, "west": 1, "unknown": 1}
    observations = [
        ("National", 0, 2.0),
        ("National", 14, 4.0),
        ("east", 3, 18.0),
        ("east", 11, 15.0),
        ("west", 7, -9.0),
    ]
    observations += [("unknown", 5, 30.0), ("loner", 13, 1.0)]
    precision, knots = 0.2, np.array([0, 7, 14])

    def covariance(first: tuple, second: tuple) -> float:
        (geography, day), (other_geography, other_day) = first[:2], second[:2]
        walks = [DEFAULT_PRIORS.nation]
        if "National" not in (geography, other_geography) and blocs.get(
            geography
        ) == blocs.get(other_geography):
            walks.append(DEFAULT_PRIORS.bloc)
        if geography == other_geography != "National":
            walks.append(
                DEFAULT_PRIORS.state
                if geography in leans
                else DEFAULT_PRIORS.state_without_lean
            )
        left_weights, right_weights = (
            np.maximum(1 - abs(knots - t) / 7, 0) for t in (day, other_day)
        )
        return sum(
            left_weights @ walk.covariance(knots) @ right_weights for walk in walks
        )

    poll_covariance = (
        np.array([[covariance(x, y) for y in observations] for x in observations])
        + np.eye(len(observations)) / precision
    )
    residuals = [
        margin - leans.get(geography, 0) for geography, _, margin in observations
    ]
    expected = []
    for point in [
        (geography, day)
        for geography in {"National", *leans, *blocs}
        for day in range(15)
    ]:
        cross_covariance = np.array([covariance(point, poll) for poll in observations])
        gain = np.linalg.solve(poll_covariance, cross_covariance)
        std_error = np.sqrt(covariance(point, point) - gain @ cross_covariance)
        expected.append(
            (
                point[0],
                july_date(point[1]),
                leans.get(point[0], 0) + gain @ residuals,
                std_error,
            )
        )

    fitted = fit_opinion(
        spark.createDataFrame(
            [
                (geography, july_date(day), margin, precision, 1)
                for geography, day, margin in observations
            ],
            "geography string, day date, margin double, precision double, polls bigint",
        ),
        spark.createDataFrame(leans.items(), "geography string, ewma_lean double"),
        spark.createDataFrame(blocs.items(), "geography string, cluster int"),
    )
    assert_same_rows(
        fitted.select("geography", "day", "margin", "std_error"),
        expected,
        tolerance=1e-7,
    )


def test_removes_synthetic_pollster_and_population_effects(spark):
    house_effects = {1: 4.0, 2: -4.0}
    population_effects = {"lv": 0.0, "rv": 3.0}
    combinations = [
        (pollster, population)
        for pollster in house_effects
        for population in population_effects
    ]
    # All days fall in one week and each has a single pollster/population pair, so any residual effect would make them differ.
    rows = []
    for question_id in range(800):
        pollster, population = combinations[question_id % 4]
        share = 47 + house_effects[pollster] + population_effects[population]
        rows += make_question(
            question_id,
            "X",
            8 + question_id % 4,
            share,
            45.0,
            pollster_id=pollster,
            population=population,
        )
    observations = poll_observations(
        question_margins(
            prepare_polls(make_input_df(spark, "polls", rows)),
            details=OPINION_DETAIL_COLUMNS,
        )
    )
    assert_same_rows(
        observations.select("day", "margin"),
        [(july_date(day), 2.0) for day in range(8, 12)],
        tolerance=0.15,
    )


def test_outperforms_state_mean_baseline_on_held_out_polls(
    spark, medium_dir, destination
):
    polls, leans, results = InputTables(spark, medium_dir).tables(
        "polls", "state_leans", "election_results"
    )
    opinion = fit_opinion_model(
        polls.where(col("poll_id") % 10 == 0), leans, results, destination
    ).toPandas()
    assert ((opinion.low < opinion.margin) & (opinion.margin < opinion.high)).all()

    questions = (
        run_reference_sql(medium_dir, "question_margins")
        .to_pandas()
        .query("0 <= a <= 100 and 0 <= b <= 100")
    )
    means = (
        questions[questions.poll_id % 10 == 0]
        .groupby("geography", as_index=False)
        .agg(mean=("margin", "mean"))
    )
    held_out = questions[questions.poll_id % 10 != 0].rename(
        columns={"margin": "polled", "mid_date": "day"}
    )
    joined = held_out.merge(means).merge(opinion)
    assert len(joined) > 3000
    assert ((joined.margin - joined.polled) ** 2).mean() < (
        (joined["mean"] - joined.polled) ** 2
    ).mean()


def test_intervals_cover_held_out_polls(spark, medium_dir):
    inputs = InputTables(spark, medium_dir)
    observations = checkpoint(
        poll_observations(inputs.margins(*OPINION_DETAIL_COLUMNS))
    )
    is_held_out = xxhash64("geography", "day") % 4 == 0
    empty_blocs = spark.createDataFrame([], "geography string, cluster int")
    opinion = fit_opinion(observations.where(~is_held_out), inputs.leans(), empty_blocs)
    joined = (
        observations.where(is_held_out)
        .withColumnRenamed("margin", "polled")
        .join(opinion, ["geography", "day"])
    )
    within_interval = (
        "abs(polled - margin) <= 1.6449 * sqrt(std_error * std_error + 1 / precision)"
    )
    count, coverage = joined.selectExpr(
        "count(*)", f"avg(int({within_interval}))"
    ).first()
    assert count > 200 and 0.8 <= coverage <= 0.98


def test_long_campaign_keeps_weekly_resolution(spark):
    def fit(days: list[int]):
        rows = [("National", july_date(day), float(day % 14), 1.0, 1) for day in days]
        observations = spark.createDataFrame(
            rows,
            "geography string, day date, margin double, precision double, polls long",
        )
        lookups = (
            spark.createDataFrame([], f"geography string, {column}")
            for column in ("ewma_lean double", "cluster int")
        )
        return (
            fit_opinion(observations, *lookups)
            .where(col("day") <= july_date(27))
            .select("day", "margin", "std_error")
        )

    assert_same_rows(fit([*range(28), 2100]), fit(list(range(28))), tolerance=0.02)


def test_poll_with_mistyped_year_is_quarantined(spark, tmp_path):
    polls = make_question(1, None, 5, 47.0, 45.0) + make_question(
        2, "X", 20, 50.0, 40.0
    )
    mistyped = make_question(
        3, "X", 5, 10.0, 80.0, start_date="8/1/42", end_date="8/1/42"
    )
    lookups = make_input_df(spark, "state_leans", []), make_input_df(
        spark, "election_results", []
    )
    assert_same_rows(
        fit_opinion_model(
            make_input_df(spark, "polls", polls + mistyped),
            *lookups,
            f"{tmp_path}/with",
        ),
        fit_opinion_model(
            make_input_df(spark, "polls", polls), *lookups, f"{tmp_path}/without"
        ),
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/with/after_election").select("question_id"),
        [(3,)],
    )
