"""Test fitted models against brute-force references and measure their out-of-sample accuracy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, trunc, when

from pollweave.learning.blocs import cluster_blocs
from pollweave.learning.effects import ConvergenceError, fit_effects
from pollweave.learning.neighbours import nearest_geographies
from pollweave.learning.outcomes import FEATURES, fit_outcomes, predict_outcomes
from pollweave.learning.robust import robust_weekly_margin
from pollweave.learning.sample_sizes import SIZE_DETAIL_COLUMNS, impute_sample_sizes
from pollweave.plans import fitting
from pollweave.queries import learning
from pollweave.queries.definitions import build_definition_sql
from pollweave.queries.inputs import InputTables
from tests.support import (
    A,
    assert_same_rows,
    connect_duckdb,
    run_reference_sql,
    july_date,
    collect_rows,
)


def load_weekly_margins(data_dir: str) -> pd.DataFrame:
    margins = run_reference_sql(data_dir, "question_margins").to_pandas()
    return margins.assign(
        week=pd.to_datetime(margins.mid_date).dt.to_period("W").dt.start_time.dt.date
    )


def reference_house_effects(margins: pd.DataFrame) -> list[tuple]:
    """Fit house effects by dense ridge regression with one-hot encoded pollsters and geography-week cells."""
    margins = margins.dropna(subset="pollster_id")
    pollster_dummies = pd.get_dummies(margins.pollster_id.astype(int))
    cell_dummies = pd.get_dummies(margins.geography + margins.week.astype(str))
    design = np.hstack([pollster_dummies, cell_dummies]).astype(float)
    penalty = np.diag(
        [10.0] * pollster_dummies.shape[1] + [0.0] * cell_dummies.shape[1]
    )
    coefficients = np.linalg.solve(
        design.T @ design + penalty, design.T @ margins.margin
    )
    return list(
        zip(pollster_dummies.columns, pollster_dummies.sum().tolist(), coefficients)
    )


def make_profiles_df(spark, points: np.ndarray):
    names = [f"{index:04}" for index in range(len(points))]
    return spark.createDataFrame(
        pa.table({"geography": names, "profile": points.tolist()})
    )


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_house_effects_match_dense_regression(request, spark, tables, destination):
    data_dir = request.getfixturevalue(tables)
    effects = fitting.estimate_house_effects(
        InputTables(spark, data_dir).table("polls"), destination
    )
    assert_same_rows(
        effects, reference_house_effects(load_weekly_margins(data_dir)), tolerance=1e-7
    )
    assert spark.read.parquet(f"{destination}/house_effects_fit").first().converged


def test_unconverged_fit_raises_on_use(spark, awkward_dir):
    margins = (
        InputTables(spark, awkward_dir)
        .margins("pollster_id")
        .withColumn("week", trunc("mid_date", "week"))
    )
    fit_args = (margins, "margin", ["geography", "week"], "pollster_id", 10.0)
    fit = fit_effects(*fit_args)
    assert fit.converged and fit.iterations > 1
    assert_same_rows(
        fit.effects,
        reference_house_effects(load_weekly_margins(awkward_dir)),
        tolerance=1e-7,
    )
    unconverged_fit = fit_effects(*fit_args, max_iterations=1)
    assert not unconverged_fit.converged
    with pytest.raises(ConvergenceError):
        unconverged_fit.effects.count()


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_house_adjusted_forecast_matches_forecast_of_adjusted_answers(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    connection = connect_duckdb(data_dir)
    connection.register("answers", run_reference_sql(data_dir, "head_to_head"))
    effects = reference_house_effects(load_weekly_margins(data_dir))
    connection.register(
        "effects", pd.DataFrame(effects, columns=["id", "questions", "effect"])
    )
    connection.sql(f"""CREATE TABLE head_to_head AS
            SELECT x.* REPLACE (x.pct + coalesce(effect, 0) * if(x.answer = '{A}', -0.5, 0.5) AS pct)
            FROM answers x JOIN answers owner USING (geography, question_id) LEFT JOIN effects ON id = owner.pollster_id
            WHERE owner.answer = '{A}'""")
    expected = (
        connection.sql(build_definition_sql("forecast", given=["head_to_head"]))
        .to_arrow_table()
        .drop_columns("parameters")
    )
    assert_same_rows(
        learning.forecast_house_adjusted(spark, data_dir), expected, tolerance=1e-7
    )


@pytest.mark.parametrize(
    ("tables", "max_values"),
    [("small_dir", 10_000), ("awkward_dir", 10_000), ("awkward_dir", 5)],
)
def test_robust_margin_minimizes_pseudo_huber_loss(request, spark, tables, max_values):
    data_dir = request.getfixturevalue(tables)
    margins_by_week = {
        key: group.margin.values
        for key, group in load_weekly_margins(data_dir).groupby(["geography", "week"])
    }
    actual = robust_weekly_margin(
        InputTables(spark, data_dir).margins(), max_values=max_values
    )
    for geography, week, question_count, mean, robust in collect_rows(actual):
        margins = margins_by_week.pop((geography, week))
        slope_below, slope_above = (
            ((m - margins) / np.hypot(3, m - margins)).sum()
            for m in (robust - 1e-7, robust + 1e-7)
        )
        assert (
            slope_below < 0 < slope_above
            and question_count == len(margins)
            and mean == pytest.approx(margins.mean())
        )
    assert not margins_by_week


@pytest.mark.parametrize("mistyped", [405.0, 1e200])
def test_robust_margin_is_insensitive_to_outliers(spark, mistyped):
    rows = [("x", july_date(2), margin) for margin in (2.0, 3.0, 4.0, 3.0, mistyped)]
    result = robust_weekly_margin(
        spark.createDataFrame(rows, "geography string, mid_date date, margin double")
    ).first()
    assert result.mean_margin > 80 and 3 < result.robust_margin < 4


@pytest.mark.parametrize("shape", ["scattered", "lattice with twins", "three"])
def test_nearest_neighbours_match_brute_force(spark, shape):
    rng = np.random.default_rng(0)
    points = {
        "scattered": rng.normal(size=(400, 6)),
        "lattice with twins": np.vstack(
            [rng.integers(0, 3, size=(200, 6)), np.ones((100, 6))]
        ),
        "three": rng.normal(size=(3, 6)),
    }[shape]
    expected = []
    for index, point in enumerate(points):
        distances = np.linalg.norm(points - point, axis=1)
        neighbours = [
            other for other in np.argsort(distances, kind="stable") if other != index
        ][:5]
        expected += [
            (f"{index:04}", rank, f"{other:04}", distances[other])
            for rank, other in enumerate(neighbours, 1)
        ]
    actual = nearest_geographies(
        make_profiles_df(spark, points), box_size=2 if shape == "three" else 20
    )
    assert_same_rows(actual, expected)


def test_clustering_recovers_true_blocs_regardless_of_partitioning(spark):
    rng = np.random.default_rng(0)
    true_labels = np.repeat(np.arange(6), [900, 300, 200, 90, 8, 2])
    points = 60 * np.eye(6)[true_labels] + rng.normal(size=(len(true_labels), 6))
    profiles = make_profiles_df(spark, points)
    members = cluster_blocs(profiles).members.toPandas().sort_values("geography")
    assert len(set(zip(members.cluster, true_labels))) == members.cluster.nunique() == 6
    repartitioned = cluster_blocs(profiles.repartition(7)).members
    assert_same_rows(repartitioned, members.itertuples(index=False, name=None))


def test_clustering_cost_is_near_optimal(spark):
    points = np.random.default_rng(1).normal(size=(11, 6))
    subsets = (
        points[[bool(mask >> bit & 1) for bit in range(len(points))]]
        for mask in range(1, 2 ** len(points))
    )
    cost = [0.0, *(len(subset) * subset.var(axis=0).sum() for subset in subsets)]
    min_cost = cost
    for _ in range(5):
        min_cost = [
            min(
                cost[submask] + min_cost[mask ^ submask]
                for submask in range(mask + 1)
                if submask & mask == submask
            )
            for mask in range(len(cost))
        ]
    (actual_cost,) = (
        cluster_blocs(make_profiles_df(spark, points))
        .members.agg(expr("sum(distance * distance)"))
        .first()
    )
    assert min_cost[-1] - 1e-9 <= actual_cost <= 1.25 * min_cost[-1]


def test_fewer_distinct_profiles_than_clusters_yields_one_bloc_each(spark):
    members = cluster_blocs(
        make_profiles_df(spark, np.array([[0.1, 1.0]] * 3 + [[1.0, 0.0]]))
    ).members
    blocs = members.groupBy("cluster").agg(count("*"), F.max("distance"))
    assert_same_rows(blocs.drop("cluster"), [(3, 0.0), (1, 0.0)])


def test_blocs_are_consistent_with_stored_centroids(spark, large_dir, destination):
    members = fitting.cluster_into_blocs(
        InputTables(spark, large_dir).table("election_results"), destination
    ).toPandas()
    leans = (
        run_reference_sql(large_dir, "voting_profiles")
        .to_pandas()
        .set_index("geography")
        .profile
    )
    assert sorted(members.geography) == sorted(leans.index)
    profiles = np.stack(leans[members.geography]) - members.mean_lean.values[:, None]
    centroids = np.array(
        [
            centroid
            for _, centroid in sorted(
                collect_rows(spark.read.parquet(f"{destination}/bloc_centres"))
            )
        ]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert np.allclose(profiles.sum(axis=1), 0)
    assert np.allclose(
        centroids,
        [profiles[members.cluster == cluster].mean(axis=0) for cluster in range(6)],
    )
    assert np.allclose(members.distance, distances[members.index, members.cluster])
    assert np.mean(distances.argmin(axis=1) == members.cluster) >= 0.99


@pytest.mark.parametrize(
    ("tables", "allowance"), [("medium_dir", 2.0), ("large_dir", 1.1)]
)
def test_held_out_error_is_close_to_in_sample_error(
    request, spark, destination, tables, allowance
):
    data_dir = request.getfixturevalue(tables)
    inputs = InputTables(spark, data_dir).tables(
        "polls", "state_leans", "election_results"
    )
    held_out = fitting.train_outcome_model(*inputs, destination)
    assert_same_rows(
        held_out.select("geography", *FEATURES, "actual_gap"),
        run_reference_sql(data_dir, "outcome_examples"),
    )

    states = held_out.toPandas()
    design = np.column_stack([np.ones(len(states)), states[list(FEATURES)]])
    in_sample = design @ np.linalg.lstsq(design, states.actual_gap)[0]
    scores = spark.read.parquet(f"{destination}/held_out_scores").first()
    assert scores.rmse == pytest.approx(rmse(states.predicted_gap - states.actual_gap))
    assert scores.rmse <= allowance * rmse(in_sample - states.actual_gap)
    baseline_error_rate = np.mean((states.forecast_margin > 0) != states.a_won)
    assert scores.brier_score < (baseline_error_rate if len(states) >= 200 else 0.2)

    model = spark.read.parquet(f"{destination}/outcome_model")
    predictions = predict_outcomes(held_out.select("geography", *FEATURES), model)
    assert_same_rows(
        predictions.select("geography", "predicted_gap"),
        zip(states.geography, in_sample),
        tolerance=1e-7,
    )


def test_held_out_prediction_has_no_target_leakage(spark, small_dir):
    examples = spark.createDataFrame(run_reference_sql(small_dir, "outcome_examples"))
    features = examples.drop("actual_gap")
    is_test_state = col("geography") == examples.first().geography

    def predict_held_out(actual_gap):
        held_out = fit_outcomes(
            features, examples.select("geography", actual_gap.alias("actual_gap"))
        ).held_out
        return held_out.where(is_test_state).select("predicted_gap", "p_win")

    assert_same_rows(
        predict_held_out(col("actual_gap")),
        predict_held_out(when(is_test_state, 99.0).otherwise(col("actual_gap"))),
    )


def test_imputed_sizes_outperform_pollster_mean_baseline(
    spark, medium_dir, destination
):
    imputed = fitting.fill_sample_sizes(
        InputTables(spark, medium_dir).table("polls"), destination
    ).toPandas()
    questions = (
        run_reference_sql(medium_dir, "question_margins")
        .to_pandas()
        .merge(imputed, how="outer", validate="1:1")
    )
    assert (questions.predicted_size > 0).all()
    sizes = questions.sample_size
    assert questions.filled_size.equals(
        sizes.where(sizes > 0, questions.predicted_size)
    )

    labelled = questions.dropna(subset="known_size")
    log_size = np.log(labelled.known_size)
    log_rmse = rmse(np.log(labelled.predicted_size) - log_size)
    assert log_rmse < rmse(
        log_size.groupby(labelled.pollster_id, dropna=False).transform("mean")
        - log_size
    )
    assert spark.read.parquet(
        f"{destination}/imputation_error"
    ).first().log_rmse == pytest.approx(log_rmse)


def test_sample_size_imputation_has_no_target_leakage(spark, awkward_dir):
    margins = InputTables(spark, awkward_dir).margins(*SIZE_DETAIL_COLUMNS)
    largest_poll = (
        margins.dropna(subset="poll_id")
        .groupBy("poll_id")
        .count()
        .orderBy(desc("count"), "poll_id")
        .first()
    )
    is_test_poll = col("poll_id") == largest_poll.poll_id
    perturbed = margins.withColumn(
        "sample_size", when(is_test_poll, 1e6).otherwise(col("sample_size"))
    )
    before, after = (
        impute_sample_sizes(df)
        .join(margins.where(is_test_poll), ["geography", "question_id"])
        .select("predicted_size")
        for df in (margins, perturbed)
    )
    assert_same_rows(before, after)
