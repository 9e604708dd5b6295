"""Test sketches and error estimates against exact results."""

from __future__ import annotations

from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest

from pollweave.analysis.trend_error import bootstrap_trend_error
from pollweave.operators import scans, timeseries
from pollweave.queries import analysis, model
from pollweave.queries.definitions import build_definition_sql
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    run_reference_sql,
    july_date,
    collect_rows,
)

MARGINS_SCHEMA = "geography string, mid_date date, margin double"


def smoothed(by_day: pd.DataFrame, alpha: float = 0.5) -> pd.DataFrame:
    """Interpolate each column to daily frequency, then apply exponential smoothing."""
    all_days = pd.date_range(min(by_day.index), max(by_day.index)).date
    return by_day.reindex(all_days).interpolate().ewm(alpha=alpha, adjust=False).mean()


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_sample_size_quantiles_are_within_one_percent_rank_error(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    polls = (
        run_reference_sql(data_dir, "prepare_polls")
        .to_pandas()
        .dropna(subset="sample_size")
    )
    groups = {name: group.sample_size for name, group in polls.groupby("geography")} | {
        "ALL": polls.sample_size
    }
    actual = collect_rows(analysis.approx_sample_size_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        name: len(values) for name, values in groups.items()
    }
    for name, _, *estimates in actual:
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            low, high = np.quantile(
                groups[name], [quantile - 0.01, quantile + 0.01], method="inverted_cdf"
            )
            assert low <= estimate <= high and estimate in groups[name].values


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_distinct_counts_are_within_five_percent(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    exact = connect_duckdb(data_dir).sql(
        f"""SELECT coalesce(geography, 'ALL'), coalesce(month, 'ALL'), count(*),
                   count(DISTINCT poll_id), count(DISTINCT question_id), count(DISTINCT pollster_id)
            FROM (SELECT *, strftime(mid_date, '%Y-%m') AS month FROM ({build_definition_sql("campaign_polls")}))
            GROUP BY CUBE (geography, month)"""
    )
    estimated = sorted(collect_rows(analysis.approx_distinct_polls(spark, data_dir)))
    for actual, expected in zip(estimated, sorted(exact.fetchall()), strict=True):
        assert actual[:3] == expected[:3] and actual[3:] == pytest.approx(
            expected[3:], rel=0.05
        )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_ensemble_band_is_within_two_percent_rank_error(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    exact = connect_duckdb(data_dir).sql(
        f"""SELECT geography, day, quantile_disc(a - b, [0.03, 0.48, 0.93]), quantile_disc(a - b, [0.07, 0.52, 0.97])
            FROM ({build_definition_sql("sweep_runs")}) GROUP BY ALL"""
    )
    bounds = {(geography, day): limits for geography, day, *limits in exact.fetchall()}
    for geography, day, *band in collect_rows(
        model.approx_ensemble_band(spark, data_dir)
    ):
        lower_bounds, upper_bounds = bounds.pop((geography, day))
        if lower_bounds is None:
            assert band == [None] * 3
        else:
            assert band == sorted(band)
            assert all(
                low - 1e-9 <= margin <= high + 1e-9
                for low, margin, high in zip(lower_bounds, band, upper_bounds)
            )
    assert not bounds


def test_trend_error_matches_exhaustive_bootstrap(spark):
    margins_by_day = {
        july_date(2): [1.0, 5.0],
        july_date(5): [-2.0, 0.0, 9.0],
        july_date(6): [4.0],
        july_date(9): [3.0, 3.5],
    }
    means = [
        [np.mean(resample) for resample in product(margins, repeat=len(margins))]
        for margins in margins_by_day.values()
    ]
    trends = smoothed(pd.DataFrame(product(*means), columns=list(margins_by_day)).T)
    rows = [
        ("x", day, margin)
        for day, margins in margins_by_day.items()
        for margin in margins
    ]
    actual_df = bootstrap_trend_error(spark.createDataFrame(rows, MARGINS_SCHEMA))
    assert_same_rows(
        actual_df,
        [
            ("x", day, trend.mean(), trend.std(ddof=0))
            for day, trend in trends.iterrows()
        ],
    )


def reference_standard_errors(margins: pd.DataFrame, alpha: float = 0.5) -> list[tuple]:
    expected = []
    for geography, questions in margins.groupby("geography"):
        by_day = questions.groupby("mid_date").margin
        weights = smoothed(
            pd.DataFrame(np.eye(len(by_day)), index=by_day.size().index), alpha
        )
        variances = weights**2 @ (by_day.var(ddof=0) / by_day.size()).values
        expected += zip(
            [geography] * len(weights),
            weights.index,
            weights @ by_day.mean().values,
            variances**0.5,
        )
    return expected


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_trend_error_matches_full_weight_matrix_reference(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    expected = reference_standard_errors(
        run_reference_sql(data_dir, "question_margins").to_pandas()
    )
    assert_same_rows(analysis.bootstrap_trend_error(spark, data_dir), expected)


@pytest.mark.parametrize("alpha", [0.03, 1.0])
def test_trend_error_propagates_through_multilevel_scan(spark, monkeypatch, alpha):
    monkeypatch.setattr(scans, "FAN_IN", 5)
    monkeypatch.setattr(timeseries, "BLOCK_DAYS", 3)
    rng = np.random.default_rng(0)
    rows = [
        (name, july_date(int(day)), float(rng.normal(2, 5)))
        for name in "xy"
        for day in rng.integers(0, 150, 120)
    ]
    margins_df = spark.createDataFrame(
        [*rows, ("once", july_date(3), 1.0)], MARGINS_SCHEMA
    )
    assert_same_rows(
        bootstrap_trend_error(margins_df, alpha),
        reference_standard_errors(margins_df.toPandas(), alpha),
    )


def test_trend_error_for_far_future_date_spans_multiple_partitions(spark):
    num_days = (date(9999, 7, 5) - july_date(5)).days
    rows = [
        ("x", july_date(5), 0.0),
        ("x", date(9999, 7, 5), 8.0),
        ("x", date(9999, 7, 5), 12.0),
    ]
    actual_df = bootstrap_trend_error(
        spark.createDataFrame(rows, MARGINS_SCHEMA)
    ).selectExpr("*", "spark_partition_id() AS task")
    summary_df = actual_df.selectExpr(
        "count(*)", "max(margin)", "max(std_error)", "count(DISTINCT task) > 1"
    )
    # Exponential smoothing with alpha = 0.5 lags a linear trend by one day.
    assert_same_rows(
        summary_df,
        [(num_days + 1, 10 - 10 / num_days, 2**0.5 * (1 - 1 / num_days), True)],
    )
