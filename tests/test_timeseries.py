"""Test the time series operators against pandas."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit

from pollweave.operators import scans, timeseries
from pollweave.operators.campaign import Campaign
from pollweave.operators.ensemble import compute_forecast
from pollweave.operators.lookups import build_lean_lookup
from tests.support import assert_same_rows, make_input_df, july_date, make_question

SCHEMA = "series string, day date, x double"


def random_series(num_days: int, non_null_fraction: float) -> pd.Series:
    rng = np.random.default_rng(num_days)
    values = np.where(
        rng.random(num_days) < non_null_fraction, rng.uniform(30, 60, num_days), np.nan
    )
    return pd.Series(values, [july_date(day) for day in range(num_days)])


def series_to_rows(series_by_name: dict[str, pd.Series]) -> list[tuple]:
    return [
        (name, day, None if np.isnan(x) else x)
        for name, series in series_by_name.items()
        for day, x in series.items()
    ]


@pytest.fixture(scope="module")
def gappy() -> dict[str, pd.Series]:
    series_by_name = {
        f"{days} days": random_series(days, 0.6)
        for days in (1, 2, 31, 32, 33, 64, 65, 900)
    }
    return series_by_name | {
        "unknown": random_series(5, 0),
        "sparse": random_series(120, 0.03),
    }


def test_interpolate_linear_matches_pandas(spark, gappy):
    filled_df = timeseries.interpolate_linear(
        spark.createDataFrame(series_to_rows(gappy), SCHEMA), ["series"], ["x"]
    )
    assert_same_rows(
        filled_df,
        series_to_rows(
            {name: x.interpolate(limit_direction="both") for name, x in gappy.items()}
        ),
    )


@pytest.mark.parametrize("alpha", [0.01, 0.84, 1.0])
def test_ewma_matches_pandas(spark, gappy, alpha):
    smoothed_df = timeseries.ewma(
        spark.createDataFrame(series_to_rows(gappy)[::-1], SCHEMA),
        ["series"],
        ["x"],
        alpha,
    )
    expected = {
        name: x.ewm(alpha=alpha, adjust=False, ignore_na=True).mean()
        for name, x in gappy.items()
    }
    assert_same_rows(smoothed_df, series_to_rows(expected))


@pytest.mark.parametrize("last_only", [False, True])
def test_ewma_bank_carries_state_across_blocks_and_partitions(
    spark, gappy, monkeypatch, last_only
):
    monkeypatch.setattr(scans, "FAN_IN", 16)
    alphas = [0.01, 0.84, 1.0]
    df = spark.createDataFrame(series_to_rows(gappy), SCHEMA)
    blocked_df = df.withColumn(
        "block", expr("datediff(day, '2024-06-30') div 7")
    ).repartition(5)
    smoothed_df = timeseries.ewma_bank(
        blocked_df, ["series"], {"x": alphas}, last_only=last_only, blocks=130
    )
    expected = [
        (*row, alpha_index)
        for alpha_index, alpha in enumerate(alphas)
        for name, x in gappy.items()
        for row in series_to_rows(
            {name: x.ewm(alpha=alpha, adjust=False, ignore_na=True).mean()}
        )[-last_only:]
    ]
    assert_same_rows(
        smoothed_df.selectExpr("series", "day", "posexplode(x)").select(
            "series", "day", "col", "pos"
        ),
        expected,
    )


def test_blockwise_fill_matches_full_calendar_fill(spark, gappy, monkeypatch):
    monkeypatch.setattr(timeseries, "BLOCK_DAYS", 5)
    input_rows = [
        (*row, row[2])
        for i, row in enumerate(series_to_rows(gappy))
        if row[2] is not None or i % 3 == 0
    ]
    sparse_df = spark.createDataFrame(input_rows, f"{SCHEMA}, n double")
    date_range = (lit(july_date(3)), lit(july_date(70)))
    filled_df = timeseries.fill_calendar(
        sparse_df, ["series"], ["x"], ["n"], date_range, tasks=3
    )
    reindexed = {
        name: gappy[name].reindex([july_date(day) for day in range(3, 71)])
        for name, *_ in input_rows
    }
    expected_shares = {
        name: x.interpolate(limit_direction="both") for name, x in reindexed.items()
    }
    expected_counts = {
        name: x.fillna(0).where(x.ffill().notna()) for name, x in reindexed.items()
    }
    assert_same_rows(
        filled_df.select("series", "day", "x"), series_to_rows(expected_shares)
    )
    assert_same_rows(
        filled_df.select("series", "day", "n"), series_to_rows(expected_counts)
    )


def test_forecast_keeps_array_size_bounded_for_national_poll_dated_9999(
    spark, monkeypatch
):
    def gather_with_size_check(*args):
        return original_gather(*args).where(
            f"assert_true(size(_points) <= {scans.FAN_IN}) IS NULL"
        )

    original_gather = scans._gather
    monkeypatch.setattr(scans, "_gather", gather_with_size_check)
    misdated_rows = make_question(
        2, None, 5, 50.0, 40.0, start_date="7/5/9999", end_date="7/5/9999"
    )
    campaign = Campaign.from_polls(
        make_input_df(
            spark, "polls", make_question(1, None, 5, 40.0, 40.0) + misdated_rows
        )
    )
    num_days = (date(9999, 7, 5) - july_date(5)).days
    forecast_df = compute_forecast(
        campaign, build_lean_lookup(make_input_df(spark, "state_leans", []))
    )
    # An EWMA with alpha = 0.5 lags a linear trend by one day.
    assert_same_rows(
        forecast_df.selectExpr("count(*)", "max(a)", "max(b)"),
        [(num_days + 1, 50 - 10 / num_days, 40.0)],
    )


def test_daily_trend_covers_century_long_range_from_date_typo(spark):
    endpoints_df = spark.createDataFrame(
        [("s", july_date(0), 0.0), ("s", july_date(36500), 36500.0)], SCHEMA
    )
    trend_df = timeseries.compute_daily_trend(endpoints_df, ["series"], ["x"], 0.5)
    assert_same_rows(trend_df.selectExpr("count(*)", "max(x)"), [(36501, 36499.0)])


def test_rolling_mean_matches_pandas(spark, gappy):
    df = spark.createDataFrame(series_to_rows(gappy), SCHEMA)
    rolling_df = df.withColumn("x", timeseries.rolling_mean(["series"], "x", 3))
    assert_same_rows(
        rolling_df,
        series_to_rows({name: x.rolling(3).mean() for name, x in gappy.items()}),
    )


def test_align_to_calendar_drops_out_of_range_rows_but_keeps_their_series(spark):
    days_by_series = {
        "before": [1],
        "after": [9],
        "around": [2, 8],
        "inside": [1, 2, 5, 9],
        "ends": [4, 6],
    }
    df = spark.createDataFrame(
        [
            (name, july_date(day), 1.0)
            for name, days in days_by_series.items()
            for day in days
        ],
        SCHEMA,
    )
    aligned_df = timeseries.align_to_calendar(
        df, ["series"], (lit(july_date(4)), lit(july_date(6)))
    )
    expected = [
        (name, july_date(day), 1.0 if day in days else None)
        for name, days in days_by_series.items()
        for day in (4, 5, 6)
    ]
    assert_same_rows(aligned_df, expected)
