"""Tests for column functions and settings. The malformed dates and numbers are synthetic."""

from __future__ import annotations

import math
from datetime import date

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pollweave.functions import dates, names, numbers, ratings, weights
from pollweave.settings import FULL_GRID, Grid, Parameters, Race

few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)


def evaluate_column_function(spark, column_fn, values, arrow_type=None) -> list:
    df = spark.createDataFrame(pa.table({"value": pa.array(values, arrow_type)}))
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def assert_maps_values(spark, column_fn, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate_column_function(spark, column_fn, list(cases))))
        == cases
    )


def test_parse_date_accepts_all_supported_formats(spark):
    date_strings = [
        "7/4/24",
        "07/04/24",
        "7/4/2024",
        " 7/4/24  ",
        "7/4/1924",
        "2024-07-04",
        "1924-07-04 23:59:59",
    ]
    assert_maps_values(
        spark, dates.parse_date, dict.fromkeys(date_strings, date(2024, 7, 4))
    )
    assert_maps_values(
        spark,
        dates.parse_date,
        {
            "1/1/99": date(2099, 1, 1),
            "2/29/00": date(2000, 2, 29),
            "2/29/1604": date(2004, 2, 29),
        }
        | {
            "2/28/1900": date(2000, 2, 28),
            "0024-07-04": date(2024, 7, 4),
            "2124-07-04": date(2124, 7, 4),
        },
    )


def test_parse_date_returns_null_for_invalid_input(spark):
    out_of_range = [
        "2/30/24",
        "2/29/1900",
        "0/0/00",
        "2024-13-40",
        "2024-07-04 24:00:00",
    ]
    malformed = [None, "", "junk", "7/4/024", "2024-7-4", "７/4/24"]
    malformed += ["2024-07-04T00:00:00", "7/4/24 00:00:00", "7/4/24\n"]
    assert_maps_values(spark, dates.parse_date, dict.fromkeys(out_of_range + malformed))


@few_examples
@given(
    st.lists(st.dates(date(2000, 1, 1), date(2099, 12, 31)), min_size=50, max_size=50)
)
def test_parse_date_round_trips_formatted_dates(spark, days):
    date_strings = [
        text
        for day in days
        for text in (f"{day.month}/{day.day}/{day:%y}", f"{day:%m/%d/%Y}", str(day))
    ]
    assert evaluate_column_function(spark, dates.parse_date, date_strings) == [
        day for day in days for _ in range(3)
    ]


def test_mid_date_rounds_down_for_forward_and_reversed_ranges(spark):
    mid_day_by_end_date = {
        date(2024, 7, 11): 10,
        date(2024, 7, 12): 11,
        date(2024, 7, 9): 9,
        date(2024, 7, 7): 8,
    }
    assert_maps_values(
        spark,
        lambda end_date: F.day(dates.mid_date(lit(date(2024, 7, 10)), end_date)),
        mid_day_by_end_date,
    )


def test_numbers_are_parsed_strictly(spark):
    assert_maps_values(
        spark,
        numbers.parse_integer,
        {" +7 ": 7, "-0": 0, "1.0": None, "\t1": None, str(2**63): None},
    )
    assert_maps_values(
        spark, numbers.parse_decimal, {" 4.5e1 ": 45.0, ".5": 0.5, "5.": 5.0}
    )
    unparseable = ["n/a", "1,200", "NaN", "inf", "1e999", "1d", "0x1p3", "."]
    assert_maps_values(spark, numbers.parse_decimal, dict.fromkeys(unparseable))


def test_geography_names_are_normalized(spark):
    national_cases = dict.fromkeys([None, "", "  ", " NATIONAL "], "National")
    assert_maps_values(
        spark,
        names.poll_geography,
        national_cases | {" St. ÉLAN ": "st. élan", "\tTab": "\ttab"},
    )
    assert_maps_values(spark, names.run_geography, {" ": "", "national": "National"})


def test_ratings_change_exactly_at_their_thresholds(spark):
    a_cases = {
        2.99: "toss-up",
        3.0: "lean A",
        9.99: "lean A",
        10.0: "likely A",
        20.0: "safe A",
    }
    b_cases = {-margin: rating.replace("A", "B") for margin, rating in a_cases.items()}
    assert_maps_values(spark, ratings.rating, a_cases | b_cases | {None: None})


def test_margin_label_rounds_binary_float_value(spark):
    cases = {-0.04: "EVEN", 0.05: "A+0.1", 0.15: "A+0.1", 0.25: "A+0.2", -2.45: "B+2.5"}
    cases |= {-1200.0: "B+1200.0", None: None}
    assert_maps_values(spark, ratings.margin_label, cases)


@few_examples
@given(
    st.lists(
        st.integers(-(10**7), 10**7).map(lambda n: n / 200), min_size=200, max_size=200
    )
)
def test_share_label_matches_python_rounding(spark, shares):
    assert evaluate_column_function(
        spark, lambda share: ratings.format_share_label("A", share), shares
    ) == [f"A: {x:.2f}" for x in shares]


@pytest.mark.parametrize("mix", [0.0, 2.5, 4.0])
def test_state_poll_weight_increases_from_zero_towards_one(spark, mix):
    poll_weights = evaluate_column_function(
        spark,
        lambda x: weights.state_poll_weight(x, mix),
        [0.0, 0.1, 0.5, 1.0, 3.0, 1e6],
    )
    assert (
        poll_weights == sorted(poll_weights)
        and poll_weights[0] == 0
        and math.isclose(poll_weights[-1], 1, abs_tol=1e-6)
    )


def test_full_grid_has_expected_size_and_labels():
    labels = {parameters.label for parameters in FULL_GRID.parameter_sets()}
    assert len(labels) == len(FULL_GRID) == 2178
    assert {
        "0.35-0.5-1.5",
        "0.4-0.56-2.1",
        "0.45-0.84-3.5",
        Parameters().label,
    } <= labels


@pytest.mark.parametrize(
    "axes",
    [
        ((), (0.5,), (2,)),
        ((0.4, 0.4), (0.5,), (2,)),
        ((0,), (0.5,), (2,)),
        ((1,), (1,), (5,)),
    ],
)
def test_grid_rejects_invalid_axes(axes):
    with pytest.raises(ValueError):
        Grid(*axes)


def test_race_requires_distinct_candidates():
    with pytest.raises(ValueError):
        Race("Same", "Same")
