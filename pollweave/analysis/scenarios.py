"""Forecast sensitivity to inputs and parameters. All scenarios in a comparison run in a single query plan."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    inline,
    lead,
    lit,
    rint,
    struct,
)

from pollweave.execution import checkpoint
from pollweave.operators.averages import average_polls, daily_average
from pollweave.operators.campaign import Campaign
from pollweave.operators.ensemble import (
    Ensemble,
    EnsemblePurpose,
    compute_forecast,
    run_parameters,
)
from pollweave.operators.polls import FORECAST_INPUT_COLUMNS, prepare_polls
from pollweave.operators.questions import (
    IS_HEAD_TO_HEAD,
    QUESTION_KEYS,
    head_to_head,
    aggregate_questions,
)
from pollweave.operators.revisions import build_revision_scenarios
from pollweave.settings import (
    DEFAULT_PARAMETERS,
    DEFAULT_RACE,
    FULL_GRID,
    Grid,
    Parameters,
    Race,
    Weighting,
)

FIRST_BACKTEST_DAY = date(2024, 7, 8)
BACKTEST_WEEKS = 18
_CHANGE_TOLERANCE = 1e-6


def averages_as_of(
    polls: DataFrame, race: Race, first_day: date, weeks: int
) -> DataFrame:
    """Compute point-in-time daily averages at the start of each of ``weeks`` weekly ``as_of`` dates.

    The polls are scanned once. A question is head-to-head for one contiguous interval of weeks, from the arrival of
    its second answer until a third arrives. Questions are pre-aggregated by interval before being exploded into weeks.
    """
    week_expr = f"greatest(int(floor(datediff(date(created_at), DATE '{first_day}') / 7)) + 1, 0)"
    published = (
        polls.filter("created_at IS NOT NULL")
        .selectExpr("*", f"{week_expr} AS week")
        .filter(f"week < {weeks}")
    )
    weekly_updates = aggregate_questions(
        prepare_polls(published, race.cutoff), race, by=["week"]
    )

    week_window = Window.partitionBy(*QUESTION_KEYS).orderBy("week")
    cumulative_window = week_window.rowsBetween(Window.unboundedPreceding, 0)
    counts = {
        name: F.sum(name).over(cumulative_window)
        for name in ("row_count", "a_rows", "b_rows")
    }
    values = {
        name: F.max(name).over(cumulative_window)
        for name in ("a_mid_date", "a_pct", "b_mid_date", "b_pct")
    }
    intervals = weekly_updates.withColumns(
        {**counts, **values, "last_week": lead("week", 1, weeks).over(week_window) - 1}
    )

    unpivot_expr = "stack(2, a_mid_date, a_pct, NULL, int(a_pct IS NOT NULL), b_mid_date, NULL, b_pct, NULL)"
    return (
        intervals.filter(IS_HEAD_TO_HEAD)
        .selectExpr(
            "geography",
            "week",
            "last_week",
            f"{unpivot_expr} AS (mid_date, a, b, counted)",
        )
        .groupBy("geography", "mid_date", "week", "last_week")
        .agg(
            *map(
                expr,
                [
                    "sum(a) AS a_sum",
                    "sum(counted) AS a_count",
                    "sum(b) AS b_sum",
                    "count(b) AS b_count",
                ],
            )
        )
        .selectExpr("*", "explode(sequence(week, last_week)) AS seen_in")
        .groupBy(
            expr(f"date_add(DATE '{first_day}', 7 * seen_in) AS as_of"),
            "geography",
            "mid_date",
        )
        .agg(
            expr("try_divide(sum(a_sum), sum(a_count)) AS a"),
            expr("try_divide(sum(b_sum), sum(b_count)) AS b"),
            expr("sum(a_count) AS poll_count"),
        )
    )


def backtest(
    polls: DataFrame,
    leans: DataFrame,
    race: Race = DEFAULT_RACE,
    parameters: Parameters = DEFAULT_PARAMETERS,
    first_day: date = FIRST_BACKTEST_DAY,
    weeks: int = BACKTEST_WEEKS,
) -> DataFrame:
    """Compute the latest forecast as of each week, using only the polls published by then."""
    campaign = Campaign(averages_as_of(polls, race, first_day, weeks), scenario="as_of")
    return (
        Ensemble.fit(campaign, leans, parameters.as_grid(), EnsemblePurpose.LAST_DAY)
        .runs()
        .drop("run")
    )


def _compare_forecasts(
    averages: DataFrame, leans: DataFrame, parameters: Parameters
) -> DataFrame:
    """Forecast from two sets of daily averages and pivot to one row per geography and day present in either.

    The boolean ``variant`` column identifies the set and is false for the baseline.
    """
    filters = {"baseline": "NOT variant", "variant": "variant"}
    agg_exprs = [
        f"bool_or({predicate}) AS in_{scenario}"
        for scenario, predicate in filters.items()
    ]
    agg_exprs += [
        f"max(IF({predicate}, {share}, NULL)) AS {scenario}_{share}"
        for scenario, predicate in filters.items()
        for share in "ab"
    ]
    forecasts = compute_forecast(
        Campaign(averages, scenario="variant"), leans, parameters
    )
    return forecasts.groupBy("geography", "day").agg(*map(expr, agg_exprs))


def revision_impact(
    polls: DataFrame,
    revisions: DataFrame,
    leans: DataFrame,
    race: Race = DEFAULT_RACE,
    parameters: Parameters = DEFAULT_PARAMETERS,
) -> DataFrame:
    """Compare forecast margins before and after revisions, labelling each day as added, removed, changed or same."""
    scenario_polls = build_revision_scenarios(
        polls.select(*FORECAST_INPUT_COLUMNS), revisions
    )
    averages = average_polls(scenario_polls, race, scenarios=["before", "after"])
    status = f"""CASE WHEN NOT in_baseline THEN 'added'
                      WHEN NOT in_variant THEN 'removed'
                      WHEN (margin_before IS NULL) <> (margin_after IS NULL) THEN 'changed'
                      WHEN abs(margin_after - margin_before) > {_CHANGE_TOLERANCE} THEN 'changed'
                      ELSE 'same' END"""
    return (
        _compare_forecasts(
            averages.selectExpr("*", "scenario = 'after' AS variant"), leans, parameters
        )
        .selectExpr(
            "*",
            "baseline_a - baseline_b AS margin_before",
            "variant_a - variant_b AS margin_after",
        )
        .selectExpr(
            "geography", "day", "margin_before", "margin_after", f"{status} AS status"
        )
    )


def weighting_impact(
    polls: DataFrame,
    leans: DataFrame,
    race: Race = DEFAULT_RACE,
    parameters: Parameters = DEFAULT_PARAMETERS,
) -> DataFrame:
    """Compute the sample-size-weighted forecast and its margin ``shift`` from the unweighted forecast."""
    answers = checkpoint(
        head_to_head(prepare_polls(polls, race.cutoff), race, ["sample_size"])
    )
    unweighted = daily_average(answers, race)
    weighted = daily_average(answers, race, Weighting.SAMPLE_SIZE)
    averages = unweighted.selectExpr("*", "false AS variant").unionByName(
        weighted.selectExpr("*", "true AS variant")
    )
    return _compare_forecasts(averages, leans, parameters).selectExpr(
        "geography",
        "day",
        "variant_a AS a_weighted",
        "variant_b AS b_weighted",
        "baseline_a - baseline_b AS margin_plain",
        "(variant_a - variant_b) - (baseline_a - baseline_b) AS shift",
    )


def parameter_sensitivity(
    campaign: Campaign, leans: DataFrame, grid: Grid = FULL_GRID
) -> DataFrame:
    """Summarise last-day margins by geography and parameter value. ``effect`` is the deviation from the overall mean."""
    parameter_values = array(
        *(
            struct(
                lit(name).alias("parameter_name"),
                rint(100 * value).cast("int").alias("value_pct"),
            )
            for name, value in run_parameters(grid).items()
        )
    )
    margin_stats = (
        Ensemble.fit(campaign, leans, grid, EnsemblePurpose.LAST_DAY)
        .runs()
        .select("geography", expr("a - b AS margin"), inline(parameter_values))
        .groupBy("geography", "parameter_name", "value_pct")
        .agg(
            count("margin").alias("runs"),
            *(
                expr(f"{stat}(margin) AS margin_{stat}")
                for stat in ("mean", "min", "max")
            ),
        )
        .filter("runs > 0")
    )
    # A grid has the same number of runs for each value of a parameter, so the mean of means equals the overall mean.
    overall_mean = avg("margin_mean").over(
        Window.partitionBy("geography", "parameter_name")
    )
    return margin_stats.withColumn("effect", col("margin_mean") - overall_mean)
