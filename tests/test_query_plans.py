"""Test the physical plan properties that determine whether the jobs scale."""

from __future__ import annotations

import re
from unittest.mock import patch

import pytest

from pollweave.operators.ensemble import Ensemble
from pollweave.operators.feeds import get_files_with_feed
from pollweave.plans import ingest
from pollweave.queries.catalog import all_queries
from pollweave.queries.inputs import InputTables
from pollweave.settings import DEFAULT_PARAMETERS, FULL_GRID
from tests.support import session_settings


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_daily_average_scans_once_with_column_pruning_and_partial_aggregation(
    spark, small_dir, plan_of
):
    averages = all_queries()["daily_average"](spark, small_dir)
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(averages, "formatted")
    )
    assert re.findall(r"(\w+):", read_schema) == [
        "question_id",
        "state",
        "start_date",
        "end_date",
        "answer",
        "pct",
    ]
    plan = plan_of(averages)
    assert re.findall(r"Exchange .*\n\W*(\w+)", plan) == [
        "HashAggregate",
        "HashAggregate",
    ]
    assert not re.search(r"Filter .*RLIKE", plan)


def test_string_detail_columns_do_not_force_a_sort(spark, small_dir, plan_of):
    plan = plan_of(all_queries()["head_to_head"](spark, small_dir))
    assert "Sort" not in plan and plan.count("Exchange hashpartitioning") == 1


def test_parameter_grid_adds_no_shuffles_and_is_exploded_last(
    spark, small_dir, plan_of
):
    inputs = InputTables(spark, small_dir)
    campaign = inputs.campaign()
    leans = inputs.leans()
    with session_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        single_run_plan = plan_of(
            Ensemble.fit(campaign, leans, DEFAULT_PARAMETERS.as_grid()).runs()
        )
        grid_plan = plan_of(Ensemble.fit(campaign, leans, FULL_GRID).runs())
    assert grid_plan.count("Exchange") == single_run_plan.count("Exchange")
    assert (
        grid_plan.index("posexplode(weights")
        < grid_plan.index("collect_list")
        < grid_plan.index("Exchange")
    )
    assert grid_plan.count("BroadcastExchange") == 1


def test_downloads_use_predicate_pushdown_and_are_parsed_once(
    spark, small_dir, plan_of
):
    with patch.object(ingest, "sort_out", wraps=ingest.sort_out) as sort_out_spy:
        scanned = all_queries()["scan_polls"](spark, small_dir)
    (records, *_), _ = sort_out_spy.call_args
    assert "PushedFilters: [In(fetch_id" in plan_of(records, "formatted")
    assert (
        sort_out_spy.call_count
        == plan_of(records, "formatted").count("regexp_extract_all(body")
        == 1
    )
    assert "body" not in plan_of(scanned, "formatted")


def test_feed_lookup_does_not_shuffle_files(spark, small_dir, plan_of):
    fetches, files = InputTables(spark, small_dir).tables("feed_fetches", "feed_files")
    assert "Exchange" not in plan_of(get_files_with_feed(files, fetches.collect()))


@pytest.mark.parametrize(
    "name",
    [
        "forecast_envelope",
        "national_split",
        "electoral_votes_by_run",
        "event_impact",
        "poll_residuals",
        "pollster_influence",
    ],
)
def test_plan_has_no_cartesian_joins_or_python_udfs(spark, small_dir, plan_of, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas|Arrow",
        plan_of(all_queries()[name](spark, small_dir)),
    )
