"""Streaming jobs that update the daily averages and the forecast as polls arrive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pollweave.operators.campaign import Campaign
from pollweave.operators.ensemble import compute_forecast
from pollweave.operators.lookups import build_lean_lookup
from pollweave.operators.polls import prepare_polls
from pollweave.operators.questions import (
    IS_HEAD_TO_HEAD,
    QUESTION_KEYS,
    unpivot_matchups,
    aggregate_questions,
)
from pollweave.settings import DEFAULT_PARAMETERS, DEFAULT_RACE, Parameters, Race
from pollweave.sources.published import PublishedTable
from pollweave.stores.averages import DailyAverageStore
from pollweave.streaming.runner import start_foreach_batch


def start_daily_average_stream(
    polls: DataFrame,
    store: DailyAverageStore,
    every: str | None = None,
    on_update: Callable[[DataFrame], object] | None = None,
) -> StreamingQuery:
    """Incrementally update ``store`` and call ``on_update`` with all daily averages after each micro-batch.

    The streaming state is a small aggregate per question. This lets a question be included once both its answers have
    arrived, even in different batches, and retracted if a third row arrives.
    """
    race = store.race
    question_aggregates_df = aggregate_questions(
        prepare_polls(polls.filter("question_id IS NOT NULL"), race.cutoff), race
    )

    def update_averages(changed_df: DataFrame, _batch_id: int) -> None:
        store.update(
            changed_df.select(*QUESTION_KEYS),
            unpivot_matchups(changed_df.filter(IS_HEAD_TO_HEAD), race),
        )
        if on_update:
            on_update(store.read())

    return start_foreach_batch(
        question_aggregates_df, store.path, every, update_averages
    )


def get_forecast_table(spark: SparkSession, destination: str) -> PublishedTable:
    """Return the table published by :func:`start_forecast_stream`."""
    return PublishedTable(spark, f"{destination}/forecast")


def start_forecast_stream(
    polls: DataFrame,
    state_leans: DataFrame,
    destination: str,
    race: Race = DEFAULT_RACE,
    parameters: Parameters = DEFAULT_PARAMETERS,
    every: str | None = None,
) -> StreamingQuery:
    """Publish a complete ``forecast`` table after each micro-batch.

    One national poll can affect every day of every geography, so the forecast is fully recomputed. It is computed from
    the stored daily averages, so each poll is still read only once.
    """
    spark = polls.sparkSession
    lean_lookup = build_lean_lookup(state_leans)
    forecast_table = get_forecast_table(spark, destination)
    average_store = DailyAverageStore(spark, f"{destination}/forecast_averages", race)
    return start_daily_average_stream(
        polls,
        average_store,
        every,
        lambda daily_df: forecast_table.replace(
            compute_forecast(Campaign(daily_df), lean_lookup, parameters)
        ),
    )
