"""Gap-filled daily polling time series for each geography, aligned to the national calendar."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from copy import copy

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    date_from_unix_date,
    expr,
    lit,
    unix_date,
    when,
)

from pollweave.execution import (
    broadcast_if_small,
    checkpoint,
    collect_bounded,
    observed_checkpoint,
    task_count_for_rows,
)
from pollweave.functions.names import is_national
from pollweave.functions.numbers import doubles
from pollweave.functions.weights import saturation_curves, state_poll_weight
from pollweave.operators import timeseries
from pollweave.operators.averages import average_polls
from pollweave.settings import DEFAULT_PARAMETERS, DEFAULT_RACE, Race, Weighting


class Campaign:
    """Daily poll averages and their modelling calendar, which spans the first to the last national poll.

    The averages are much smaller than the polls and feed several branches of the model, so they are checkpointed
    here. ``scenario`` names a low-cardinality column, such as backtest dates. Each value is a separate campaign with
    its own calendar, and all are modelled in one query plan. ``digest`` is a content fingerprint of the averages.
    """

    def __init__(self, daily_averages: DataFrame, scenario: str | None = None):
        self.spark = daily_averages.sparkSession
        self.scope = [scenario] if scenario else []
        self.keys = [*self.scope, "geography"]
        daily = daily_averages.selectExpr(
            *self.keys, "mid_date AS day", "a", "b", "poll_count"
        )

        national_day = when(is_national(), col("day"))
        metrics = {
            "first_day": F.min(unix_date(national_day)),
            "last_day": F.max(unix_date(national_day)),
            "geographies": expr("hll_sketch_estimate(hll_sketch_agg(geography))"),
            # Round before hashing because floating-point averages vary slightly with row order.
            "digest": expr(
                "bit_xor(xxhash64(geography, day, round(a, 9), isnull(a), round(b, 9), poll_count))"
            ),
        }
        if scenario:
            self.daily = checkpoint(daily)
            per_scenario = self.daily.groupBy(scenario).agg(
                *(metric.alias(name) for name, metric in metrics.items())
            )
            scenario_stats = collect_bounded(per_scenario, "scenarios", limit=10_000)
        else:
            self.daily, observed = observed_checkpoint(daily, **metrics)
            scenario_stats = [Row(**observed)]
        self.digest = sorted(stats.digest for stats in scenario_stats)
        self._calendars = [
            stats for stats in scenario_stats if stats.first_day is not None
        ]
        self.blocks = math.ceil(
            max(map(_calendar_length, self._calendars), default=1)
            / timeseries.BLOCK_DAYS
        )
        self.days = sum(map(_calendar_length, self._calendars))
        self.series_rows = sum(
            _calendar_length(calendar) * calendar.geographies
            for calendar in self._calendars
        )

    @classmethod
    def from_polls(
        cls,
        polls: DataFrame,
        race: Race = DEFAULT_RACE,
        weighting: Weighting = Weighting.PLAIN,
    ) -> Campaign:
        return cls(average_polls(polls, race, weighting))

    @property
    def first_day(self) -> Column:
        """The calendar start date for each row's scenario, or null if the scenario has no national poll."""
        return self._calendar_date("first_day")

    @property
    def last_day(self) -> Column:
        """The calendar end date for each row's scenario, or null if the scenario has no national poll."""
        return self._calendar_date("last_day")

    def _calendar_date(self, field: str) -> Column:
        if not self._calendars:
            return lit(None).cast("date")
        if not self.scope:
            return date_from_unix_date(lit(self._calendars[0][field]))
        (scenario,) = self.scope
        map_args = [
            lit(value)
            for calendar in self._calendars
            for value in (calendar[scenario], calendar[field])
        ]
        return date_from_unix_date(create_map(*map_args)[col(scenario)])

    def geographies(self) -> DataFrame:
        """Return the geographies with at least one head-to-head question on any date."""
        return self.daily.select("geography").distinct()

    def narrowed(self, state_filter: Column, selectivity: float) -> Campaign:
        """Return a copy with only national rows and matching states; ``selectivity`` estimates the fraction kept."""
        subset = copy(self)
        subset.daily, subset.series_rows = self.daily.filter(
            state_filter | is_national()
        ), round(self.series_rows * selectivity)
        return subset

    def for_each_day(self, df: DataFrame) -> DataFrame:
        """Repeat each row of ``df`` for every ``day`` of the calendar."""
        return timeseries.for_each_day(df, (self.first_day, self.last_day))

    def join_by_day(
        self,
        df: DataFrame,
        per_day: DataFrame,
        numbers_per_day: int,
        how: str = "inner",
    ) -> DataFrame:
        """Join a table with at most one row per calendar day, broadcasting it if small to avoid shuffling ``df``."""
        estimated_bytes = self.days * (64 + 8 * numbers_per_day)
        return df.join(
            broadcast_if_small(per_day, estimated_bytes), [*self.scope, "day"], how
        )

    def calendar(self) -> DataFrame:
        """Return every calendar day with its counts of national questions, state questions and states polled."""
        flagged = self.daily.withColumn("national", is_national())
        daily_counts = flagged.groupBy(*self.scope, "day").agg(
            expr("sum(poll_count) FILTER (WHERE national) AS national_questions"),
            expr("sum(poll_count) FILTER (WHERE NOT national) AS state_questions"),
            expr("count_if(NOT national AND poll_count > 0) AS states_polled"),
        )
        days = self.for_each_day(
            self.daily.filter(is_national()).select(*self.keys).distinct()
        ).drop("geography")
        return days.join(daily_counts, [*self.scope, "day"], "left").fillna(0)

    def by_geography(self, df: DataFrame, fan_out: int) -> DataFrame:
        """Repartition by geography, with enough partitions for ``fan_out`` output rows per geography and day."""
        return df.repartition(
            task_count_for_rows(self.spark, self.series_rows * fan_out), "geography"
        )

    def filled(self, fan_out: int = 1) -> DataFrame:
        """Return one row per geography and calendar day, with shares interpolated and counts zero-filled.

        Interpolation looks ahead, so a new poll changes the days since the previous poll. ``fan_out`` is the number
        of rows the caller will generate from each row, and determines the partition count.
        """
        return self._filled_blocks(self.daily, fan_out).drop("block")

    def _filled_blocks(self, daily: DataFrame, fan_out: int) -> DataFrame:
        """Fill gaps, partitioning multi-block calendars by geography and block so a series can span many tasks."""
        share_columns, count_columns = (
            [name for name in names if name in daily.columns]
            for names in (("a", "b"), ("poll_count",))
        )
        num_partitions = (
            task_count_for_rows(self.spark, self.series_rows * fan_out)
            if self.blocks > 1
            else None
        )
        partitioned = self.by_geography(daily, fan_out)
        date_range = (self.first_day, self.last_day)
        return timeseries.fill_calendar(
            partitioned,
            self.keys,
            share_columns,
            count_columns,
            date_range,
            num_partitions,
        )

    def smoothed(
        self,
        alphas: Mapping[str, Sequence[float]],
        fan_out: int,
        last_only: bool = False,
    ) -> DataFrame:
        """Smooth the :meth:`filled` columns named in ``alphas``, each into an array with one EWMA per alpha."""
        filled = self._filled_blocks(
            self.daily.select(*self.keys, "day", *alphas), fan_out
        )
        return timeseries.ewma_bank(
            filled, self.keys, alphas, last_only=last_only, blocks=self.blocks
        ).drop("block")

    def national_trend(
        self, avg_alpha: float = DEFAULT_PARAMETERS.avg_alpha
    ) -> DataFrame:
        """Return the smoothed national shares ``a`` and ``b`` and their ``margin`` by day."""
        national = self.daily.filter(is_national()).drop("poll_count")
        trend = timeseries.compute_daily_trend(
            national, self.keys, ["a", "b"], avg_alpha, self.blocks
        )
        return trend.selectExpr(*self.scope, "day", "a", "b", "a - b AS margin")

    def smoothed_shares(self, avg_alphas: tuple[float, ...]) -> DataFrame:
        """Return each geography's own smoothed shares, one row per day and ``avg_alpha``."""
        ewmas = self.smoothed(
            {"a": avg_alphas, "b": avg_alphas}, fan_out=len(avg_alphas)
        )
        return ewmas.withColumn("avg_alpha", doubles(avg_alphas)).selectExpr(
            *self.keys, "day", "inline(arrays_zip(avg_alpha, a, b))"
        )

    def poll_weights(
        self, count_alphas: tuple[float, ...], mix: float = DEFAULT_PARAMETERS.mix
    ) -> DataFrame:
        """Return each state's smoothed poll count and resulting ``weight``, one row per day and ``count_alpha``."""
        counts = self.smoothed({"poll_count": count_alphas}, fan_out=len(count_alphas))
        state_counts = counts.filter(~is_national()).withColumnRenamed(
            "poll_count", "count_ewma"
        )
        count_ewma = col("count_ewma")
        return (
            state_counts.withColumn("count_alpha", doubles(count_alphas))
            .selectExpr(
                *self.keys, "day", "inline(arrays_zip(count_alpha, count_ewma))"
            )
            .withColumns(
                {
                    **saturation_curves(count_ewma),
                    "weight": state_poll_weight(count_ewma, mix),
                }
            )
        )


def _calendar_length(calendar: Row) -> int:
    return calendar.last_day - calendar.first_day + 1
