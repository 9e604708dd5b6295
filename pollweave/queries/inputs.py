"""Input loading and preparation shared by the queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pollweave.functions.names import NATIONAL, poll_geography
from pollweave.operators.campaign import Campaign
from pollweave.operators.ensemble import Ensemble
from pollweave.operators.lookups import build_allocation_lookup, build_lean_lookup
from pollweave.operators.polls import prepare_polls
from pollweave.operators.questions import get_poll_margins
from pollweave.operators.trend import summarise_trend
from pollweave.settings import FULL_GRID
from pollweave.sources.tables import read_table, table_path
from pollweave.streaming.runner import read_stream


@dataclass(frozen=True)
class InputTables:
    """Reader for a folder that contains one ``<name>.parquet`` per input table."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def tables(self, *names: str) -> list[DataFrame]:
        return [self.table(name) for name in names]

    def stream(self, name: str) -> DataFrame:
        return read_stream(self.spark, table_path(self.data_dir, name), name)

    def prepared(self) -> DataFrame:
        return prepare_polls(self.table("polls"))

    def margins(self, *detail_columns: str) -> DataFrame:
        return get_poll_margins(self.table("polls"), details=detail_columns)

    def campaign(self) -> Campaign:
        return Campaign.from_polls(self.table("polls"))

    def national_campaign(self) -> Campaign:
        return Campaign.from_polls(
            self.table("polls").filter(poll_geography("state") == NATIONAL)
        )

    def leans(self) -> DataFrame:
        return build_lean_lookup(self.table("state_leans"))

    def allocations(self) -> DataFrame:
        return build_allocation_lookup(self.table("allocations"))

    def ensemble(self) -> Ensemble:
        return Ensemble.fit(self.campaign(), self.leans(), FULL_GRID)

    def archived_trend(self) -> DataFrame:
        return summarise_trend(self.table("archived_runs"))
