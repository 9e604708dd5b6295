"""The daily update pipeline: clean the polls, run the model and publish the scoreboard."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pollweave.execution import run_concurrently
from pollweave.functions.names import is_national
from pollweave.operators.campaign import Campaign
from pollweave.operators.ensemble import Ensemble
from pollweave.operators.lookups import build_allocation_lookup, build_lean_lookup
from pollweave.operators.polls import clean_polls
from pollweave.operators.scoreboard import build_scoreboard
from pollweave.operators.trend import smooth_envelope
from pollweave.plans.model import report_gaps
from pollweave.settings import (
    DEFAULT_RACE,
    DEFAULT_STYLE,
    FULL_GRID,
    Grid,
    Race,
    ReportStyle,
    Weighting,
)
from pollweave.sources import schemas
from pollweave.sources.published import PublishedTable
from pollweave.sources.tables import read_table_from_path, report_issues

log = logging.getLogger(__name__)


def run_daily_update(
    spark: SparkSession,
    polls_path: str,
    leans_path: str,
    allocations_path: str,
    destination: str,
    race: Race = DEFAULT_RACE,
    grid: Grid = FULL_GRID,
    weighting: Weighting = Weighting.PLAIN,
    style: ReportStyle = DEFAULT_STYLE,
) -> DataFrame:
    """Publish ``stages/clean_polls``, ``stages/trend`` and ``scoreboard`` in that order, and return the scoreboard.

    Each table records a fingerprint of its input files and settings, so a restart skips completed stages and a
    changed input rebuilds only the downstream ones. A failure leaves the previous tables readable.
    """

    def build_clean_polls_stage() -> DataFrame:
        polls = read_table_from_path(spark, polls_path, "polls", destination)
        schemas.require_columns(polls, schemas.MODEL_POLLS, "polls")
        return clean_polls(polls)

    def build_trend_stage(cleaned: DataFrame) -> DataFrame:
        leans = build_lean_lookup(
            read_table_from_path(spark, leans_path, "state_leans", destination)
        )
        campaign = Campaign.from_polls(cleaned, race, weighting)
        report_gaps(campaign, leans, destination)
        return smooth_envelope(
            Ensemble.fit(campaign, leans, grid).envelope(), style.days
        )

    def build_scoreboard_stage(trend: DataFrame) -> DataFrame:
        allocations = build_allocation_lookup(
            read_table_from_path(spark, allocations_path, "allocations", destination)
        )
        missing_leans = spark.read.schema("geography string").parquet(
            f"{destination}/missing_leans"
        )
        polled_geographies = (
            trend.select("geography")
            .union(missing_leans)
            .filter(~is_national())
            .distinct()
        )
        missing_allocations = polled_geographies.join(
            allocations, "geography", "left_anti"
        )
        report_issues(
            missing_allocations,
            f"{destination}/missing_allocations",
            "polled geographies without an allocation",
        )
        return build_scoreboard(trend, allocations, style)

    fingerprint_tasks = (
        partial(_fingerprint_files, spark, path)
        for path in (polls_path, leans_path, allocations_path)
    )
    polls_fingerprint, leans_fingerprint, allocations_fingerprint = run_concurrently(
        spark, *fingerprint_tasks
    )
    model_inputs = (
        polls_fingerprint,
        leans_fingerprint,
        race,
        grid,
        Weighting(weighting),
        style.days,
    )

    cleaned = _load_or_build_stage(
        spark,
        f"{destination}/stages/clean_polls",
        polls_fingerprint,
        build_clean_polls_stage,
    )
    trend = _load_or_build_stage(
        spark,
        f"{destination}/stages/trend",
        model_inputs,
        partial(build_trend_stage, cleaned),
    )
    return _load_or_build_stage(
        spark,
        f"{destination}/scoreboard",
        (model_inputs, allocations_fingerprint, style),
        partial(build_scoreboard_stage, trend),
    )


def get_last_update_time(spark: SparkSession, destination: str) -> datetime | None:
    """Return the time the scoreboard was last published, or None if it has never been published."""
    commit = PublishedTable(spark, f"{destination}/scoreboard").last_commit()
    return datetime.fromisoformat(commit["committed_at"]) if commit else None


def _load_or_build_stage(
    spark: SparkSession, path: str, inputs: object, build: Callable[[], DataFrame]
) -> DataFrame:
    """Return the table at ``path``, rebuilding it unless its stored fingerprint matches ``inputs``."""
    table = PublishedTable(spark, path)
    metadata = {"fingerprint": hashlib.sha256(repr(inputs).encode()).hexdigest()}
    if table.note() == metadata:
        log.info("%s is up to date", path)
        return table.read()
    return table.replace(build(), metadata)


def _fingerprint_files(spark: SparkSession, path: str) -> tuple[int, int]:
    """Fingerprint the files under ``path`` by name, size and modification time, without reading their contents."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return tuple(
        files.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
    )
