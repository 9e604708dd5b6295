"""Spark execution helpers: reliable checkpoints, size-limited collects and broadcasts, task sizing and retries."""

from __future__ import annotations

import atexit
import logging
import math
import re
import shutil
import tempfile
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import broadcast

log = logging.getLogger(__name__)

T = TypeVar("T")

BYTES_PER_TASK = 128 * 1024 * 1024
MAX_BROADCAST_BYTES = 32 * 1024 * 1024
MAX_COLLECTED_ROWS = 100_000
MAX_RETRIES = 10
ROWS_PER_TASK = 4_000_000
# Error messages from Spark and storage clients that indicate node loss or network failures.
_TRANSIENT_ERROR_PATTERN = re.compile(
    r"ExecutorLostFailure|FetchFailed|TaskResultLost|BlockMissingException|TimeoutException|Connection reset"
    r"|java\.net\.(?:Connect|Socket|NoRouteToHost|UnknownHost)Exception|Service Unavailable|Slow ?Down"
)
_NON_RETRYABLE_ERRORS = (
    FileNotFoundError,
    FileExistsError,
    PermissionError,
    IsADirectoryError,
    NotADirectoryError,
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    A local session without that setting gets a temporary folder, until Python exits; a cluster without it is an error.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="pollweave-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` in the shared checkpoint directory so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def observed_checkpoint(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and return the result with its aggregate ``metrics``, without running an extra job.

    Metrics are observed in the job's final stage, where Spark counts each partition once even if its task is retried.
    """
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return checkpointed_df, observation.get


def collect_bounded(
    rows: DataFrame, description: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ``ValueError`` if it has more than ``limit`` rows."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return collected


def collect_table(rows: DataFrame, description: str, limit: int) -> pa.Table:
    """Like :func:`collect_bounded`, but return an Arrow table. Intended for numeric model data."""
    table = rows.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return table


def broadcast_if_small(rows: DataFrame, size_in_bytes: int) -> DataFrame:
    """Hint a broadcast join if the size is within ``MAX_BROADCAST_BYTES``, otherwise a sort-merge join."""
    return (
        broadcast(rows) if size_in_bytes <= MAX_BROADCAST_BYTES else rows.hint("merge")
    )


def task_count_for_rows(spark: SparkSession, output_rows: int) -> int:
    """Return the task count for a stage with high row fan-out, rounded up to a multiple of the core count.

    Adaptive query execution sizes partitions by their input, so it would give such a stage too few tasks.
    """
    return _round_up_to_core_multiple(spark, output_rows / ROWS_PER_TASK)


def task_count_for_bytes(spark: SparkSession, size_in_bytes: float) -> int:
    """Return the task count that keeps per-task memory bounded for a stage holding ``size_in_bytes`` in memory."""
    return _round_up_to_core_multiple(spark, size_in_bytes / BYTES_PER_TASK)


def _round_up_to_core_multiple(spark: SparkSession, tasks: float) -> int:
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(tasks / cores))


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, waiting for all to finish before raising the first failure."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def with_retries(
    action: Callable[[], T], retries: int = MAX_RETRIES, pause_seconds: float = 1.0
) -> T:
    """Run an idempotent action, retrying transient failures up to ``retries`` times with linear backoff.

    Other failures, such as corrupt input or a missing permission, would recur on retry and are raised immediately.
    """
    for attempt in range(1, retries + 1):
        try:
            return action()
        except (Py4JJavaError, OSError) as error:
            if not _is_transient_error(error):
                raise
            log.warning("retry %d of %d after: %s", attempt, retries, error)
            time.sleep(pause_seconds * attempt)
    return action()


def _is_transient_error(error: Py4JJavaError | OSError) -> bool:
    if isinstance(error, OSError):
        return not isinstance(error, _NON_RETRYABLE_ERRORS)
    return bool(_TRANSIENT_ERROR_PATTERN.search(str(error)))
