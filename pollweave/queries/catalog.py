"""Registry for looking up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pollweave.queries import (
    analysis,
    feeds,
    leans,
    learning,
    model,
    polls,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules by name, in pipeline order from ingestion to reporting."""
    return {
        name: member
        for module in (feeds, polls, leans, model, reports, analysis, learning, streams)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
