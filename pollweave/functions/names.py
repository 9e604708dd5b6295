"""Geography name normalisation and run label parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, lower, regexp_extract, trim, when

# All other geographies are lower case, so neither of these can collide with a state name.
NATIONAL = "National"
ALL = "ALL"

PARAMETER_NAMES = ("count_alpha", "avg_alpha", "mix")
_PARAMETER_LABEL_PATTERN = r"^(\d+(?:\.\d+)?)-(\d+(?:\.\d+)?)-(\d+(?:\.\d+)?)\z"


def state_key(name: Column | str) -> Column:
    """Normalise a state name into a join key by trimming spaces and lower-casing it."""
    return lower(trim(name))


def run_geography(state: Column | str) -> Column:
    """Return the geography of a stored run: its state key, or ``National``."""
    return _normalize_national(state_key(state), "national")


def poll_geography(state: Column | str) -> Column:
    """Return the geography of a poll, treating a null or blank state as ``National``."""
    return _normalize_national(coalesce(state_key(state), lit("")), "", "national")


def _normalize_national(key: Column, *aliases: str) -> Column:
    return when(key.isin(*aliases), NATIONAL).otherwise(key)


def is_national() -> Column:
    """Return a predicate that matches rows whose ``geography`` is ``National``."""
    return expr(f"geography = '{NATIONAL}'")


def parse_parameters(label: Column | str) -> dict[str, Column]:
    """The three numbers in a run label such as ``0.35-0.5-1.5``, by name. All are null for any other text."""
    return {
        name: regexp_extract(label, _PARAMETER_LABEL_PATTERN, group).try_cast("double")
        for group, name in enumerate(PARAMETER_NAMES, start=1)
    }
