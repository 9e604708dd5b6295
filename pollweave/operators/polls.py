"""Transform the raw poll feed into model input."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, desc, explode, lit, xxhash64

from pollweave.execution import task_count_for_bytes
from pollweave.functions.dates import mid_date, parse_date
from pollweave.functions.names import poll_geography
from pollweave.functions.numbers import finite_or_null
from pollweave.functions.weights import sample_weight
from pollweave.operators.joins import (
    checkpoint_with_size,
    size_in_bytes,
    unique_column_name,
)
from pollweave.operators.ordering import exact_median
from pollweave.settings import DEFAULT_RACE
from pollweave.sources.schemas import MODEL_POLLS, POLL_DATE_COLUMNS, require_columns

# Columns a poll table must have to run a forecast.
FORECAST_INPUT_COLUMNS = (
    "question_id",
    "state",
    "start_date",
    "end_date",
    "answer",
    "pct",
)
PREPARED_COLUMNS = (
    "geography",
    "mid_date",
    *(name for name in MODEL_POLLS if name != "state"),
)
# A row with more duplicates than this is a hot key, too large to shuffle to a single task.
HOT_ROW_MIN_COPIES = 10_000
_MAX_HOT_ROWS = 1000
_SAMPLED_SHARE = 0.01


def clean_polls(polls: DataFrame) -> DataFrame:
    """Parse date strings and replace NaN or infinite numbers with nulls. No row or column is dropped."""
    dtypes = dict(polls.dtypes)
    date_cols = {
        name: parse_date(name)
        for name in POLL_DATE_COLUMNS
        if dtypes.get(name) == "string"
    }
    numeric_cols = {
        name: finite_or_null(col(name))
        for name in ("pct", "sample_size")
        if name in dtypes
    }
    return polls.withColumns(date_cols | numeric_cols)


def filter_to_campaign(cleaned: DataFrame, cutoff: date) -> DataFrame:
    """Add ``geography`` and the fieldwork ``mid_date``, and keep rows whose midpoint is after ``cutoff``."""
    # Predicate pushdown inlines projected expressions into the filter, which would parse both dates several times per
    # row. Producing the column with a generator (explode) blocks the pushdown.
    midpoint = explode(array(mid_date("start_date", "end_date"))).alias("mid_date")
    in_campaign = cleaned.select("*", midpoint).filter(col("mid_date") > cutoff)
    return in_campaign.withColumn("geography", poll_geography("state"))


def prepare_polls(polls: DataFrame, cutoff: date = DEFAULT_RACE.cutoff) -> DataFrame:
    """Clean a raw or already cleaned poll table, filter it to the campaign and add ``geography``. Needs no shuffle."""
    require_columns(polls, FORECAST_INPUT_COLUMNS, "polls")
    return filter_to_campaign(clean_polls(polls), cutoff)


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows and add ``copies``, the number of times each one occurred.

    With few duplicates, map-side aggregation makes a task hold its entire input. Rows are therefore first hashed into
    partitions of a fixed target size, and only the hottest rows are aggregated before the shuffle. The hot rows and the
    partition count are estimated from a sample, and affect performance but not results.
    """
    hash_col = unique_column_name("digest", df)
    hashed = df.withColumn(hash_col, xxhash64(*df.columns))
    sample = checkpoint_with_size(hashed.sample(_SAMPLED_SHARE, seed=0))
    hot_keys = (
        sample.groupBy(hash_col)
        .count()
        .filter(col("count") > HOT_ROW_MIN_COPIES * _SAMPLED_SHARE)
    )
    is_hot = col(hash_col).isin(
        [row[hash_col] for row in hot_keys.orderBy(desc("count")).take(_MAX_HOT_ROWS)]
    )
    # A task holds its rows twice, for the partial and the final aggregation.
    num_partitions = task_count_for_bytes(
        df.sparkSession, 2 * size_in_bytes(sample) / _SAMPLED_SHARE
    )

    def count_copies(subset: DataFrame) -> DataFrame:
        return (
            subset.groupBy(hash_col, *df.columns)
            .agg(count("*").alias("copies"))
            .drop(hash_col)
        )

    return count_copies(
        hashed.filter(~is_hot).repartition(num_partitions, hash_col)
    ).union(count_copies(hashed.filter(is_hot)))


def with_sample_weights(prepared: DataFrame) -> DataFrame:
    """Add the exact ``median_size`` of all samples, each answer's ``weight`` relative to it, and ``weighted_pct``."""
    median = lit(exact_median(prepared, "sample_size")).cast("double")
    weight = sample_weight(col("sample_size"), median)
    return prepared.withColumns(
        {"median_size": median, "weight": weight, "weighted_pct": col("pct") * weight}
    )
