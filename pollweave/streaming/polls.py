"""Streaming jobs for poll answers and their revisions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from pollweave.functions.dates import month_number, parse_date
from pollweave.functions.names import poll_geography
from pollweave.operators.polls import PREPARED_COLUMNS, prepare_polls
from pollweave.settings import DEFAULT_RACE
from pollweave.sources import schemas
from pollweave.sources.published import PublishedTable
from pollweave.stores.revisions import RevisionLedger
from pollweave.streaming.runner import start_foreach_batch, build_stream_writer

LATE_AFTER_DAYS = 7


def start_poll_preparation_streams(
    polls: DataFrame,
    destination: str,
    cutoff: date = DEFAULT_RACE.cutoff,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Append campaign answers to ``prepared_polls``, and raw rows with an unparseable date to ``undated_polls``."""
    has_invalid_date = (
        parse_date("start_date").isNull() | parse_date("end_date").isNull()
    )
    outputs = {
        f"{destination}/prepared_polls": prepare_polls(polls, cutoff).select(
            *PREPARED_COLUMNS
        ),
        f"{destination}/undated_polls": polls.filter(has_invalid_date),
    }
    return [
        build_stream_writer(df, path, every).format("parquet").start(path)
        for path, df in outputs.items()
    ]


def read_prepared_polls(spark: SparkSession, destination: str) -> DataFrame:
    """Read the prepared polls committed so far by :func:`start_poll_preparation_streams`."""
    column_types = {
        "geography": "string",
        "mid_date": "date",
        **schemas.CLEAN_MODEL_POLLS,
    }
    schema_ddl = schemas.to_ddl({name: column_types[name] for name in PREPARED_COLUMNS})
    return spark.read.schema(schema_ddl).parquet(f"{destination}/prepared_polls")


def get_arrivals_table(spark: SparkSession, destination: str) -> PublishedTable:
    """Return the table maintained by :func:`start_arrival_count_stream`, partitioned by month."""
    return PublishedTable(
        spark, f"{destination}/arrivals", month_number("published_on")
    )


def start_arrival_count_stream(
    polls: DataFrame, destination: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``arrivals``: counts of new, late and undated answers per geography and publication date.

    Redelivered rows are deduplicated no matter how late they arrive. Rows are identified by a SHA-256 digest, which
    keeps notes and links out of the streaming state.
    """
    # Normalise before hashing: JSON would truncate timestamps to milliseconds and distinguish -0.0 from 0.0.
    normalised_exprs = {
        "created_at": "string(created_at)",
        "pct": "pct + 0",
        "sample_size": "sample_size + 0",
    }
    digest_fields = ", ".join(
        f"{normalised_exprs.get(name, name)} AS {name}" for name in schemas.POLLS
    )
    group_keys = ["geography", "published_on"]
    count_conditions = {
        "answers": "true",
        "late_answers": f"datediff(published_on, end_date) > {LATE_AFTER_DAYS}",
        "undated_answers": "end_date IS NULL",
    }
    # Partial aggregation combines duplicates before the shuffle; dropDuplicates would send them all to one task.
    deduplicated_df = (
        polls.filter("created_at IS NOT NULL")
        .select(
            expr(f"unhex(sha2(to_json(struct({digest_fields})), 256)) AS digest"),
            poll_geography("state").alias("geography"),
            expr("date(created_at) AS published_on"),
            parse_date("end_date").alias("end_date"),
            current_timestamp().alias("batch_time"),
        )
        .groupBy("digest", *group_keys, "end_date")
        .agg(expr("min(batch_time) = max(batch_time) AS is_new"))
    )
    table = get_arrivals_table(polls.sparkSession, destination)

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(*group_keys).agg(
            *(F.sum(name).alias(name) for name in count_conditions)
        )

    def merge_new_counts(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id != table.note().get("batch_id"):
            indicator_exprs = [
                f"IF({condition}, 1L, 0L) AS {name}"
                for name, condition in count_conditions.items()
            ]
            table.merge(
                batch_df.filter("is_new").selectExpr(*group_keys, *indicator_exprs),
                sum_counts,
                {"batch_id": batch_id},
            )

    return start_foreach_batch(deduplicated_df, table.path, every, merge_new_counts)


def start_revision_stream(
    revisions: DataFrame, ledger: RevisionLedger, every: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch into the ledger. It holds each answer's latest revision, so the stream is stateless."""
    return start_foreach_batch(
        revisions,
        ledger.path,
        every,
        lambda batch_df, _batch_id: ledger.record(batch_df),
    )
