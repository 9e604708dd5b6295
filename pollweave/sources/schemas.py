"""Input table schemas and schema validation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

MODEL_POLLS: Schema = {
    "poll_id": "bigint",
    "question_id": "bigint",
    "state": "string",
    "start_date": "string",
    "end_date": "string",
    "answer": "string",
    "pct": "double",
    "sample_size": "double",
    "population": "string",
    "subpopulation": "string",
    "population_full": "string",
    "election_date": "string",
    "party": "string",
    "candidate_id": "bigint",
    "candidate_name": "string",
    "url": "string",
}
POLL_DATE_COLUMNS = ("start_date", "end_date", "election_date")
CLEAN_MODEL_POLLS: Schema = {**MODEL_POLLS, **dict.fromkeys(POLL_DATE_COLUMNS, "date")}
POLLS: Schema = {
    **MODEL_POLLS,
    "pollster_id": "bigint",
    "methodology": "string",
    "notes": "string",
    "created_at": "timestamp_ntz",
}
REVISION_METADATA: Schema = {
    "revision_id": "bigint",
    "revised_at": "timestamp_ntz",
    "withdrawn": "boolean",
}
POLL_REVISIONS: Schema = {**REVISION_METADATA, **POLLS}
FEED_FETCHES: Schema = {
    "fetch_id": "bigint",
    "feed": "string",
    "fetched_at": "timestamp_ntz",
    "status_code": "int",
}
FEED_FILES: Schema = {"file_id": "bigint", "fetch_id": "bigint", "body": "string"}
APPROVAL_POLLS: Schema = {
    "state": "string",
    "start_date": "string",
    "end_date": "string",
    "approve": "double",
    "disapprove": "double",
}
APPROVAL_TOPLINE: Schema = {
    "state": "string",
    "model_date": "string",
    "approve_estimate": "double",
    "disapprove_estimate": "double",
}
RUNS: Schema = {
    "state": "string",
    "run_date": "date",
    "a_avg": "double",
    "b_avg": "double",
    "parameters": "string",
}
ELECTION_RESULTS: Schema = {
    "election_year": "int",
    "state": "string",
    "county": "string",
    "is_district": "boolean",
    "party": "string",
    "votes": "bigint",
}
STATE_LEANS: Schema = {
    "election_year": "int",
    "state": "string",
    "ewma_lean": "double",
    "state_lean_factor_dem": "double",
    "state_lean_factor_gop": "double",
}
ALLOCATIONS: Schema = {"state_name": "string", "state_abbv": "string", "ec": "int"}
CALENDAR_EVENTS: Schema = {"event_date": "date", "label": "string"}

TABLES: Mapping[str, Schema] = {
    "polls": POLLS,
    "poll_revisions": POLL_REVISIONS,
    "feed_fetches": FEED_FETCHES,
    "feed_files": FEED_FILES,
    "archived_runs": RUNS,
    "election_results": ELECTION_RESULTS,
    "state_leans": STATE_LEANS,
    "allocations": ALLOCATIONS,
    "calendar_events": CALENDAR_EVENTS,
}

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
# Maps each declared type to the source types that may be cast to it.
_COMPATIBLE_TYPES = {
    "int": _INTEGER_TYPES,
    "bigint": _INTEGER_TYPES,
    "double": (*_INTEGER_TYPES, "float"),
    "string": ("date",),
    "timestamp_ntz": ("timestamp",),
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def require_columns(
    df: DataFrame, required_columns: Iterable[str], table_name: str
) -> None:
    """Fail fast with a :class:`SchemaError` that lists every required column missing from ``df``."""
    actual_columns = set(df.columns)
    missing = [name for name in required_columns if name not in actual_columns]
    if missing:
        raise SchemaError(f"{table_name}: missing columns {', '.join(missing)}")


def enforce_schema(df: DataFrame, schema: Schema, table_name: str) -> DataFrame:
    """Validate column names and types, then select and cast exactly the columns in ``schema``."""
    if df.dtypes == list(schema.items()):
        return df
    require_columns(df, schema, table_name)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual_types[name]}, not {expected_type}"
        for name, expected_type in schema.items()
        if actual_types[name] != expected_type
        and actual_types[name] not in _COMPATIBLE_TYPES.get(expected_type, ())
    ]
    if mismatches:
        raise SchemaError(f"{table_name}: {'; '.join(mismatches)}")
    return df.selectExpr(
        *(
            f"CAST({name} AS {expected_type}) AS {name}"
            for name, expected_type in schema.items()
        )
    )
