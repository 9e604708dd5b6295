"""Shared test helpers: input table builders, DuckDB reference queries, result assertions and failure injection."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from pollweave.queries.definitions import build_definition_sql
from pollweave.settings import DEFAULT_RACE
from pollweave.sources import schemas

A = DEFAULT_RACE.candidate_a
B = DEFAULT_RACE.candidate_b
NAN, INF = float("nan"), float("inf")
SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)
# Spark config that makes even a small table span many files, as a large one would.
MANY_FILES_CONF = {
    "spark.sql.shuffle.partitions": "20",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def july_date(day: int) -> date:
    """Return the date for a day number, where day 1 is July 1, 2024."""
    return date(2024, 6, 30) + timedelta(day)


def answer(
    question_id: int | None,
    state: str | None,
    day: int,
    name: str | None,
    pct: float | None,
    **more,
) -> dict:
    """Build a poll row whose fieldwork starts and ends on the same day."""
    date_str = july_date(day).strftime("%m/%d/%y")
    row = {
        "poll_id": question_id,
        "question_id": question_id,
        "state": state,
        "start_date": date_str,
        "end_date": date_str,
    }
    return {**row, "answer": name, "pct": pct, **more}


def make_question(
    question_id: int | None,
    state: str | None,
    day: int,
    a: float | None,
    b: float | None,
    **more,
) -> list:
    """Build both rows of a head-to-head question."""
    return [
        answer(question_id, state, day, A, a, **more),
        answer(question_id, state, day, B, b, **more),
    ]


def make_revision(
    revision_id: int, hour: int, row: Mapping, withdrawn: bool = False
) -> dict:
    return {
        "revision_id": revision_id,
        "revised_at": datetime(2024, 8, 1, hour),
        "withdrawn": withdrawn,
        **row,
    }


def lean(state: str | None, points: float, year: int | None = 2020) -> tuple:
    return year, state, points, 1 + points / 100, 1 - points / 100


def make_arrow_table(name: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build input table ``name`` from tuples in column order, or from dicts whose missing columns default to null."""
    schema = schemas.TABLES[name]
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in schema.items()}),
    )


def make_input_df(
    spark: SparkSession, name: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(name, rows), schemas.to_ddl(schemas.TABLES[name])
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in schemas.TABLES:
        if Path(data_dir, f"{name}.parquet").exists():
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
    return connection


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run the SQL definition ``name`` in DuckDB against the tables in ``data_dir``."""
    return connect_duckdb(data_dir).sql(build_definition_sql(name)).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return list(table)


def _sort_key(row: tuple) -> tuple:
    non_numeric = [repr(value) for value in row if not isinstance(value, (int, float))]
    integers = [value for value in row if isinstance(value, int)]
    rounded_floats = [
        INF if math.isnan(value) else round(value, 5)
        for value in row
        if isinstance(value, float)
    ]
    return (
        non_numeric,
        integers,
        rounded_floats,
        [value is None for value in row],
        [value != value for value in row],
    )


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=tolerance) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs have the same rows in any order, comparing floats within ``tolerance``."""
    actual_rows, expected_rows = (
        sorted(collect_rows(table), key=_sort_key) for table in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        rows_match = all(
            _values_match(x, y, tolerance) for x, y in zip(left, right, strict=True)
        )
        assert rows_match, f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and column order, and the same rows."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual_table.column_names == expected.column_names
    assert [dtype.id for dtype in actual_table.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(actual_table, expected)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def list_data_files(df: DataFrame) -> set[tuple[Path, int]]:
    """Return the path and modification time of each of the DataFrame's input files."""
    paths = [Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()]
    return {(path, path.stat().st_mtime_ns) for path in paths}


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame with a fresh plan and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    fresh_df = df.select("*")
    fresh_df.collect()
    return sum_shuffle_records(fresh_df._jdf.queryExecution().executedPlan())


def inject_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that fails when evaluated."""
    return df.filter("assert_true(rand() < 0) IS NULL")


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stopping_at(
    owner: object,
    function: str,
    after: int = 0,
    seen_as: type[Exception] = SimulatedCrash,
) -> Iterator[None]:
    """Patch ``function`` to crash after ``after`` calls, and assert that the enclosed code raises ``seen_as``."""
    original = getattr(owner, function)
    call_counter = count()

    def crash_or_delegate(*args, **kwargs):
        if next(call_counter) >= after:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with patch.object(owner, function, crash_or_delegate), pytest.raises(seen_as):
        yield
