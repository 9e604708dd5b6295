"""Read and write the run exchange format: a directory with one CSV file per state, named ``<state>.txt``."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    left,
    length,
    lit,
    replace,
    try_url_decode,
    when,
)

from pollweave.functions.names import parse_parameters
from pollweave.functions.numbers import finite_or_null
from pollweave.shipping import ship_package_to_executors
from pollweave.sources import schemas
from pollweave.sources.files import (
    EMPTY_NAME_PLACEHOLDER,
    Folder,
    file_name,
    safe_name,
    task_file_system,
)

RUN_FILE_SUFFIX = ".txt"
_FILE_SCHEMA = {
    name: data_type for name, data_type in schemas.RUNS.items() if name != "state"
}
DEFAULT_HEADER = tuple(_FILE_SCHEMA)


def has_run_files(spark: SparkSession, path: str) -> bool:
    return Folder(spark, path).has_match(f"*{RUN_FILE_SUFFIX}")


def write_run_folder(
    runs_df: DataFrame, path: str, header: Sequence[str] = DEFAULT_HEADER
) -> None:
    """Write one file of runs per state. The directory must not already contain run files.

    Spark's writers do not support custom file names, so Spark formats and sorts the lines and each task streams them
    to its own files. The format requires a single task to write each state, so use Parquet for large parameter sweeps.
    """
    spark = runs_df.sparkSession
    if has_run_files(spark, path):
        raise FileExistsError(f"{path} already holds run files")
    folder = Folder(spark, path)
    folder.create()

    shares = [
        coalesce(finite_or_null(col(name)).cast("string"), lit(""))
        for name in ("a_avg", "b_avg")
    ]
    quoted_label = r"""IF(parameters RLIKE '[^0-9.-]', '"' || replace(parameters, '"', '""') || '"', parameters)"""
    line = concat_ws(
        ",",
        expr("coalesce(string(run_date), '')"),
        *shares,
        expr(f"coalesce({quoted_label}, '')"),
    )
    lines_df = schemas.enforce_schema(runs_df, schemas.RUNS, "runs").select(
        "state", "run_date", "parameters", line.alias("line")
    )

    ship_package_to_executors(spark)
    sorted_df = lines_df.repartition("state").sortWithinPartitions(
        "state", "parameters", "run_date"
    )
    # A JVM in a non-UTF-8 locale would silently skip files with non-ASCII names.
    escape_name = (
        file_name
        if spark._jvm.System.getProperty("sun.jnu.encoding") == "UTF-8"
        else safe_name
    )
    write_files = partial(
        _write_files, folder_uri=folder.uri(), header=",".join(header), name=escape_name
    )
    sorted_df.select("state", "line").mapInArrow(
        write_files, "state string"
    ).write.format("noop").mode("append").save()


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder_uri: str,
    header: str,
    name: Callable[[str], str],
) -> Iterator[pa.RecordBatch]:
    """Write each state to a temporary file and rename it, so failed or retried tasks leave no partial run files."""
    file_system, output_dir = task_file_system(folder_uri)
    for state, chunks in groupby(
        _iter_text_by_state(batches), key=lambda chunk: chunk[0]
    ):
        temp_path = f"{output_dir}/.{uuid.uuid4().hex}.draft"
        with file_system.open_output_stream(temp_path) as file:
            file.write(f"{header}\n".encode())
            for _, text in chunks:
                file.write(text.encode())
        file_system.move(temp_path, f"{output_dir}/{name(state)}{RUN_FILE_SUFFIX}")
        yield pa.record_batch({"state": [state]})


def _iter_text_by_state(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
    for batch in batches:
        states = pc.run_end_encode(batch["state"])
        start = 0
        for state, end in zip(states.values.to_pylist(), states.run_ends.to_pylist()):
            yield state, "\n".join(batch["line"][start:end].to_pylist()) + "\n"
            start = end


def read_run_folder(
    spark: SparkSession, path: str, header: Sequence[str] = DEFAULT_HEADER
) -> DataFrame:
    """Read runs from a directory's ``.txt`` files and parse each parameter label into its three numeric values.

    ``header`` gives the expected column names for the date, A's share, B's share and the label. Each file's header
    names are trimmed and validated against it.
    """
    schema_ddl = ", ".join(
        f"`{name}` {data_type}"
        for name, data_type in zip(header, _FILE_SCHEMA.values(), strict=True)
    )
    reader = spark.read.schema(schema_ddl).options(
        pathGlobFilter=f"*{RUN_FILE_SUFFIX}",
        header=True,
        enforceSchema=False,
        ignoreLeadingWhiteSpace=True,
        ignoreTrailingWhiteSpace=True,
        multiLine=True,
        escape='"',
    )
    runs_df = (
        reader.csv(path)
        .select(_parse_state_from_path(col("_metadata.file_name")), "*")
        .toDF(*schemas.RUNS)
    )
    return runs_df.withColumns(
        {name: finite_or_null(col(name)) for name in ("a_avg", "b_avg")}
        | parse_parameters("parameters")
    )


def _parse_state_from_path(encoded_name: Column) -> Column:
    def unescape(text: Column) -> Column:
        return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)

    # Spark reports the file name URI-encoded, so it has one more level of escaping than the name on disk.
    stem = unescape(left(encoded_name, length(encoded_name) - len(RUN_FILE_SUFFIX)))
    return when(stem == EMPTY_NAME_PLACEHOLDER, "").otherwise(unescape(stem))
