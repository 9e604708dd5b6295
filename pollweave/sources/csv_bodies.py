"""Parse CSV documents, stored one per row or chunked across several rows, into records and fields.

Spark's CSV reader applies one header to all files and cannot number records or count their fields. Here each document
has its own header, so records are parsed with regular expressions instead: a map-only step that stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    explode_outer,
    expr,
    get,
    greatest,
    length,
    lit,
    nullif,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    trim,
    when,
)

from pollweave.execution import collect_bounded
from pollweave.sources.csv_files import cast_columns
from pollweave.sources.schemas import Schema

LINEAGE_COLUMNS = ("_file_id", "_record_no", "_rejected_record")

# Every quantifier is possessive, so matching runs in linear time and cannot overflow the stack on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+")*+[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+'
_RECORD_PATTERN = rf"\G(?:\r?\n)*+(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
_FIELD_AND_COMMA_PATTERN = rf"({_FIELD_PATTERN}),"
_MAX_SLICE_LENGTH = 1 << 30


def _split_fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        inner = substring(field, 2, length(field) - 2)
        is_quoted = field.startswith('"') & field.endswith('"')
        return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)

    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(_FIELD_AND_COMMA_PATTERN)
    )
    return when(record.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(record, ",")
    )


def extract_first_record(body: Column | str) -> Column:
    return regexp_extract(body, _RECORD_PATTERN, 1)


def _parse_header_names(files: DataFrame) -> Column:
    header = (
        col("header_record")
        if "header_record" in files.columns
        else extract_first_record("body")
    )
    return transform(_split_fields(header), lambda name: trim(name))


def split_records(files: DataFrame, keep_empty_files: bool = False) -> DataFrame:
    """Explode each ``body`` into one row per non-header record, passing through the file's other columns.

    Adds ``header``, ``record_no`` (1-based), the raw ``record``, its ``fields``, and ``accepted``, which is true when
    the field count matches the header. Empty lines are skipped. With ``keep_empty_files``, a file with no records
    produces one row in which the last four columns are null.

    Each body is treated as a complete file unless the input has ``header_record`` and ``records_before`` columns.
    """
    passthrough_columns = [
        name
        for name in files.columns
        if name not in ("body", "header_record", "records_before")
    ]
    records_before = (
        col("records_before")
        if "records_before" in files.columns
        else lit(0).cast("long")
    )
    documents = files.select(
        *passthrough_columns,
        _parse_header_names(files).alias("header"),
        greatest(records_before, lit(1)).alias("first_no"),
        F.slice(
            regexp_extract_all("body", lit(_RECORD_PATTERN)),
            (records_before == 0).cast("int") + 1,
            _MAX_SLICE_LENGTH,
        ).alias("lines"),
    )
    # Generators stop downstream filters from being pushed down and re-parsing; outer ones add no inferred filter.
    lines = documents.select(
        *passthrough_columns,
        "header",
        "first_no",
        posexplode_outer("lines").alias("index", "record"),
    )
    records = lines if keep_empty_files else lines.filter("record IS NOT NULL")
    return records.withColumn(
        "fields", explode_outer(array(_split_fields(col("record"))))
    ).selectExpr(
        *passthrough_columns,
        "header",
        "first_no + index AS record_no",
        "record",
        "fields",
        "array_size(fields) = array_size(header) AS accepted",
    )


def get_header_columns(files: DataFrame) -> DataFrame:
    """Return each distinct header ``name`` and ``occurrence`` within a header, with its lowest index as ``place``."""
    headers = files.select(_parse_header_names(files).alias("names")).distinct()
    exploded = headers.selectExpr("names", "posexplode(names) AS (place, name)")
    occurrence = expr(
        "size(filter(slice(names, 1, place + 1), other -> other = name)) AS occurrence"
    )
    return exploded.groupBy("name", occurrence).agg(F.min("place").alias("place"))


def get_field_by_name(name: str, occurrence: int = 1) -> Column:
    """Return the field for the given ``occurrence`` of header ``name``, or null if it is empty or missing."""
    if occurrence == 1:
        field = get("fields", array_position("header", name).cast("int") - 1)
    else:
        field = get(
            F.filter("fields", lambda _, i: get("header", i) == name), occurrence - 1
        )
    return nullif(field, lit(""))


def disambiguate_column_names(
    names: Sequence[str], reserved: Iterable[str]
) -> list[str]:
    """Append underscores until names are unique ignoring case. First occurrences, then lowercase names, take priority."""
    used_names = {"", *reserved}
    unique_names = list(names)
    for i in sorted(
        range(len(names)),
        key=lambda i: (names[i] in names[:i], names[i] != names[i].lower()),
    ):
        while unique_names[i].lower() in used_names:
            unique_names[i] += "_"
        used_names.add(unique_names[i].lower())
    return unique_names


def parse_string_records(files: DataFrame) -> tuple[DataFrame, list[tuple[str, int]]]:
    """Return all records as strings under the union of all headers, plus each column's header name and occurrence.

    ``LINEAGE_COLUMNS`` are appended. The last one holds the raw text of rejected records and is null otherwise.
    """
    header_rows = collect_bounded(
        get_header_columns(files).select("place", "name", "occurrence"),
        "columns",
        limit=10_000,
    )
    columns = [(name, occurrence) for _, name, occurrence in sorted(header_rows)]
    output_names = disambiguate_column_names(
        [name for name, _ in columns], LINEAGE_COLUMNS
    )
    fields = (get_field_by_name(*column) for column in columns)
    records = split_records(files).select(
        *fields, "file_id", "record_no", expr("IF(accepted, NULL, record)")
    )
    return records.toDF(*output_names, *LINEAGE_COLUMNS), columns


def cast_fields(
    records: DataFrame, schema: Schema, *passthrough_columns: Column | str
) -> DataFrame:
    """Select ``passthrough_columns`` followed by the record fields cast to ``schema``."""
    return cast_columns(
        records.select(
            *passthrough_columns,
            *(get_field_by_name(name).alias(name) for name in schema),
        ),
        schema,
    )


def cast_accepted_records(
    records: DataFrame, schema: Schema, *passthrough_columns: str
) -> DataFrame:
    """Filter to accepted records and apply :func:`cast_fields`."""
    return cast_fields(records.filter("accepted"), schema, *passthrough_columns)
