"""Numeric parsing and arithmetic. Missing values are always null, never NaN, which would propagate into averages."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, expr, lit, when

_INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"
_DECIMAL_PATTERN = r"^ *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    return when(F.abs(value) < float("inf"), value)


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer. Return null if the string is malformed or overflows ``data_type``."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse a finite double, allowing an exponent. Return null for strings such as ``n/a``, ``1,200`` or ``NaN``."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def doubles(values: Iterable[float]) -> Column:
    """Build an array literal from finite doubles."""
    return expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")


def array_sum(values: Column | str) -> Column:
    """Sum an array of doubles. Return null if any element is null."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def two_party_margin(a: Column, b: Column) -> Column:
    """Return A's lead in percentage points of the two-party total, or null if the total is not positive."""
    total = a + b
    return when(total > 0, 100 * (a - b) / total)
