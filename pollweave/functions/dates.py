"""Date parsing for poll feeds and date arithmetic on fieldwork periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat_ws,
    date_add,
    datediff,
    floor,
    greatest,
    lit,
    lpad,
    month,
    replace,
    substring_index,
    trim,
    trunc,
    when,
)

# Supported formats: month-first (7/4/24 or 07/04/2024) and ISO (2024-07-04, with an optional time).
_MONTH_FIRST_PATTERN = r"^\d\d?/\d\d?/\d\d(?:\d\d)?\z"
_ISO_PATTERN = r"^\d{4}-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"


def parse_date(text: Column | str) -> Column:
    """Parse a feed date string and correct its century. Return null for malformed or invalid dates.

    Month-first strings are rewritten in ISO order and cast, which is much cheaper than trying several date formats and
    does not depend on the session's time parser policy.
    """
    text = trim(text)
    year = lpad(substring_index(text, "/", -1), 4, "20")
    month_and_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    iso = when(
        text.rlike(_MONTH_FIRST_PATTERN), concat_ws("-", year, month_and_day)
    ).when(text.rlike(_ISO_PATTERN), text)
    return repair_century(iso.try_cast("date"))


def repair_century(day: Column) -> Column:
    """Shift dates before 2000 into the 2000s to fix misparsed two-digit years, e.g. 1924 becomes 2024."""
    century_offset = greatest(20 - (F.year(day) / 100).cast("int"), lit(0))
    return add_months(day, century_offset * 1200)


def mid_date(start: Column | str, end: Column | str) -> Column:
    """Return the midpoint of two dates, given in either order, rounded down to a whole day."""
    return date_add(start, floor(datediff(end, start) / 2).cast("int"))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")


def month_number(day: Column | str) -> Column:
    """Return the year and month as a ``yyyyMM`` integer, e.g. 202407."""
    return F.year(day) * 100 + month(day)
