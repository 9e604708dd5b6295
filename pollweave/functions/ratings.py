"""Race ratings and display labels for margins and vote shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, concat, lit, when

from pollweave.settings import DEFAULT_STYLE

UNRATED = "unrated"


def rating(
    margin: Column, thresholds: tuple[float, float, float] = DEFAULT_STYLE.thresholds
) -> Column:
    """Bucket a margin into one of seven ratings, from ``safe A`` through ``toss-up`` to ``safe B``. Null stays null."""
    toss_up, lean, likely = thresholds
    abs_margin = F.abs(margin)
    strength = (
        when(abs_margin < lean, "lean")
        .when(abs_margin < likely, "likely")
        .when(abs_margin >= likely, "safe")
    )
    return when(abs_margin < toss_up, "toss-up").otherwise(
        concat(strength, when(margin > 0, " A").otherwise(" B"))
    )


def rating_or_unrated(margin: Column) -> Column:
    return coalesce(rating(margin), lit(UNRATED))


def format_fixed_point(value: Column, decimals: int) -> Column:
    """Format ``value`` without thousands separators, applying half-even rounding to its exact binary value.

    ``round``, ``bround`` and ``format_string`` round the shortest decimal representation instead, so 0.15 becomes 0.2.
    """
    return call_function("format_number", value, lit("0." + "0" * decimals))


def margin_label(
    margin: Column, prefixes: tuple[str, str] = DEFAULT_STYLE.label_prefixes
) -> Column:
    """Format a margin as a label such as ``A+1.5`` or ``B+12.0``, or ``EVEN`` if it rounds to zero."""
    points = format_fixed_point(F.abs(margin), 1)
    prefix = when(margin > 0, f"{prefixes[0]}+").otherwise(f"{prefixes[1]}+")
    return when(points == "0.0", "EVEN").otherwise(concat(prefix, points))


def leader(a: Column, b: Column, name_a: str, name_b: str) -> Column:
    """Return the leading candidate's name, or null if either share is null. Ties go to B."""
    return when(a > b, name_a).when(a <= b, name_b)


def format_share_label(name: str, share: Column) -> Column:
    """Format a share as a label such as ``Name: 48.10``. Return null if the share is null."""
    return concat(lit(f"{name}: "), format_fixed_point(share, 2))
