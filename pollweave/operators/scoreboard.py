"""Data for the electoral map: each state's latest shares and margin, ranked with the closest race first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pollweave.execution import checkpoint
from pollweave.functions.ratings import margin_label, rating
from pollweave.operators.ordering import with_position
from pollweave.operators.trend import get_latest_shares
from pollweave.settings import DEFAULT_STYLE, ReportStyle

# The map lays states out in rows of seven, starting from row seven at the top.
MAP_COLUMNS = 7
MAP_TOP_ROW = 7


def build_scoreboard(
    trend: DataFrame, allocations: DataFrame, style: ReportStyle = DEFAULT_STYLE
) -> DataFrame:
    """Rate and rank each geography that is in both the trend and the allocation lookup.

    ``position`` is the 0-based rank by absolute margin. States with a null margin sort last, with no rating or label.
    """
    margin = col("margin")
    joined = get_latest_shares(trend).join(allocations, "geography")
    standings = checkpoint(
        joined.select("geography", "state_abbv", "ec", "a", "b", margin)
    )
    ranked = with_position(standings, [], [F.abs(margin).asc_nulls_last(), "geography"])
    labeled = ranked.withColumns(
        {
            "position": col("position") - 1,
            "rating": rating(margin, style.thresholds),
            "label": margin_label(margin, style.label_prefixes),
        }
    )
    return labeled.selectExpr(
        *standings.columns,
        "rating",
        "label",
        "concat(state_abbv, chr(10), string(ec), chr(10), label) AS caption",
        "position",
        f"position % {MAP_COLUMNS} AS grid_column",
        f"{MAP_TOP_ROW} - position div {MAP_COLUMNS} AS grid_row",
    )
