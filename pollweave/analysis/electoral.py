"""Convert margins into electoral votes and ratings over time."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lag, lit, min_by, when

from pollweave.execution import checkpoint, task_count_for_rows
from pollweave.functions.ratings import UNRATED, rating, rating_or_unrated
from pollweave.operators.ensemble import Ensemble, run_label
from pollweave.operators.joins import lookup_join
from pollweave.operators.ordering import with_running_totals

# Beyond this tolerance, floating-point rounding cannot flip the sign of a margin.
_MARGIN_EPSILON = 1e-9
_SMOOTH_MARGIN = "a_smooth - b_smooth"


def votes_by_run(ensemble: Ensemble, allocations: DataFrame) -> DataFrame:
    """Compute the electoral votes for A, B and uncalled states per parameter set and day. Ties go to B.

    On most days a state's margin range shows that all runs agree on the leader, so its votes are aggregated once.
    Only contested state-days are expanded to one row per run.
    """
    call_expr = f"""CASE WHEN ec IS NULL OR least_margin IS NULL THEN 'none'
                    WHEN least_margin > {_MARGIN_EPSILON} THEN 'a'
                    WHEN greatest_margin < -{_MARGIN_EPSILON} THEN 'b'
                    ELSE 'contested' END"""
    margin_ranges = ensemble.attach(
        allocations.select("geography", "ec"), "left"
    ).with_margin_range()
    state_calls = checkpoint(
        margin_ranges.terms.selectExpr("*", f"{call_expr} AS call")
    )

    uncontested_votes = (
        state_calls.groupBy("day")
        .agg(*(expr(f"sum(IF(call = '{side}', ec, 0)) AS ec_{side}") for side in "ab"))
        .selectExpr("*", f"explode(sequence(0, {len(ensemble.grid) - 1})) AS run")
    )
    # Range-partition by day so each task has few groups and partial aggregation keeps the shuffle small.
    contested = state_calls.filter("call = 'contested'")
    num_partitions = task_count_for_rows(
        state_calls.sparkSession, contested.count() * len(ensemble.grid)
    )
    partitioned = contested.repartitionByRange(num_partitions, "day", "geography")
    contested_runs = replace(ensemble, terms=partitioned).runs("ec")
    total_votes = allocations.agg(expr("coalesce(sum(ec), 0)")).scalar()
    return (
        contested_runs.selectExpr(
            "day", "run", "IF(a > b, ec, 0) AS ec_a", "IF(a <= b, ec, 0) AS ec_b"
        )
        .unionByName(uncontested_votes)
        .groupBy("run", "day")
        .agg(F.sum("ec_a").alias("ec_a"), F.sum("ec_b").alias("ec_b"))
        .withColumns(
            {
                "parameters": run_label(ensemble.grid),
                "ec_uncalled": total_votes - expr("ec_a + ec_b"),
            }
        )
        .select("parameters", "day", "ec_a", "ec_b", "ec_uncalled")
    )


def vote_timeline(trend: DataFrame, allocations: DataFrame) -> DataFrame:
    """Count states and electoral votes per day and rating. A state with no margin that day is unrated."""
    allocated_rating = when(col("ec").isNotNull(), rating(expr(_SMOOTH_MARGIN)))
    rating_totals = checkpoint(
        trend.join(allocations, "geography", "left")
        .withColumn("rating", allocated_rating)
        .groupBy("day", "rating")
        .agg(
            count("rating").alias("geographies"),
            expr("sum(IF(rating IS NULL, 0, ec)) AS ec"),
        )
    )
    # Derive the unrated totals by subtraction to avoid a cross join of states and days.
    grand_totals = allocations.agg(
        expr("struct(count(*) AS geographies, sum(ec) AS ec)")
    ).scalar()
    unrated = (
        rating_totals.groupBy("day")
        .agg(F.sum("geographies").alias("geographies"), F.sum("ec").alias("ec"))
        .withColumn("whole", grand_totals)
        .selectExpr(
            "day",
            "whole.geographies - geographies AS geographies",
            "whole.ec - ec AS ec",
        )
        .withColumn("rating", lit(UNRATED))
    )
    return rating_totals.unionByName(unrated).filter("geographies > 0")


def tipping_point(trend: DataFrame, allocations: DataFrame) -> DataFrame:
    """Rank each day's states by A's margin, descending, and flag the one where cumulative electoral votes pass half."""
    margins = trend.selectExpr(
        "day", "geography", f"{_SMOOTH_MARGIN} AS margin"
    ).filter("margin IS NOT NULL")
    states = checkpoint(
        margins.join(allocations, "geography").select(
            "day", "geography", "margin", "ec"
        )
    )
    ranked = with_running_totals(
        states,
        ["day"],
        [desc("margin"), "geography"],
        {"position": lit(1), "running_ec": col("ec")},
    )
    totals = ranked.groupBy("day").agg(F.sum("ec").alias("total_ec"))
    return lookup_join(ranked, totals, ["day"]).selectExpr(
        *ranked.columns,
        "2 * running_ec > total_ec AND 2 * (running_ec - ec) <= total_ec AS is_tipping",
    )


def rating_spells(trend: DataFrame) -> DataFrame:
    """Collapse each geography's consecutive rows with the same rating into one interval, with the previous rating."""
    day_window = Window.partitionBy("geography").orderBy("day")
    cumulative_window = day_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        trend.select(
            "geography", "day", rating_or_unrated(expr(_SMOOTH_MARGIN)).alias("rating")
        )
        .withColumn("previous_rating", lag("rating").over(day_window))
        .withColumn(
            "first_day",
            expr("max(IF(rating <=> previous_rating, NULL, day))").over(
                cumulative_window
            ),
        )
        .groupBy("geography", "first_day")
        .agg(
            F.max("day").alias("last_day"),
            count("*").alias("days"),
            F.min("rating").alias("rating"),
            min_by("previous_rating", "day").alias("previous_rating"),
        )
    )
