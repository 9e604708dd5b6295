"""Queries over the lookup tables and past election results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pollweave.operators import leans
from pollweave.plans import cleaning, model
from pollweave.queries.inputs import InputTables
from pollweave.sources.files import create_scratch_folder


def scan_leans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one validated pair of lean factors per geography from the manually maintained table."""
    return cleaning.load_leans(
        InputTables(spark, data_dir).table("state_leans"),
        create_scratch_folder(spark, "leans"),
    )


def scan_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one validated electoral vote count per geography."""
    return cleaning.load_allocations(
        InputTables(spark, data_dir).table("allocations"),
        create_scratch_folder(spark, "allocations"),
    )


def two_party_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the two-party shares, gap and lean relative to the national result for each state and election."""
    return leans.compute_two_party_gap(
        InputTables(spark, data_dir).table("election_results")
    )


def partisan_leans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lean table from past results, with each state's smoothed lean and its two lean factors."""
    results = InputTables(spark, data_dir).table("election_results")
    return model.build_lean_table(
        results, create_scratch_folder(spark, "derived-leans")
    )


def ewma_lean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's lean in every election, and its EWMA-smoothed lean as of that election."""
    return leans.smooth_leans(
        leans.get_lean_history(InputTables(spark, data_dir).table("election_results"))
    )


def lean_table_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show where the manually maintained leans differ from those derived from past results, or either is missing."""
    inputs = InputTables(spark, data_dir)
    return leans.compare_lean_tables(
        inputs.leans(), leans.compute_partisan_leans(inputs.table("election_results"))
    )
