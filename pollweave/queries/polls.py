"""Queries that clean, validate, revise and average the poll table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pollweave.operators import averages, polls, questions, validation
from pollweave.operators.ordering import with_position
from pollweave.operators.questions import QUESTION_KEYS
from pollweave.plans import cleaning, revisions
from pollweave.queries.inputs import InputTables
from pollweave.sources.files import create_scratch_folder

_POLL_DETAIL_COLUMNS = ("poll_id", "pollster_id", "population")


def clean_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the full poll table with dates parsed and NaN values cleared."""
    return cleaning.store_clean_polls(
        InputTables(spark, data_dir).table("polls"),
        create_scratch_folder(spark, "clean"),
    )


def validate_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid poll rows by defect type and quarantine them for review."""
    tables = InputTables(spark, data_dir).tables("polls", "state_leans")
    return cleaning.validate_polls(*tables, create_scratch_folder(spark, "validate"))


def reconcile_state_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each state name in the polls, mapping misspelt names to a known geography."""
    tables = InputTables(spark, data_dir).tables(
        "polls", "state_leans", "allocations", "election_results"
    )
    return cleaning.reconcile_state_names(
        *tables, create_scratch_folder(spark, "reconcile")
    )


def date_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date formats in the feed, with the number of unparseable rows for each."""
    return validation.date_spellings(InputTables(spark, data_dir).table("polls"))


def distinct_poll_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw poll rows and count how many times the feed delivered each one."""
    return polls.deduplicate_with_counts(InputTables(spark, data_dir).table("polls"))


def merge_poll_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all corrections, withdrawals and late additions into the stored poll table and return it."""
    tables = InputTables(spark, data_dir).tables("polls", "poll_revisions")
    return revisions.merge_revisions(
        *tables, create_scratch_folder(spark, "revised-polls")
    )


def refresh_daily_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored daily averages after recomputing only the days affected by revisions."""
    tables = InputTables(spark, data_dir).tables("polls", "poll_revisions")
    return revisions.refresh_daily_average(
        *tables, create_scratch_folder(spark, "revised-averages")
    )


def prepare_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model input: every answer in the campaign, with its geography and fieldwork midpoint."""
    return InputTables(spark, data_dir).prepared().select(*polls.PREPARED_COLUMNS)


def question_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each question's rows and answers, to show why the model includes or excludes it."""
    return questions.question_sizes(InputTables(spark, data_dir).prepared())


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both answers to every question that lists only the two main candidates."""
    answers = questions.get_poll_answers(
        InputTables(spark, data_dir).table("polls"),
        details=(*_POLL_DETAIL_COLUMNS, "sample_size"),
    )
    return answers.select(
        *QUESTION_KEYS,
        "answer",
        "mid_date",
        *_POLL_DETAIL_COLUMNS,
        "pct",
        "sample_size",
    )


def question_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each geography's head-to-head questions numbered in date order, with both shares and the margin."""
    margins = InputTables(spark, data_dir).margins(*_POLL_DETAIL_COLUMNS, "sample_size")
    numbered = with_position(margins, ["geography"], ["mid_date", "question_id"])
    return numbered.select(
        *QUESTION_KEYS,
        "position",
        "mid_date",
        *_POLL_DETAIL_COLUMNS,
        "sample_size",
        "a",
        "b",
        "margin",
    )


def independent_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify head-to-head questions as independent samples, repeats of a poll, or overlaps with a newer wave."""
    destination = create_scratch_folder(spark, "independent")
    return cleaning.store_independent_polls(
        InputTables(spark, data_dir).table("polls"), destination
    )


def daily_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted daily mean shares and poll count per geography that feed the forecast."""
    return averages.average_polls(InputTables(spark, data_dir).table("polls"))


def daily_weighted_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's daily share per geography, weighting polls by the square root of sample size."""
    answers = questions.head_to_head(
        InputTables(spark, data_dir).prepared(), details=["sample_size"]
    )
    return averages.daily_weighted_average(answers)


def daily_poll_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many times each candidate was polled per geography and day."""
    return averages.daily_poll_count(InputTables(spark, data_dir).prepared())


def all_matchup_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily averages for every pair of candidates polled head to head."""
    return averages.all_matchup_averages(InputTables(spark, data_dir).prepared())


def sample_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each answer's weight: the square root of the ratio of its sample size to the exact median."""
    answers = (
        InputTables(spark, data_dir)
        .prepared()
        .select(*QUESTION_KEYS, "answer", "mid_date", "pct", "sample_size")
    )
    return polls.with_sample_weights(answers)


def geography_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report polling coverage for every known geography, with the reason for any missing forecast."""
    inputs = InputTables(spark, data_dir)
    return validation.geography_coverage(
        inputs.prepared(), inputs.leans(), inputs.allocations()
    )
