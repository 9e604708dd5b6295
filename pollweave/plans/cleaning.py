"""Jobs that clean and validate the model's inputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from pollweave.execution import checkpoint
from pollweave.operators import lookups
from pollweave.operators.independence import (
    INDEPENDENCE_DETAIL_COLUMNS,
    classify_independence,
)
from pollweave.operators.joins import lookup_join
from pollweave.operators.leans import compute_two_party_gap
from pollweave.operators.polls import clean_polls, prepare_polls
from pollweave.operators.questions import QUESTION_KEYS, get_poll_margins
from pollweave.operators.spelling import correct_names, match_names
from pollweave.operators.validation import check_polls, count_failures
from pollweave.settings import DEFAULT_RACE, Race
from pollweave.sources import schemas
from pollweave.sources.csv_files import write_csv
from pollweave.sources.tables import report_issues, write_table


def store_clean_polls(
    polls: DataFrame, destination: str, as_csv: bool = False
) -> DataFrame:
    """Replace ``clean_polls``, or ``clean_polls.csv``, with the cleaned rows, all columns kept."""
    schemas.require_columns(polls, schemas.MODEL_POLLS, "polls")
    if as_csv:
        return write_csv(clean_polls(polls), f"{destination}/clean_polls.csv")
    return write_table(clean_polls(polls), f"{destination}/clean_polls")


def validate_polls(
    polls: DataFrame, state_leans: DataFrame, destination: str
) -> DataFrame:
    """Validate the raw polls, write them to ``checked_polls``, and return the failure count for each check.

    The ``verdict=passed`` and ``verdict=quarantined`` partitions come from a single write, so together they contain
    every input row exactly once.
    """
    validated = check_polls(polls, lookups.build_lean_lookup(state_leans)).selectExpr(
        "*", "IF(size(failed_checks) = 0, 'passed', 'quarantined') AS verdict"
    )
    return count_failures(
        write_table(validated, f"{destination}/checked_polls", folder_per="verdict")
    )


def reconcile_state_names(
    polls: DataFrame,
    state_leans: DataFrame,
    allocations: DataFrame,
    election_results: DataFrame,
    destination: str,
    race: Race = DEFAULT_RACE,
) -> DataFrame:
    """Correct misspelt state names, write the polls to ``reconciled_polls``, and return each name's match status.

    A name found in any of the three reference tables is never changed. Names with no close match, or with several
    equally close matches, are also left unchanged and are reported in ``unresolved_names``.
    """
    schemas.require_columns(polls, ["state"], "polls")
    manual_lookups = lookups.build_lean_lookup(
        state_leans
    ), lookups.build_allocation_lookup(allocations)
    known_names = (
        table.select("geography")
        for table in (*manual_lookups, compute_two_party_gap(election_results, race))
    )
    matches = checkpoint(match_names(polls, reduce(DataFrame.union, known_names)))
    write_table(correct_names(polls, matches), f"{destination}/reconciled_polls")
    unresolved = matches.filter("status IN ('ambiguous', 'unknown')")
    report_issues(
        unresolved,
        f"{destination}/unresolved_names",
        "state names that match no known one, or several",
    )
    return matches


def load_leans(state_leans: DataFrame, destination: str) -> DataFrame:
    """Report invalid and duplicate-key rows in ``lean_problems``, then return the lean lookup."""
    problems = lookups.find_lookup_problems(lookups.validate_leans(state_leans))
    report_issues(
        problems,
        f"{destination}/lean_problems",
        "lean rows that are unusable or one of several",
    )
    return lookups.build_lean_lookup(state_leans)


def load_allocations(allocations: DataFrame, destination: str) -> DataFrame:
    """Report invalid and duplicate-key rows in ``allocation_problems``, then return the electoral vote lookup."""
    problems = lookups.find_lookup_problems(lookups.validate_allocations(allocations))
    report_issues(
        problems,
        f"{destination}/allocation_problems",
        "allocation rows that are unusable or one of several",
    )
    return lookups.build_allocation_lookup(allocations)


def store_independent_polls(
    polls: DataFrame, destination: str, race: Race = DEFAULT_RACE
) -> DataFrame:
    """Classify questions by independence and write both rows of each kept one to ``independent_polls``.

    The table has the same columns as ``polls``, so any job can use it as input.
    """
    prepared = prepare_polls(polls, race.cutoff)
    classified = checkpoint(
        classify_independence(
            get_poll_margins(polls, race, INDEPENDENCE_DETAIL_COLUMNS)
        )
    )
    independent_polls = lookup_join(
        prepared,
        classified.filter("status = 'kept'").select(*QUESTION_KEYS),
        QUESTION_KEYS,
        "left_semi",
    )
    write_table(
        independent_polls.select(*polls.columns), f"{destination}/independent_polls"
    )
    return classified
