"""Jobs that incrementally apply revisions to the stored polls and their daily averages.

Both jobs resolve a batch against a ledger of earlier revisions and apply the effective revisions. The result is the
same whether or not the ledger already contains the batch, so both are idempotent and safe to retry after a failure at
any point. Only the first call reads ``polls``; the cost of later calls scales with the batch size.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from pollweave.execution import run_concurrently
from pollweave.operators.polls import FORECAST_INPUT_COLUMNS, prepare_polls
from pollweave.operators.questions import head_to_head
from pollweave.operators.revisions import ANSWER_KEYS, overlay
from pollweave.settings import DEFAULT_RACE, Race
from pollweave.sources.key_ranges import KeySet
from pollweave.sources.layered import ChangeSet, LayeredTables
from pollweave.sources.schemas import require_columns
from pollweave.stores.averages import DailyAverageStore
from pollweave.stores.revisions import RevisionLedger, filter_keyed_revisions


def _load_stored_polls(polls: DataFrame, path: str) -> LayeredTables:
    poll_store = LayeredTables(polls.sparkSession, path, polls=ANSWER_KEYS)
    if not poll_store.exists():
        poll_store.replace(polls=polls)
    return poll_store


def merge_revisions(
    polls: DataFrame, revisions: DataFrame, destination: str
) -> DataFrame:
    """Upsert and delete answers in the stored ``polls`` table. The first call performs the initial load."""
    ledger = RevisionLedger(polls.sparkSession, f"{destination}/polls_ledger")
    effective_revisions, poll_store = run_concurrently(
        polls.sparkSession,
        partial(ledger.record, revisions, scope=["question_id"]),
        partial(_load_stored_polls, polls, f"{destination}/polls"),
    )
    poll_store.update(
        polls=ChangeSet(
            effective_revisions,
            effective_revisions.filter("NOT withdrawn").select(*polls.columns),
        )
    )
    return poll_store.read()


def refresh_daily_average(
    polls: DataFrame, revisions: DataFrame, destination: str, race: Race = DEFAULT_RACE
) -> DataFrame:
    """Update ``daily_average`` from a batch of revisions, re-evaluating only the affected questions.

    The first call stores the averages of the unrevised ``polls`` and the columns needed to re-evaluate questions.
    """
    require_columns(polls, FORECAST_INPUT_COLUMNS, "polls")
    average_store = DailyAverageStore(
        polls.sparkSession, f"{destination}/daily_average", race
    )
    ledger = RevisionLedger(polls.sparkSession, f"{average_store.path}/ledger")

    def get_head_to_head_answers(df: DataFrame) -> DataFrame:
        return head_to_head(prepare_polls(df, race.cutoff), race)

    def initialise_averages() -> None:
        if not average_store.exists():
            average_store.load(get_head_to_head_answers(polls))

    def resolve_revisions() -> tuple[KeySet, DataFrame]:
        question_ids = KeySet(
            filter_keyed_revisions(revisions).select("question_id"), "question_id"
        )
        return question_ids, ledger.settle(revisions, question_ids)

    (affected_questions, effective_revisions), original_polls, _ = run_concurrently(
        polls.sparkSession,
        resolve_revisions,
        partial(
            _load_stored_polls,
            polls.select(*FORECAST_INPUT_COLUMNS),
            f"{average_store.path}/as_published",
        ),
        initialise_averages,
    )

    def update_averages() -> DataFrame:
        average_store.update(
            affected_questions,
            get_head_to_head_answers(
                overlay(
                    original_polls.read(matching=affected_questions),
                    effective_revisions,
                )
            ),
        )
        return average_store.read()

    return run_concurrently(
        polls.sparkSession,
        update_averages,
        partial(ledger.store, revisions, effective_revisions),
    )[0]
