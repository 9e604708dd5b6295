"""Store for the latest revision of each revised answer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pollweave.execution import checkpoint
from pollweave.operators.revisions import (
    ANSWER_KEYS,
    HAS_ANSWER_KEYS,
    get_latest_revisions,
)
from pollweave.sources.key_ranges import KeySet
from pollweave.sources.layered import ChangeSet, LayeredTables
from pollweave.sources.schemas import REVISION_METADATA, require_columns


def filter_keyed_revisions(revisions: DataFrame) -> DataFrame:
    """Validate the required columns and return the revisions that have a complete answer key."""
    require_columns(revisions, [*REVISION_METADATA, *ANSWER_KEYS], "poll_revisions")
    return revisions.filter(HAS_ANSWER_KEYS)


class RevisionLedger:
    """One row per revised answer. A batch reads and writes only the answers or questions it references.

    Withdrawals are retained as tombstones, which makes duplicate, late and out-of-order revisions safe to apply.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._tables = LayeredTables(
            spark, path, latest=ANSWER_KEYS, quarantine=["revision_id"]
        )

    def record(
        self, revisions: DataFrame, scope: Sequence[str] = ANSWER_KEYS
    ) -> DataFrame:
        """Upsert a batch of revisions and quarantine those with an incomplete answer key.

        Returns the latest revisions for the batch's answers, or for its questions if ``scope`` is ``question_id``.
        """
        latest_df = self.settle(
            revisions, filter_keyed_revisions(revisions).select(*scope)
        )
        self.store(revisions, latest_df)
        return latest_df

    def settle(self, revisions: DataFrame, keys: DataFrame | KeySet) -> DataFrame:
        """Return the latest revisions across a batch and the stored rows for ``keys``, without updating the ledger."""
        candidates_df = filter_keyed_revisions(revisions)
        if self._tables.exists():
            candidates_df = candidates_df.unionByName(
                self._tables.read("latest", matching=keys, few_per_key=True)
            )
        return checkpoint(get_latest_revisions(candidates_df))

    def store(self, revisions: DataFrame, latest_df: DataFrame) -> None:
        """Upsert the result of :meth:`settle` and quarantine the batch's revisions with an incomplete answer key."""
        unkeyed_df = revisions.filter(f"NOT ({HAS_ANSWER_KEYS})").distinct()
        self._tables.update(
            latest=ChangeSet(latest_df, latest_df),
            quarantine=ChangeSet(unkeyed_df, unkeyed_df),
        )

    def read(self) -> DataFrame:
        return self._tables.read("latest")

    def quarantine(self) -> DataFrame:
        return self._tables.read("quarantine")
