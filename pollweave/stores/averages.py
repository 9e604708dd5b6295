"""Incrementally maintained daily averages. Updates recompute only the affected days."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from pollweave.execution import checkpoint, run_concurrently
from pollweave.settings import DEFAULT_RACE, Race
from pollweave.sources.key_ranges import KeySet
from pollweave.sources.layered import ChangeSet, LayeredTables

_DAILY_KEY_COLUMNS = ["geography", "mid_date"]
# Sum shares as decimals so retractions leave no rounding error. Values that could overflow are summed separately.
_NORMAL_RANGE_CONDITION = "abs(pct) < 1e6"
_EXACT_DECIMAL_TYPE = "decimal(38, 18)"
_TOTAL_EXPRESSIONS = {
    "rows": "sign",
    "known": "IF(pct IS NULL, 0, sign)",
    "sum": f"CAST(IF({_NORMAL_RANGE_CONDITION}, sign * pct, 0) AS {_EXACT_DECIMAL_TYPE})",
    "huge": f"IF(NOT {_NORMAL_RANGE_CONDITION}, sign, 0)",
    "huge_sum": f"IF(NOT {_NORMAL_RANGE_CONDITION}, sign * pct, 0)",
}


class DailyAverageStore:
    """Stores sums and counts per geography and day, along with the underlying head-to-head answers.

    When a question changes, its previous answers are looked up and subtracted from the totals, and its new answers are
    added. Both tables are committed atomically, so updates are idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, race: Race = DEFAULT_RACE):
        self.path = path
        self.race = race
        # Batches mostly affect recent days and questions, so these sort keys cluster the affected rows.
        self._tables = LayeredTables(
            spark,
            path,
            totals=["mid_date", "geography"],
            answers=["question_id", "geography"],
        )

    def exists(self) -> bool:
        return self._tables.exists()

    def read(self) -> DataFrame:
        mean_exprs = (
            f"try_divide(double({side}_sum) + {side}_huge_sum, {side}_known) AS {side}"
            for side in "ab"
        )
        return self._tables.read("totals").selectExpr(
            *_DAILY_KEY_COLUMNS,
            *mean_exprs,
            "IF(a_rows > 0, a_known, NULL) AS poll_count",
        )

    def load(self, answers: DataFrame) -> None:
        """Rebuild the store from the full set of head-to-head answers."""
        answers = checkpoint(answers)
        self._tables.replace(
            totals=_merge_partial_totals(self._contributions(answers, 1)),
            answers=answers,
        )

    def update(self, question_keys: DataFrame | KeySet, answers: DataFrame) -> None:
        """Apply an incremental update, given the keys of changed questions and their current head-to-head answers, if any."""
        if not self.exists():
            self.load(answers)
            return
        answers, previous_answers = run_concurrently(
            answers.sparkSession,
            partial(checkpoint, answers),
            lambda: checkpoint(
                self._tables.read("answers", matching=question_keys, few_per_key=True)
            ),
        )
        deltas_df = self._contributions(answers, 1).union(
            self._contributions(previous_answers, -1)
        )
        affected_totals_df = self._tables.read(
            "totals", matching=deltas_df.select(*_DAILY_KEY_COLUMNS), few_per_key=True
        )
        totals_df = _merge_partial_totals(affected_totals_df.unionByName(deltas_df))
        self._tables.update(
            totals=ChangeSet(deltas_df, totals_df.filter("a_rows + b_rows > 0")),
            answers=ChangeSet(answers.unionByName(previous_answers), answers),
        )

    def _contributions(self, answers: DataFrame, sign: int) -> DataFrame:
        is_candidate_a = col("answer") == self.race.candidate_a
        delta_columns = [
            when(is_side, expr(expression)).otherwise(0).alias(f"{side}_{name}")
            for side, is_side in (("a", is_candidate_a), ("b", ~is_candidate_a))
            for name, expression in _TOTAL_EXPRESSIONS.items()
        ]
        return answers.withColumn("sign", lit(sign).cast("long")).select(
            *_DAILY_KEY_COLUMNS, *delta_columns
        )


def _merge_partial_totals(partials_df: DataFrame) -> DataFrame:
    totals_df = partials_df.groupBy(*_DAILY_KEY_COLUMNS).agg(
        *(
            F.sum(name).alias(name)
            for name in partials_df.columns
            if name not in _DAILY_KEY_COLUMNS
        )
    )
    return totals_df.withColumns(
        {
            f"{side}_huge_sum": expr(f"IF({side}_huge = 0, 0, {side}_huge_sum)")
            for side in "ab"
        }
    )
