"""Quality rules learned from labels, as a decision list. Everything on the executors is a built-in expression.

Sequential covering (Fürnkranz and Widmer, 1994; Cohen, 1995) grows a conjunction of thresholds on two thirds of the
examples, prunes it on the other third, sets aside what it covers and starts over on the rest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    count,
    explode_outer,
    expr,
    flatten,
    floor,
    get,
    length,
    lit,
    log10,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from pollweave.execution import checkpoint, collect_bounded, task_count_for_rows
from pollweave.llm.corpus import text_or_empty
from pollweave.operators.joins import lookup_join, unique_column_name

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
# What rules may test. A ratio with nothing to divide by is 0.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_word_share": "n_repeat_words / greatest(n_words, 1)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "word_count": "double(n_words)",
}
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class Condition:
    feature: str
    at_least: bool
    threshold: float

    def holds(self, value: Column) -> Column:
        return value >= self.threshold if self.at_least else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.threshold:g}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]
    keep: bool


@dataclass(frozen=True)
class DecisionList:
    """The first rule whose conditions all hold decides; ``default`` holds when none does."""

    rules: tuple[Rule, ...] = ()
    default: bool = True

    def verdict(self) -> Column:
        """One ``CASE WHEN`` over the columns of :func:`with_text_statistics`, headed by the base rule."""
        case = when(col("base_failed"), False)
        for rule in self.rules:
            tests = (
                condition.holds(expr(FEATURES[condition.feature]))
                for condition in rule.conditions
            )
            case = case.when(reduce(and_, tests), rule.keep)
        return case.otherwise(self.default)

    def __str__(self) -> str:
        action = {True: "keep", False: "reject"}
        lines = [
            f"if {' and '.join(map(str, rule.conditions))}: {action[rule.keep]}"
            for rule in self.rules
        ]
        return "\n".join([*lines, f"else: {action[self.default]}"])


def with_text_statistics(documents: DataFrame) -> DataFrame:
    """Add, or replace, the counts of each whole ``text`` and ``base_failed``; every row is kept.

    - ``n_words``, and ``word_chars``, the code points in them. Words lie between ASCII white space.
    - ``n_symbols``: characters of ``SYMBOL``.
    - ``n_lines`` with a word, and ``n_dup_lines``, those equal to an earlier line.
    - ``n_repeat_words``: words in a three-word window that the text has twice or more.
    - ``base_failed``: under ``MIN_WORDS`` words, or over ``MAX_REPEAT_PERCENT`` of them repeated.

    A null or empty text has all counts 0, and fails. An empty table gives no rows.
    """
    text = text_or_empty()

    def counts(words: Column, lines: Column) -> Column:
        values = [
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            size(lines) - size(array_distinct(lines)),
            _count_repeated_words(words),
            size(lines),
        ]
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(STATISTIC_COLUMNS, values)
            )
        )

    words = regexp_extract_all(text, lit(WORD), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    # One-element arrays bind the words and lines once, and the generator keeps filters from recomputing the counts.
    found = unique_column_name("statistics", documents)
    measured = documents.withColumn(
        found, explode_outer(zip_with(array(words), array(lines), counts))
    )
    failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    counted = measured.withColumns(
        {name: col(found)[name] for name in STATISTIC_COLUMNS}
    )
    return counted.withColumn("base_failed", failed).drop(found)


def _count_repeated_words(words: Column) -> Column:
    """Sorting the windows by hash puts equal ones side by side, so long texts cost n log n and no shuffle."""

    def covered(ordered: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            return (window["key"] == get(ordered, at - 1)["key"]) | (
                window["key"] == get(ordered, at + 1)["key"]
            )

        spans = transform(
            F.filter(ordered, has_twin)["first"],
            lambda first: array(first, first + 1, first + 2),
        )
        return size(array_distinct(flatten(spans)))

    def window(first: Column) -> Column:
        return struct(
            xxhash64(words[first], words[first + 1], words[first + 2]).alias("key"),
            first.alias("first"),
        )

    windows = transform(sequence(lit(0), size(words) - 3), window)
    return when(
        size(words) > 3, transform(array(sort_array(windows)), covered)[0]
    ).otherwise(0)


def learn_decision_list(statistics: DataFrame, labels: DataFrame) -> DecisionList:
    """Learn from all documents that pass the base rule and have a ``quality`` label of 0 or 1 for their ``doc_id``.

    Each growth step is one aggregation to a histogram of the features at two significant digits, of a few thousand
    rows at most. A rule grows until it makes no mistake or no condition helps. Covering ends with the first rule that
    is not right significantly more often than not. Of contradictory labels 0 wins, each row of a repeated id is an
    example, equally good conditions go by the order of ``FEATURES``, and without labels the list keeps everything.
    """
    examples = _build_training_examples(statistics, labels)
    rules = []
    totals = examples.agg(
        F.sum(when(col("good"), col("n"))), F.sum(when(~col("good"), col("n")))
    ).first()
    left = {True: totals[0] or 0, False: totals[1] or 0}
    while min(left.values()) > 0:
        rarer = left[True] < left[False]
        conditions, coverage = _prune_rule(_grow_rule(examples, rarer))
        if not coverage.is_convincing():
            break
        rules.append(Rule(conditions, rarer))
        examples = examples.filter(
            ~reduce(and_, (test.holds(col(test.feature)) for test in conditions))
        )
        left = {
            rarer: left[rarer] - coverage.right,
            not rarer: left[not rarer] - coverage.wrong,
        }
    return DecisionList(tuple(rules), left[True] >= left[False])


def _build_training_examples(statistics: DataFrame, labels: DataFrame) -> DataFrame:
    """The number ``n`` of labelled documents by rounded features, label and use (growing or pruning)."""
    known = (
        labels.filter("int(quality) IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("min(int(quality)) = 1 AS good"))
    )
    passing = statistics.filter("NOT base_failed").select("doc_id", *STATISTIC_COLUMNS)
    labelled = lookup_join(passing, known, ["doc_id"], "inner")
    features = [
        _floor_to_two_significant_digits(expr(formula)).alias(name)
        for name, formula in FEATURES.items()
    ]
    growing = expr("pmod(xxhash64(doc_id), 3) > 0 AS growing")
    examples = checkpoint(
        labelled.groupBy(*features, "good", growing).agg(count("*").alias("n"))
    )
    return examples.coalesce(
        task_count_for_rows(examples.sparkSession, examples.count() * len(FEATURES))
    )


def _floor_to_two_significant_digits(value: Column) -> Column:
    unit = F.pow(10, floor(log10(value)) - 1)
    return when(value > 0, F.round(floor(value / unit + 1e-9) * unit, 12)).otherwise(
        0.0
    )


class _Coverage(NamedTuple):
    """The examples that a rule gets right and wrong, among those for growing and those for pruning."""

    grow_right: int = 0
    grow_wrong: int = 0
    prune_right: int = 0
    prune_wrong: int = 0

    @property
    def right(self) -> int:
        return self.grow_right + self.prune_right

    @property
    def wrong(self) -> int:
        return self.grow_wrong + self.prune_wrong

    def plus(self, other: _Coverage, times: int = 1) -> _Coverage:
        return _Coverage(*(mine + times * theirs for mine, theirs in zip(self, other)))

    def gain_over(self, wider: _Coverage) -> float:
        """Quinlan's information gain of narrowing a rule."""
        if self.grow_right == 0:
            return 0.0
        after, before = (
            side.grow_right / (side.grow_right + side.grow_wrong)
            for side in (self, wider)
        )
        return self.grow_right * math.log2(after / before)

    def is_convincing(self) -> bool:
        """Two standard deviations better than a coin, and no worse than one on the pruning examples."""
        lead = self.right - self.wrong
        return (
            lead > 2 * math.sqrt(self.right + self.wrong)
            and self.prune_right >= self.prune_wrong
        )


def _grow_rule(examples: DataFrame, target: bool) -> list[tuple[Condition, _Coverage]]:
    """Add the most informative condition until the rule makes no mistake; each comes with the coverage so far."""
    steps: list[tuple[Condition, _Coverage]] = []
    while not steps or steps[-1][1].grow_wrong:
        gain, condition, coverage = max(
            _iter_candidate_splits(examples, target),
            key=lambda split: split[0],
            default=(0, None, None),
        )
        if gain <= 0:
            break
        steps.append((condition, coverage))
        examples = examples.filter(condition.holds(col(condition.feature)))
    return steps


def _iter_candidate_splits(
    examples: DataFrame, target: bool
) -> Iterator[tuple[float, Condition, _Coverage]]:
    """Every condition that separates the examples, with its gain and coverage."""
    growing = col("growing")
    right = col("good") == target
    cells = [growing & right, growing & ~right, ~growing & right, ~growing & ~right]
    values = examples.select(
        "good", "growing", "n", posexplode(array(*FEATURES)).alias("feature", "value")
    )
    histogram = values.groupBy("feature", "value").agg(
        *(F.sum(col("n") * cell.cast("int")) for cell in cells)
    )
    for feature, rows in groupby(
        sorted(collect_bounded(histogram, "histogram bins")), key=lambda row: row[0]
    ):
        name, bins = list(FEATURES)[feature], [
            (row[1], _Coverage(*row[2:])) for row in rows
        ]
        whole = reduce(_Coverage.plus, (counts for _, counts in bins))
        below = _Coverage()
        for (low, counts), (high, _) in pairwise(bins):
            below = below.plus(counts)
            middle = float(f"{(low + high) / 2:.2g}")
            for at_least, side in ((True, whole.plus(below, -1)), (False, below)):
                yield side.gain_over(whole), Condition(
                    name, at_least, middle if middle > low else high
                ), side


def _prune_rule(
    steps: list[tuple[Condition, _Coverage]],
) -> tuple[tuple[Condition, ...], _Coverage]:
    """The shortest beginning of a rule that is most accurate on the pruning examples."""
    if not steps:
        return (), _Coverage()
    last = max(
        range(len(steps)),
        key=lambda at: steps[at][1].prune_right - steps[at][1].prune_wrong,
    )
    return tuple(condition for condition, _ in steps[: last + 1]), steps[last][1]
