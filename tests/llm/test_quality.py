"""Test text statistics against a Python reference, and the decision list on synthetic rules and held-out labels."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import product

from pyspark.sql.functions import avg, col, expr

from pollweave.execution import checkpoint
from pollweave.llm import queries
from pollweave.llm.quality import (
    FEATURES,
    STATISTIC_COLUMNS,
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
    with_text_statistics,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows

LABELS_SCHEMA = "doc_id long, quality int"
STATISTICS_SCHEMA = (
    ", ".join(f"{name} long" for name in ("doc_id", *STATISTIC_COLUMNS))
    + ", base_failed boolean"
)


def reference_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
        failed,
    )


def test_text_statistics_match_reference(spark):
    half_repeated = " ".join([generate_text(1, 15)] * 2 + [generate_text(2, 30)])
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "a a a",
        "a a a a",
        "a b c\nA b c\na b c\r\n\n \n \na b c",
        half_repeated,
    ]
    texts += [
        generate_text(3, 49),
        generate_text(3, 50),
        generate_text(4, 100_000, vocabulary=60),
        *(generate_text(n, n, vocabulary=4) for n in range(60)),
    ]
    stats_df = with_text_statistics(
        with_conflicting_columns(
            make_documents_df(spark, texts), "n_words", "_statistics"
        )
    )
    expected = [
        (doc_id, "mine", *reference_statistics(text))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        stats_df.select("doc_id", "_statistics", *STATISTIC_COLUMNS, "base_failed"),
        expected,
    )


def test_recovers_synthetic_rules_from_noisy_labels(spark):
    rng = random.Random(0)
    rows = []
    labels = []
    ground_truth = []
    for doc_id in range(6000):
        length = rng.randrange(300, 900)
        symbols = rng.randrange(100)
        duplicate_lines = rng.randrange(10)
        is_good = not (symbols >= 85 or (duplicate_lines >= 5 and length < 450))
        rows.append(
            (
                doc_id,
                100,
                length,
                symbols,
                duplicate_lines,
                rng.randrange(40),
                10,
                False,
            )
        )
        labels.append((doc_id, int(is_good != (rng.random() < 0.04))))
        ground_truth.append((doc_id, is_good))
    stats_df = table(spark, rows, STATISTICS_SCHEMA)
    model = learn_decision_list(
        stats_df,
        table(spark, [*labels[:4000], (None, 0), (1, None), (2, 7)], LABELS_SCHEMA),
    )
    held_out_df = table(spark, ground_truth[4000:], "doc_id long, good boolean")
    predictions_df = stats_df.withColumn("kept", model.verdict()).join(
        held_out_df, "doc_id"
    )
    assert predictions_df.agg(expr("avg(int(kept = good))")).first()[0] > 0.97
    assert len(model.rules) <= 4 and any(
        len(rule.conditions) > 1 for rule in model.rules
    )


def train_decision_list(spark, examples: list[tuple], copies: int = 30) -> DecisionList:
    """Train a decision list on (statistics, label) pairs, each repeated ``copies`` times."""
    rows = list(enumerate(examples * copies))
    stats_df = table(
        spark,
        [(doc_id, *stats, False) for doc_id, (stats, _) in rows],
        STATISTICS_SCHEMA,
    )
    return learn_decision_list(
        stats_df,
        table(spark, [(doc_id, label) for doc_id, (_, label) in rows], LABELS_SCHEMA),
    )


def test_sequential_covering_learns_all_required_rules_and_conditions(spark):
    # Positive intervals outweigh the negative ones between them, so pruning gains nothing by merging two negative ones.
    alternating = [
        ((100, 500, symbols, 0, 0, 10), 1 - symbols % 2) for symbols in range(10, 39)
    ]
    assert (
        len(train_decision_list(spark, alternating + alternating[::2] * 3).rules) == 14
    )
    feature_grid = product([100], [400, 600], [0, 50], [0, 5], [0, 40], [10, 20])
    (rule,) = train_decision_list(
        spark, [(stats, int(i > 0)) for i, stats in enumerate(feature_grid)]
    ).rules
    assert len(rule.conditions) == 5


def test_conflicting_labels_are_negative_and_duplicate_rows_all_count(spark):
    rows = [(doc_id, 100, 500, 0, 0, 0, 10, False) for doc_id in (1, 1, 1, 2, 3)]
    labels_df = table(spark, [(1, 1), (1, 0), (2, 1), (3, 1)], LABELS_SCHEMA)
    assert learn_decision_list(
        table(spark, rows, STATISTICS_SCHEMA), labels_df
    ) == DecisionList(default=False)


def test_query_matches_rules_applied_in_python(spark, medium_dir, caplog):
    with caplog.at_level("INFO", queries.__name__):
        actual_df = queries.quality_verdicts(spark, medium_dir)
    (model,), expected = caplog.records[-1].args, []
    for doc_id, text in collect_rows(
        queries.read(spark, medium_dir, "documents").select("doc_id", "text")
    ):
        words, characters, symbols, duplicate_lines, repeated, lines, failed = (
            reference_statistics(text)
        )
        ratios = (
            (symbols, words),
            (duplicate_lines, lines),
            (repeated, words),
            (characters, words),
            (words, lines),
            (words, 1),
        )
        features = {
            name: numerator / max(denominator, 1)
            for name, (numerator, denominator) in zip(FEATURES, ratios)
        }
        verdicts = (
            rule.keep
            for rule in model.rules
            if all(
                (features[condition.feature] >= condition.threshold)
                == condition.at_least
                for condition in rule.conditions
            )
        )
        is_kept = not failed and next(verdicts, model.default)
        expected.append(
            (
                doc_id,
                words,
                characters,
                symbols,
                duplicate_lines,
                repeated,
                failed,
                is_kept,
            )
        )
    assert model.rules
    assert_same_rows(actual_df, expected)


def test_first_matching_rule_takes_precedence(spark):
    model = DecisionList(
        (
            Rule((Condition("word_count", True, 100),), True),
            Rule((Condition("symbols_per_word", True, 0.5),), False),
        )
    )
    rows = [
        (0, 100, 0, 90, 0, 0, 1, False),
        (1, 60, 0, 30, 0, 0, 1, False),
        (2, 60, 0, 29, 0, 0, 1, False),
    ]
    verdicts_df = table(
        spark, [*rows, (3, 0, 0, 0, 0, 0, 0, True)], STATISTICS_SCHEMA
    ).select("doc_id", model.verdict())
    assert_same_rows(verdicts_df, [(0, True), (1, False), (2, True), (3, False)])
    assert (
        str(model)
        == "if word_count >= 100: keep\nif symbols_per_word >= 0.5: reject\nelse: keep"
    )


def test_empty_training_set_yields_default_decision_list(spark):
    assert (
        learn_decision_list(
            with_text_statistics(make_documents_df(spark, [])),
            table(spark, [], LABELS_SCHEMA),
        )
        == DecisionList()
    )


def test_held_out_accuracy(spark, medium_dir):
    stats_df = checkpoint(
        with_text_statistics(queries.read(spark, medium_dir, "documents")).drop("text")
    )
    labels_df = queries.read(spark, medium_dir, "labels")
    model = learn_decision_list(stats_df, labels_df.where(~queries.held_out()))
    held_out_df = stats_df.where("NOT base_failed").join(
        labels_df.where(queries.held_out()), "doc_id"
    )
    assert (
        model.rules
        and held_out_df.agg(
            avg((model.verdict() == (col("quality") == 1)).cast("int"))
        ).first()[0]
        > 0.97
    )


def test_scoring_plan_has_no_python_udf_or_shuffle(spark, small_dir, capsys):
    with_text_statistics(queries.read(spark, small_dir, "documents")).where(
        DecisionList().verdict()
    ).explain()
    queries.quality_verdicts(spark, small_dir).explain()
    assert not re.search("Python|Pandas|Arrow|Exchange", capsys.readouterr().out)
