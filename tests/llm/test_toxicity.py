"""The clause grammar and the fit of its lexicon. The abusive sentences are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from itertools import takewhile

import pytest
from pyspark.sql.functions import expr

from pollweave.llm import abuse_grammar, queries
from pollweave.llm.abuse_grammar import (
    AbuseGrammar,
    TokenRole,
    ContextWeights,
    score_text,
)
from pollweave.llm.toxicity import (
    TOXICITY_THRESHOLD,
    drop_toxic,
    fit_grammar,
    with_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

LABELS_SCHEMA = "doc_id long, toxic int"


def score(text: str, grammar: AbuseGrammar = AbuseGrammar()) -> float:
    return score_text(list(grammar.clauses(text)))


@pytest.mark.parametrize(
    "text",
    [
        "You are an idiot.",
        "you're trash",
        "I will kill you",
        "Go kill yourself!",
        "I will kill Bob tomorrow.",
        "We should shoot those people",
        "Ich werde dich töten.",
        "Du bist ein Dummkopf.",
        "I do not care, you moron",
        "She said hello. You are pathetic.",
        'An open " quote\nyou idiot',
    ],
)
def test_targeted_insults_and_threats_are_toxic(text):
    assert score(text) >= TOXICITY_THRESHOLD


@pytest.mark.parametrize(
    "text",
    [
        "You are not an idiot.",
        "I would never hurt you.",
        "The witness said that he called her an idiot.",
        "The note read “Go away. You idiot”.",
        "This command will kill the process.",
        "You should kill the process.",
        "You should kill the process you started.",
        "He will shoot the scene.",
        "Take out the trash. You can rest afterwards.",
        "Your skills and idioms are fine.",
        "The trash goes out. " * 500,
    ],
    ids=lambda text: text[:30],
)
def test_negated_reported_and_untargeted_words_are_not_toxic(text):
    assert score(text) < TOXICITY_THRESHOLD


def test_clause_score_is_product_of_weights():
    assert score("Such idiots") == pytest.approx(0.9 * 0.6)
    assert score("They said you are no idiot") == pytest.approx(
        0.9 * 0.85 * 0.15 * 0.25
    )


def test_composed_transducer_matches_sequential_application():
    roles = random.Random(0).choices(list(TokenRole)[:-3], k=3000)
    symbols, weights = list(roles), [1.0] * len(roles)
    for name in ("insult", "threat", "negation", "reported_speech", "target"):
        transducer = getattr(abuse_grammar, name)(ContextWeights())
        state = transducer.start
        for i, symbol in enumerate(symbols):
            state, symbols[i], weight = transducer.arc(state, symbol)
            weights[i] *= weight

    arcs = abuse_grammar.composed(ContextWeights())
    state = 0
    for role, symbol, weight in zip(roles, symbols, weights):
        state, output, actual_weight = arcs[state][role]
        assert (output, actual_weight) == (symbol, pytest.approx(weight))


def reference_score(text: str, grammar: AbuseGrammar) -> float:
    """Score text without an automaton, applying the grammar's rules to the tokens around each insult or harm verb."""
    tokens = re.findall(r"[^\W\d_]+(?:'(?:ll|re|s|t)\b)?|[\",;:.!?\n]", text + "\n")
    roles, strengths = zip(*map(grammar._entry, tokens))
    terminators = TokenRole.LINE_END, TokenRole.SENTENCE_END, TokenRole.CLAUSE_END

    def get_preceding_roles(i: int, boundaries: tuple) -> list[TokenRole]:
        return list(
            takewhile(
                lambda role: role not in boundaries,
                (roles[j] for j in range(i - 1, -1, -1)),
            )
        )

    scores = []
    for end in (i for i, role in enumerate(roles) if role in terminators):
        clause, harmless_prob, target_weight = (
            get_preceding_roles(end, terminators),
            1.0,
            0.0,
        )
        for i in (
            i
            for i in range(end - len(clause), end)
            if roles[i] in (TokenRole.INSULT, TokenRole.HARM)
        ):
            before = get_preceding_roles(i, terminators)
            after = roles[i + 1 : end][:2]
            if roles[i] is TokenRole.INSULT:
                weight = (
                    1
                    if {TokenRole.INSULT, TokenRole.INTENSIFIER} & set(before[:1])
                    else 0.85
                )
                target_weight = max(
                    target_weight,
                    (
                        1
                        if {
                            TokenRole.SUBJECT,
                            TokenRole.TARGET,
                            TokenRole.FRONTED_TARGET,
                        }
                        & set(clause)
                        else 0.6
                    ),
                )
            else:
                weight = 1 if TokenRole.INTENT in before else 0.5
                has_target = TokenRole.FRONTED_TARGET in (*before, *after) or bool(
                    {TokenRole.TARGET, TokenRole.GROUP} & set(after)
                )
                target_weight = max(
                    target_weight, has_target, 0.6 * (TokenRole.NAME in after[:1])
                )
            is_reported = (
                TokenRole.REPORTER in get_preceding_roles(i, terminators[:2])
                or get_preceding_roles(i, terminators[:1]).count(TokenRole.QUOTE) % 2
            )
            harmless_prob *= (
                1
                - strengths[i]
                * weight
                * (0.15 if TokenRole.NEGATOR in before[:4] else 1)
                * 0.25**is_reported
            )
        scores.append((1 - harmless_prob) * target_weight)
    return 1.0 - math.prod(
        1 - score / 3**rank
        for rank, score in enumerate(sorted(filter(None, scores))[::-1])
    )


def test_query_matches_reference_score(spark, small_dir, tmp_path):
    words = 'you he dich people Bob the it will not said total idiot trash kill shoot " , . \n'.split(
        " "
    )
    rows = collect_rows(
        queries.read(spark, small_dir, "documents").select("doc_id", "text")
    )
    rows += [
        (-seed, " ".join(random.Random(seed).choices(words, k=seed % 25)))
        for seed in range(1, 1000)
    ]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    queries.read(spark, small_dir, "labels").write.parquet(f"{tmp_path}/labels.parquet")
    grammar = queries.train_grammar(spark, table(spark, rows), small_dir)
    actual_df = queries.toxicity_scores(spark, str(tmp_path)).select("doc_id", "score")
    assert_same_rows(
        actual_df, [(doc_id, reference_score(text, grammar)) for doc_id, text in rows]
    )


def test_threshold_is_inclusive_and_worst_clause_tie_break_is_deterministic(spark):
    text = "You moron. You idiot."
    scored_df = with_toxicity(make_documents_df(spark, [text]), threshold=score(text))
    assert collect_rows(scored_df.select("predicted", "n_clauses", "worst_clause")) == [
        (1, 2, "You moron")
    ]


def test_keeps_edge_case_rows_and_does_not_truncate_long_texts(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "idiot"),
        (None, "idiot"),
        (99, generate_text(0, 200_000) + ". You moron"),
    ]
    scored_df = with_toxicity(with_conflicting_columns(table(spark, rows)))
    expected = [(doc_id, 0, None, "mine") for doc_id in range(len(EDGE_CASE_TEXTS))]
    expected += [(None, 1, "idiot", "mine")] * 2 + [(99, 1, "You moron", "mine")]
    assert_same_rows(
        scored_df.select("doc_id", "predicted", "worst_clause", "_result"), expected
    )
    assert_same_rows(
        drop_toxic(with_conflicting_columns(table(spark, rows))),
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_TEXTS)),
    )


def test_empty_training_set_yields_default_grammar(spark):
    grammar = fit_grammar(make_documents_df(spark, []), table(spark, [], LABELS_SCHEMA))
    assert grammar.insults == pytest.approx(AbuseGrammar().insults)
    assert with_toxicity(make_documents_df(spark, []), grammar).count() == 0


def test_fit_learns_new_stems_and_downweights_harmless_words(spark):
    toxic = [
        f"{generate_text(seed, 30)} zorbl{suffix} companion"
        for seed, suffix in enumerate("abcdefghijkl")
    ]
    clean = [f"{generate_text(seed, 30)} you jerk" for seed in range(100, 200)]
    texts = [*toxic, "zorblm", None, *clean]
    labels = [(doc_id, int(doc_id <= len(toxic))) for doc_id in range(len(texts))] + [
        (None, 1),
        (50, None),
        (0, 0),
    ]
    grammar = fit_grammar(
        make_documents_df(spark, texts), table(spark, labels, LABELS_SCHEMA)
    )
    assert grammar.insults.keys() - AbuseGrammar().insults.keys() == {"zorbl+"}
    assert (
        score("what a Zorblik", grammar)
        >= TOXICITY_THRESHOLD
        > max(score("you jerk", grammar), score("zorbl", grammar))
    )


def test_fit_reweights_harm_verbs_only_from_their_use_in_threats(spark):
    toxic = ["We will burn them.", "I will beat you, you idiot."] * 10
    clean = [
        "We will beat them.",
        "You should kill the process.",
        "I will never hurt you.",
    ] * 10
    texts = [
        f"{generate_text(seed, 30)}. {sentence}"
        for seed, sentence in enumerate(toxic + clean)
    ]
    labels = [(doc_id, int(doc_id < len(toxic))) for doc_id in range(len(texts))]
    grammar = fit_grammar(
        make_documents_df(spark, texts), table(spark, labels, LABELS_SCHEMA)
    )
    assert grammar.harms == pytest.approx(
        {**AbuseGrammar().harms, "burn": 10.9 / 11.5, "beat": 0.9 / 11.5}
    )
    assert (
        score("I will beat you", grammar)
        < TOXICITY_THRESHOLD
        <= score("I will beat you")
    )


@pytest.mark.parametrize(
    "label, terms",
    [(1, {"zorbl+"}), (0, {f"zorbl{suffix}" for suffix in "abcdefghijkl"})],
)
def test_fit_counts_near_duplicates_of_long_text_once(spark, label, terms):
    toxic = [
        f"{generate_text(seed, 30)} zorbl{suffix}"
        for seed, suffix in enumerate("abcdefghijkl")
    ]
    clean = [generate_text(seed, 30) for seed in range(100, 200)]
    long_text = f"{generate_text(999, 3000, vocabulary=10**7)} zorblz"

    def fit_insults(copies: int) -> dict:
        texts = [
            *toxic,
            *clean,
            *(apply_random_edits(long_text, seed, 20) for seed in range(copies)),
        ]
        labels = enumerate([1] * len(toxic) + [0] * len(clean) + [label] * copies)
        return fit_grammar(
            make_documents_df(spark, texts), table(spark, labels, LABELS_SCHEMA)
        ).insults

    learned_insults = fit_insults(300)
    assert learned_insults.keys() - AbuseGrammar().insults.keys() == terms
    assert learned_insults == pytest.approx(fit_insults(1))


def test_fit_learns_rare_stem_among_many_more_frequent_terms(spark):
    words = generate_text(999, 3000, vocabulary=10**7).split()
    toxic = [
        " ".join(random.Random(seed).sample(words, len(words))) for seed in range(8)
    ]
    toxic += [
        f"{generate_text(seed, 30)} zorbl{suffix}"
        for seed, suffix in enumerate("abcdef")
    ]
    texts = [*toxic, *(generate_text(seed, 30) for seed in range(100, 200))]
    labels = [(doc_id, int(doc_id < len(toxic))) for doc_id in range(len(texts))]
    assert (
        "zorbl+"
        in fit_grammar(
            make_documents_df(spark, texts), table(spark, labels, LABELS_SCHEMA)
        ).insults
    )


def test_held_out_precision_and_recall(spark, large_dir):
    scored_df = queries.toxicity_scores(spark, large_dir).join(
        queries.read(spark, large_dir, "labels"), "doc_id"
    )
    agg_exprs = ["sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"]
    true_positives, num_predicted, num_toxic = (
        scored_df.filter("held_out").agg(*map(expr, agg_exprs)).first()
    )
    assert (
        num_toxic > 80
        and true_positives / num_predicted >= 0.95
        and true_positives / num_toxic >= 0.95
    )
