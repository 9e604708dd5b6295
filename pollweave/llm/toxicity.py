"""Score toxicity with the clause grammar, and fit its lexicon to labelled documents."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Mapping
from dataclasses import replace
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from pollweave.execution import checkpoint, collect_bounded, task_count_for_rows
from pollweave.llm.abuse_grammar import (
    FUNCTION_WORDS,
    LETTERS_PATTERN,
    AbuseGrammar,
    build_word_lookup,
    score_text,
)
from pollweave.llm.corpus import deduplicate_by_key, text_or_empty, with_text_columns
from pollweave.llm.words import lower_case
from pollweave.operators.joins import lookup_join, checkpoint_with_size, size_in_bytes

TOXICITY_THRESHOLD = 0.3
STEM_LENGTHS = range(4, 9)
_SCORE_TYPE = pa.struct(
    {"score": pa.float64(), "n_clauses": pa.int32(), "worst_clause": pa.string()}
)
_MIN_PRECISION = 0.75
# Smoothing pseudo-count: a prior weight counts as this many labelled documents.
_PRIOR_DOCUMENTS = 1.5
_NUM_SIGNATURES = 3
_SKETCH_PAIRS = 64
_MIN_STEM_FORMS = 5
_MAX_EVIDENCE_BYTES = 256 * 1024 * 1024


def with_toxicity(
    documents: DataFrame,
    grammar: AbuseGrammar | None = None,
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Score each document by the abusive clauses in its full ``text``; no other column is read.

    Adds or replaces ``score`` (0 to 1), ``predicted`` (1 if ``score >= threshold``), ``n_clauses`` and
    ``worst_clause`` (ties go to the alphabetically last clause). All rows are kept, and a null or empty text scores 0.
    Empty input returns an empty DataFrame.
    """
    scored_df = with_text_columns(
        documents,
        partial(_score_batch, grammar or AbuseGrammar()),
        "score double, n_clauses int, worst_clause string",
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame,
    grammar: AbuseGrammar | None = None,
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    scored_df = with_toxicity(
        documents.select("text", struct("*").alias("row")), grammar, threshold
    )
    return scored_df.filter("predicted = 0").select("row.*")


def _score_batch(grammar: AbuseGrammar, texts: pa.Array) -> pa.StructArray:
    rows = [(0.0, 0, None)] * len(texts)
    has_trigger = pc.match_substring_regex(lower_case(texts), grammar.trigger_pattern)
    for i in pc.indices_nonzero(has_trigger).to_pylist():
        if clauses := list(grammar.clauses(texts[i].as_py())):
            rows[i] = score_text(clauses), len(clauses), max(clauses).text
    return pa.array(rows, _SCORE_TYPE)


class _TermEvidence(NamedTuple):
    """Bitsets of the toxic and clean examples that contain a term. A near-duplicate group counts as one example."""

    toxic: int
    clean: int


def fit_grammar(
    documents: DataFrame, labels: DataFrame, examples_per_class: int = 8000
) -> AbuseGrammar:
    """Refit insult and harm verb weights, and learn new insults, from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Samples at most ``examples_per_class`` documents per class by id hash. Every mostly toxic term that occurs in at
    least three examples is a candidate. Exact duplicates count as one example, as do near-duplicates with the same
    label, whose words are unioned. Conflicting labels resolve to 1, and labels other than 0 or 1 are ignored. Unless
    both classes have examples, only the existing weights are updated.
    """
    grammar = AbuseGrammar()
    examples = _sample_training_examples(documents, labels, examples_per_class)
    groups_df = _group_near_duplicates(examples)
    num_toxic, num_clean = (
        groups_df.dropDuplicates(["example"])
        .agg(count_if("toxic"), count_if(~col("toxic")))
        .first()
    )
    training_df = lookup_join(examples.select("id", "text"), groups_df, ["id"], "inner")
    grammar = replace(
        grammar,
        insults=_fit_lexicon_weights(
            grammar.insults,
            _collect_term_evidence(training_df, grammar),
            num_toxic,
            num_clean,
        ),
    )
    return replace(grammar, harms=_fit_harm_verb_weights(training_df, grammar))


def _fit_harm_verb_weights(
    examples: DataFrame, grammar: AbuseGrammar
) -> dict[str, float]:
    """Estimate each verb's weight as the probability that a text is toxic given a threat with that verb and no insult.

    Only matched clauses count, so a verb that has no target, is negated or is in reported speech adds no evidence.
    """
    verbs_df = with_text_columns(
        examples, partial(_extract_threat_verbs, grammar), "verbs array<string>"
    )
    occurrences_df = verbs_df.select(
        "example", "toxic", explode_outer("verbs").alias("verb")
    ).distinct()
    counts_df = occurrences_df.groupBy("verb").agg(count_if("toxic"), count("*"))
    weights = dict(grammar.harms)
    for verb, toxic_count, total in collect_bounded(
        counts_df, "verbs of harm", len(weights) + 1
    ):
        if verb:
            weights[verb] = (toxic_count + _PRIOR_DOCUMENTS * weights[verb]) / (
                total + _PRIOR_DOCUMENTS
            )
    return weights


def _extract_threat_verbs(grammar: AbuseGrammar, texts: pa.Array) -> pa.StructArray:
    threat_grammar = replace(grammar, insults={})
    insult_grammar = replace(grammar, harms={})
    verbs = [[]] * len(texts)
    for i in pc.indices_nonzero(
        pc.match_substring_regex(lower_case(texts), threat_grammar.trigger_pattern)
    ).to_pylist():
        text = texts[i].as_py()
        threat_text = " ".join(
            clause.text
            for clause in threat_grammar.clauses(text)
            if clause.score >= TOXICITY_THRESHOLD
        )
        if (
            threat_text
            and score_text(list(insult_grammar.clauses(text))) < TOXICITY_THRESHOLD
        ):
            verbs[i] = sorted(
                grammar.harms.keys() & re.findall(LETTERS_PATTERN, threat_text.lower())
            )
    return pa.StructArray.from_arrays(
        [pa.array(verbs, pa.list_(pa.string()))], ["verbs"]
    )


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, examples_per_class: int
) -> DataFrame:
    valid_labels = labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)").groupBy(
        "doc_id"
    )
    valid_labels = checkpoint(valid_labels.agg(expr("max(int(toxic)) = 1 AS toxic")))
    toxic_df, clean_df = (
        valid_labels.filter(condition)
        .orderBy(xxhash64("doc_id"))
        .limit(examples_per_class)
        for condition in ("toxic", "NOT toxic")
    )
    texts_df = documents.select("doc_id", text_or_empty().alias("text"))
    sampled_df = deduplicate_by_key(
        lookup_join(texts_df, toxic_df.union(clean_df), ["doc_id"], "inner")
    )
    # Deduplicate texts before repartitioning. Each example explodes into thousands of terms, so spread the examples
    # across all cores regardless of their input size.
    num_partitions = task_count_for_rows(
        documents.sparkSession, 4000 * examples_per_class
    )
    deduplicated_df = (
        sampled_df.groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .repartition(num_partitions, xxhash64("text"))
    )
    bigrams = regexp_extract_all("text", lit(r"(?<!\S)(?=(\S++\s++\S++))\S++"))
    hashed_df = deduplicated_df.withColumn(
        "pairs", array_distinct(transform(bigrams, lambda bigram: F.hash(bigram)))
    )

    def min_hash(seed: int) -> Column:
        return coalesce(
            array_min(transform("pairs", lambda bigram: F.hash(bigram, lit(seed)))),
            F.hash("text"),
        )

    # Near-duplicates usually share a MinHash of their word bigrams.
    signatures = array(*map(min_hash, range(_NUM_SIGNATURES))).alias("kin")
    sketch = F.slice(sort_array("pairs"), 1, _SKETCH_PAIRS).alias("sketch")
    return checkpoint(
        hashed_df.select(
            xxhash64("text").alias("id"), "text", "toxic", signatures, sketch
        )
    )


def _group_near_duplicates(examples: DataFrame) -> DataFrame:
    """Return each text's ``id``, label, near-duplicate group id (``example``) and singleton flag (``alone``).

    Unrelated texts can collide on a signature that comes from a common bigram, so a text joins a group only if it
    shares most of its sketch with the group's first text.
    """
    table = (
        examples.drop("text")
        .toArrow()
        .sort_by([("toxic", "descending"), ("id", "ascending")])
    )
    group_sketches = []
    groups_by_signature = defaultdict(set)
    group_ids = []
    for is_toxic, signatures, sketch in zip(
        table["toxic"].to_pylist(), table["kin"].to_pylist(), table["sketch"]
    ):
        hashes = set(sketch.as_py())
        buckets = [
            groups_by_signature[is_toxic, signature]
            for signature in enumerate(signatures)
        ]
        for group_id in sorted(set().union(*buckets)):
            if 2 * len(hashes.intersection(group_sketches[group_id])) > max(
                len(hashes), len(group_sketches[group_id])
            ):
                break
        else:
            group_id = len(group_sketches)
            group_sketches.append(tuple(hashes))
        for bucket in buckets:
            bucket.add(group_id)
        group_ids.append(group_id)
    group_sizes = Counter(group_ids)
    assignments = table.select(["id", "toxic"]).append_column(
        "example", pa.array(group_ids, pa.int32())
    )
    is_singleton = pa.array(
        [group_sizes[group_id] == 1 for group_id in group_ids], pa.bool_()
    )
    return checkpoint(
        examples.sparkSession.createDataFrame(
            assignments.append_column("alone", is_singleton)
        )
    )


def _collect_term_evidence(
    examples: DataFrame, grammar: AbuseGrammar
) -> dict[str, _TermEvidence]:
    """Collect evidence for observed built-in insults, mostly toxic words and stems, and all words with those stems."""
    distinct_words = array_distinct(
        regexp_extract_all(lower("text"), lit(r"\p{L}+"), 0)
    )
    columns = "example", "toxic", explode(distinct_words).alias("word")
    singletons_df, near_duplicates_df = (
        examples.filter(condition).select(*columns)
        for condition in ("alone", "NOT alone")
    )
    occurrences_df = singletons_df.union(near_duplicates_df.distinct())
    vocabulary_df = occurrences_df.groupBy("word").agg(
        count_if("toxic").alias("hits"), count("*").alias("holders")
    )
    vocabulary_df = checkpoint(
        vocabulary_df.filter(
            ~col("word").isin(*build_word_lookup(FUNCTION_WORDS), *grammar.harms)
        )
    )

    stems = (
        expr(f"IF(length(word) > {length}, left(word, {length}) || '+', NULL)")
        for length in STEM_LENGTHS
    )
    terms_df = vocabulary_df.withColumn(
        "term", explode(array_compact(array("word", *stems)))
    )
    counts_df = terms_df.groupBy("term").agg(
        F.sum("hits").alias("hits"), F.sum("holders").alias("holders")
    )
    is_built_in = col("term").isin(*grammar.insults)
    candidates_df = counts_df.filter(
        is_built_in | expr(f"hits >= 3 AND hits >= {_MIN_PRECISION} * holders")
    )
    word_terms_df = lookup_join(
        terms_df, candidates_df.select("term"), ["term"], "left_semi"
    ).select("word", "term")
    by_example = lookup_join(occurrences_df, word_terms_df, ["word"], "inner").groupBy(
        "example", "toxic"
    )
    evidence_df = checkpoint_with_size(
        by_example.agg(
            array_union(collect_set("word"), collect_set("term")).alias("terms")
        )
    )
    if (size := size_in_bytes(evidence_df)) > _MAX_EVIDENCE_BYTES:
        raise ValueError(
            f"the telling terms of the examples take {size} bytes; lower examples_per_class"
        )
    table = evidence_df.toArrow()

    toxic_bitsets = defaultdict(int)
    clean_bitsets = defaultdict(int)
    for example_id, is_toxic, example_terms in zip(
        table["example"].to_pylist(), table["toxic"].to_pylist(), table["terms"]
    ):
        bitsets = toxic_bitsets if is_toxic else clean_bitsets
        bit = 1 << example_id
        for term in example_terms.as_py():
            bitsets[term] |= bit
    return {
        term: _TermEvidence(toxic_bitsets.get(term, 0), clean_bitsets.get(term, 0))
        for term in toxic_bitsets | clean_bitsets
    }


def _fit_lexicon_weights(
    built_in: Mapping[str, float],
    evidence: dict[str, _TermEvidence],
    num_toxic: int,
    num_clean: int,
) -> dict[str, float]:
    """Estimate each term's weight as the probability that a text is toxic given that it has no other lexicon term."""

    def smoothed_precision(term: str, mask: int, prior: float) -> float:
        toxic_count = (evidence[term].toxic & mask).bit_count()
        clean_count = (evidence[term].clean & mask).bit_count()
        return (toxic_count + _PRIOR_DOCUMENTS * prior) / (
            toxic_count + clean_count + _PRIOR_DOCUMENTS
        )

    overall_precision = {
        term: smoothed_precision(term, -1, built_in.get(term, 0.5)) for term in evidence
    }
    terms = [term for term in built_in if term in evidence]
    if num_toxic and num_clean:
        # Multiple-testing correction: about 30 terms are tested per example, so a term must beat the best score
        # expected by chance among that many.
        min_llr = math.log(30 * (num_toxic + num_clean))
        terms += sorted(
            _select_significant_terms(
                evidence, num_toxic / (num_toxic + num_clean), min_llr
            )
            - built_in.keys()
        )
        terms += _greedy_set_cover(
            evidence,
            [term for term in terms if overall_precision[term] > 0.5],
            num_toxic,
            num_clean,
            min_llr,
        )

    seen_once = seen_twice = 0
    for bitset in (evidence[term].toxic | evidence[term].clean for term in terms):
        seen_once, seen_twice = seen_once | bitset, seen_twice | seen_once & bitset
    return {
        **built_in,
        **{
            term: smoothed_precision(term, ~seen_twice, overall_precision[term])
            for term in terms
        },
    }


def _log_likelihood_ratio(
    toxic_count: int, clean_count: int, base_rate: float
) -> float:
    """Return the one-sided log-likelihood ratio that a term is more frequent in toxic examples than in clean ones."""
    if toxic_count <= base_rate * (toxic_count + clean_count):
        return 0.0
    observed_rate = toxic_count / (toxic_count + clean_count)
    return toxic_count * math.log(observed_rate / base_rate) + (
        clean_count and clean_count * math.log((1 - observed_rate) / (1 - base_rate))
    )


def _select_significant_terms(
    evidence: dict[str, _TermEvidence], base_rate: float, min_llr: float
) -> set[str]:
    """Select mostly toxic words that are significant individually or pooled with several other forms of their stem.

    A stem that occurs in no clean example replaces its forms, so it also matches unseen ones. A standalone word is
    dropped if its toxic examples are a strict subset of another selected term's.
    """
    words_by_term = defaultdict(list)
    for word in (term for term in evidence if not term.endswith("+")):
        for term in (
            word,
            *(f"{word[:length]}+" for length in STEM_LENGTHS if length < len(word)),
        ):
            words_by_term[term].append(word)

    standalone_words, pooled_words, stem_by_word = set(), set(), {}
    for term in sorted(
        words_by_term.keys() & evidence.keys(),
        key=lambda term: (len(words_by_term[term]), len(term)),
    ):
        counts = {
            word: [bitset.bit_count() for bitset in evidence[word]]
            for word in words_by_term[term]
        }
        toxic_forms = {
            word
            for word, (toxic_count, clean_count) in counts.items()
            if toxic_count >= _MIN_PRECISION * (toxic_count + clean_count)
        }
        if (
            evidence[term].toxic.bit_count() < 3
            or _log_likelihood_ratio(*map(sum, zip(*counts.values())), base_rate)
            < min_llr
        ):
            continue
        if term in toxic_forms:
            standalone_words.add(term)
        elif len(toxic_forms) >= _MIN_STEM_FORMS:
            pooled_words |= toxic_forms
            stem_by_word |= (
                {} if evidence[term].clean else dict.fromkeys(toxic_forms, term)
            )

    selected = {
        stem_by_word.get(word, word) for word in standalone_words | pooled_words
    }
    toxic_bitsets = {evidence[term].toxic for term in selected}

    def is_subsumed(bitset: int) -> bool:
        return any(
            bitset != other and bitset & other == bitset for other in toxic_bitsets
        )

    return selected - {
        word
        for word in standalone_words - pooled_words
        if is_subsumed(evidence[word].toxic)
    }


def _greedy_set_cover(
    evidence: dict[str, _TermEvidence],
    seed_terms: list[str],
    num_toxic: int,
    num_clean: int,
    min_llr: float,
) -> list[str]:
    """Greedily select stems and rarer words that cover the toxic examples missed by ``seed_terms``."""
    covered, selected = (
        reduce(or_, (evidence[term].toxic for term in seed_terms), 0),
        [],
    )

    def rank_key(term: str) -> tuple:
        toxic_bitset, clean_bitset = evidence[term]
        gain = (toxic_bitset & ~covered).bit_count()
        num_uncovered = num_toxic - covered.bit_count()
        return (
            _log_likelihood_ratio(
                gain,
                clean_bitset.bit_count(),
                num_uncovered / (num_uncovered + num_clean),
            ),
            toxic_bitset.bit_count(),
            len(term),
            term,
        )

    while evidence and rank_key(best := max(evidence, key=rank_key))[0] >= min_llr:
        selected.append(best)
        covered |= evidence[best].toxic
    return selected
