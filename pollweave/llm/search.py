"""Exact top-k BM25 search that prunes candidates using score upper bounds from Bloom signatures.

1. Compute an upper bound on each document's score from weighted sums of signature slices.
2. Score the documents with the highest bounds from their text. The k-th best score becomes the query's threshold.
3. Prune documents whose bound is below the threshold, as they cannot be in the top k. Score and rank the rest.

Queries are broadcast in blocks of bounded size, so the index is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    floor,
    lit,
    ln,
    row_number,
    size,
    struct,
)

from pollweave.execution import checkpoint, collect_table, observed_checkpoint
from pollweave.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from pollweave.llm.corpus import select_unique_texts, map_text_batches
from pollweave.llm.sieve import sparse_join
from pollweave.llm.signatures import (
    FREQUENCY_STEPS,
    SignatureBlock,
    SignatureIndex,
    TermCounts,
    compute_probe_hashes,
)
from pollweave.operators.joins import lookup_join
from pollweave.operators.ordering import with_running_totals

_RESULT_SCHEMA = "item_id long, rank int, doc_id long, score long"
# Candidates scored per requested result to set the threshold. Higher values tighten it without changing the results.
_CANDIDATES_PER_RESULT = 4
_TERM_BATCH_SIZE = 64


@dataclass(frozen=True)
class Bm25:
    """Integer BM25 parameters, so scores do not depend on summation order. ``k1`` is in tenths and ``b`` in percent.

    A term's weight is ``floor(1000 * ln((2N + 2) / (2 * df + 1)))``. A document with n terms has the length norm
    ``m = 100 - b + b * n * N div L``. Each distinct query term adds its weight times
    ``10^9 * tf div (1000 * tf + k1 * m)`` to the score.
    """

    k1: int = 8
    b: int = 90

    def __post_init__(self) -> None:
        if self.k1 < 0 or not 0 <= self.b <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie between 0 and 100"
            )


class _QueryBlock(NamedTuple):
    """A block of queries. The terms and weights of query ``i`` are in the slice ``offsets[i]:offsets[i + 1]``."""

    item_ids: np.ndarray
    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    scoring: Bm25
    n_documents: int
    n_terms: int

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """Return ``k1 * m`` for each document. Uses Python ints because the intermediate product can overflow int64."""
        relative_lengths = (
            lengths.astype(object) * (self.scoring.b * self.n_documents) // self.n_terms
        )
        return self.scoring.k1 * (
            100 - self.scoring.b + relative_lengths.astype(np.int64)
        )


def search(
    index: SignatureIndex,
    queries: DataFrame,
    top: int = 10,
    scoring: Bm25 = Bm25(),
    block_terms: int = 200_000,
) -> DataFrame:
    """Return the ``top`` documents with a positive ``score`` for each ``item_id``, using its full ``text`` as the query.

    ``rank`` starts at 1 and ties are broken by ascending ``doc_id``. A null or empty query, or an empty index, returns
    no results. Queries with a null id are dropped, duplicate ids keep the maximum text, and other columns are ignored.
    Each block holds ``block_terms`` terms plus the remainder of its last query. The index is scanned twice per block.
    """
    if top < 1:
        raise ValueError("top must be at least 1")
    spark = queries.sparkSession
    weighted_df, num_blocks = _build_weighted_queries(index, queries, block_terms)
    results_df = spark.createDataFrame([], _RESULT_SCHEMA).limit(0)
    for block_id in range(num_blocks):
        query_table = collect_table(
            weighted_df.filter(col("block") == block_id),
            "queries in a block",
            block_terms,
        )
        if query_table.num_rows:
            terms, weights = (
                column.to_numpy()
                for column in pc.list_flatten(query_table["terms"]).flatten()
            )
            ids_and_offsets = query_table["item_id"].to_numpy(), lengths_to_offsets(
                pc.list_value_length(query_table["terms"]).to_numpy()
            )
            block = _QueryBlock(
                *ids_and_offsets,
                terms.view(np.uint64),
                weights,
                scoring,
                index.n_documents,
                index.n_terms,
            )
            broadcast_block = spark.sparkContext.broadcast(block)
            results_df = results_df.union(
                checkpoint(_search_block(index, broadcast_block, top))
            )
            broadcast_block.unpersist()
    return results_df


def _build_weighted_queries(
    index: SignatureIndex, queries: DataFrame, block_terms: int
) -> tuple[DataFrame, int]:
    """Return each query's ``block`` and its indexed ``terms`` with positive weight, along with the number of blocks."""
    query_terms_df = checkpoint(
        map_text_batches(
            select_unique_texts(queries, "item_id"),
            _extract_query_terms,
            "item_id long, term long",
        )
    )
    indexed_terms_df = lookup_join(
        index.vocabulary,
        query_terms_df.select("term").distinct(),
        ["term"],
        "left_semi",
    )
    idf_weight = floor(
        1000 * ln(lit(2.0 * index.n_documents + 2) / (2 * col("holders") + 1))
    ).alias("weight")
    weighted_df = lookup_join(
        query_terms_df,
        indexed_terms_df.select("term", idf_weight).filter("weight > 0"),
        ["term"],
        "inner",
    )
    grouped_df = weighted_df.groupBy("item_id").agg(
        collect_list(struct("term", "weight")).alias("terms")
    )
    running_totals_df = with_running_totals(
        grouped_df, [], ["item_id"], {"through": size("terms")}
    )
    assigned_df = running_totals_df.selectExpr(
        "item_id", "terms", f"(through - size(terms)) div {block_terms} AS block"
    )
    checkpointed_df, metrics = observed_checkpoint(
        assigned_df, blocks=F.max("block") + 1
    )
    return checkpointed_df, metrics["blocks"] or 0


def _extract_query_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    term_counts = TermCounts.of(batch["text"])
    item_ids = np.repeat(batch["item_id"].to_numpy(), np.diff(term_counts.offsets))
    return pa.record_batch(
        {"item_id": item_ids, "term": term_counts.terms.view(np.int64)}
    )


def _search_block(
    index: SignatureIndex, block: Broadcast[_QueryBlock], top: int
) -> DataFrame:
    def score_and_rank(candidates_df: DataFrame) -> DataFrame:
        texts_df = sparse_join(index.texts, candidates_df, ["doc_id"], "inner")
        return _top_k_per_query(
            map_text_batches(
                texts_df,
                partial(_scores, block),
                "query int, item_id long, doc_id long, score long",
            ),
            top,
        )

    num_candidates = _CANDIDATES_PER_RESULT * top
    top_bounds_df = index.blocks.mapInArrow(
        partial(_select_top_candidates, block, num_candidates),
        "query int, doc_id long, score long",
    )
    first_pass_df = score_and_rank(
        _top_k_per_query(top_bounds_df, num_candidates)
        .groupBy("doc_id")
        .agg(collect_list("query").alias("queries"))
    )

    thresholds = np.ones(len(block.value.item_ids), np.int64)
    kth_results = collect_table(
        first_pass_df.filter(col("rank") == top), "thresholds", len(thresholds)
    )
    thresholds[kth_results["query"].to_numpy()] = kth_results["score"].to_numpy()
    final_candidates_df = index.blocks.mapInArrow(
        partial(_filter_candidates_by_threshold, block, thresholds),
        "doc_id long, queries array<int>",
    )
    return score_and_rank(final_candidates_df).select(
        "item_id", "rank", "doc_id", "score"
    )


def _top_k_per_query(scored_df: DataFrame, count: int) -> DataFrame:
    """Keep the top ``count`` positive scores per query. Spark also applies the limit per task before the shuffle."""
    rank_window = Window.partitionBy("query").orderBy(desc("score"), "doc_id")
    return (
        scored_df.filter("score > 0")
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= count)
    )


def _saturate_term_frequencies(
    term_frequencies: np.ndarray, length_norm: np.ndarray
) -> np.ndarray:
    return (
        10**9 * term_frequencies // np.maximum(1000 * term_frequencies + length_norm, 1)
    )


def _iter_score_upper_bounds(
    queries: _QueryBlock, blocks: Iterator[SignatureBlock]
) -> Iterator[tuple[np.ndarray, Iterator[np.ndarray]]]:
    """Yield each signature block's document ids with an iterator of their score upper bounds, one array per query.

    A term that may reach a frequency step is assumed to have the highest possible frequency below the next step.
    """
    term_probes = compute_probe_hashes(
        queries.terms, np.arange(len(FREQUENCY_STEPS))[:, None]
    )
    # Each sum covers at most _TERM_BATCH_SIZE weights, few enough to be exact in float32.
    weights = queries.weights.astype(np.float32)
    offsets = queries.offsets.tolist()

    def iter_query_bounds(block: SignatureBlock) -> Iterator[np.ndarray]:
        max_frequencies = np.minimum(
            np.append(FREQUENCY_STEPS[1:] - 1, block.lengths.max())[:, None],
            block.lengths,
        )
        step_gains = np.diff(
            _saturate_term_frequencies(max_frequencies, queries.damping(block.lengths)),
            axis=0,
            prepend=0,
        )
        for start, end in zip(offsets, offsets[1:]):
            term_slices = (
                slice(i, min(i + _TERM_BATCH_SIZE, end))
                for i in range(start, end, _TERM_BATCH_SIZE)
            )
            weight_sums = sum(
                (
                    weights[term_slice] @ block.may_reach(term_probes[..., term_slice])
                ).astype(np.int64)
                for term_slice in term_slices
            )
            yield (weight_sums * step_gains).sum(axis=0)

    return ((block.doc_ids, iter_query_bounds(block)) for block in blocks)


def _select_top_candidates(
    block: Broadcast[_QueryBlock], count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    top_bounds, top_ids = np.zeros((2, len(block.value.item_ids), count), np.int64)
    for doc_ids, bounds_per_query in _iter_score_upper_bounds(
        block.value, SignatureBlock.all_of(batches)
    ):
        for query, bounds in enumerate(bounds_per_query):
            if len(candidate_rows := np.flatnonzero(bounds > top_bounds[query, 0])):
                merged_bounds = np.append(top_bounds[query], bounds[candidate_rows])
                merged_ids = np.append(top_ids[query], doc_ids[candidate_rows])
                top_indices = np.argsort(merged_bounds)[-count:]
                top_bounds[query], top_ids[query] = (
                    merged_bounds[top_indices],
                    merged_ids[top_indices],
                )
    query_indices, positions = top_bounds.nonzero()
    columns = {
        "query": query_indices.astype(np.int32),
        "doc_id": top_ids[query_indices, positions],
        "score": top_bounds[query_indices, positions],
    }
    yield pa.record_batch(columns)


def _filter_candidates_by_threshold(
    block: Broadcast[_QueryBlock],
    thresholds: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per candidate document, listing the ``queries`` whose threshold its upper bound reaches."""
    for doc_ids, bounds_per_query in _iter_score_upper_bounds(
        block.value, SignatureBlock.all_of(batches)
    ):
        rows_per_query = [
            np.flatnonzero(bounds >= threshold).astype(np.int32)
            for bounds, threshold in zip(bounds_per_query, thresholds)
        ]
        rows = np.concatenate(rows_per_query)
        query_indices = np.repeat(
            np.arange(len(rows_per_query), dtype=np.int32),
            list(map(len, rows_per_query)),
        )
        order = np.argsort(rows, kind="stable")
        group_offsets = run_offsets(rows[order])
        query_lists = pa.ListArray.from_arrays(group_offsets, query_indices[order])
        yield pa.record_batch(
            {"doc_id": doc_ids[rows[order[group_offsets[:-1]]]], "queries": query_lists}
        )


def _scores(block: Broadcast[_QueryBlock], batch: pa.RecordBatch) -> pa.RecordBatch:
    """Compute the exact BM25 score of each document for each of its candidate ``queries``."""
    queries = block.value
    term_counts = TermCounts.of(batch["text"])
    query_lengths = np.diff(queries.offsets)
    scores = []
    for row, (doc_queries, length_norm) in enumerate(
        zip(batch["queries"], queries.damping(term_counts.lengths))
    ):
        doc_slice = slice(*term_counts.offsets[row : row + 2])
        query_indices = doc_queries.values.to_numpy()
        term_indices = concat_ranges(
            queries.offsets[query_indices], query_lengths[query_indices]
        )
        positions = np.minimum(
            np.searchsorted(term_counts.terms[doc_slice], queries.terms[term_indices]),
            doc_slice.stop - doc_slice.start - 1,
        )
        term_frequencies = np.where(
            term_counts.terms[doc_slice][positions] == queries.terms[term_indices],
            term_counts.counts[doc_slice][positions],
            0,
        )
        term_scores = queries.weights[term_indices] * _saturate_term_frequencies(
            term_frequencies, length_norm
        )
        scores.append(
            np.add.reduceat(
                term_scores, lengths_to_offsets(query_lengths[query_indices])[:-1]
            )
        )
    query_indices = pc.list_flatten(batch["queries"])
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), list(map(len, scores)))
    key_columns = {
        "query": query_indices,
        "item_id": queries.item_ids[query_indices.to_numpy()],
        "doc_id": doc_ids,
    }
    return pa.record_batch({**key_columns, "score": np.concatenate(scores)})
