"""Run the Viterbi algorithm on all chunks of a sequence in parallel, using rank convergence (Maleki et al., 2014).

1. Each chunk runs a backward pass from a speculative cost vector, as if a conversation ended with that chunk.
2. Fix-up passes rerun the chunks from the boundary vectors that chunks output, each only until it differs from the
   speculative run by a constant. They stop when no new vector is found.
3. Stitching propagates the boundary vectors from the last chunk to the first, giving each its true backward costs.
4. Those costs drive the forward trace, whose states are stitched in the same way.

Some runs of turns never converge, such as those with a single role. Rerunning each chunk only from its neighbour's
vector would then take one pass per chunk. Instead, each pass tries every new vector on every chunk: integer costs
allow only a few dozen distinct vectors, regardless of the data.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    flatten,
    from_json,
    lit,
    sort_array,
    to_json,
    transform,
)

from pollweave.execution import checkpoint, observed_checkpoint
from pollweave.llm import turn_lattice as lattice
from pollweave.llm.turn_lattice import END, STATES, EditCosts, CostVector
from pollweave.operators.scans import with_entry_state
from pollweave.shipping import ship_package_to_executors

_ROLES = pa.list_(pa.string())
_INTEGERS = pa.list_(pa.int32())
_DECISIONS_SCHEMA = pa.schema(
    {
        "place": pa.int64(),
        "before": _ROLES,
        "letter": pa.string(),
        "new_role": pa.string(),
        "after": _ROLES,
    }
)


def find_min_cost_edits(
    symbols: DataFrame, costs: EditCosts, chunk_rows: int
) -> DataFrame:
    """Return each turn's edit code (``letter``) and ``new_role``, if any, given rows of ``place`` and ``symbol``.

    ``before`` and ``after`` are the roles inserted around the turn. An ``END`` symbol shares the ``place`` of its
    conversation's last row.
    """
    ship_package_to_executors(symbols.sparkSession)
    sorted_steps = sort_array(
        collect_list(F.struct("place", col("symbol").cast("byte").alias("symbol")))
    )
    chunks = symbols.groupBy(expr(f"place div {chunk_rows} AS chunk")).agg(
        sorted_steps.alias("steps")
    )
    chunks = chunks.selectExpr(
        "chunk", "steps.place AS places", "steps.symbol AS symbols"
    )
    chunks, start_vectors, num_chunks = _run_until_converged(chunks, costs)

    def compute_cost_vectors(
        symbols: list[int], speculative_run: bytes, start_index: int
    ) -> list[CostVector]:
        return lattice.rerun_backward_pass(
            costs, symbols, _unpack_vectors(speculative_run), start_vectors[start_index]
        )

    def compute_exit_states(
        symbols: list[int], speculative_run: bytes, start_index: int
    ) -> list[int]:
        vectors = compute_cost_vectors(symbols, speculative_run, start_index)
        return [
            lattice.trace_best_path(costs, symbols, vectors, state)[-1].state
            for state in STATES
        ]

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (
                positions,
                symbols,
                speculative_run,
                start_index,
                entry_state,
            ) in _iter_chunks(*batch.columns):
                moves = lattice.trace_best_path(
                    costs,
                    symbols,
                    compute_cost_vectors(symbols, speculative_run, start_index),
                    entry_state,
                )
                yield _build_decision_batch(positions, symbols, moves)

    vectors_literal = from_json(
        lit(str(list(map(list, start_vectors)))), "array<array<int>>"
    )
    vector_indices = transform(
        "handed", lambda vector: array_position(vectors_literal, vector).cast("int") - 1
    )
    reversed_chunks = chunks.select(
        (num_chunks - 1 - col("chunk")).alias("block"), vector_indices.alias("effect")
    )
    start_indices = with_entry_state(
        reversed_chunks, [], num_chunks, len(start_vectors)
    )
    start_indices = start_indices.selectExpr(
        f"{num_chunks - 1}L - block AS chunk", "entry AS given"
    )
    exit_states = _make_chunk_udf(compute_exit_states, _INTEGERS, "array<int>")(
        "symbols", "guessed", "given"
    )
    stitched = checkpoint(
        chunks.drop("handed")
        .join(start_indices, "chunk")
        .withColumn("effect", exit_states)
    )

    entry_states = with_entry_state(
        stitched.selectExpr("chunk AS block", "effect"), [], num_chunks, len(STATES)
    )
    resolved = stitched.join(
        entry_states.selectExpr("block AS chunk", "entry"), "chunk"
    )
    schema = "place long, before array<string>, letter string, new_role string, after array<string>"
    return resolved.select("places", "symbols", "guessed", "given", "entry").mapInArrow(
        decode_batches, schema
    )


def _run_until_converged(
    chunks: DataFrame, costs: EditCosts
) -> tuple[DataFrame, list[CostVector], int]:
    """Add each chunk's speculative run (``guessed``) and its boundary vector for each start vector (``handed``).

    Also returns the start vectors that were tried and an exclusive upper bound on the chunk index.
    """
    initial_vector = lattice.final_cost_vector(costs)

    def run_speculative_pass(symbols: list[int]) -> bytes:
        return np.array(
            lattice.backward_pass(costs, symbols, initial_vector), np.int32
        ).tobytes()

    def run_fixup_pass(
        starts: list[CostVector], symbols: list[int], speculative_run: bytes
    ) -> list[CostVector]:
        vectors = _unpack_vectors(speculative_run)
        return [
            lattice.rerun_backward_pass(costs, symbols, vectors, start)[0]
            for start in starts
        ]

    speculative_run = _make_chunk_udf(run_speculative_pass, pa.binary(), "binary")(
        "symbols"
    )
    chunks = chunks.withColumns(
        {"guessed": speculative_run, "handed": array().cast("array<array<int>>")}
    )
    start_vectors, new_vectors = [], [initial_vector]
    while new_vectors:
        boundary_vectors = _make_chunk_udf(
            partial(run_fixup_pass, new_vectors),
            pa.list_(_INTEGERS),
            "array<array<int>>",
        )("symbols", "guessed")
        distinct_vectors = array_distinct(
            flatten(collect_set(sort_array(array_distinct("handed"))))
        )
        chunks, metrics = observed_checkpoint(
            chunks.withColumn("handed", concat("handed", boundary_vectors)),
            handed=to_json(distinct_vectors),
            last=F.max("chunk"),
        )
        start_vectors += new_vectors
        new_vectors = sorted(
            set(map(tuple, json.loads(metrics["handed"]))) - set(start_vectors)
        )
    return chunks, start_vectors, (metrics["last"] or 0) + 1


def _make_chunk_udf(
    func: Callable, arrow_type: pa.DataType, spark_type: str
) -> Callable[..., Column]:
    def map_chunks(*columns: pa.Array) -> pa.Array:
        return pa.array([func(*chunk) for chunk in _iter_chunks(*columns)], arrow_type)

    return arrow_udf(map_chunks, spark_type)


def _iter_chunks(*columns: pa.Array) -> Iterator[list]:
    """Lazily convert each chunk in a batch to a list of Python values."""
    return ([value.as_py() for value in row] for row in zip(*columns))


def _unpack_vectors(packed: bytes) -> list[CostVector]:
    return list(struct.iter_unpack(f"{len(STATES)}i", packed))


def _build_decision_batch(
    positions: list[int], symbols: list[int], moves: list[lattice.Move]
) -> pa.RecordBatch:
    rows = {position: {"place": position} for position in positions}
    for position, symbol, move in zip(positions, symbols, moves):
        if symbol == END:
            rows[position]["after"] = move.inserted
        else:
            rows[position] |= {
                "before": move.inserted,
                "letter": move.letters[-1],
                "new_role": move.new_role,
            }
    return pa.RecordBatch.from_pylist(list(rows.values()), _DECISIONS_SCHEMA)
