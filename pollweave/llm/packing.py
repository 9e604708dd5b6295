"""Pack documents into training sequences by best-fit decreasing, with a provable bound on the optimality gap.

Pieces are hashed into partitions of bounded size. Each partition is packed and compared with a lower bound from dual
feasible functions (Fekete and Schepers, 2001). A partition that meets its bound is optimal and final. The others keep
their full sequences, and the remaining sequences are reshuffled and repacked.
"""

from __future__ import annotations

import logging
import math
from bisect import bisect_left, insort
from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, lit, pmod, struct, xxhash64

from pollweave.execution import checkpoint
from pollweave.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from pollweave.llm.corpus import select_unique_texts, map_text_batches
from pollweave.llm.encoding import load_encoder
from pollweave.shipping import ship_package_to_executors

log = logging.getLogger(__name__)

PLACEMENT_COLUMNS = ("partition", "sequence_id", "offset", "filled", "gap")
# A sequence id has its index in the low bits and its partition id, which keeps increasing across rounds, in the high bits.
_SEQUENCE_BITS = 24
_DUAL_FEASIBLE_PARAMS = range(1, 21)


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int,
    cached_words: int | None = None,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split into pieces of ``capacity`` tokens, with the remainder first.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``, as unsigned little-endian integers of ``id_bytes``
    each. Using two bytes halves the data size, but raises an error if an id does not fit. A null or empty text yields
    only the end id, and empty input returns no rows. Rows with a null id are dropped, duplicate ids keep the greatest
    text, and other columns are ignored. ``cached_words`` limits the size of each worker's word-to-ids cache.
    """

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = load_encoder(tokenizer_file, cached_words).encode(
            batch["text"], end_id
        )
        extra_pieces, first_piece_last_index = np.divmod(np.diff(offsets) - 1, capacity)
        piece = concat_ranges(0, extra_pieces + 1)
        end = np.repeat(first_piece_last_index + 1, extra_pieces + 1) + piece * capacity
        length = np.minimum(end, capacity)
        key_columns = {
            "doc_id": np.repeat(batch["doc_id"].to_numpy(), extra_pieces + 1),
            "piece": piece.astype(np.int32),
        }
        if int(ids.max()) >> 8 * id_bytes:
            raise ValueError(f"the id {ids.max()} does not fit into {id_bytes} bytes")
        binary_ids = to_binary_array(
            ids.astype(f"<u{id_bytes}", copy=False), lengths_to_offsets(length)
        )
        return pa.record_batch(
            {**key_columns, "start": end - length, "length": length, "ids": binary_ids}
        )

    return map_text_batches(
        select_unique_texts(documents),
        tokenize_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(pieces: DataFrame, capacity: int, partition_pieces: int = 20_000) -> DataFrame:
    """Bin-pack pieces, keyed by ``doc_id`` and ``piece`` and with a ``length`` from 1 to ``capacity``, into sequences.

    Adds or replaces ``sequence_id``, the ``offset`` in that sequence, the sequence's ``filled`` length, the ``partition``
    that packed it and that partition's ``gap``: its sequence count above the lower bound, 0 if proven optimal.
    Repacking continues until no gap remains or a round saves no sequences; no round makes the packing worse. Ties are
    broken by ``doc_id`` and ``piece``, and empty input returns no rows. Other columns are carried through every shuffle,
    so drop the token ids first and join them back with :func:`assemble_sequences`.
    """
    ship_package_to_executors(pieces.sparkSession)
    wrapped = pieces.drop(*PLACEMENT_COLUMNS).select(
        "doc_id", "piece", "length", struct("*").alias("row")
    )
    pending = checkpoint(
        wrapped.withColumns(dict.fromkeys(PLACEMENT_COLUMNS, lit(None).cast("long")))
    )
    num_pending = pending.count()
    shuffle_key = xxhash64("doc_id", "piece")
    prev_num_sequences = math.inf
    finished = []
    needs_repack = (col("gap") > 0) & (col("filled") < capacity)
    starts_sequence = col("offset") == 0
    partition_offset = 0

    while True:
        num_partitions = max(1, math.ceil(num_pending / partition_pieces))
        partitioned = pending.withColumn(
            "partition", pmod(shuffle_key, lit(num_partitions)) + partition_offset
        )
        partition_offset += num_partitions
        grouped = partitioned.groupBy("partition")
        packed = checkpoint(
            grouped.applyInArrow(
                lambda rows: _pack_partition(rows, capacity), partitioned.schema
            )
        )
        counts = packed.agg(
            count_if(starts_sequence),
            count_if(needs_repack),
            count_if(starts_sequence & needs_repack),
        ).first()
        num_sequences, num_pending, num_open_sequences = counts
        log.info(
            "%d partitions made %d sequences, of which %d may be improved",
            num_partitions,
            num_sequences,
            num_open_sequences,
        )
        if (
            num_pending == 0
            or num_partitions == 1
            or num_sequences == prev_num_sequences
        ):
            break
        # Finished rows belong to an optimal partition or to full sequences, whose count cannot be reduced.
        finished.append(
            packed.filter(~needs_repack).withColumn("gap", lit(0).cast("long"))
        )
        pending = packed.filter(needs_repack)
        shuffle_key = xxhash64("sequence_id")
        prev_num_sequences = num_open_sequences
    return reduce(DataFrame.unionByName, finished, packed).select(
        "row.*", *PLACEMENT_COLUMNS
    )


def assemble_sequences(pieces: DataFrame, placements: DataFrame) -> DataFrame:
    """Return the concatenated ``ids`` of each ``sequence_id``, with the ``doc_ids`` and ``offsets`` of its pieces."""
    join_keys = ["doc_id", "piece"]
    # A sequence's pieces are spread across partitions, so partial aggregation before the shuffle would only cost memory.
    positions = placements.select(*join_keys, "sequence_id", "offset").hint("merge")
    joined = (
        pieces.select(*join_keys, "ids")
        .join(positions, join_keys)
        .repartition("sequence_id")
    )
    parts = joined.groupBy("sequence_id").agg(
        expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts")
    )
    ids_expr = (
        "aggregate(parts.ids, X'', (joined, part) -> concat(joined, part)) AS ids"
    )
    return parts.selectExpr(
        "sequence_id", ids_expr, "parts.doc_id AS doc_ids", "parts.offset AS offsets"
    )


def sequence_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of sequences in any packing.

    A dual feasible function maps lengths so that any pieces that fit in a sequence still do; the mapped total then
    bounds the count. This tries the identity and staircase functions, each composed with every threshold rounding,
    which discards pieces below the threshold and gives a whole sequence to those that leave less than it free.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    thresholds = np.arange(capacity // 2 + 1)
    num_large = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    steps = (np.divmod(sizes * (k + 1), capacity) for k in _DUAL_FEASIBLE_PARAMS)
    staircases = [
        np.where(remainder == 0, sizes * k, step * capacity)
        for k, (step, remainder) in zip(_DUAL_FEASIBLE_PARAMS, steps)
    ]
    best_bound = 0
    for mapped in [sizes, *staircases]:
        prefix_sums = lengths_to_offsets(counts * mapped)
        totals = (
            num_large * mapped[capacity]
            + prefix_sums[capacity - thresholds + 1]
            - prefix_sums[thresholds]
        )
        best_bound = max(best_bound, int(-(-totals.max() // mapped[capacity])))
    return best_bound


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each piece, in order, to the fullest sequence it fits in, and return the sequence indices."""
    free_spaces: list[int] = []
    sequences_by_space: dict[int, list[int]] = defaultdict(list)
    assignments, num_sequences = [], 0
    for length in lengths.tolist():
        if (index := bisect_left(free_spaces, length)) == len(free_spaces):
            sequence = num_sequences
            space = capacity
            num_sequences = num_sequences + 1
        else:
            space = free_spaces[index]
            sequence = sequences_by_space[space].pop()
            if not sequences_by_space[space]:
                del free_spaces[index]
        if not sequences_by_space[space - length]:
            insort(free_spaces, space - length)
        sequences_by_space[space - length].append(sequence)
        assignments.append(sequence)
    return np.array(assignments, np.int64)


def _pack_partition(pieces: pa.Table, capacity: int) -> pa.Table:
    pieces = pieces.sort_by(
        [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
    )
    lengths = pieces["length"].to_numpy()
    if not 1 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    sequences = best_fit(lengths, capacity)
    if pieces["sequence_id"].null_count == 0:
        _, prev_sequences = np.unique(
            pieces["sequence_id"].to_numpy(), return_inverse=True
        )
        sequences = min(sequences, prev_sequences, key=np.max)

    filled = np.bincount(sequences, lengths).astype(np.int64)
    order = np.argsort(sequences, kind="stable")
    pieces, sequences = pieces.take(order), sequences[order]
    placement = {
        "sequence_id": pieces["partition"].to_numpy() << _SEQUENCE_BITS | sequences,
        "offset": lengths_to_offsets(lengths[order])[:-1]
        - lengths_to_offsets(filled)[sequences],
        "filled": filled[sequences],
        "gap": np.full(
            len(pieces), len(filled) - sequence_count_lower_bound(lengths, capacity)
        ),
    }
    return pa.table(
        {name: placement.get(name, pieces[name]) for name in pieces.column_names}
    )
