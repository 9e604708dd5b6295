"""Aggregate planned repairs per conversation from sorted record batches.

Counting is vectorized, and each conversation's text is hashed directly from the Arrow buffer. Python therefore loops
once per conversation per batch rather than once per row, which matters for conversations with millions of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")


class _ConversationAudit:
    """Accumulates the counts, edits and text digest of one conversation."""

    def __init__(self, conv_id: Any):
        self.conv_id = conv_id
        self._counts = 0
        self._edits = bytearray()
        self._digest = hashlib.sha256()
        self._begun = False

    def add(self, counts: np.ndarray, edits: memoryview, lines: memoryview) -> None:
        """Accumulate a segment of rows. Each line has a leading newline; the conversation's first one is stripped."""
        self._counts += counts
        self._edits += edits
        self._digest.update(lines if self._begun else lines[1:])
        self._begun |= len(lines) > 0

    def row(self) -> tuple:
        return (
            self.conv_id,
            *self._counts.tolist(),
            self._edits.decode(),
            self._digest.hexdigest(),
        )


def audits(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one ``schema`` row per conversation.

    An input row that has only a ``conv_id`` must be the first row of its conversation.
    """

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(zip(*rows)), schema=schema)

    current_audit = last_row = None
    for batch in filter(len, batches):
        runs = pc.run_end_encode(batch["conv_id"])
        conv_ids = runs.values.to_pylist()
        bounds = np.append(0, runs.run_ends.to_numpy())
        same_conversation = np.ones(len(batch), bool)
        same_conversation[bounds[:-1]] = False
        same_conversation[0] = (
            current_audit is not None and current_audit.conv_id == conv_ids[0]
        )
        counts = np.add.reduceat(
            _compute_row_counts(batch, last_row or batch[:1], same_conversation),
            bounds[:-1],
        )

        completed_rows, last_row = [], batch[-1:]
        segments = zip(
            counts,
            _iter_concatenated_bytes(batch["edits"], bounds),
            _iter_concatenated_bytes(batch["lines"], bounds),
        )
        for conv_id, is_continuation, segment in zip(
            conv_ids, same_conversation[bounds[:-1]], segments
        ):
            if not is_continuation:
                completed_rows += [current_audit.row()] if current_audit else []
                current_audit = _ConversationAudit(conv_id)
            current_audit.add(*segment)
        if completed_rows:
            yield to_batch(completed_rows)
    if current_audit:
        yield to_batch([current_audit.row()])


def _compute_row_counts(
    batch: pa.RecordBatch, previous_row: pa.RecordBatch, same_conversation: np.ndarray
) -> np.ndarray:
    """Return each row's contribution to ``COUNT_COLUMNS``.

    ``same_conversation`` marks the rows that belong to the same conversation as the preceding row.
    """

    def lag(column: str) -> pa.Array:
        return pa.concat_arrays([previous_row[column], batch[column][:-1]])

    def to_int_array(values: pa.Array) -> np.ndarray:
        return values.cast(pa.int64()).fill_null(0).to_numpy()

    extra_copies = np.maximum(to_int_array(batch["copies"]) - 1, 0)
    blank, duplicate, truncated = (
        to_int_array(pc.equal(batch["fault"], name)) for name in COUNT_COLUMNS[1:4]
    )
    gaps = np.maximum(
        to_int_array(pc.subtract_checked(batch["turn"], lag("turn"))) - 1, 0
    )
    separator = pa.scalar("", batch["initial"].type)
    transitions = pc.binary_join_element_wise(
        lag("initial"), batch["initial"], separator
    )
    illegal = to_int_array(
        pc.and_not(
            transitions.is_valid(),
            pc.is_in(transitions, pa.array(_VALID_ROLE_TRANSITIONS)),
        )
    )
    fault_counts = (
        blank * (1 + extra_copies),
        duplicate + (1 - blank) * extra_copies,
        truncated,
    )
    return np.stack(
        [
            same_conversation * gaps,
            *fault_counts,
            same_conversation * illegal + extra_copies,
            to_int_array(batch["cost"]),
        ],
        axis=1,
    )


def _iter_concatenated_bytes(
    texts: pa.Array, bounds: np.ndarray
) -> Iterator[memoryview]:
    """Yield the concatenated bytes of the texts between each pair of consecutive bounds."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    offsets, data = (memoryview(buffer or b"") for buffer in binary.buffers()[1:])
    byte_bounds = np.frombuffer(offsets, np.int64, binary.offset + len(binary) + 1)[
        binary.offset + bounds
    ]
    return (data[start:end] for start, end in pairwise(byte_bounds.tolist()))
