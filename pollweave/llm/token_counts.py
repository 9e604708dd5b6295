"""Exact SentencePiece BPE token counts from a finite-state transducer, without materializing tokens.

The vocabulary is compiled into a deterministic transducer over characters, where each transition outputs the number of
tokens it finalizes. Texts are split into chunks that are processed in parallel. Each chunk yields a map from its
possible entry states to an exit state and token count, and a parallel prefix scan composes the maps.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from pollweave.llm.arrays import IntHashMap, lengths_to_offsets
from pollweave.llm.corpus import with_text_columns

CHUNK_CHARACTERS = 64
MAX_STATES = 400_000
MAX_TRANSITIONS = 1_800_000

_SPACE_MARKER = "\u2581"
# Sentinels for end of text and unknown characters of 1 to 4 bytes. Surrogates never occur in valid text or vocabularies.
_END = "\ud800"
_UNKNOWN = "\ud801\ud802\ud803\ud804"
_UTF8_WIDTH_STARTS = (0, 0x80, 0x800, 0x10000)
_START, _COUNT_BITS = 0, 16
_VALIDATION_TEXTS = [
    "  Two  spaces,\ttabs\r\nand 12345 ＷＩＤＥ ﬁne e\u0301 \U000f0000\U000f0001 <s> unbelievably [INST] ",
    " ",
]


def with_token_counts(documents: DataFrame, model_file: str) -> DataFrame:
    """Add or replace ``n_tokens``, the number of tokens ``SentencePieceProcessor.encode`` gives for each full ``text``.

    All rows are kept, and null or empty texts have 0 tokens. Only BPE models with byte fallback and no normalisation
    are accepted. The model file must exist at the same path on every executor. Empty input produces no rows.
    """
    load_transducer(model_file)

    def count_batch_tokens(texts: pa.Array) -> pa.StructArray:
        return pa.StructArray.from_arrays(
            [count_tokens(load_transducer(model_file), texts.to_pylist())], ["n_tokens"]
        )

    return with_text_columns(documents, count_batch_tokens, "n_tokens long")


@lru_cache(maxsize=1)
def load_transducer(model_file: str) -> CountingTransducer:
    """Load a model's transducer, cached per worker so that compiled transitions are reused across tasks."""
    model = SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    regular_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    transducer = CountingTransducer(
        {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in regular_ids
        }
    )
    if count_tokens(transducer, _VALIDATION_TEXTS).tolist() != [
        len(model.encode(text)) for text in _VALIDATION_TEXTS
    ]:
        raise ValueError(
            f"{model_file} is not a BPE model with byte fallback and without normalisation"
        )
    return transducer


class CountingTransducer:
    """A subsequential transducer from characters to token counts.

    A token sequence is the BPE encoding of its text if and only if each adjacent pair is the encoding of its own text
    (Berglund and van der Merwe, 2023). It is therefore enough to track one hypothesis per position where an unfinished
    token may start: the previous token, the characters read since, and the number of tokens up to that position not yet
    emitted. Each state is a set of hypotheses. The state space is finite but too large to enumerate, so transitions
    are compiled lazily.
    """

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._beginnings = {
            piece[:end] for piece in scores for end in range(1, len(piece))
        }
        self._pairs = {
            piece[pos : pos + 2] for piece in scores for pos in range(len(piece) - 1)
        }
        self._alphabet = [_END, *_UNKNOWN, *sorted({_SPACE_MARKER}.union(*scores))]
        # Intern strings to reduce the memory used by states.
        self._interned = {
            text: text for text in (*self._beginnings, *scores, *self._alphabet)
        }

        self._symbols = np.searchsorted(
            _UTF8_WIDTH_STARTS, np.arange(0x110000), side="right"
        ).astype(np.int32)
        self._symbols[[ord(character) for character in self._alphabet]] = np.arange(
            len(self._alphabet)
        )
        self._symbols[ord(" ")] = self._symbols[ord(_SPACE_MARKER)]
        self._joinable = np.zeros((len(self._alphabet),) * 2, bool)
        self._joinable[tuple(self.symbols("".join(self._pairs)).reshape(-1, 2).T)] = (
            True
        )
        self._encodes_as = lru_cache(maxsize=MAX_STATES // 2)(self._is_encoding)
        self._forget()

    def _forget(self) -> None:
        start_state = ("", "", 0)
        self._states, self._numbers, self._transitions = (
            [start_state],
            {start_state: _START},
            IntHashMap(),
        )

    def bound_memory(self) -> None:
        """Clear the compiled states and transitions if either exceeds its limit, invalidating existing state ids."""
        if len(self._states) > MAX_STATES or len(self._transitions) > MAX_TRANSITIONS:
            self._forget()

    def symbols(self, text: str) -> np.ndarray:
        return self._symbols.take(
            np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        )

    def resets_between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of symbol pairs not adjacent in any token, where the next state is the same as from the start."""
        return ~self._joinable[left, right]

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and the number of emitted tokens for each (state, symbol) pair."""
        keys = states * len(self._alphabet) + symbols
        transitions = self._transitions.get(keys)
        if len(missing := np.flatnonzero(transitions == IntHashMap.ABSENT)):
            new_keys, inverse = np.unique(keys[missing], return_inverse=True)
            compiled = np.array(
                [
                    self._compile(*divmod(key, len(self._alphabet)))
                    for key in new_keys.tolist()
                ]
            )
            self._transitions.add(new_keys, compiled)
            transitions[missing] = compiled[inverse]
        return transitions >> _COUNT_BITS, transitions & ((1 << _COUNT_BITS) - 1)

    def _compile(self, state: int, symbol: int) -> int:
        """Compile one transition. A state is a flat tuple of hypotheses, the last being that a token has just ended."""
        character = self._alphabet[symbol]
        flat_state = self._states[state]
        if character == _END:
            return _START << _COUNT_BITS | flat_state[-1]
        hypotheses, completed = [], None
        for prev_token, prefix, pending in zip(
            flat_state[::3], flat_state[1::3], flat_state[2::3]
        ):
            if (prefix := self._interned.get(prefix + character)) is None:
                continue
            if prev_token[-1:] + prefix[0] not in self._pairs:
                prev_token = ""
            if prefix in self._beginnings:
                hypotheses += prev_token, prefix, pending
            # Exactly one hypothesis completes a token here, so the last one needs no check.
            if not completed and (
                len(prefix) == 1
                or (prefix in self._scores and self._encodes_as(prev_token, prefix))
            ):
                completed = prefix, "", pending + self._cost(prefix)
        hypotheses += completed
        emitted = min(hypotheses[2::3])
        hypotheses[2::3] = [pending - emitted for pending in hypotheses[2::3]]
        state_id = self._numbers.setdefault(
            next_state := tuple(hypotheses), len(self._states)
        )
        if state_id == len(self._states):
            self._states.append(next_state)
        return state_id << _COUNT_BITS | emitted

    def _cost(self, token: str) -> int:
        """Return 1 for a vocabulary token, or one token per byte for an out-of-vocabulary character."""
        return (
            1
            if token in self._scores
            else _UNKNOWN.find(token) + 1 or len(token.encode())
        )

    def _is_encoding(self, before: str, token: str) -> bool:
        """Return whether BPE merges (by score, leftmost first) encode ``before + token`` as these same tokens."""
        parts, scores = list(before + token), self._scores
        while merges := [
            (scores[a + b], -pos)
            for pos, (a, b) in enumerate(pairwise(parts))
            if a + b in scores
        ]:
            pos = -max(merges)[1]
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return parts[-1] == token


def count_tokens(transducer: CountingTransducer, texts: list[str]) -> np.ndarray:
    """Return the number of tokens in each text."""
    transducer.bound_memory()
    # Prepend the model's leading space and pad to a chunk boundary with end markers, which reset to the start state.
    chunk_counts = [(len(text) + 1) // CHUNK_CHARACTERS + 1 for text in texts]
    padded = (
        (text and _SPACE_MARKER + text).ljust(n_chunks * CHUNK_CHARACTERS, _END)
        for text, n_chunks in zip(texts, chunk_counts)
    )
    chunks = np.ascontiguousarray(
        transducer.symbols("".join(padded)).reshape(-1, CHUNK_CHARACTERS).T
    )
    cumulative_counts = _compose_prefixes(*_build_state_maps(transducer, chunks))
    return np.diff(
        cumulative_counts[lengths_to_offsets(chunk_counts)[1:] - 1], prepend=0
    )


def _guess_exit_states(
    transducer: CountingTransducer, chunks: np.ndarray
) -> np.ndarray:
    """Return each chunk's exit state by running from its last reset. The result is speculative if it has no reset."""
    unresolved = np.arange(chunks.shape[1])
    suffix_steps = []
    for pos in range(len(chunks) - 1, -1, -1):
        suffix_steps.append((pos, unresolved))
        unresolved = unresolved[
            ~transducer.resets_between(
                chunks[pos - 1, unresolved], chunks[pos, unresolved]
            )
        ]
        if not len(unresolved):
            break
    states = np.full(chunks.shape[1], _START)
    for pos, active in reversed(suffix_steps):
        states[active], _ = transducer.step(states[active], chunks[pos, active])
    return states


def _build_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per chunk and entry state, the next chunk's entry state and the number of tokens emitted.

    Entry states are identified by their slot within the chunk. Each map covers the predicted entry state first, then
    every state the previous map can produce, so the actual entry state is always included.
    """
    n_chunks = chunks.shape[1]
    entry_states = np.concatenate([[_START], _guess_exit_states(transducer, chunks)])[
        :, None
    ]
    next_slots, emitted, slot_counts = (
        np.zeros_like(entry_states),
        np.zeros_like(entry_states),
        np.ones(n_chunks + 1, np.int64),
    )
    pending = np.arange(n_chunks)
    while len(pending):
        slots = slot_counts[pending] - 1
        states = entry_states[pending, slots]
        totals = np.zeros(len(pending), np.int64)
        for symbols in chunks.take(pending, axis=1):
            states, counts = transducer.step(states, symbols)
            totals += counts
        is_new_state = (entry_states[pending + 1] != states[:, None]).all(axis=1)
        extended_chunks = pending[is_new_state] + 1
        if slot_counts[extended_chunks].max(initial=0) == entry_states.shape[1]:
            entry_states = np.pad(entry_states, ((0, 0), (0, 1)), constant_values=-1)
            next_slots, emitted = (
                np.pad(table, ((0, 0), (0, 1))) for table in (next_slots, emitted)
            )
        entry_states[extended_chunks, slot_counts[extended_chunks]] = states[
            is_new_state
        ]
        slot_counts[extended_chunks] += 1
        next_slots[pending, slots] = (
            entry_states[pending + 1] == states[:, None]
        ).argmax(axis=1)
        emitted[pending, slots] = totals
        pending = extended_chunks[extended_chunks < n_chunks]
    return next_slots[:n_chunks], emitted[:n_chunks]


def _compose_prefixes(next_slots: np.ndarray, emitted: np.ndarray) -> np.ndarray:
    """Return the cumulative token count per chunk, using a Hillis-Steele scan that doubles each map's span per round."""
    span = 1
    while span < len(next_slots):
        intermediate_slots = next_slots[:-span].copy()
        emitted[span:] = emitted[:-span] + np.take_along_axis(
            emitted[span:], intermediate_slots, axis=1
        )
        next_slots[span:] = np.take_along_axis(
            next_slots[span:], intermediate_slots, axis=1
        )
        span *= 2
    return emitted[:, 0]
