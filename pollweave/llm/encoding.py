"""Encode text as token ids with the ``tokenizers`` library, caching each distinct word's ids per worker."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer

from pollweave.llm.arrays import IntHashMap, lengths_to_offsets, concat_ranges
from pollweave.llm.words import hash_spans, get_text_bytes

ID_TYPE = np.dtype("<u4")
# About 130 MB per worker in total. The cache is cleared when either limit is exceeded.
MAX_CACHED_WORDS = 2_000_000
MAX_CACHED_IDS = 16_000_000

# Delimits words within a single tokenizer call. No word can contain it, since its space starts a new word.
_SEPARATOR = "\x7f \x7f"
_WORDS_PER_CALL = 256
# Lookup table for the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAYBE_WHITESPACE_BYTES = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])
_PROBE_TEXTS = [
    "It's  a test,\n\n of 12 345 words:\r\n\tÉté\u00a0 \u2003 naïve. \n",
    " x\ny ",
    "a.\n\nb in the end",
]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder`` (default ``$TOKENIZER_DIR``). It must also exist on executors."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def load_encoder(path: str, cached_words: int | None = None) -> TextEncoder:
    """Return this worker's encoder for a tokenizer file, reusing its word cache across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(path, cached_words)


class TextEncoder:
    """Caching equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A word spans its leading whitespace through its last visible character. Most tokenizers never merge across word
    boundaries, so a text's ids are the concatenated ids of its words. If the probe texts show otherwise, the encoder
    falls back to tokenizing whole texts. ``cached_words`` (default ``MAX_CACHED_WORDS``) trades memory for speed and
    does not affect the output.
    """

    def __init__(self, path: str, cached_words: int | None = None):
        self._cached_words = cached_words
        self._tokenizer = _load_plain_tokenizer(path)
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1
        expected, _ = self._from_library(_PROBE_TEXTS)
        self._tokenizer.add_special_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._forget()
        self._word_by_word = np.array_equal(
            self._from_words(pa.array(_PROBE_TEXTS))[0], expected
        )
        if not self._word_by_word:
            self._tokenizer = _load_plain_tokenizer(path)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` appended to each text, and the offsets of the texts."""
        ids, offsets = (
            self._from_words(texts)
            if self._word_by_word
            else self._from_library(texts.to_pylist())
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _from_library(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        rows = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(rows), ID_TYPE), lengths_to_offsets(
            [len(row) for row in rows]
        )

    def _forget(self) -> None:
        # Each cache entry packs a word's offset in the id pool into the high 32 bits and its id count into the low 32.
        self._entries, self._pool, self._pooled = (
            IntHashMap(),
            np.empty(MAX_CACHED_IDS, ID_TYPE),
            0,
        )

    def _from_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if (
            len(self._entries) > (self._cached_words or MAX_CACHED_WORDS)
            or self._pooled > MAX_CACHED_IDS
        ):
            self._forget()
        data, offsets = get_text_bytes(texts)
        bounds = _word_boundaries(data, offsets)
        keys = hash_spans(data, bounds[:-1], bounds[1:]).view(np.int64)
        entries = self._entries.get(keys)
        if len(misses := np.flatnonzero(entries == IntHashMap.ABSENT)):
            new_keys, first, inverse = np.unique(
                keys[misses], return_index=True, return_inverse=True
            )
            content = data.tobytes()
            spans = zip(
                bounds[misses[first]].tolist(), bounds[misses[first] + 1].tolist()
            )
            new_entries = self._learn([content[start:end] for start, end in spans])
            self._entries.add(new_keys, new_entries)
            entries[misses] = new_entries[inverse]
        counts = entries & 0xFFFFFFFF
        return (
            self._pool.take(concat_ranges(entries >> 32, counts)),
            lengths_to_offsets(counts)[np.searchsorted(bounds, offsets)],
        )

    def _learn(self, words: list[bytes]) -> np.ndarray:
        """Tokenize uncached words, append their ids to the pool, and return their cache entries."""
        chunks = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        ids, _ = self._from_library(
            [_SEPARATOR.encode().join(chunk).decode() + _SEPARATOR for chunk in chunks]
        )
        is_separator = ids == self._tokenizer.token_to_id(_SEPARATOR)
        counts = np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        pool_offsets = self._pooled + lengths_to_offsets(counts)
        self._pooled = int(pool_offsets[-1])
        if self._pooled > len(self._pool):
            self._pool = np.pad(self._pool, (0, self._pooled - len(self._pool)))
        self._pool[pool_offsets[0] : self._pooled] = ids[~is_separator]
        return pool_offsets[:-1] << 32 | counts


def _load_plain_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of each space or line feed that follows a non-whitespace character."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[after_multibyte] = ~_MAYBE_WHITESPACE_BYTES[data[after_multibyte - 2]]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
