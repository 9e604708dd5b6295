"""Tokenize Arrow string columns into hashed words and n-grams without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pollweave.llm.arrays import GOLDEN_RATIO_64, mix, lengths_to_offsets, concat_ranges

# Intermediate arrays are many times larger than the input text; this slice size keeps them in the CPU cache.
SLICE_BYTES = 1 << 20
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Code points of typographic, ideographic and full-width punctuation.
_PUNCTUATION_RANGES = (
    (0x2000, 0x203F),
    (0x3000, 0x303F),
    (0xFF01, 0xFF0F),
    (0xFF1A, 0xFF20),
)
# Code points of Thai and Lao, Burmese, Khmer, kana and Chinese characters.
_UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x0EFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
)


def get_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of a string array, which must not contain nulls."""
    _, offsets, data = texts.buffers()
    offset_dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, offset_dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_byte_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices that each cover about ``SLICE_BYTES`` of text, without splitting any value."""
    _, offsets = get_text_bytes(texts)
    start = 0
    while start < len(texts):
        end = min(
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES)), len(texts)
        )
        yield slice(start, end)
        start = end


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading eight bytes at a time."""
    uint64_view = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    lengths = ends - starts
    hashes = (
        mix(uint64_view[starts] & _BYTE_PREFIX_MASKS.take(lengths, mode="clip"))
        + lengths.view(np.uint64) * GOLDEN_RATIO_64
    )

    long_spans = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_spans] - 1) >> 3
    chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
    chunks = uint64_view[
        np.repeat(starts[long_spans], extra_chunk_counts) + chunk_offsets
    ]
    chunks &= _BYTE_PREFIX_MASKS.take(
        np.repeat(lengths[long_spans], extra_chunk_counts) - chunk_offsets, mode="clip"
    )
    hashes[long_spans] += np.add.reduceat(
        mix(chunks + chunk_offsets.view(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(extra_chunk_counts)[:-1],
    )
    return mix(hashes)


def _in_ranges(
    code_points: np.ndarray, ranges: tuple[tuple[int, int], ...]
) -> np.ndarray:
    return np.any(
        [(low <= code_points) & (code_points <= high) for low, high in ranges], axis=0
    )


def _ascii_lower_case(data: np.ndarray) -> np.ndarray:
    return data | ((data - ord("A") < 26).view(np.uint8) * 32)


def _is_alphanumeric(lowercased: np.ndarray) -> np.ndarray:
    return (
        (lowercased - ord("a") < 26)
        | (lowercased - ord("0") < 10)
        | (lowercased >= 0x80)
    )


@dataclass(frozen=True)
class Words:
    """Hashed words for a batch of texts. The words of text ``i`` span ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Tokenize on ASCII whitespace, lowercasing ASCII letters."""
        data, offsets = get_text_bytes(texts)
        return cls._of(
            _ascii_lower_case(data),
            offsets,
            (data != ord(" ")) & (data - ord("\t") > 4),
        )

    @classmethod
    def search_terms(cls, texts: pa.Array) -> Words:
        """Tokenize into sequences of ASCII alphanumerics and non-ASCII characters, lowercasing ASCII letters."""
        data, offsets = get_text_bytes(texts)
        lowercased = _ascii_lower_case(data)
        return cls._of(lowercased, offsets, _is_alphanumeric(lowercased))

    @classmethod
    def without_punctuation(cls, texts: pa.Array) -> Words:
        """Tokenize already lowercased texts into alphanumeric words, or single characters for unspaced scripts."""
        data, offsets = get_text_bytes(texts)
        # All code points in the punctuation and unspaced script ranges take three bytes in UTF-8.
        lead_positions = np.flatnonzero(data >> 4 == 0xE)
        code_points = (
            data[lead_positions[:, None] + np.arange(3)] & [0xF, 0x3F, 0x3F]
        ) @ [1 << 12, 1 << 6, 1]
        in_word = _is_alphanumeric(data)
        unspaced_starts = lead_positions[
            _in_ranges(code_points, _UNSPACED_SCRIPT_RANGES)
        ]
        in_word[
            lead_positions[_in_ranges(code_points, _PUNCTUATION_RANGES), None]
            + np.arange(3)
        ] = False
        return cls._of(data, offsets, in_word, unspaced_starts, unspaced_starts + 3)

    @classmethod
    def _of(
        cls,
        data: np.ndarray,
        offsets: np.ndarray,
        in_word: np.ndarray,
        *boundaries: np.ndarray,
    ) -> Words:
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[np.concatenate([offsets, *boundaries])] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        ends = np.flatnonzero(in_word > continues_word[1:]) + 1
        return cls(
            hash_spans(data, starts, ends),
            np.searchsorted(starts, offsets),
            starts,
            ends,
        )

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's ``size``-word n-grams, in order, and the n-gram count per text."""
        counts = np.maximum(np.diff(self.offsets) - size + 1, 0)
        return (
            hash_windows(self.hashes, size)[concat_ranges(self.offsets[:-1], counts)],
            counts,
        )


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Combine each sliding window of ``size`` consecutive hashes into one hash."""
    count = max(len(hashes) - size + 1, 0)
    combined = hashes[:count].copy()
    for shift in range(1, size):
        combined *= GOLDEN_RATIO_64
        combined += hashes[shift : shift + count]
    return mix(combined)


def lower_case(texts: pa.Array) -> pa.Array:
    """Lowercase each character independently, preserving character positions."""
    return pc.utf8_lower(texts)
