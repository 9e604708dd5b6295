"""Binary quantisation for unbiased cosine similarity estimates (Gao and Long, 2024), and LSH bucketing of vectors.

Each vector is randomly rotated. Its code holds the signs of the rotated vector, and its correction factor is the inner
product of those signs with the rotated vector. The inner product of the signs with a query vector, divided by that
factor, estimates their cosine similarity with known variance. Each vector is also stochastically rounded to four bits
per component so that it can serve as the query.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from pollweave.llm.arrays import GOLDEN_RATIO_64, mix

_MAX_QUANTIZATION_LEVEL = 15
# Tolerance for float32 rounding errors.
_EPSILON = 1e-4
# Each digit of a bucket hash identifies the nearest of up to 64 random directions and their negations.
DIGIT_BITS = 7
_NUM_TRIAL_PAIRS = 20_000


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast rows to float64 and scale each by a power of two, which keeps squares in range and preserves cosines."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@lru_cache(maxsize=4)
def _random_rotation(dimension: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a random rotation into a multiple of 64 dimensions, and the offsets used for stochastic rounding."""
    rng = np.random.default_rng([seed, dimension])
    padded_dim = -(-dimension // 64) * 64
    q, r = np.linalg.qr(rng.standard_normal((padded_dim, dimension)))
    return (q * np.sign(r.diagonal())).T, rng.random(padded_dim)


def _code_dtype(padded_dim: int) -> np.dtype:
    factor_fields = [(name, "<f4") for name in ("correction", "low", "step")]
    return np.dtype(
        [
            ("signs", "u1", padded_dim // 8),
            ("levels", "u1", padded_dim // 2),
            *factor_fields,
        ]
    )


def encode(unit_vectors: np.ndarray, seed: int) -> np.ndarray:
    """Quantise each unit vector into a record with five bits per component and three scalar factors."""
    rotation, offsets = _random_rotation(unit_vectors.shape[1], seed)
    rotated = unit_vectors @ rotation
    codes = np.empty(len(unit_vectors), _code_dtype(len(offsets)))
    low = rotated.min(axis=1, keepdims=True)
    step = np.ptp(rotated, axis=1, keepdims=True) / _MAX_QUANTIZATION_LEVEL
    levels = np.minimum(
        (rotated - low) / step + offsets, _MAX_QUANTIZATION_LEVEL
    ).astype(np.uint8)
    codes["signs"], codes["levels"] = (
        np.packbits(rotated > 0, axis=1),
        levels[:, ::2] << 4 | levels[:, 1::2],
    )
    codes["correction"] = np.abs(rotated).sum(axis=1) / math.sqrt(len(offsets))
    codes["low"], codes["step"] = low[:, 0], step[:, 0]
    return codes


def from_bytes(rows: list[bytes]) -> np.ndarray:
    return np.frombuffer(
        b"".join(rows), _code_dtype((len(rows[0]) - _code_dtype(0).itemsize) * 8 // 5)
    )


def estimates(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate the cosine similarity of every left-right pair of codes, averaging the estimates in both directions."""
    (left_signs, left_values), (right_signs, right_values) = _decode_codes(
        left
    ), _decode_codes(right)
    return (
        np.hstack([left_signs, left_values])
        / 2
        @ np.hstack([right_values, right_signs]).T
    )


def _decode_codes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bits = np.unpackbits(codes["signs"], axis=1).astype(np.float32)
    levels = np.stack(
        [codes["levels"] >> 4, codes["levels"] & _MAX_QUANTIZATION_LEVEL], axis=2
    ).reshape(bits.shape)
    signs = (2 * bits - 1) / (math.sqrt(bits.shape[1]) * codes["correction"][:, None])
    return signs, codes["low"][:, None] + codes["step"][:, None] * levels


def find_candidate_pairs(
    left: np.ndarray,
    right: np.ndarray,
    left_radii: np.ndarray,
    right_radii: np.ndarray,
    deviations: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of pairs whose confidence bound allows an angle within the sum of their angular radii.

    A pair at exactly that angle is missed only if its estimate is more than ``deviations`` standard deviations too low.
    """
    dof = 8 * left["signs"].shape[1] - 1

    def min_estimate(angle, left_factor, right_factor, left_step, right_step):
        cosine = np.cos(np.minimum(angle, math.pi))
        sign_variance = (
            (1 - np.maximum(cosine, 0) ** 2)
            * (left_factor**-2 + right_factor**-2 - 2)
            / dof
        )
        rounding_variance = (
            (right_step / left_factor) ** 2 + (left_step / right_factor) ** 2
        ) / 4
        return (
            cosine
            - deviations * np.sqrt((sign_variance + rounding_variance) / 2)
            - _EPSILON
        )

    cosines = estimates(left, right)
    worst_case_factors = (
        left["correction"].min(),
        right["correction"].min(),
        left["step"].max(),
        right["step"].max(),
    )
    global_threshold = np.float32(
        min_estimate(left_radii.max() + right_radii.max(), *worst_case_factors)
        - _EPSILON
    )
    left_idx, right_idx = np.divmod(
        np.flatnonzero(cosines >= global_threshold), len(right)
    )
    factors = (
        left["correction"][left_idx],
        right["correction"][right_idx],
        left["step"][left_idx],
        right["step"][right_idx],
    )
    is_candidate = cosines[left_idx, right_idx] >= min_estimate(
        left_radii[left_idx] + right_radii[right_idx], *factors
    )
    return left_idx[is_candidate], right_idx[is_candidate]


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """Cross-polytope LSH with independent hash ``tables``, each dividing the unit sphere into ``2 ** bits`` buckets."""

    bits: int
    tables: int
    seed: int

    @classmethod
    def for_recall(
        cls, bits: int, cosine: float, recall: float, seed: int
    ) -> CrossPolytopeLSH:
        """Create an LSH with enough tables for vectors of similarity ``cosine`` to collide with probability ``recall``.

        The collision probability can be simulated without data: the projections of any two unit vectors onto a random
        direction are normal variables whose correlation equals their cosine similarity.
        """
        x, noise = np.random.default_rng(seed).standard_normal(
            (2, _NUM_TRIAL_PAIRS, 1 << DIGIT_BITS - 1), np.float32
        )
        y = cosine * x + math.sqrt(1 - cosine**2) * noise
        p_collision = math.prod(
            np.mean(_hash_digit(x, width) == _hash_digit(y, width))
            for width in _digit_widths(bits)
        )
        return cls(
            bits,
            (
                1
                if p_collision >= recall
                else math.ceil(math.log1p(-recall) / math.log1p(-p_collision))
            ),
            seed,
        )

    def of(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each vector's bucket hash in ``table``. Buckets are not shared across tables or vector dimensions."""
        dimension = unit_vectors.shape[1]
        widths = _digit_widths(self.bits)
        buckets = np.full(len(unit_vectors), dimension << 32 | table, np.uint64)
        for directions, width in zip(
            _random_projections(dimension, self.seed, table, len(widths)), widths
        ):
            buckets = (
                mix(buckets)
                + _hash_digit(unit_vectors @ directions, width).astype(np.uint64)
                * GOLDEN_RATIO_64
            )
        return mix(buckets).view(np.int64)


def _digit_widths(bits: int) -> list[int]:
    return [min(DIGIT_BITS, bits - offset) for offset in range(0, bits, DIGIT_BITS)]


def _hash_digit(projections: np.ndarray, width: int) -> np.ndarray:
    closest = np.abs(projections[:, : 1 << width - 1]).argmax(axis=1)
    return 2 * closest + (projections[np.arange(len(projections)), closest] > 0)


@lru_cache(maxsize=128)
def _random_projections(
    dimension: int, seed: int, table: int, digits: int
) -> np.ndarray:
    rng = np.random.default_rng([seed, dimension, table, digits])
    return rng.standard_normal((digits, dimension, 1 << DIGIT_BITS - 1), np.float32)
