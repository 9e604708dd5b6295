"""An adaptive context-mixing range coder for a block of token ids.

The block is split into lanes of consecutive ids. Each lane has its own range coder, and all lanes advance in lockstep,
so one vectorised operation processes thousands of them. The lanes share one model, which is reset for each block and
updated from all lanes every few steps. Integer-only arithmetic makes the encoding portable across machines.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MAX_VOCABULARY_SIZE = 1 << 19

_TARGET_STEPS = 512
_STEPS_PER_UPDATE = 4
# Probabilities are in units of 2**-28: mixing weights that sum to 2**8, times frequencies that sum to 2**20.
_WEIGHT_BITS, _FREQUENCY_BITS = 8, 20
_TOTAL_BITS = _WEIGHT_BITS + _FREQUENCY_BITS
_ORDER_2_BITS = 18
_CONTEXT_HASH_MULTIPLIERS = np.uint32(0x9E3779B1), np.uint32(0x85EBCA77)
# A prediction is packed as ``id << 2 | confidence``. Both confidences and whether the ids agree select the weights.
_MAX_CONFIDENCE = 3
_NUM_MIXING_CONTEXTS = 32
_WORD_MODULUS = 1 << 32


class _MixtureDistribution(NamedTuple):
    """The distribution of the next id in each lane: the order-0 frequencies, plus extra mass on two predicted ids."""

    context_1: np.ndarray
    context_2: np.ndarray
    prediction_1: np.ndarray
    prediction_2: np.ndarray
    id_1: np.ndarray
    id_2: np.ndarray
    situation: np.ndarray
    weight_0: np.ndarray
    mass_1: np.ndarray
    mass_2: np.ndarray


class _ContextModel:
    """Mixes id frequencies (order 0) with predictions from the previous id (order 1) and previous two ids (order 2)."""

    def __init__(self, vocabulary_size: int):
        self._counts = np.zeros(vocabulary_size, np.int64)
        self._uncounted: list[np.ndarray] = []
        self._order_1 = np.zeros(vocabulary_size, np.int32)
        self._order_2 = np.zeros(1 << _ORDER_2_BITS, np.int32)
        self._successes = np.tile([6, 1, 1], (_NUM_MIXING_CONTEXTS, 1))
        self._updates = 0
        self._refresh_frequencies()
        self._refresh_weights()

    def predict(
        self, lag_2_ids: np.ndarray, lag_1_ids: np.ndarray
    ) -> _MixtureDistribution:
        context_hash = (
            lag_2_ids.view(np.uint32) * _CONTEXT_HASH_MULTIPLIERS[0]
            + lag_1_ids.view(np.uint32) * _CONTEXT_HASH_MULTIPLIERS[1]
        )
        context_1 = lag_1_ids.astype(np.intp)
        context_2 = (context_hash >> (32 - _ORDER_2_BITS)).astype(np.intp)
        prediction_1 = self._order_1.take(context_1)
        prediction_2 = self._order_2.take(context_2)
        id_1, id_2 = prediction_1 >> 2, prediction_2 >> 2
        mixing_context = (
            (prediction_1 & 3) << 3 | (prediction_2 & 3) << 1 | (id_1 == id_2)
        ).astype(np.intp)
        weights = (table.take(mixing_context) for table in self._weights)
        return _MixtureDistribution(
            context_1,
            context_2,
            prediction_1,
            prediction_2,
            id_1,
            id_2,
            mixing_context,
            *weights,
        )

    def interval(
        self, mixture: _MixtureDistribution, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each id's coding interval as the cumulative mass of all smaller ids and the id's own mass."""
        index = ids.astype(np.intp)
        cumulative_mass = self._below.take(index) * mixture.weight_0
        cumulative_mass += mixture.mass_1 * (mixture.id_1 < ids) + mixture.mass_2 * (
            mixture.id_2 < ids
        )
        mass = self._frequencies.take(index) * mixture.weight_0
        mass += mixture.mass_1 * (mixture.id_1 == ids) + mixture.mass_2 * (
            mixture.id_2 == ids
        )
        return cumulative_mass.astype(np.uint64), mass.astype(np.uint64)

    def locate(self, mixture: _MixtureDistribution, points: np.ndarray) -> np.ndarray:
        """Find the id whose interval contains each point by subtracting the extra mass and using the order-0 table."""
        if self._owners is None:
            self._owners = np.repeat(
                np.arange(len(self._counts), dtype=np.int32), self._frequencies
            )
        id_2_is_lower = mixture.id_2 < mixture.id_1
        offset_1 = (
            points
            - self._below.take(mixture.id_1) * mixture.weight_0
            - mixture.mass_2 * id_2_is_lower
        )
        offset_2 = (
            points
            - self._below.take(mixture.id_2) * mixture.weight_0
            - mixture.mass_1 * ~id_2_is_lower
        )
        extra_mass = np.minimum(np.maximum(offset_1, 0), mixture.mass_1) + np.minimum(
            np.maximum(offset_2, 0), mixture.mass_2
        )
        return self._owners.take(
            (points - extra_mass).view(np.uint32) // mixture.weight_0.view(np.uint32),
            mode="clip",
        )

    def learn(self, mixture: _MixtureDistribution, ids: np.ndarray) -> None:
        hits_1 = mixture.id_1 == ids
        hits_2 = mixture.id_2 == ids
        self._order_1.put(
            mixture.context_1, _update_predictions(mixture.prediction_1, hits_1, ids)
        )
        self._order_2.put(
            mixture.context_2, _update_predictions(mixture.prediction_2, hits_2, ids)
        )
        highest_hit_order = np.maximum(hits_1.view(np.uint8), 2 * hits_2.view(np.uint8))
        self._successes += np.bincount(
            3 * mixture.situation + highest_hit_order,
            minlength=3 * _NUM_MIXING_CONTEXTS,
        ).reshape(-1, 3)
        self._refresh_weights()
        self._uncounted.append(ids)
        self._updates += 1
        # Frequencies converge, so only rebuild their table each time the number of updates doubles.
        if self._updates & (self._updates - 1) == 0:
            self._counts += np.bincount(
                np.concatenate(self._uncounted), minlength=len(self._counts)
            )
            self._uncounted.clear()
            self._refresh_frequencies()

    def _refresh_frequencies(self) -> None:
        remaining_mass = (1 << _FREQUENCY_BITS) - len(self._counts)
        smoothed_counts = 16 * self._counts + 1
        self._frequencies = (
            1 + smoothed_counts * remaining_mass // smoothed_counts.sum()
        ).astype(np.int32)
        self._below = np.cumsum(self._frequencies, dtype=np.int32) - self._frequencies
        self._owners = None

    def _refresh_weights(self) -> None:
        weights = (
            self._successes
            * ((1 << _WEIGHT_BITS) - 1)
            // self._successes.sum(axis=1, keepdims=True)
        )
        _, weight_1, weight_2 = weights.T.astype(np.int32)
        self._weights = (
            (1 << _WEIGHT_BITS) - weight_1 - weight_2,
            weight_1 << _FREQUENCY_BITS,
            weight_2 << _FREQUENCY_BITS,
        )


def _update_predictions(
    predictions: np.ndarray, hits: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Apply a running majority vote: a hit raises the confidence, and a miss lowers it or, at zero, replaces the id."""
    confidence = predictions & 3
    adjusted = predictions + (hits & (confidence < _MAX_CONFIDENCE)) - ~hits
    return adjusted + ((ids << 2) - adjusted) * ((confidence == 0) > hits)


def _get_grid_shape(num_ids: int) -> tuple[int, int]:
    """Return the number of lanes and steps needed for ``num_ids`` ids. Trailing lanes are zero-padded."""
    num_lanes = max(1, -(-num_ids // _TARGET_STEPS))
    return num_lanes, -(-num_ids // (num_lanes * _STEPS_PER_UPDATE)) * _STEPS_PER_UPDATE


def compress(ids: np.ndarray, vocabulary_size: int) -> bytes:
    """Encode ids as a header of 16-bit word counts per lane, then each lane's 32-bit words, all little-endian."""
    if not ids.max(initial=0) < vocabulary_size <= MAX_VOCABULARY_SIZE:
        raise ValueError(
            f"ids must be below a vocabulary size of at most {MAX_VOCABULARY_SIZE}"
        )
    num_lanes, num_steps = _get_grid_shape(len(ids))
    history = np.zeros((2 + num_steps, num_lanes), np.int32)
    history[2:] = (
        np.pad(ids, (0, num_lanes * num_steps - len(ids)))
        .reshape(num_lanes, num_steps)
        .T
    )

    model = _ContextModel(vocabulary_size)
    encoder = _RangeEncoder(num_lanes, num_steps)
    for step in range(0, num_steps, _STEPS_PER_UPDATE):
        lag_2_ids, lag_1_ids, current_ids = (
            history[step + offset : step + offset + _STEPS_PER_UPDATE].ravel()
            for offset in range(3)
        )
        mixture = model.predict(lag_2_ids, lag_1_ids)
        for cumulative_mass, mass in zip(
            *(
                values.reshape(-1, num_lanes)
                for values in model.interval(mixture, current_ids)
            )
        ):
            encoder.narrow(cumulative_mass, mass)
        model.learn(mixture, current_ids)
    return encoder.finish()


def decompress(code: bytes, num_ids: int, vocabulary_size: int) -> np.ndarray:
    """Decode ``num_ids`` token ids from ``code``, the output of :func:`compress`."""
    num_lanes, num_steps = _get_grid_shape(num_ids)
    history = np.zeros((2 + num_steps, num_lanes), np.int32)

    model = _ContextModel(vocabulary_size)
    decoder = _RangeDecoder(code, num_lanes)
    for start_step in range(0, num_steps, _STEPS_PER_UPDATE):
        mixtures = []
        for step in range(start_step, start_step + _STEPS_PER_UPDATE):
            mixtures.append(mixture := model.predict(history[step], history[step + 1]))
            history[step + 2] = model.locate(mixture, decoder.points())
            decoder.narrow(*model.interval(mixture, history[step + 2]))
        decoded_ids = history[
            start_step + 2 : start_step + 2 + _STEPS_PER_UPDATE
        ].ravel()
        model.learn(
            _MixtureDistribution(*map(np.concatenate, zip(*mixtures))), decoded_ids
        )
    return history[2:].T.ravel()[:num_ids].astype("<u4")


class _RangeEncoder:
    """Keeps a 64-bit interval per lane and renormalises by emitting the high word when the range drops below 2**32."""

    def __init__(self, num_lanes: int, num_steps: int):
        self._low = np.zeros(num_lanes, np.uint64)
        self._range = np.full(num_lanes, 2**64 - 1, np.uint64)
        self._carry = np.zeros(num_lanes, bool)
        self._words = np.zeros((num_lanes, num_steps + 1), np.uint32)
        self._carries = np.zeros((num_lanes, num_steps + 1), bool)
        self._first = np.arange(num_lanes) * (num_steps + 1)
        self._next = self._first.copy()

    def narrow(self, cumulative_mass: np.ndarray, mass: np.ndarray) -> None:
        unit = self._range >> _TOTAL_BITS
        self._raise_low(unit * cumulative_mass)
        self._range = unit * mass
        self._shed(np.flatnonzero(self._range < _WORD_MODULUS))

    def _raise_low(self, increment: np.ndarray | int) -> None:
        self._low += increment
        self._carry |= self._low < increment

    def _shed(self, lanes: np.ndarray) -> None:
        positions = self._next[lanes]
        low = self._low[lanes]
        self._words.put(positions, low >> 32)
        self._carries.put(positions, self._carry[lanes])
        self._next[lanes], self._low[lanes], self._carry[lanes] = (
            positions + 1,
            low << 32,
            False,
        )
        self._range[lanes] <<= 32

    def finish(self) -> bytes:
        """Flush each lane with a value in its interval whose low word is zero, propagate carries and serialise."""
        self._raise_low(_WORD_MODULUS - 1)
        self._shed(np.arange(len(self._low)))
        words = self._words.ravel()
        carry_positions = np.flatnonzero(self._carries)
        while len(carry_positions):
            words[carry_positions - 1] += 1
            carry_positions = carry_positions[words[carry_positions - 1] == 0] - 1
        lengths = self._next - self._first
        used_mask = np.arange(self._words.shape[1]) < lengths[:, None]
        return (
            lengths.astype("<u2").tobytes()
            + self._words[used_mask].astype("<u4").tobytes()
        )


class _RangeDecoder:
    """Mirrors the encoder's intervals, tracking the encoded value's offset from each lane's lower bound."""

    def __init__(self, code: bytes, num_lanes: int):
        lengths = np.frombuffer(code, "<u2", num_lanes).astype(np.int64)
        self._words = np.insert(
            np.frombuffer(code, "<u4", offset=2 * num_lanes), np.cumsum(lengths), 0
        )
        self._next = np.cumsum(lengths + 1) - lengths + 1
        self._distance = (
            self._words[self._next - 2].astype(np.uint64) << 32
            | self._words[self._next - 1]
        )
        self._unit = np.full(num_lanes, (2**64 - 1) >> _TOTAL_BITS, np.uint64)

    def points(self) -> np.ndarray:
        return (self._distance // self._unit).astype(np.int32)

    def narrow(self, cumulative_mass: np.ndarray, mass: np.ndarray) -> None:
        self._distance -= self._unit * cumulative_mass
        width = self._unit * mass
        lanes = np.flatnonzero(width < _WORD_MODULUS)
        positions = self._next[lanes]
        self._distance[lanes] = self._distance[lanes] << 32 | self._words[positions]
        self._next[lanes] = positions + 1
        width[lanes] <<= 32
        self._unit = width >> _TOTAL_BITS
