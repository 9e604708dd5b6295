"""Weights for individual polls and for blending state polls with the national trend."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import atan, exp, sqrt, tanh, when


def saturation_curves(activity: Column) -> dict[str, Column]:
    """Return four curves that rise from 0 towards 1 with ``activity``, a state's smoothed daily poll count."""
    squared = activity * activity
    return {
        "sat_atan": atan(activity) * (2 / math.pi),
        "sat_rational": squared / (squared + 1),
        "sat_tanh": tanh(activity),
        "sat_exp": 1 - exp(-activity),
    }


def poll_weight_curves(activity: Column) -> tuple[Column, Column]:
    """Return the steepest saturation curve (tanh) and the mean of the other three."""
    curves = saturation_curves(activity)
    return (
        curves["sat_tanh"],
        (curves["sat_atan"] + curves["sat_rational"] + curves["sat_exp"]) / 3,
    )


def mix_curves(
    steep_curve: Column, gradual_curve: Column, mix: Column | float
) -> Column:
    """Return the weighted average of two curves, with weight ``mix / 4`` on the steep curve."""
    return blend(steep_curve, gradual_curve, mix / 4)


def state_poll_weight(activity: Column, mix: Column | float) -> Column:
    """Return the weight, from 0 to 1, of a state's own polls given its smoothed poll count."""
    return mix_curves(*poll_weight_curves(activity), mix)


def blend(first: Column, second: Column, weight: Column | float) -> Column:
    """Return the weighted average of two columns, with ``weight`` on ``first`` and ``1 - weight`` on ``second``."""
    return weight * first + (1 - weight) * second


def sample_weight(sample_size: Column, typical_size: Column) -> Column:
    """Return the square root of ``sample_size / typical_size``, or null where it is undefined."""
    return when(
        (sample_size >= 0) & (typical_size > 0), sqrt(sample_size / typical_size)
    )


def lean_factors(lean: Column) -> tuple[Column, Column]:
    """Return the multipliers that convert the national shares of A and B to state shares for a given lean."""
    return 1 + lean / 100, 1 - lean / 100
