"""Ridge regression of a value on one categorical factor, with an unpenalised intercept for each cell.

The fit minimises ``sum((value - intercept[cell] - effect[member]) ** 2) + ridge * sum(effect ** 2)``, where a member is
one category of the factor. At the optimum each intercept is its cell's mean of ``value - effect``, so the intercepts
can be eliminated, leaving one linear equation per member. These equations depend only on the count and sum for each
(cell, member) pair, referred to as ``links``.

The system is solved with matrix-free conjugate gradients: each iteration sends a vector with one entry per member to
the executors and computes the matrix-vector product in one pass over the links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from pollweave.execution import checkpoint, collect_table
from pollweave.operators.joins import lookup_join
from pollweave.shipping import ship_package_to_executors

# The driver holds one coefficient per member in memory, so fits with more members are rejected.
MAX_MEMBERS = 4_000_000
TOLERANCE = 1e-8
# Floating-point precision limit for residuals, relative to the largest entry of the right-hand side.
_RELATIVE_TOLERANCE = 1e-14


class ConvergenceError(RuntimeError):
    """Raised when effects are requested from a fit that did not converge."""


@dataclass(frozen=True)
class EffectFit:
    """Fit result. ``estimates`` has each member's ``questions`` count and ``effect``, accurate to ``error_bound``."""

    estimates: DataFrame
    iterations: int
    error_bound: float
    converged: bool

    @property
    def effects(self) -> DataFrame:
        """Return the estimates, raising :class:`ConvergenceError` if the fit did not converge."""
        if not self.converged:
            raise ConvergenceError(
                f"effects may be off by {self.error_bound:.2g} after {self.iterations} iterations"
            )
        return self.estimates


class _CellMemberLinks(NamedTuple):
    """Counts and sums per (cell, member) pair for one Arrow batch. A cell is never split across batches."""

    cell: np.ndarray
    slot: np.ndarray
    n: np.ndarray
    total: np.ndarray

    @property
    def share(self) -> np.ndarray:
        return self.n / np.bincount(self.cell, self.n)[self.cell]

    def excess(self, totals: np.ndarray) -> np.ndarray:
        """Demean ``totals`` within each cell by subtracting each link's count times the cell mean."""
        return totals - self.share * np.bincount(self.cell, totals)[self.cell]


def fit_effects(
    df: DataFrame,
    value_col: str,
    cell_cols: Sequence[str],
    member_col: str,
    ridge: float,
    max_iterations: int = 2000,
) -> EffectFit:
    """Fit one effect per distinct non-null value of ``member_col``."""
    if ridge <= 0:
        raise ValueError("the ridge penalty must be positive")
    spark = df.sparkSession
    ship_package_to_executors(spark)
    links_df = checkpoint(
        df.filter(f"{member_col} IS NOT NULL")
        .groupBy(struct(*cell_cols).alias("cell"), member_col)
        .agg(count("*").alias("n"), F.sum(value_col).alias("total"))
    )
    members = links_df.groupBy(member_col).agg(F.sum("n").alias("questions"))
    members = collect_table(members, f"values of {member_col}", MAX_MEMBERS).sort_by(
        member_col
    )
    num_members = members.num_rows
    member_index = spark.createDataFrame(
        pa.table({member_col: members[member_col], "slot": np.arange(num_members)})
    )
    # A cell has at most one link per member. Cells with a single link carry no information about the effects.
    links_by_cell = lookup_join(links_df, member_index, [member_col], "inner").groupBy(
        "cell"
    )
    links_by_cell = links_by_cell.agg(
        expr("collect_list(struct(slot, n, total)) AS links")
    )
    cells = checkpoint(links_by_cell.filter("size(links) > 1").select("links"))

    def matvec(vector: np.ndarray) -> np.ndarray:
        return ridge * vector + _sum_by_member(
            cells, num_members, lambda links: links.excess(links.n * vector[links.slot])
        )

    rhs = _sum_by_member(cells, num_members, lambda links: links.excess(links.total))
    diagonal = ridge + _sum_by_member(
        cells, num_members, lambda links: links.n * (1 - links.share)
    )
    # The matrix is diagonally dominant by a margin of ``ridge``, so the error is at most the max residual / ridge.
    scale = max(float(np.abs(rhs).max(initial=0)), 1.0)
    tolerance = max(TOLERANCE * ridge / scale, _RELATIVE_TOLERANCE)
    solution, iterations, residual = _conjugate_gradients(
        matvec, rhs / scale, diagonal, tolerance, max_iterations
    )
    estimates = spark.createDataFrame(
        members.append_column("effect", pa.array(solution * scale))
    )
    return EffectFit(
        estimates, iterations, residual * scale / ridge, residual <= tolerance
    )


def _sum_by_member(
    cells: DataFrame,
    num_members: int,
    term_fn: Callable[[_CellMemberLinks], np.ndarray],
) -> np.ndarray:
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(num_members)
        for batch in batches:
            cell_indices = np.repeat(
                np.arange(batch.num_rows), batch["links"].value_lengths().to_numpy()
            )
            links = _CellMemberLinks(
                cell_indices,
                *(field.to_numpy() for field in batch["links"].flatten().flatten()),
            )
            sums += np.bincount(links.slot, term_fn(links), num_members)
        yield pa.record_batch({"slot": np.flatnonzero(sums), "part": sums[sums != 0]})

    indices, sums = (
        cells.mapInArrow(aggregate_partition, "slot long, part double")
        .groupBy("slot")
        .sum("part")
        .toArrow()
        .columns
    )
    return np.bincount(indices.to_numpy(), sums.to_numpy(), num_members).astype(float)


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    diagonal: np.ndarray,
    tolerance: float,
    max_iterations: int,
) -> tuple[np.ndarray, int, float]:
    """Solve a linear system by conjugate gradients, using ``diagonal`` as a Jacobi preconditioner.

    Returns the solution, the iteration count and the maximum absolute residual.
    """
    solution = np.zeros_like(rhs)
    direction = np.zeros_like(rhs)
    residual = rhs
    iterations, prev_rho = 0, np.inf
    while (
        max_residual := float(np.abs(residual).max(initial=0))
    ) > tolerance and iterations < max_iterations:
        rho = residual @ (residual / diagonal)
        direction = residual / diagonal + rho / prev_rho * direction
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        iterations, prev_rho = iterations + 1, rho
    return solution, iterations, max_residual
