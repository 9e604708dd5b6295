"""Configuration for the race, model parameters and reporting."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import astuple, dataclass
from datetime import date
from enum import Enum
from itertools import product


@dataclass(frozen=True)
class Race:
    """A two-candidate race. Throughout the library, a positive margin, gap or lean favours candidate A.

    A poll is included only if its fieldwork midpoint is strictly after ``cutoff``.
    """

    candidate_a: str = "Alderwick"
    candidate_b: str = "Brannoch"
    party_a: str = "DEM"
    party_b: str = "REP"
    cutoff: date = date(2024, 7, 1)
    election_day: date = date(2024, 11, 5)

    def __post_init__(self) -> None:
        if self.candidate_a == self.candidate_b or self.party_a == self.party_b:
            raise ValueError(
                "a race needs two different candidates and two different parties"
            )


class Weighting(str, Enum):
    """Weighting scheme for daily poll averages."""

    PLAIN = "plain"
    SAMPLE_SIZE = "sample-size"


@dataclass(frozen=True)
class Parameters:
    """A single set of model parameters.

    ``avg_alpha`` smooths poll shares and ``count_alpha`` smooths daily poll counts; higher values decay faster.
    ``mix``, from 0 to 4, controls how quickly weight shifts from the national trend to a state's own polls.
    """

    count_alpha: float = 0.4
    avg_alpha: float = 0.5
    mix: float = 2.5

    @property
    def label(self) -> str:
        """The name under which a run is stored, such as ``0.4-0.5-2.5``."""
        return "-".join(
            repr(float(value)) for value in (self.count_alpha, self.avg_alpha, self.mix)
        )

    def as_grid(self) -> Grid:
        return Grid((self.count_alpha,), (self.avg_alpha,), (self.mix,))


@dataclass(frozen=True)
class Grid:
    """A parameter grid: the Cartesian product of the given values of the three model parameters."""

    count_alphas: tuple[float, ...]
    avg_alphas: tuple[float, ...]
    mixes: tuple[float, ...]

    def __post_init__(self) -> None:
        for axis in (self.count_alphas, self.avg_alphas, self.mixes):
            if not axis or len(set(axis)) < len(axis):
                raise ValueError(
                    f"a grid axis needs at least one value and no repeats, got {axis}"
                )
        if not all(0 < alpha <= 1 for alpha in (*self.count_alphas, *self.avg_alphas)):
            raise ValueError("smoothing strengths must be above 0 and at most 1")
        if not all(0 <= mix <= 4 for mix in self.mixes):
            raise ValueError("mix must lie between 0 and 4")

    @classmethod
    def covering(cls, parameter_sets: Iterable[Parameters]) -> Grid:
        """Return the smallest grid that contains all the given parameter sets."""
        return cls(
            *(tuple(sorted(set(axis))) for axis in zip(*map(astuple, parameter_sets)))
        )

    def __len__(self) -> int:
        return len(self.count_alphas) * len(self.avg_alphas) * len(self.mixes)

    def parameter_sets(self) -> list[Parameters]:
        """Return all combinations. A set's list index is its ``run`` number; ``avg_alpha`` varies fastest."""
        return [
            Parameters(count_alpha, avg_alpha, mix)
            for count_alpha, mix, avg_alpha in product(
                self.count_alphas, self.mixes, self.avg_alphas
            )
        ]


@dataclass(frozen=True)
class ReportStyle:
    """Display options for the scoreboard.

    Shares are averaged over the last ``days`` days. ``thresholds`` are the exclusive upper bounds on absolute margin
    for the toss-up, lean and likely ratings. ``label_prefixes`` identify the candidates in labels such as ``A+1.5``.
    """

    days: int = 5
    thresholds: tuple[float, float, float] = (3.0, 10.0, 20.0)
    label_prefixes: tuple[str, str] = ("A", "B")


DEFAULT_RACE = Race()
DEFAULT_STYLE = ReportStyle()
DEFAULT_PARAMETERS = Parameters()

# The standard ensemble of 11 x 18 x 11 = 2,178 parameter sets.
FULL_GRID = Grid(
    count_alphas=(0.35, 0.36, 0.37, 0.38, 0.39, 0.4, 0.41, 0.42, 0.43, 0.44, 0.45),
    avg_alphas=(
        0.5,
        0.52,
        0.54,
        0.56,
        0.58,
        0.6,
        0.62,
        0.64,
        0.66,
        0.68,
        0.7,
        0.72,
        0.74,
        0.76,
        0.78,
        0.8,
        0.82,
        0.84,
    ),
    mixes=(1.5, 1.7, 1.9, 2.1, 2.3, 2.5, 2.7, 2.9, 3.1, 3.3, 3.5),
)
