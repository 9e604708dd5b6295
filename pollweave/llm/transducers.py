"""Deterministic weighted finite-state transducers and their composition. Weights multiply along a path."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    state: Hashable
    output: Hashable
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """Rewrites a string symbol by symbol. ``arc(state, symbol)`` returns the unique transition for that pair."""

    start: Hashable
    arc: Callable[[Hashable, Hashable], Arc]

    def then(self, other: Transducer) -> Transducer:
        """Compose two transducers, feeding this one's output into ``other``."""

        def composed_arc(states: tuple, symbol: Hashable) -> Arc:
            first = self.arc(states[0], symbol)
            second = other.arc(states[1], first.output)
            return Arc(
                (first.state, second.state), second.output, first.weight * second.weight
            )

        return Transducer((self.start, other.start), composed_arc)

    def table(self, alphabet: Iterable[Hashable]) -> list[dict[Hashable, Arc]]:
        """Build the transition table of all reachable states, numbered so that the start state is 0."""
        states = [self.start]
        state_ids = {self.start: 0}
        rows = []
        while len(rows) < len(states):
            arcs = {symbol: self.arc(states[len(rows)], symbol) for symbol in alphabet}
            for arc in arcs.values():
                if state_ids.setdefault(arc.state, len(states)) == len(states):
                    states.append(arc.state)
            rows.append(
                {
                    symbol: arc._replace(state=state_ids[arc.state])
                    for symbol, arc in arcs.items()
                }
            )
        return rows
