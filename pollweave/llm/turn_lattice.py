"""Viterbi lattice of edits to a conversation's roles, for one chunk of turns.

A well-formed conversation is either empty or an optional system turn followed by user/assistant pairs. States track
the position in that pattern. A cost vector holds the minimum remaining cost from each state. Only relative costs affect
the result, so vectors are normalized by subtracting their minimum; vectors that differ by a constant then compare equal.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

START, PROMPTED, ASKED, ANSWERED = STATES = range(4)
_EXPECTED_ROLE = ("user", "user", "assistant", "user")
_STATE_AFTER_EXPECTED_ROLE = (ASKED, ASKED, ANSWERED, ASKED)

# A turn's symbol is the 1-based index of its role's initial in INITIALS (0 if unknown), plus TRUNCATED if the turn is
# truncated. END separates conversations, so a whole table can be processed as one sequence.
INITIALS, TRUNCATED, END = "sua", 4, 8

CostVector = tuple[int, ...]


class EditCosts(NamedTuple):
    """Cost of each edit; keeping a turn is free. ``truncated`` is a penalty for a truncated turn that is not deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


class Move(NamedTuple):
    """A transition over one symbol: add the ``inserted`` roles, then delete the turn, keep it or assign ``new_role``."""

    cost: int
    letters: str
    inserted: tuple[str, ...]
    new_role: str | None
    state: int


def _iter_moves(costs: EditCosts, state: int, symbol: int) -> Iterator[Move]:
    """Yield the candidate moves with up to two insertions; any more would only cycle through the same states."""
    initial = f" {INITIALS}"[symbol % TRUNCATED]
    truncation_penalty = costs.truncated * (symbol >= TRUNCATED)
    inserted: tuple[str, ...] = ()
    for num_inserts in range(3):
        expected_role = _EXPECTED_ROLE[state]
        next_state = _STATE_AFTER_EXPECTED_ROLE[state]
        if symbol == END:
            edits = [(0, "", None, START)] if state in (START, ANSWERED) else []
        else:
            edits = [
                (costs.delete, "D", None, state),
                (costs.rerole + truncation_penalty, "R", expected_role, next_state),
            ]
            if initial == expected_role[0] or (initial, state) == ("s", START):
                edits.append(
                    (
                        truncation_penalty,
                        "K",
                        None,
                        PROMPTED if initial == "s" else next_state,
                    )
                )
        for cost, edit_code, new_role, target_state in edits:
            yield Move(
                num_inserts * costs.insert + cost,
                "I" * num_inserts + edit_code,
                inserted,
                new_role,
                target_state,
            )
        inserted = (*inserted, expected_role)
        state = next_state


@cache
def _select_best_move(
    costs: EditCosts, state: int, symbol: int, after: CostVector
) -> Move:
    """Return the move with the lowest total cost, breaking ties by its edit codes (``letters``).

    The edit codes determine the next state, so this tie-break yields the lexicographically smallest audit overall.
    """
    return min(
        _iter_moves(costs, state, symbol),
        key=lambda move: (move.cost + after[move.state], move.letters),
    )


@cache
def _vector_before(costs: EditCosts, symbol: int, after: CostVector) -> CostVector:
    totals = [
        move.cost + after[move.state]
        for move in (_select_best_move(costs, state, symbol, after) for state in STATES)
    ]
    return tuple(total - min(totals) for total in totals)


def final_cost_vector(costs: EditCosts) -> CostVector:
    """Return the cost vector after a conversation's last turn."""
    return _vector_before(costs, END, (0,) * len(STATES))


def backward_pass(
    costs: EditCosts, symbols: Sequence[int], after: CostVector
) -> list[CostVector]:
    """Return the cost vector before each symbol, followed by the terminal vector ``after``."""
    vectors = [after]
    for symbol in reversed(symbols):
        vectors.append(_vector_before(costs, symbol, vectors[-1]))
    return vectors[::-1]


def rerun_backward_pass(
    costs: EditCosts,
    symbols: Sequence[int],
    guessed: list[CostVector],
    after: CostVector,
) -> list[CostVector]:
    """Rerun :func:`backward_pass` from a new terminal vector until it converges with the ``guessed`` vectors."""
    vectors, position = guessed.copy(), len(symbols)
    while vectors[position] != after:
        vectors[position] = after
        if position > 0:
            position, after = position - 1, _vector_before(
                costs, symbols[position - 1], after
            )
    return vectors


def trace_best_path(
    costs: EditCosts, symbols: Sequence[int], vectors: Sequence[CostVector], state: int
) -> list[Move]:
    """Return the minimum-cost moves from ``state`` through ``symbols``; ties go to the smallest edit codes."""
    moves = []
    for symbol, after in zip(symbols, vectors[1:]):
        moves.append(_select_best_move(costs, state, symbol, after))
        state = moves[-1].state
    return moves
