"""Tests for conversation repair against a reference search over edit scripts. All turns are synthetic."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise, product
from unittest.mock import patch

import pytest

from pollweave.llm import parallel_viterbi, turn_lattice
from pollweave.llm.conversations import audit_repairs, plan_repairs, apply_repairs
from pollweave.llm.turn_lattice import EditCosts
from tests.llm.support import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support import assert_same_rows, session_settings

SCHEMA = "conv_id long, turn long, role string, text string"


def reference_turn_errors(turns: list[tuple[str, str]]) -> list[str | None]:
    seen, errors = set(), []
    for turn in turns:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", turn[1])
        error = (
            "duplicate"
            if turn in seen
            else None if non_whitespace[-1:] in (["."], ["!"], ["?"]) else "truncated"
        )
        errors.append(error if non_whitespace else "blank")
        seen.add(turn)
    return errors


def reference_min_edit_script(
    turns: list[tuple[str, str]], costs: EditCosts = EditCosts()
) -> tuple[int, str, tuple]:
    """Find the cheapest edit script that consumes all turns and yields a valid role sequence.

    Ties are broken lexicographically. Returns the cost, the script and the repaired turns.
    """
    errors = reference_turn_errors(turns)
    heap = [(0, "", (), 0)]
    visited = set()
    while True:
        cost, script, repaired, consumed = heapq.heappop(heap)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if consumed == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, script, repaired
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (consumed, initials[-1:]) in visited
        ):
            continue
        visited.add((consumed, initials[-1:]))
        edits = [(costs.insert, "I", [(role, "")]) for role in ("user", "assistant")]
        if consumed < len(turns):
            edits.append((costs.delete, "D", []))
            if errors[consumed] in (None, "truncated"):
                penalty = costs.truncated * bool(errors[consumed])
                edits.append((penalty, "K", [turns[consumed]]))
                edits += [
                    (costs.rerole + penalty, "R", [(role, turns[consumed][1])])
                    for role in ("user", "assistant")
                ]
        for edit_cost, op, added in edits:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    script + op,
                    (*repaired, *added),
                    consumed + (op != "I"),
                ),
            )


def group_sorted_turns(rows: list[tuple]) -> dict[int | None, list[tuple]]:
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv_id: sorted(conv_rows) for conv_id, conv_rows in grouped.items()}


def reference_audits(
    rows: list[tuple], conv_ids=(), costs: EditCosts = EditCosts()
) -> list[tuple]:
    audits = []
    for conv_id, conv_rows in (
        dict.fromkeys(conv_ids, []) | group_sorted_turns(rows)
    ).items():
        turn_numbers, turns = {
            turn for has_number, turn, *_ in conv_rows if has_number
        }, [row[2:] for row in conv_rows]
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        error_counts = map(
            reference_turn_errors(turns).count, ("blank", "duplicate", "truncated")
        )
        invalid_transitions = sum(
            x[0][:1] + y[0][:1] not in ("su", "ua", "au") for x, y in pairwise(turns)
        )
        cost, script, repaired = reference_min_edit_script(turns, costs)
        digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        audits.append(
            (conv_id, gaps, *error_counts, invalid_transitions, cost, script, digest)
        )
    return audits


def random_turns(seed: int, num_conversations: int) -> list[tuple]:
    rng, rows = random.Random(seed), []
    roles = [
        *["user", "assistant"] * 4,
        "system",
        "system",
        "tool",
        "agent",
        "User",
        "",
        None,
    ]
    for conv_id in (None, *range(num_conversations)):
        for turn in range(rng.choice([1, 2, 3, 5, 9, 30])):
            text = rng.choice(
                [f"Turn {turn}."] * 20
                + ["Again!", "Why? \n", f"Cut off {turn}"] * 4
                + EDGE_CASE_TEXTS
            )
            turn_number = rng.choice([*[2 * turn] * 8, 4, -3, None])
            rows += [(conv_id, turn_number, rng.choice(roles), text)] * rng.choice(
                [1] * 9 + [3]
            )
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(
    ("chunk_rows", "costs"),
    [(1, EditCosts()), (7, EditCosts(2, 3, 5, 1)), (4096, EditCosts())],
)
def test_malformed_conversations_get_lexicographically_first_min_cost_script(
    spark, chunk_rows, costs
):
    rows = random_turns(chunk_rows, 150) + [(999, 0, "user", "word " * 400_000)]
    plan = plan_repairs(
        with_conflicting_columns(
            table(spark, rows, SCHEMA), "key", "place", "copies", "slot"
        ),
        costs,
        chunk_rows,
    )
    conv_ids_df = table(spark, [(0,), (-1,), (-1,)], "conv_id long")
    assert_same_rows(
        audit_repairs(plan, conv_ids_df), reference_audits(rows, [-1], costs)
    )


@pytest.mark.parametrize(("batch_rows", "large_types"), [(1, False), (7, True)])
def test_audits_are_independent_of_arrow_batch_boundaries(
    spark, batch_rows, large_types
):
    rows = [
        (conv_id if conv_id is None else f"é{conv_id}", *rest)
        for conv_id, *rest in random_turns(batch_rows, 40)
    ]
    rows += [
        ("late", turn, "user", "" if turn < 20 else "At last.") for turn in range(21)
    ]
    conv_ids_df = table(spark, [(None,), ("é3",), ("unused",)], "conv_id string")
    plan = plan_repairs(
        table(spark, rows, SCHEMA.replace("conv_id long", "conv_id string"))
    )
    arrow_conf = {
        "maxRecordsPerBatch": str(batch_rows),
        "useLargeVarTypes": str(large_types),
    }
    with session_settings(
        spark,
        {
            f"spark.sql.execution.arrow.{name}": value
            for name, value in arrow_conf.items()
        },
    ):
        assert_same_rows(
            audit_repairs(plan, conv_ids_df), reference_audits(rows, ["unused"])
        )


def test_repairs_match_reference_for_all_short_conversations(spark):
    turn_templates = list(
        product(["system", "user", "assistant", "tool"], ["Said {}.", "Cut {}"])
    ) + [("user", "")]
    conversations = (
        conversation
        for length in (1, 2, 3)
        for conversation in product(turn_templates, repeat=length)
    )
    rows = [
        (conv_id, turn, role, text.format(turn))
        for conv_id, conversation in zip([None, *range(1000)], conversations)
        for turn, (role, text) in enumerate(conversation)
    ]
    expected = [
        (conv_id, turn, *message)
        for conv_id, conv_rows in group_sorted_turns(rows).items()
        for turn, message in enumerate(
            reference_min_edit_script([row[2:] for row in conv_rows])[2]
        )
    ]
    assert_same_rows(
        apply_repairs(plan_repairs(table(spark, rows, SCHEMA), chunk_rows=5)), expected
    )


def test_long_non_converging_conversation_takes_few_passes(spark, either_join):
    rows = [(1, turn, "tool", f"Result {turn}.") for turn in range(601)] + [
        (1, 300, "user", "Again.")
    ] * 3000
    rows += [(2, None, "user", f"Line {i}.") for i in range(200)]
    with patch.object(
        parallel_viterbi,
        "observed_checkpoint",
        wraps=parallel_viterbi.observed_checkpoint,
    ) as checkpoint_spy:
        plan = plan_repairs(table(spark, rows, SCHEMA), chunk_rows=3)
    assert 1 < checkpoint_spy.call_count <= 5
    assert_same_rows(audit_repairs(plan), reference_audits(rows))


def test_rerun_backward_pass_stops_early_on_convergence():
    costs, rng = EditCosts(), random.Random(0)
    symbols = [rng.choice([2 + turn % 2] * 9 + [0, 1, 6, 7]) for turn in range(500)]
    initial_vectors = turn_lattice.backward_pass(
        costs, symbols, turn_lattice.final_cost_vector(costs)
    )
    for end_vector in set(initial_vectors):
        with patch.object(
            turn_lattice, "_vector_before", wraps=turn_lattice._vector_before
        ) as step_spy:
            corrected_vectors = turn_lattice.rerun_backward_pass(
                costs, symbols, initial_vectors, end_vector
            )
        assert (
            corrected_vectors == turn_lattice.backward_pass(costs, symbols, end_vector)
            and step_spy.call_count < 20
        )


def test_number_of_reachable_cost_vectors_is_bounded():
    costs = EditCosts()
    vectors = {turn_lattice.final_cost_vector(costs)}
    while True:
        reached = {
            turn_lattice.backward_pass(costs, [symbol], vector)[0]
            for symbol in range(9)
            for vector in vectors
        }
        if reached <= vectors:
            break
        vectors |= reached
        assert len(vectors) < 60


def test_empty_input_and_invalid_costs(spark):
    empty_df = table(spark, [], SCHEMA)
    assert audit_repairs(plan_repairs(empty_df)).count() == 0
    with pytest.raises(ValueError):
        plan_repairs(empty_df, EditCosts(insert=0))
