"""What the queries return, stated a second time as DuckDB SQL. The tests compare the two.

Each file in ``sql`` is one statement. It may select from the input tables, and from any other file by its name. To
run another file on changed inputs, it defines those in a ``WITH`` clause and selects from, for instance,
``{forecast given daily_average}``.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files

_TABLE_REFERENCE_PATTERN = re.compile(r"(?:FROM|JOIN) (\w+)")
_PARAMETERIZED_REFERENCE_PATTERN = re.compile(r"\{(\w+) given ([\w, ]+)\}")


@cache
def _load_sql_statements() -> dict[str, str]:
    folder = files(__package__) / "sql"
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in folder.iterdir()
    }


def list_definition_names() -> list[str]:
    return sorted(_load_sql_statements())


def build_definition_sql(name: str, given: Collection[str] = ()) -> str:
    """The statement called ``name``, preceded by all it selects from other than those ``given``."""
    statements = {
        step: text for step, text in _load_sql_statements().items() if step not in given
    }
    needs: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        step = pending.pop()
        if step not in needs:
            needs[step] = sorted(
                statements.keys() & _TABLE_REFERENCE_PATTERN.findall(statements[step])
            )
            pending += needs[step]
    steps = ",\n".join(
        f"{step} AS (\n{statements[step]})"
        for step in TopologicalSorter(needs).static_order()
    )
    expanded = _PARAMETERIZED_REFERENCE_PATTERN.sub(
        lambda rerun: f"({build_definition_sql(rerun[1], [*given, *rerun[2].split(', ')])})",
        steps,
    )
    return f"WITH {expanded}\nSELECT * FROM {name}"
