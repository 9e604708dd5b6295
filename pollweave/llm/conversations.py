"""Repair the structure of chat transcripts using minimum-cost edits.

The role initials of a repaired conversation match ``(s?(ua)+)?``. Each turn is kept (K), reassigned to the ``user`` or
``assistant`` role (R) or deleted (D), and empty turns with those roles may be inserted (I). Edits are computed from
turn metadata without the text. The metadata is sorted and split into equal-sized chunks, so a single conversation can
span any number of tasks.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    isnull,
    lit,
    repeat,
    right,
    rtrim,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pollweave.execution import checkpoint
from pollweave.llm.corpus import text_or_empty
from pollweave.llm.parallel_viterbi import find_min_cost_edits
from pollweave.llm.sieve import sparse_join
from pollweave.llm.turn_audits import COUNT_COLUMNS, audits
from pollweave.llm.turn_lattice import END, INITIALS, TRUNCATED, EditCosts
from pollweave.operators.ordering import with_running_totals
from pollweave.shipping import ship_package_to_executors

_WHITE_SPACE = " \t\n\v\f\r"


def plan_repairs(
    conversations: DataFrame, costs: EditCosts = EditCosts(), chunk_rows: int = 4096
) -> DataFrame:
    """Compute the edits for rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns one row per distinct input row, with its occurrence count in ``copies`` and:

    - ``place``: a sort key within the conversation, ordered by turn (nulls first), with ties broken by role, then text.
    - ``fault``: the first of these that applies to the first occurrence: ``blank`` (only ASCII whitespace),
      ``duplicate`` (an earlier row has the same role and text) or ``truncated`` (does not end in ``.``, ``!`` or
      ``?``). Blank and duplicate rows are deleted, as are all repeat occurrences.
    - ``edits``: the edit codes for all occurrences and the insertions around them, along with their ``cost`` and the
      ``repaired`` turns that replace the row. Ties between equal-cost repairs go to the lexicographically first codes.

    A null role or text is treated as empty, rows with a null ``conv_id`` form one conversation, and empty input returns
    no rows. ``chunk_rows`` sets the chunk size and does not affect results.
    """
    if min(costs) < 0 or costs.insert == 0:
        raise ValueError(
            "no cost may be negative, and an insertion must cost something"
        )
    turns_df = _with_dedup_key(conversations)
    metadata_df = _extract_turn_metadata(turns_df)
    edits_df = metadata_df.join(
        find_min_cost_edits(_symbols(metadata_df), costs, chunk_rows).hint("merge"),
        "place",
        "left",
    )
    # Use a sort-merge join, as both sides grow with the input. The text is deduplicated first and shuffled only once.
    joined_df = turns_df.dropDuplicates(["key"]).join(edits_df.hint("merge"), "key")

    before, after = (coalesce(name, array()) for name in ("before", "after"))
    edit_code = coalesce("letter", lit("D"))
    fault = (
        when(col("blank"), "blank")
        .when(isnull("letter"), "duplicate")
        .when(col("truncated"), "truncated")
    )
    kept_cost = (edit_code == "R").cast("int") * costs.rerole + col("truncated").cast(
        "int"
    ) * costs.truncated
    extra_copies = col("copies") - 1
    cost = (
        when(edit_code == "D", costs.delete).otherwise(kept_cost)
        + extra_copies * costs.delete
    )
    current_turn = array(struct(coalesce("new_role", "role").alias("role"), "text"))
    edit_codes = (
        _repeat_letter("I", size(before)),
        edit_code,
        _repeat_letter("D", extra_copies),
        _repeat_letter("I", size(after)),
    )
    return joined_df.select(
        "key.conv_id",
        "place",
        "key.turn",
        "role",
        "text",
        "copies",
        fault.alias("fault"),
        concat(*edit_codes).alias("edits"),
        (cost + (size(before) + size(after)) * costs.insert).alias("cost"),
        concat(
            _empty_turns(before),
            F.filter(current_turn, lambda _: edit_code != "D"),
            _empty_turns(after),
        ).alias("repaired"),
    )


def apply_repairs(plan: DataFrame) -> DataFrame:
    """Apply a repair plan and return rows of ``conv_id``, ``turn`` (renumbered from 0), ``role`` and ``text``."""
    repaired_df = plan.where("size(repaired) > 0").select(
        struct("conv_id").alias("conversation"), "place", "repaired"
    )
    cumulative_df = with_running_totals(
        repaired_df, ["conversation"], ["place"], {"through": size("repaired")}
    )
    turns_df = cumulative_df.selectExpr(
        "conversation.*", "through - size(repaired) AS first", "posexplode(repaired)"
    )
    return turns_df.selectExpr("conv_id", "first + pos AS turn", "col.*")


def audit_repairs(plan: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Return one audit row per conversation in ``plan``. IDs found only in ``conv_ids`` count as empty conversations.

    ``gaps`` counts the missing turn numbers between the minimum and maximum. ``blank``, ``duplicate`` and ``truncated``
    count the rows with that fault, and ``illegal`` counts invalid role transitions between adjacent turns. ``cost`` and
    ``audit`` cover all edits, and ``repaired_sha256`` is the hash of the repaired ``role:text`` lines.

    SHA-256 must be computed sequentially, so each conversation is streamed through a single task. The task processes
    whole batches and retains only the audit state (:mod:`pollweave.llm.turn_audits`).
    """
    audit_input_df = plan.selectExpr(
        "conv_id",
        "place",
        "turn",
        "left(role, 1) AS initial",
        "copies",
        "fault",
        "edits",
        "cost",
        "binary(array_join(transform(repaired, turn -> concat(chr(10), turn.role, ':', turn.text)), '')) AS lines",
    )
    if conv_ids is not None:
        audit_input_df = audit_input_df.unionByName(
            conv_ids.select("conv_id").distinct(), allowMissingColumns=True
        )
    columns_ddl = ", ".join(
        [
            *(f"{name} long" for name in COUNT_COLUMNS),
            "audit string",
            "repaired_sha256 string",
        ]
    )
    schema = StructType.fromDDL(
        f"conv_id {audit_input_df.schema['conv_id'].dataType.simpleString()}, {columns_ddl}"
    )

    ship_package_to_executors(plan.sparkSession)
    partitioned_df = audit_input_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "place"
    )
    return partitioned_df.drop("place").mapInArrow(
        partial(audits, to_arrow_schema(schema)), schema
    )


def _with_dedup_key(conversations: DataFrame) -> DataFrame:
    """Return ``role``, ``text`` and a deduplication ``key``. The key is a struct so that null fields compare equal."""
    turns_df = conversations.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    content_hash = expr(
        "substring(unhex(sha2(concat(length(role), ':', role, text), 256)), 1, 16) AS said"
    )
    return turns_df.select(
        struct("conv_id", expr("bigint(turn) AS turn"), content_hash).alias("key"),
        "role",
        "text",
    )


def _extract_turn_metadata(turns_df: DataFrame) -> DataFrame:
    """Return each distinct row's ``place`` and the fields its edits depend on. Text is shuffled only to break ties."""
    keyed_df = turns_df.withColumn("slot", xxhash64("key.conv_id", "key.turn", "role"))
    slots_df = keyed_df.groupBy("slot").agg(
        expr("min(xxhash64(text)) <> max(xxhash64(text)) AS contested")
    )
    joined_df = sparse_join(keyed_df, slots_df.where("contested"), ["slot"])
    last_char = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    fault_exprs = "ending = '' AS blank", "ending NOT IN ('.', '!', '?') AS truncated"
    flagged_df = joined_df.withColumn("ending", last_char).selectExpr(
        "key", "role", "IF(contested, text, NULL) AS tie", *fault_exprs
    )
    distinct_df = flagged_df.groupBy(*flagged_df.columns).agg(
        F.count("*").alias("copies")
    )
    sort_cols = "key.conv_id", "key.turn", "role", "tie"
    sorted_df = distinct_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    initial_expr = f"IF(role = '', 0, instr('{INITIALS}', left(role, 1))) AS initial"
    # Range partition boundaries are sampled, so checkpoint to keep ``place`` stable for downstream use.
    return checkpoint(
        sorted_df.selectExpr(
            "* EXCEPT (role, tie)",
            initial_expr,
            "monotonically_increasing_id() AS place",
        )
    )


def _symbols(metadata_df: DataFrame) -> DataFrame:
    """Return the Viterbi input: a symbol per non-blank, deduplicated turn and an end marker per conversation.

    Forced deletions are omitted because they cost the same and come first on every path.
    """
    by_content = metadata_df.where("NOT blank").groupBy("key.conv_id", "key.said")
    symbol = expr(f"min(initial + {TRUNCATED} * int(truncated)) AS symbol")
    turn_symbols_df = by_content.agg(F.min("place").alias("place"), symbol)
    end_markers_df = metadata_df.groupBy("key.conv_id").agg(
        F.max("place").alias("place"), lit(END).alias("symbol")
    )
    return turn_symbols_df.select("place", "symbol").union(
        end_markers_df.select("place", "symbol")
    )


def _repeat_letter(letter: str, count: Column) -> Column:
    return repeat(lit(letter), count.cast("int"))


def _empty_turns(roles: Column) -> Column:
    return transform(
        roles, lambda role: struct(role.alias("role"), lit("").alias("text"))
    )
