"""Expand the core of a loose near-duplicate group when only cluster membership is needed, not edge counts.

A core is a single cluster, so a boundary document needs only one edge to the core to join it. The core's blocks are
therefore used as additional pivots, a few at a time, and a document is excluded from further comparisons once it
connects to one.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil

from pollweave.llm import voronoi
from pollweave.llm.components import local_connected_components
from pollweave.llm.corpus import materialize
from pollweave.operators.joins import lookup_join, checkpoint_with_size, size_in_bytes

MEMBER_KEY = ["region", "doc_id"]
_COMPARISON_COLUMNS = (*MEMBER_KEY, "shingles", "in_core")


def find_absorbed_boundary_members(
    members: DataFrame, percent: int, capacity: int
) -> DataFrame | None:
    """Return the ``region`` and ``doc_id`` of boundary (``on_rim``) members that belong to their core's cluster.

    Returns None if there are no boundary members. Any boundary member not returned has been compared with every
    ``in_core`` member and matches none. Each pass covers more of the ``core_blocks`` as fewer members remain pending,
    and at least as many as all previous passes combined. The number of passes is therefore logarithmic in core size,
    and a boundary that fits in one task needs only one pass.
    """
    core_df = members.filter("in_core").selectExpr(
        *_COMPARISON_COLUMNS, "pmod(xxhash64(doc_id), core_blocks) AS block"
    )
    pending_df = members.filter("on_rim").selectExpr(
        *_COMPARISON_COLUMNS, "units", "core_blocks", "0L AS visited"
    )
    absorbed_dfs = []
    while size_in_bytes(
        plan_df := checkpoint_with_size(_plan_next_pass(pending_df, capacity))
    ):
        boundary_df = lookup_join(
            pending_df.drop("visited"), plan_df, ["region"], "inner"
        )
        tiles = _visits(
            boundary_df, lookup_join(core_df, plan_df, ["region"], "inner")
        ).groupBy("region", "block", "party")
        connected_df = tiles.applyInArrow(
            lambda tile: _filter_connected_to_core(tile, percent),
            "region long, doc_id long",
        )
        absorbed_dfs.append(checkpoint_with_size(connected_df.distinct()))
        unmatched_df = lookup_join(
            boundary_df.filter("until < core_blocks"),
            absorbed_dfs[-1],
            MEMBER_KEY,
            "left_anti",
        )
        pending_df = materialize(
            unmatched_df.selectExpr(
                *_COMPARISON_COLUMNS, "units", "core_blocks", "until AS visited"
            )
        )
    return reduce(DataFrame.union, absorbed_dfs) if absorbed_dfs else None


def _plan_next_pass(pending_df: DataFrame, capacity: int) -> DataFrame:
    """Compute each region's boundary bucket count (``parties``) and exclusive end block (``until``) for this pass."""
    by_region = pending_df.groupBy("region", "core_blocks", "visited")
    bucket_counts_df = by_region.agg(
        ceil(2 * F.sum("units") / capacity).alias("parties")
    )
    until_expr = "least(core_blocks, visited + greatest(visited, ceil(core_blocks / parties))) AS until"
    return bucket_counts_df.selectExpr("region", "visited", "parties", until_expr)


def _visits(visitors: DataFrame, hosts: DataFrame) -> DataFrame:
    """Replicate boundary rows (``visitors``) and core rows (``hosts``) into the tiles for this pass.

    Each tile pairs one boundary bucket (``party``) with one core ``block``.
    """
    boundary_exprs = (
        "explode(sequence(visited, until - 1)) AS block",
        "pmod(xxhash64(doc_id), parties) AS party",
    )
    core_exprs = "block", "explode(sequence(0, parties - 1)) AS party"
    active_core_df = hosts.filter("block >= visited AND block < until")
    return visitors.selectExpr(*_COMPARISON_COLUMNS, *boundary_exprs).union(
        active_core_df.selectExpr(*_COMPARISON_COLUMNS, *core_exprs)
    )


def _filter_connected_to_core(tile: pa.Table, percent: int) -> pa.Table:
    edges = voronoi.find_similar_pairs(
        voronoi.PackedSets.from_bytes(tile["shingles"].to_pylist()), percent
    )
    component_ids = local_connected_components(len(tile), *edges)
    in_core = tile["in_core"].to_numpy()
    return tile.select(MEMBER_KEY).filter(
        np.isin(component_ids, component_ids[in_core]) & ~in_core
    )
