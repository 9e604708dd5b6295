"""An exact self-join of documents by the Jaccard similarity of their word shingles, as a metric-space join.

1. Documents with identical shingle sets are deduplicated, with the smallest id as their representative.
2. Each representative is assigned to the regions of the pivots it can be close to (:mod:`pollweave.llm.shingles`).
3. New pivots split a region into Voronoi regions, and triangle-inequality windows replicate documents near a boundary
   to both sides (Jacox and Samet, 2008). Spark repeats this until regions fit in a task, which then continues locally.
4. If a region is so dense that the windows cover it, its core is extracted: the near-duplicates that the triangle
   inequality places in one cluster. Only the core's boundary (``on_rim``) is compared with it, and everything outside
   the core is joined as a new region. Unless links are counted, a document's first link into the core is enough to
   assign it to that cluster (:mod:`pollweave.llm.core_growth`).
5. A dense region without a core is split into tiles, which tasks compare exactly.

Each document tracks the ``earlier`` regions it was also sent to, so a pair is counted only in the first region it
shares. Tasks emit a spanning forest and link counts, never pairs.
"""

from __future__ import annotations

from functools import reduce
from statistics import mode

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from pollweave.execution import checkpoint
from pollweave.llm import voronoi
from pollweave.llm.arrays import lengths_to_offsets
from pollweave.llm.components import connected_components, local_connected_components
from pollweave.llm.core_growth import MEMBER_KEY, find_absorbed_boundary_members
from pollweave.llm.corpus import (
    quoted_columns,
    select_unique_texts,
    deduplicate_by_key,
    materialize,
)
from pollweave.llm.shingles import (
    assign_neighbourhoods,
    compute_shingle_profiles,
    with_shingles,
)
from pollweave.llm.sieve import sparse_join
from pollweave.operators.joins import lookup_join

# A document uses one unit of task capacity per this many shingles, rounded up.
_SHINGLES_PER_UNIT = 1024
_MEMBER_COLUMNS = ("doc_id", "copies", "units", "shingles")
# A core must hold at least this share of its region, which bounds the number of passes.
_MIN_CORE_SHARE = 0.25
_OUTSIDE_CORE_KEY = "xxhash64(region, 'outside')"


def cluster_by_jaccard(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    region_capacity: int = 1500,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents by linking those whose shingle sets satisfy ``100 * intersection >= percent * union``.

    Returns ``n_shingles``, ``n_links`` and ``component_id`` (the smallest id in the connected component) per ``doc_id``.
    Words are split on ASCII whitespace, with A to Z lowercased; shingles are compared by 64-bit hashes. A task joins at
    most about ``region_capacity`` documents, fewer if they are long; this does not affect the result. With
    ``count_links=False``, ``n_links`` is omitted and loose clusters of near-duplicates need far fewer comparisons.

    A text with fewer than ``shingle_words`` words is a single shingle. A null text, or one without words, has no links.
    Rows with a null id are dropped, duplicate ids keep the greatest text, and other columns are ignored. Empty input
    returns no rows.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must lie above 0 and not above 100")
    texts = select_unique_texts(documents)
    profiles = _with_representatives(
        checkpoint(compute_shingle_profiles(texts, shingle_words))
    )
    is_representative = col("doc_id") == col("representative")
    duplicates = profiles.filter(~is_representative).select("doc_id")
    representatives = profiles.filter(is_representative).drop("representative")

    neighbourhoods = assign_neighbourhoods(
        texts, duplicates, representatives, shingle_words, percent
    )
    units = ceil(col("n_shingles") / _SHINGLES_PER_UNIT).alias("units")
    # Order regions largest first, so a dense cluster is compared in one region and can be skipped in all others.
    largest_first = sort_array(collect_list(struct("neighbours", "pivot")), asc=False)[
        "pivot"
    ]
    assignments = neighbourhoods.groupBy("doc_id", "copies", units).agg(
        largest_first.alias("regions")
    )
    candidates = with_shingles(
        sparse_join(texts, assignments, ["doc_id"], "inner"), shingle_words
    )
    members = _explode_regions(
        candidates.withColumn("earlier", array().cast("array<long>")), col("regions")
    )

    small_region_members, core_links = _split_until_small(
        members, percent, region_capacity, count_links
    )
    regions = small_region_members.groupBy("region")
    links = regions.applyInArrow(
        lambda region: _self_join_region(region, percent),
        "node long, parent long, links long",
    )
    links = checkpoint(reduce(DataFrame.unionByName, core_links, links))
    components = connected_components(links.filter("node <> parent"))
    linked_nodes = (
        links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node", "left")
    )
    clusters = lookup_join(
        profiles,
        linked_nodes.withColumnRenamed("node", "representative"),
        ["representative"],
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, representative) AS component_id",
        "copies - 1 + zeroifnull(links) AS n_links",
    )
    return clusters if count_links else clusters.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each cluster, with all its columns unchanged."""
    other_columns = [
        column
        for name, column in zip(documents.columns, quoted_columns(documents))
        if name != "text"
    ]
    deduplicated = deduplicate_by_key(documents.select("text", *other_columns))
    near_duplicates = cluster_by_jaccard(
        documents, shingle_words, percent, count_links=False
    ).filter("doc_id <> component_id")
    return sparse_join(
        deduplicated, near_duplicates.select("doc_id"), ["doc_id"], "left_anti"
    ).select(*quoted_columns(documents))


def _with_representatives(profiles: DataFrame) -> DataFrame:
    by_fingerprint = profiles.filter("n_shingles > 0").groupBy("fingerprint")
    duplicate_groups = by_fingerprint.agg(
        F.min("doc_id").alias("least"), count("*").alias("n")
    ).filter("n > 1")
    select_exprs = [
        "doc_id",
        "n_shingles",
        "coalesce(least, doc_id) AS representative",
        "coalesce(n, 1) AS copies",
    ]
    return checkpoint(
        lookup_join(profiles, duplicate_groups, ["fingerprint"]).selectExpr(
            *select_exprs
        )
    )


def _explode_regions(members: DataFrame, regions: Column) -> DataFrame:
    """Return one row per member and region. All members must list their regions in the same order."""
    exploded = members.withColumn("regions", regions).select(
        "*", posexplode("regions").alias("before", "entered")
    )
    return exploded.selectExpr(
        *_MEMBER_COLUMNS,
        "entered AS region",
        "concat(earlier, slice(regions, 1, before)) AS earlier",
    )


def _split_until_small(
    members: DataFrame, percent: int, capacity: int, count_links: bool
) -> tuple[DataFrame, list[DataFrame]]:
    """Split regions until each fits in a task; return their members and the links of the extracted cores."""
    members = checkpoint(members)
    finished = []
    core_links = []
    while True:
        loads = members.groupBy("region").agg(F.sum("units").alias("load"))
        oversized = checkpoint(loads.filter(col("load") > capacity))
        if oversized.count() == 0:
            return reduce(DataFrame.unionByName, finished, members), core_links
        finished.append(lookup_join(members, oversized, ["region"], "left_anti"))

        block_counts = oversized.withColumn("blocks", ceil(2 * col("load") / capacity))
        block = pmod(xxhash64("doc_id"), "blocks")
        oversized_members = lookup_join(
            members, block_counts, ["region"], "inner"
        ).withColumn("block", block)
        cell_assignments = materialize(
            _with_cells(oversized_members, percent, count_links)
        )
        member_shares = cell_assignments.select(
            "region", expr("units / load AS share"), explode("cells").alias("cell")
        )
        cell_shares = member_shares.groupBy("region", "cell").agg(
            F.sum("share").alias("share")
        )
        split_flags = cell_shares.groupBy("region").agg(
            expr(f"sum(share * share) <= {voronoi.MAX_REMAINING_PAIR_RATIO} AS splits")
        )
        classified = lookup_join(
            cell_assignments,
            split_flags.join(
                _aggregate_core_totals(cell_assignments, capacity), "region"
            ),
            ["region"],
            "inner",
        )

        core_regions = classified.filter("NOT splits AND has_core")
        fully_compared = (
            core_regions if count_links else core_regions.filter("NOT core_is_class")
        )
        finished += _build_tiles(
            classified.filter("NOT splits AND NOT has_core")
        ), _build_boundary_tiles(fully_compared)
        new_core_members = core_regions.filter("in_core AND core_is_class")
        core_links.append(
            new_core_members.selectExpr(
                "doc_id AS node",
                "core_least AS parent",
                "core_copies - copies AS links",
            )
        )
        if (
            not count_links
            and (
                absorbed := find_absorbed_boundary_members(
                    core_regions.filter("core_is_class"), percent, capacity
                )
            )
            is not None
        ):
            classified, absorbed_links = _merge_into_cores(classified, absorbed)
            core_links.append(absorbed_links)
        next_regions = f"IF(splits, transform(cells, cell -> xxhash64(region, cell)), array({_OUTSIDE_CORE_KEY}))"
        members = _explode_regions(
            classified.filter("splits OR (has_core AND NOT in_core)"),
            expr(next_regions),
        )


def _merge_into_cores(
    members: DataFrame, absorbed: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Mark members absorbed by the same core as already compared; return all members and the new links to each core.

    The marker is prepended to ``earlier``, which makes the absorbed members the core of the outside region.
    """
    flagged = lookup_join(
        members, absorbed.withColumn("absorbed", lit(True)), MEMBER_KEY
    )
    link_exprs = (
        "explode(array(doc_id, core_least)) AS node",
        "least(doc_id, core_least) AS parent",
        "0L AS links",
    )
    earlier = expr(
        "IF(absorbed, array_prepend(earlier, xxhash64(region, 'absorbed')), earlier)"
    )
    return flagged.withColumn("earlier", earlier), flagged.filter(
        "absorbed"
    ).selectExpr(*link_exprs)


def _with_cells(crowded: DataFrame, percent: int, count_links: bool) -> DataFrame:
    """Sample pivots from each region and add each member's ``cells``, ``in_core`` and ``on_rim`` columns.

    A task processes one block of one region. Either no two members of a core share an earlier region, or they all
    share the same one; in that case they need no further comparison, however far apart they are.
    """
    sample_hash = xxhash64("region", "doc_id")
    buckets = crowded.groupBy(
        "region", "blocks", pmod(sample_hash, lit(voronoi.NUM_PIVOTS)).alias("cell")
    )
    pivots = buckets.agg(
        min_by(struct("shingles", "earlier"), sample_hash).alias("pivot")
    ).selectExpr(
        "region AS of_region",
        "explode(sequence(0, blocks - 1)) AS for_block",
        "cell",
        "pivot.*",
    )

    def assign_cells(block: pa.Table, block_pivots: pa.Table) -> pa.Table:
        block_pivots, num_pivots = block_pivots.sort_by("cell"), len(block_pivots)
        sets = voronoi.PackedSets.from_bytes(
            block_pivots["shingles"].to_pylist() + block["shingles"].to_pylist()
        )
        distances = [sets.distances_to(pivot) for pivot in range(num_pivots)]
        cell_mask = voronoi.assign_windowed_regions(distances, percent)[num_pivots:]
        cells = pa.ListArray.from_arrays(
            lengths_to_offsets(cell_mask.sum(1)), cell_mask.nonzero()[1]
        )

        modal_first_region = mode(_first_regions(block_pivots))
        in_core = np.array(
            [
                first_region == modal_first_region
                for first_region in _first_regions(block)
            ]
        )
        in_range = True
        if modal_first_region is None:
            in_dense_core, in_range = (
                mask[num_pivots:]
                for mask in voronoi.find_dense_core(
                    sets, distances, percent, count_links
                )
            )
            in_core &= in_dense_core
        new_columns = {
            "cells": cells,
            "in_core": in_core,
            "on_rim": in_range & ~in_core,
        }
        return pa.table(dict(zip(block.column_names, block.columns)) | new_columns)

    cogrouped = crowded.groupBy("region", "block").cogroup(
        checkpoint(pivots).groupBy("of_region", "for_block")
    )
    return cogrouped.applyInArrow(
        assign_cells,
        f"{crowded.schema.toDDL()}, cells array<long>, in_core boolean, on_rim boolean",
    )


def _first_regions(members: pa.Table) -> list[int | None]:
    return [
        earlier[0] if earlier else None for earlier in members["earlier"].to_pylist()
    ]


def _aggregate_core_totals(cell_assignments: DataFrame, capacity: int) -> DataFrame:
    agg_exprs = (
        f"sum(IF(in_core, units, 0)) >= {_MIN_CORE_SHARE} * sum(units) AS has_core",
        f"ceil(2 * sum(IF(in_core, units, 0)) / {capacity}) AS core_blocks",
        f"ceil(2 * sum(IF(on_rim, units, 0)) / {capacity}) AS rim_blocks",
        "bool_or(in_core AND size(earlier) = 0) AS core_is_class",
        "min(doc_id) FILTER (WHERE in_core) AS core_least",
        "sum(copies) FILTER (WHERE in_core) AS core_copies",
    )
    return cell_assignments.groupBy("region").agg(*map(expr, agg_exprs))


def _build_boundary_tiles(members: DataFrame) -> DataFrame:
    """Build a region for each pair of a core block and a boundary block, marking same-side pairs as already compared."""
    replicated = members.filter("rim_blocks > 0 AND (in_core OR on_rim)").selectExpr(
        "*",
        "pmod(xxhash64(doc_id), IF(in_core, core_blocks, rim_blocks)) AS own",
        "explode(sequence(0, IF(in_core, rim_blocks, core_blocks) - 1)) AS other",
    )
    tile_key = "xxhash64(region, IF(in_core, own, other), IF(in_core, other, own))"
    side_key = f"IF(in_core, xxhash64(region, 'core'), {_OUTSIDE_CORE_KEY})"
    return replicated.selectExpr(
        *_MEMBER_COLUMNS,
        f"{tile_key} AS region",
        f"array_append(earlier, {side_key}) AS earlier",
    )


def _build_tiles(members: DataFrame) -> DataFrame:
    """Build a region for each pair of blocks. Same-block pairs recur, so all but their first tile mark them as compared."""
    replicated = members.withColumn(
        "other", expr("explode(sequence(0, blocks - 1))")
    ).filter("other <> block")
    earlier = "IF(other = int(block = 0), earlier, array_append(earlier, xxhash64(region, block, block)))"
    tile_key = "xxhash64(region, least(block, other), greatest(block, other))"
    return replicated.selectExpr(
        *_MEMBER_COLUMNS, f"{tile_key} AS region", f"{earlier} AS earlier"
    )


def _self_join_region(region: pa.Table, percent: int) -> pa.Table:
    """Return each linked ``node``, the smallest id in its local component and the count of ``links`` first found here."""
    region = region.sort_by("doc_id")
    doc_ids = region["doc_id"].to_numpy()
    copies = region["copies"].to_numpy()
    num_docs = len(region)
    left, right = voronoi.find_similar_pairs(
        voronoi.PackedSets.from_bytes(region["shingles"].to_pylist()), percent
    )
    parents = doc_ids[local_connected_components(num_docs, left, right)]

    earlier = (
        pc.list_flatten(region["earlier"]).to_numpy(),
        pc.list_value_length(region["earlier"]).to_numpy(),
    )
    is_new_pair = voronoi.PackedSets.of(*earlier).intersections()[left, right] == 0
    left = left[is_new_pair]
    right = right[is_new_pair]
    links = (
        np.bincount(left, copies[right], num_docs)
        + np.bincount(right, copies[left], num_docs)
    ).astype(np.int64)
    is_linked = (links > 0) | (parents != doc_ids)
    return pa.table(
        {
            "node": doc_ids[is_linked],
            "parent": parents[is_linked],
            "links": links[is_linked],
        }
    )
