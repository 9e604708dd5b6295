"""Distributed connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from pollweave.execution import checkpoint, task_count_for_rows
from pollweave.llm.corpus import materialize
from pollweave.operators.joins import lookup_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``, omitting that smallest node itself.

    Each edge must point from a ``node`` to a smaller ``parent``. The number of iterations is logarithmic in component
    size. Neighbours are only aggregated to their minimum, never collected, so node degree is not limited.
    """
    edges = checkpoint(edges.select("node", "parent").distinct())
    num_partitions = task_count_for_rows(edges.sparkSession, 2 * edges.count())
    while True:
        edges = edges.coalesce(num_partitions)
        # Find each node's smallest neighbour. Converged once no node has two parents, or both a parent and a child.
        endpoints_df = edges.selectExpr(
            "inline(array(struct(node AS id, parent), struct(parent AS id, NULL AS parent)))"
        )
        node_stats_df = endpoints_df.groupBy("id").agg(
            F.min("parent").alias("least"), count("*").alias("degree")
        )
        unconverged_df = checkpoint(
            node_stats_df.filter("least IS NOT NULL AND degree > 1")
            .drop("degree")
            .coalesce(num_partitions)
        )
        if unconverged_df.count() == 0:
            return edges.withColumnRenamed("parent", "component")

        with_grandparent_df = lookup_join(
            edges, unconverged_df.withColumnRenamed("id", "parent"), ["parent"]
        )
        large_star_df = with_grandparent_df.selectExpr(
            "node", "coalesce(least, parent) AS parent"
        )
        joined_df = lookup_join(
            large_star_df,
            large_star_df.groupBy("node")
            .agg(F.min("parent").alias("least"))
            .coalesce(num_partitions),
            ["node"],
        )
        small_star_df = joined_df.selectExpr(
            "IF(parent = least, node, parent) AS node", "least AS parent"
        )
        edges = materialize(small_star_df.distinct().coalesce(num_partitions))


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, computed within one task by hooking and pointer jumping."""
    roots = np.arange(num_nodes)
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
    return roots
