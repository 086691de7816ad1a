"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database Connected Component Analysis" (2020).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, min_by, when, xxhash64

from ledgermill.operators.graph.edges import (
    symmetrize_edges,
    assign_group_ids,
    relabel,
    to_undirected,
    remove_self_loops,
)
from ledgermill.operators.joins import lookup
from ledgermill.scratch import passing_snapshots, snapshot


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its component's smallest node as `group`, and the component's `size`.

    Each level contracts nodes into a nearby leader, shrinking the graph to a fraction of its size.
    The number of levels is therefore logarithmic in the graph's size, regardless of its diameter.
    """
    remaining_edges = snapshot(to_undirected(edges))
    levels: list[DataFrame] = []
    with passing_snapshots() as checkpoint:
        while remaining_edges.count or not levels:
            levels.append(
                checkpoint(_elect_leaders(remaining_edges.rows, seed=len(levels))).rows
            )
            contracted = relabel(remaining_edges.rows, levels[-1], "src", "dst")
            remaining_edges = remaining_edges.advance(
                to_undirected(remove_self_loops(contracted))
            )
        remaining_edges.discard()

        # Propagate labels back from the smallest level, so only the last join involves all nodes.
        labels = levels.pop()
        while levels:
            labels = relabel(levels.pop(), labels, "label")
        return assign_group_ids(labels)


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign a leader to each node.

    Each node picks its neighbour with the lowest seeded hash. The leader is either that neighbour
    or the neighbour's own pick, whichever has the lower hash.
    """

    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    first_hop = (
        symmetrize_edges(edges)
        .groupBy("src")
        .agg(min_by("dst", hash_node("dst")).alias("pick"))
    )
    second_hop = first_hop.toDF("pick", "onward")
    leader = when(hash_node("pick") < hash_node("onward"), col("pick")).otherwise(
        col("onward")
    )
    return lookup(first_hop, second_hop, "pick", "inner").select(
        col("src").alias("node"), leader.alias("label")
    )
