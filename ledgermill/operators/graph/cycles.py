"""Strongly connected components for multiple directed graphs of any size.

See Slota, Rajamanickam and Madduri, "BFS and Coloring-based Parallel Algorithms for Strongly
Connected Components and Related Problems" (2014).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from ledgermill.operators.graph.edges import (
    assign_group_ids,
    reverse_edges,
    remove_self_loops,
)
from ledgermill.operators.joins import broadcast_if_small, lookup, union_all
from ledgermill.scratch import passing_snapshots, snapshot
from ledgermill.session import rows_per_task, shuffle_partitions

# Skip the more expensive split and trim again while trimming retains less than this edge fraction.
_TRIM_THRESHOLD = 0.8
_PARTITION_KEYS = ["graph", "part"]

# (graph name, node ID)
_Node = tuple[str, str]


def strong_components(edges: DataFrame) -> DataFrame:
    """Return each `graph` and `node` on a cycle, with its component's `group` and `size`.

    `edges` has the string columns `graph`, `src` and `dst`. `group` is the component's minimum node.
    Edges are partitioned so that no component spans partitions, starting with one per graph. A
    partition whose edge count fits in one task is solved locally. Larger partitions are trimmed and
    split using joins until they fit.
    """
    is_small = col("edges") <= rows_per_task(edges.sparkSession)
    pending = (
        remove_self_loops(edges)
        .select("graph", lit(0).alias("part"), "src", "dst")
        .distinct()
    )
    results: list[DataFrame] = []
    with passing_snapshots() as checkpoint:
        while True:
            sizes = pending.groupBy(*_PARTITION_KEYS).agg(count("*").alias("edges"))
            sized = checkpoint(
                lookup(pending, sizes, _PARTITION_KEYS), large=count_if(~is_small)
            )
            large_count = sized.totals["large"]
            results.append(
                _solve_small_partitions(
                    sized.rows.filter(is_small), sized.count - large_count
                )
            )
            if not large_count:
                return assign_group_ids(union_all(*results), ["graph"]).filter(
                    col("size") > 1
                )

            trimmed = checkpoint(_trim(sized.rows.filter(~is_small).drop("edges")))
            pending = trimmed.rows
            if trimmed.count >= _TRIM_THRESHOLD * large_count:
                components, pending = _split_partitions(
                    trimmed.rows.drop("part"), seed=len(results)
                )
                results.append(components)


def _trim(edges: DataFrame) -> DataFrame:
    """Drop edges whose source has in-degree zero or whose destination has out-degree zero."""
    with_incoming = edges.select("graph", col("dst").alias("src")).distinct()
    with_outgoing = edges.select("graph", col("src").alias("dst")).distinct()
    edges = lookup(edges, with_incoming, ["graph", "src"], "left_semi")
    return lookup(edges, with_outgoing, ["graph", "dst"], "left_semi")


def _split_partitions(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Return the components resolved in this round and the remaining edges in smaller partitions.

    Each node gets a random priority. Nodes in one component share the same minimum ancestor
    priority and the same minimum descendant priority. The nodes for which these two are equal form
    the entire component of the node that owns that priority.
    """
    # Searching each graph and its transpose together halves the number of iterations.
    tagged_edges = [
        df.withColumn(
            "graph", struct(col("graph").alias("name"), lit(direction).alias("way"))
        )
        for direction, df in (("behind", edges), ("ahead", reverse_edges(edges)))
    ]
    min_priorities = _min_ancestor_priority(union_all(*tagged_edges), seed)
    ancestors, descendants = (
        min_priorities.filter(col("graph.way") == direction)
        .select("graph.name", "node", "lot.owner")
        .toDF("graph", "node", direction)
        for direction in ("behind", "ahead")
    )
    labels = ancestors.join(descendants, ["graph", "node"])
    is_resolved = col("behind") == col("ahead")
    components = labels.filter(is_resolved).select(
        "graph", "node", col("ahead").alias("label")
    )
    partitions = labels.filter(~is_resolved).select(
        "graph", "node", xxhash64("behind", "ahead")
    )
    src_parts, dst_parts = (
        partitions.toDF("graph", endpoint, "part") for endpoint in ("src", "dst")
    )
    return components, edges.join(src_parts, ["graph", "src"]).join(
        dst_parts, ["graph", "dst", "part"]
    )


def _min_ancestor_priority(edges: DataFrame, seed: int) -> DataFrame:
    """Return the minimum priority (`lot`) over each node and its ancestors."""
    priority = struct(
        xxhash64(lit(seed), "node").alias("draw"), col("node").alias("owner")
    )
    nodes = edges.select("graph", explode(array("src", "dst")).alias("node")).distinct()
    changed_count = count_if("changed")
    state = snapshot(
        nodes.withColumns({"lot": priority, "changed": lit(True)}), moving=changed_count
    )
    while state.totals["moving"]:
        current = state.rows
        sources = current.withColumnRenamed("node", "src")
        # Ancestors of a priority's owner also reach the node, so pointer jumping shortens long paths.
        shortcuts = current.select("graph", "lot.owner", "node").toDF(
            "graph", "src", "dst"
        )
        changed = broadcast_if_small(sources.filter("changed"), state.totals["moving"])
        candidates = union_all(
            edges.join(changed, ["graph", "src"]),
            shortcuts.join(sources, ["graph", "src"]),
        )
        min_priorities = (
            current.select("graph", "node", "lot", col("lot").alias("before"))
            .union(candidates.select("graph", "dst", "lot", lit(None)))
            .groupBy("graph", "node")
            .agg(
                F.min("lot").alias("lot"),
                (F.min("lot") < F.min("before")).alias("changed"),
            )
        )
        state = state.advance(min_priorities, moving=changed_count)
    return state.rows.drop("changed")


def _solve_small_partitions(edges: DataFrame, edge_count: int) -> DataFrame:
    """Find the components of small partitions, hashed into batches of roughly one task each."""
    spark = edges.sparkSession
    num_batches = max(shuffle_partitions(spark), edge_count // rows_per_task(spark))
    batched = edges.groupBy(pmod(xxhash64(*_PARTITION_KEYS), num_batches))
    return batched.applyInArrow(_label_batch, "graph string, node string, label string")


def _label_batch(batch: pa.Table) -> pa.Table:
    """Label components with Kosaraju's algorithm: search the transpose in reverse DFS postorder."""
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for graph, src, dst in zip(
        *(batch[name].to_pylist() for name in ("graph", "src", "dst"))
    ):
        successors[graph, src].append((graph, dst))
        predecessors[graph, dst].append((graph, src))

    visited: set[_Node] = set()
    postorder = [
        node
        for start in list(successors)
        for node in _dfs_postorder(start, successors, visited)
    ]
    visited.clear()
    rows = []
    for start in reversed(postorder):
        if len(component := list(_dfs_postorder(start, predecessors, visited))) > 1:
            rows += [
                {"graph": graph, "node": node, "label": start[1]}
                for graph, node in component
            ]
    schema = pa.schema(dict.fromkeys(("graph", "node", "label"), pa.string()))
    return pa.Table.from_pylist(rows, schema)


def _dfs_postorder(
    start: _Node, adjacency: dict[_Node, list[_Node]], visited: set[_Node]
) -> Iterator[_Node]:
    """Yield unvisited nodes reachable from `start` in DFS postorder, adding them to `visited`."""
    if start in visited:
        return
    visited.add(start)
    stack = [(start, iter(adjacency[start]))]
    while stack:
        next_node = next((node for node in stack[-1][1] if node not in visited), None)
        if next_node is None:
            yield stack.pop()[0]
        else:
            visited.add(next_node)
            stack.append((next_node, iter(adjacency[next_node])))
