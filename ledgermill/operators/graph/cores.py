"""Compute the k-core of an undirected graph."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, pmod, xxhash64

from ledgermill.operators.graph.components import connected_components
from ledgermill.operators.graph.edges import (
    symmetrize_edges,
    to_undirected,
    remove_self_loops,
)
from ledgermill.operators.joins import broadcast_if_small, lookup
from ledgermill.scratch import Snapshot, snapshot
from ledgermill.session import rows_per_task

# Needing this many passes indicates long chains, so each chain is co-located in one partition.
_PASSES_PER_COMPACTION = 4


def k_core(edges: DataFrame, k: int) -> DataFrame:
    """Return the nodes of the largest subgraph in which every node has at least `k` neighbours.

    Each `node` has its degree within the core as `inside`, and in the full graph as `overall`.

    Each pass splits the nodes into partitions of bounded size. A task repeatedly removes its nodes
    of degree below `k` until none remain, so the edge set shrinks with every pass. Periodically,
    connected low-degree nodes are co-located so that a whole chain is removed in one pass.
    """
    links = snapshot(to_undirected(remove_self_loops(edges)))
    degrees = initial_degrees = _degrees(links.rows, k)
    for iteration in count(1):
        if not degrees.totals["weak"]:
            break
        colocate_chains = iteration % _PASSES_PER_COMPACTION == 0
        removed = snapshot(
            _peel(links.rows, _parts(links, degrees.rows, k, colocate_chains), k)
        )
        removed_nodes = broadcast_if_small(removed.rows, removed.count)
        links = links.advance(
            _join_on_both_endpoints(links.rows, removed_nodes, "left_anti")
        )
        removed.discard()
        if degrees is not initial_degrees:
            degrees.discard()
        degrees = _degrees(links.rows, k)
    links.discard()
    return degrees.rows.toDF("node", "inside").join(
        initial_degrees.rows.toDF("node", "overall"), "node"
    )


def _degrees(links: DataFrame, k: int) -> Snapshot:
    degrees = (
        symmetrize_edges(links)
        .groupBy(col("src").alias("node"))
        .agg(F.count("*").alias("degree"))
    )
    return snapshot(degrees, weak=count_if(col("degree") < k))


def _join_on_both_endpoints(links: DataFrame, nodes: DataFrame, how: str) -> DataFrame:
    for endpoint in ("src", "dst"):
        links = links.join(nodes.select(col("node").alias(endpoint)), endpoint, how)
    return links


def _parts(
    links: Snapshot, degrees: DataFrame, k: int, colocate_chains: bool
) -> DataFrame:
    """Assign each `node` a `part`. Hubs too large for a task are skipped until they fit in one."""
    max_rows = max(rows_per_task(degrees.sparkSession), k)
    nodes = degrees.filter(col("degree") <= max_rows)
    partition_key = col("node")
    if colocate_chains:
        chain_edges = _join_on_both_endpoints(
            links.rows, degrees.filter(col("degree") <= 2 * k), "left_semi"
        )
        chains = connected_components(chain_edges).filter(col("size") <= max_rows)
        nodes = nodes.join(chains, "node", "left")
        partition_key = coalesce("group", "node")
    num_partitions = math.ceil(2 * links.count / max_rows)
    return nodes.select(
        "node", pmod(xxhash64(partition_key), num_partitions).alias("part")
    )


def _peel(links: DataFrame, parts: DataFrame, k: int) -> DataFrame:
    """Return the nodes that fall below degree `k` even if all nodes in other partitions remain."""

    def peel_partition(edges: pa.Table) -> pa.Table:
        degrees = Counter()
        local_neighbours = defaultdict(list)
        for node, neighbour in zip(edges["node"].to_pylist(), edges["dst"].to_pylist()):
            degrees[node] += 1
            local_neighbours[neighbour].append(node)
        removed = [node for node, degree in degrees.items() if degree < k]
        for node in removed:
            degrees.subtract(local_neighbours[node])
            removed += [
                other for other in local_neighbours[node] if degrees[other] == k - 1
            ]
        return pa.table({"node": pa.array(removed, edges["node"].type)})

    partitioned = lookup(
        symmetrize_edges(links).withColumnRenamed("src", "node"), parts, "node", "inner"
    )
    return partitioned.groupBy("part").applyInArrow(
        peel_partition, parts.select("node").schema
    )
