"""Modularity-based community detection using a parallel variant of the Louvain method.

See Blondel et al., "Fast Unfolding of Communities in Large Networks" (2008). Plain label
propagation would be cheaper, but on a graph with hubs it collapses everything into one community.

At each level, nodes are split into partitions of bounded size. In each step, a task moves its own
nodes sequentially until convergence, treating all other nodes' labels as fixed. Edges stay in their
partitions, and only labels are exchanged between steps. A hub with more edges than fit in a
partition is moved using an aggregation instead.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    when,
    xxhash64,
)

from ledgermill.operators.graph.edges import (
    symmetrize_edges,
    assign_group_ids,
    relabel,
    remove_self_loops,
)
from ledgermill.operators.graph.parts import PartitionedEdges, pack_members
from ledgermill.operators.joins import broadcast_if_small, lookup
from ledgermill.scratch import Snapshot, passing_snapshots, snapshot
from ledgermill.session import rows_per_task

# If all nodes moved at once, neighbours in different partitions would keep swapping labels.
_MOVING_PERCENT = 70
# A step can fail to improve because of which nodes moved together. Stop after this many in a row.
_IDLE_STEPS = 2
# Edge rows are narrow, so a partition holds several times the usual rows per task.
_TASKS_PER_PART = 4
# A move must gain more than this, so that rounding errors cannot prevent convergence.
_LEAST_GAIN = 1e-8

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _Graph:
    """A graph with symmetric weighted edges. Each node's `volume` is its weighted degree."""

    edges: DataFrame
    nodes: DataFrame
    volume: float
    # Modularity with every node in its own community.
    modularity: float
    parts: int
    hubs: DataFrame | None

    @classmethod
    def of(cls, edges: DataFrame, checkpoint: Callable[..., Snapshot]) -> _Graph:
        edge_snapshot = checkpoint(edges)
        partition_size = _TASKS_PER_PART * rows_per_task(edges.sparkSession)
        nodes = checkpoint(
            edge_snapshot.rows.groupBy(col("src").alias("node")).agg(
                F.sum("weight").alias("volume"),
                F.sum(when(col("src") == col("dst"), col("weight"))).alias("inner"),
                (F.count("*") > partition_size).alias("is_hub"),
            ),
            all=F.sum("volume"),
            inner=F.sum("inner"),
            squares=F.sum(F.pow("volume", 2)),
            hubs=count_if("is_hub"),
        )
        volume, loop_weight, sum_squares = (
            nodes.totals[name] or 0 for name in ("all", "inner", "squares")
        )
        volume = volume or 1.0
        hubs = nodes.rows.filter("is_hub").select("node")
        return cls(
            edge_snapshot.rows,
            nodes.rows.select("node", "volume"),
            volume,
            modularity=loop_weight / volume - sum_squares / volume**2,
            parts=max(1, math.ceil(edge_snapshot.count / partition_size)),
            hubs=(
                broadcast_if_small(hubs, nodes.totals["hubs"])
                if nodes.totals["hubs"]
                else None
            ),
        )


def find_communities(edges: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Return each `node` with its community's smallest node as `group`, and the community's `size`.

    Edge direction, duplicate edges and self-loops are ignored. Each level moves nodes to the
    neighbouring community with the highest modularity gain, then contracts every community into
    one node. The labels are then refined at each level, from coarsest to finest. Both moving and
    coarsening stop once modularity improves by less than `tolerance`.
    """
    with passing_snapshots() as checkpoint, ExitStack() as stack:
        non_loop_edges = remove_self_loops(edges)
        # Hashes are far cheaper to shuffle than strings. Colliding nodes just share a community.
        endpoints = least("src", "dst"), greatest("src", "dst")
        hashed = (
            non_loop_edges.select(*map(xxhash64, endpoints))
            .toDF("src", "dst")
            .distinct()
        )
        graph = _Graph.of(
            symmetrize_edges(hashed).withColumn("weight", lit(1.0)), checkpoint
        )

        levels: list[tuple[_Graph, PartitionedEdges | None, Snapshot]] = []
        while True:
            partitions, initial = None, _singleton_labels(graph)
            if graph.parts > 1:
                partitions = PartitionedEdges(_ties(graph), graph.parts, graph.hubs)
                stack.callback(partitions.release)
                initial = _reindex_communities(
                    checkpoint(_initial_labels(graph)).rows, graph.parts
                )
            final = _optimize_modularity(
                graph, partitions, initial, len(levels), tolerance
            )
            merged = relabel(graph.edges, final.rows, "src", "dst").groupBy(
                "src", "dst"
            )
            coarser = _Graph.of(merged.agg(F.sum("weight").alias("weight")), checkpoint)
            log.info("level %d has modularity %.4f", len(levels), coarser.modularity)
            if coarser.modularity < graph.modularity + tolerance:
                break
            levels.append((graph, partitions, final))
            graph = coarser

        final = final.advance(_singleton_labels(graph))
        for depth, (finer, partitions, labels) in enumerate(reversed(levels), start=1):
            coarse_labels, initial = final, relabel(labels.rows, final.rows, "label")
            final = _optimize_modularity(finer, partitions, initial, -depth, tolerance)
            coarse_labels.discard()
            labels.discard()

        labelled = final.rows.select(col("node").alias("number"), "label")
        nodes = non_loop_edges.select(
            explode(array("src", "dst")).alias("node")
        ).distinct()
        communities = assign_group_ids(
            nodes.join(labelled, xxhash64("node") == col("number"))
        )
        final.discard()
        return communities


def _tie_break_jitter(label_col: str) -> Column:
    return pmod(xxhash64(label_col), lit(1 << 20)) * 1e-15


def _singleton_labels(graph: _Graph) -> DataFrame:
    return graph.nodes.withColumn("label", col("node"))


def _initial_labels(graph: _Graph) -> DataFrame:
    """Label each node with the smaller of its best neighbour and that neighbour's best neighbour.

    Without this, adjacent singletons in different partitions would just swap labels.
    """
    volumes = [
        graph.nodes.toDF(endpoint, f"{endpoint}_volume") for endpoint in ("src", "dst")
    ]
    gain = col("weight") - col("src_volume") * col("dst_volume") / graph.volume
    best_neighbours = (
        remove_self_loops(graph.edges)
        .join(volumes[0], "src")
        .join(volumes[1], "dst")
        .filter(gain > 0)
        .groupBy(col("src").alias("node"))
        .agg(max_by("dst", gain + _tie_break_jitter("dst")).alias("pick"))
    )
    two_hop = lookup(best_neighbours, best_neighbours.toDF("pick", "onward"), "pick")
    # Two nodes that pick each other share a label, as does any node that picks either of them.
    label = coalesce(least("pick", "onward"), "node")
    return graph.nodes.join(two_hop, "node", "left").select(
        "node", "volume", label.alias("label")
    )


def _reindex_communities(members: DataFrame, num_buckets: int) -> DataFrame:
    """Relabel communities with small integer IDs, which take fewer bytes to shuffle than hashes."""
    bucket = pmod(xxhash64("label"), num_buckets)
    row_num = (
        row_number().over(Window.partitionBy(bucket).orderBy("label")).cast("long")
    )
    ids = (
        members.select("label")
        .distinct()
        .withColumn("number", row_num * num_buckets + bucket)
    )
    reindexed = lookup(members, ids, "label", "inner")
    return reindexed.select("node", "volume", col("number").alias("label"))


def _ties(graph: _Graph) -> DataFrame:
    """Return each node's edges, plus a zero-weight self-loop to carry its volume and community."""
    edges = remove_self_loops(graph.edges).select("src", "dst", "weight", lit(0.0))
    self_loops = graph.nodes.select("node", "node", lit(0.0), "volume")
    return edges.union(self_loops).toDF("node", "dst", "weight", "volume")


def _with_communities(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Add the destination node's `label` and `community_volume` to each edge."""
    community_volumes = members.groupBy("label").agg(
        F.sum("volume").alias("community_volume")
    )
    dst_labels = members.select(col("node").alias("dst"), "label")
    return edges.join(lookup(dst_labels, community_volumes, "label", "inner"), "dst")


def _optimize_modularity(
    graph: _Graph,
    partitions: PartitionedEdges | None,
    labels: DataFrame,
    seed: int,
    tolerance: float,
) -> Snapshot:
    """Move nodes until modularity stops improving, and return the best labels found."""
    if partitions is None:
        return snapshot(_optimize_single_partition(graph, labels))
    best = state = initial = snapshot(pack_members(partitions.placed(labels)))
    best_modularity, idle_steps = -1.0, 0
    for step in count():
        # Unlike numeric literals, strings are not inlined by codegen, so compiled code is reused.
        may_move = pmod(xxhash64(lit(f"{seed} {step}"), "node"), 100) < _MOVING_PERCENT
        moves = _move_nodes(
            partitions, state.rows, initial.rows, graph.volume, may_move
        )
        next_state = snapshot(moves, merit=F.sum("merit"))
        # Each step reports the modularity of its input labels.
        modularity = (next_state.totals["merit"] or 0.0) / graph.volume
        stale = state
        log.debug("step %d starts from modularity %.4f", step, modularity)
        idle_steps = 0 if modularity >= best_modularity + tolerance else idle_steps + 1
        if modularity > best_modularity:
            stale = best
            best = state
            best_modularity = modularity
        if stale is not best and stale is not initial:
            stale.discard()
        if idle_steps == _IDLE_STEPS:
            break
        state = next_state
    next_state.discard()
    final = initial.advance(_unpack_members(best.rows, initial.rows))
    if best is not initial:
        best.discard()
    return final


def _optimize_single_partition(graph: _Graph, members: DataFrame) -> DataFrame:
    """Optimize a graph that fits in one partition. With no concurrent moves, one step is enough."""
    total_volume = graph.volume

    def optimize_partition(edges: pa.Table) -> pa.Table:
        return _GraphPartition(edges, total_volume).settled().drop_columns("merit")

    return (
        _with_communities(_ties(graph), members)
        .withColumns({"part": lit(0), "may_move": lit(True)})
        .groupBy("part")
        .applyInArrow(optimize_partition, "node long, volume double, label long")
    )


def _unpack_members(state: DataFrame, node_ids: DataFrame) -> DataFrame:
    """Explode packed state to one row per node, taking the IDs that steps omit from `node_ids`."""
    packed = state.select("part", "volume", "label").join(
        node_ids.select("part", "node"), "part"
    )
    return packed.select(inline(arrays_zip("node", "volume", "label")))


def _move_nodes(
    partitions: PartitionedEdges,
    state: DataFrame,
    node_ids: DataFrame,
    total_volume: float,
    may_move: Column,
) -> DataFrame:
    """Assign each movable node to the highest-gain community, which may be its current one.

    `merit` is a partition's contribution before any moves. Its sum divided by `total_volume` is the
    modularity of the input labels.
    """

    def optimize_partition(edges: pa.Table) -> pa.Table:
        nodes = _GraphPartition(edges, total_volume).settled().to_pydict()
        packed_cols = {name: [nodes[name]] for name in ("volume", "label")}
        return pa.table(
            {"part": edges["part"][:1], **packed_cols, "merit": [sum(nodes["merit"])]}
        )

    schema = "part long, volume array<double>, label array<long>, merit double"
    moved = partitions.apply(optimize_partition, schema, state, may_move=may_move)
    if partitions.hub_ties is None:
        return moved
    edges = _with_communities(partitions.hub_ties, _unpack_members(state, node_ids))
    hubs = _unpack_members(state.filter(col("part") == partitions.count), node_ids)
    moved_hubs = _move_hubs(edges, hubs, total_volume, may_move).withColumn(
        "part", lit(partitions.count)
    )
    return moved.unionByName(
        pack_members(moved_hubs, F.sum("merit").alias("merit")).drop("node")
    )


class _GraphPartition:
    """An in-memory partition: its nodes, all their edges, and the communities of both endpoints."""

    def __init__(self, edges: pa.Table, total_volume: float) -> None:
        self._total = total_volume
        self._neighbours = defaultdict(list)
        self._movable = set()
        self._volume = {}
        self._label = {}
        self._community_volume = {}
        col_names = (
            "node",
            "dst",
            "weight",
            "volume",
            "label",
            "community_volume",
            "may_move",
        )
        sorted_edges = edges.sort_by([("node", "ascending"), ("dst", "ascending")])
        columns = [sorted_edges[name].to_numpy().tolist() for name in col_names]
        for node, dst, weight, volume, label, community_volume, may_move in zip(
            *columns
        ):
            self._label[dst], self._community_volume[label] = label, community_volume
            if node != dst:
                self._neighbours[node].append((dst, weight))
                continue
            self._volume[node] = volume
            if may_move:
                self._movable.add(node)

    def settled(self) -> pa.Table:
        """Move nodes until convergence, and return each node's final label and initial `merit`."""
        nodes = list(self._volume)
        volumes = list(self._volume.values())
        contributions = [
            self._gains(node)[self._label[node]] - volume**2 / self._total
            for node, volume in zip(nodes, volumes)
        ]
        while affected := self._sweep(self._movable):
            while affected:
                affected = self._sweep(affected & self._movable)
        labels = [self._label[node] for node in nodes]
        return pa.table(
            {"node": nodes, "volume": volumes, "label": labels, "merit": contributions}
        )

    def _sweep(self, nodes: set[int]) -> set[int]:
        """Try to move each node in turn, and return the neighbours of the nodes that moved."""
        affected = set()
        for node in sorted(nodes):
            current_label = self._label[node]
            gains = self._gains(node)
            if (
                gains[best_label := max(gains, key=gains.get)]
                > gains[current_label] + _LEAST_GAIN
            ):
                self._label[node] = best_label
                self._community_volume[current_label] -= self._volume[node]
                self._community_volume[best_label] += self._volume[node]
                affected.update(neighbour for neighbour, _ in self._neighbours[node])
        return affected

    def _gains(self, node: int) -> dict[int, float]:
        """Return the node's modularity gain for its current community and each neighbouring one."""
        current_label = self._label[node]
        share = self._volume[node] / self._total
        gains = {
            current_label: -share
            * (self._community_volume[current_label] - self._volume[node])
        }
        for neighbour, weight in self._neighbours[node]:
            label = self._label[neighbour]
            if label in gains:
                gains[label] += weight
            else:
                gains[label] = weight - share * self._community_volume[label]
        return gains


def _move_hubs(
    edges: DataFrame, members: DataFrame, total_volume: float, may_move: Column
) -> DataFrame:
    """Move each hub at most once. Its edge weights are combined by community on the map side."""
    is_current = (col("label") == col("own")).cast("double")
    other_volume = col("community_volume") - is_current * col("volume")
    gain = col("weight") - col("volume") * other_volume / total_volume
    candidates = edges.groupBy("node", "label", "community_volume").agg(
        F.sum("weight").alias("weight")
    )
    return (
        lookup(candidates, members.withColumnRenamed("label", "own"), "node", "inner")
        .filter(may_move | (col("label") == col("own")))
        .groupBy("node", "volume")
        .agg(
            max_by(
                "label", gain + is_current * _LEAST_GAIN + _tie_break_jitter("label")
            ).alias("label"),
            F.sum(is_current * (gain - F.pow("volume", 2) / total_volume)).alias(
                "merit"
            ),
        )
    )
