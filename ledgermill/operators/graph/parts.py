"""Partition a graph once so that iterative algorithms avoid shuffling its edges.

State between iterations is packed into one row per partition, with arrays sorted by node. In each
iteration, a partition sends every other partition the communities of the nodes that the receiver
has edges to. Both sides know these nodes, so messages hold only labels and volumes, in node order.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgermill.session import shuffle_partitions

_INT64_DTYPE = np.dtype("<i8")
_MESSAGE_SCHEMA = pa.schema(
    {"part": pa.int64(), "home": pa.int64(), "communities": pa.binary()}
)
# Use several Spark partitions per graph partition to reduce hash collisions.
_PARTITIONS_PER_PART = 4


def pack_members(members: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per `part`, with arrays of its members' `node`, `volume` and `label`."""
    fields = ("node", "volume", "label")
    sorted_members = sort_array(collect_list(struct(*fields))).alias("members")
    arrays = {field: col("members")[field] for field in fields}
    return (
        members.groupBy("part")
        .agg(sorted_members, *aggregates)
        .withColumns(arrays)
        .drop("members")
    )


class PartitionedEdges:
    """Edges from `node` to `dst`, partitioned by source node and cached until `release` is called.

    Every node must have a self-loop, and volumes must be whole numbers. The `hubs` form an extra
    partition with ID `count` that is not assigned to a task; their edges are in `hub_ties`.
    """

    def __init__(
        self, edges: DataFrame, num_parts: int, hubs: DataFrame | None
    ) -> None:
        self.count = num_parts
        self._hubs = hubs
        self._cached = []
        edges = self.placed(self.placed(edges), "dst", "home")
        self._ties = self._cache(edges.where(col("part") < num_parts), "part")
        routes = self._ties.select("home", "part", "dst").distinct()
        self.hub_ties = None
        if hubs is not None:
            hub_edges = edges.where(col("part") == num_parts).select(
                "node", "dst", "weight"
            )
            self.hub_ties = self._cache(hub_edges, "dst")
            # Hubs adjacent only to other hubs still occupy an index in their partition's node order.
            routes = routes.union(hubs.select(lit(num_parts), lit(num_parts), "node"))
        self._routes = self._cache(routes, "home")

    def placed(
        self, df: DataFrame, node_col: str = "node", output_col: str = "part"
    ) -> DataFrame:
        """Add `output_col` with the graph partition ID of the node in `node_col`."""
        part_id = pmod(xxhash64(node_col), self.count)
        if self._hubs is None:
            return df.withColumn(output_col, part_id)
        hubs = self._hubs.select(
            col("node").alias(node_col), lit(self.count).alias(output_col)
        )
        return df.join(hubs, node_col, "left").withColumn(
            output_col, coalesce(output_col, part_id)
        )

    def apply(
        self,
        func: Callable[[pa.Table], pa.Table],
        schema: str,
        state: DataFrame,
        **columns: Column,
    ) -> DataFrame:
        """Apply `func` to each partition's edges, with `columns` and the `dst` community added."""

        def process_partition(edges: pa.Table, messages: pa.Table) -> pa.Table:
            return func(_apply_messages(edges, messages))

        sizes = (
            state.select("part", inline(arrays_zip("label", "volume")))
            .groupBy("label")
            .agg(
                F.sum("volume").cast("long").alias("size"),
                collect_set("part").alias("homes"),
            )
            .select(explode("homes").alias("home"), "label", "size")
        )
        labels = state.select(col("part").alias("home"), col("label").alias("labels"))
        updates = sizes.unionByName(labels, allowMissingColumns=True).groupBy("home")
        senders = self._routes.groupBy("home").cogroup(updates)
        messages = senders.applyInArrow(
            _build_messages, from_arrow_schema(_MESSAGE_SCHEMA)
        )
        incoming = messages.where(col("part") < self.count).groupBy("part")
        receivers = self._ties.withColumns(columns).groupBy("part").cogroup(incoming)
        return receivers.applyInArrow(process_partition, schema)

    def release(self) -> None:
        while self._cached:
            self._cached.pop().unpersist()

    def _cache(self, df: DataFrame, key: str) -> DataFrame:
        num_partitions = min(
            _PARTITIONS_PER_PART * self.count, shuffle_partitions(df.sparkSession)
        )
        self._cached.append(
            df.repartition(num_partitions, key).sortWithinPartitions(key).persist()
        )
        # The planner only uses a cache's partitioning once the cache is materialised.
        self._cached[-1].count()
        return self._cached[-1]


def _build_messages(routes: pa.Table, news: pa.Table) -> pa.Table:
    """Build a partition's messages. `news` has one `labels` row and one `size` row per label."""
    labels = news["labels"].drop_null()[0].values.to_numpy()
    sizes = news.select(["label", "size"]).drop_null().sort_by("label")
    volumes = sizes["size"].to_numpy()[
        np.searchsorted(sizes["label"].to_numpy(), labels)
    ]
    communities = np.column_stack([labels, volumes]).astype(_INT64_DTYPE).view(np.uint8)

    routes = routes.sort_by([("part", "ascending"), ("dst", "ascending")])
    node_indices = np.unique(routes["dst"].to_numpy(), return_inverse=True)[1]
    part_ids, offsets = np.unique(routes["part"].to_numpy(), return_index=True)
    # Transposing turns the high bytes of small integers into zero runs that compress in the shuffle.
    messages = [
        communities[indices].T.tobytes()
        for indices in np.split(node_indices, offsets[1:])
    ]
    return pa.table(
        [part_ids, routes["home"].take(offsets), messages], schema=_MESSAGE_SCHEMA
    )


def _apply_messages(edges: pa.Table, messages: pa.Table) -> pa.Table:
    payloads = messages.sort_by("home")["communities"].to_pylist()
    byte_planes = [
        np.frombuffer(buf, np.uint8).reshape(2 * _INT64_DTYPE.itemsize, -1)
        for buf in payloads
    ]
    communities = np.ascontiguousarray(np.hstack(byte_planes).T).view(_INT64_DTYPE)

    edges = edges.sort_by([("home", "ascending"), ("dst", "ascending")])
    dst_nodes = edges["dst"].to_numpy()
    labels, volumes = communities[
        np.append(0, np.cumsum(dst_nodes[1:] != dst_nodes[:-1]))
    ].T
    labelled = edges.append_column("label", pa.array(labels))
    return labelled.append_column("community_volume", pa.array(volumes.astype(float)))
