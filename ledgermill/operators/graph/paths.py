"""Graph traversals of unbounded depth: temporal reachability and tree root lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from ledgermill.operators.joins import as_of_join, broadcast_if_small
from ledgermill.scratch import passing_snapshots, snapshot

# A search still running after this many iterations is on a long path, so enable path doubling.
_STEPS_BEFORE_DOUBLING = 16


def earliest_arrivals(edges: DataFrame, origin: str | None) -> DataFrame:
    """Return each `node` reachable from `origin`, with its earliest arrival time as `reached`.

    Edges also have a time `at` and an `id`. Times must strictly increase along a path. `via` is the
    ID of the path's last edge, with ties broken by the smallest ID.

    Only nodes whose arrival time just improved are expanded, so later iterations join the edges to
    a small frontier. Long chains are traversed by path doubling.
    """
    eligible_edges = edges.filter(col("dst") != lit(origin)).select(
        "src", "dst", "at", "id"
    )
    hops = snapshot(eligible_edges).rows.withColumn("departs", col("at"))
    first_hops = hops.filter(col("src") == lit(origin))

    improved_count = count_if("improved")
    state = snapshot(
        first_hops.groupBy(col("dst").alias("node")).agg(
            F.min("at").alias("reached"), lit(True).alias("improved")
        ),
        frontier=improved_count,
    )
    shortcuts, steps = hops, 0
    with passing_snapshots() as checkpoint:
        while frontier_size := state.totals["frontier"]:
            candidates = _traversable_paths(
                broadcast_if_small(state.rows.filter("improved"), frontier_size), hops
            )
            if (steps := steps + 1) > _STEPS_BEFORE_DOUBLING:
                shortcuts = checkpoint(_double_paths(shortcuts)).rows
                candidates = candidates.unionByName(
                    _traversable_paths(state.rows, shortcuts)
                )
            arrivals = (
                state.rows.select("node", "reached", col("reached").alias("before"))
                .union(candidates.select("dst", "at", lit(None)))
                .groupBy("node")
                .agg(
                    F.min("reached").alias("reached"),
                    (~F.min("reached").eqNullSafe(F.min("before"))).alias("improved"),
                )
            )
            state = state.advance(arrivals, frontier=improved_count)

    earliest = F.min(struct("at", "id"))
    return (
        first_hops.unionByName(_traversable_paths(state.rows, hops))
        .groupBy(col("dst").alias("node"))
        .agg(earliest["at"].alias("reached"), earliest["id"].alias("via"))
    )


def _traversable_paths(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """Return the paths that depart from one of `nodes` strictly after its arrival time."""
    joined = paths.join(nodes.withColumnRenamed("node", "src"), "src")
    return joined.filter(col("departs") > col("reached")).select(*paths.columns)


def _double_paths(paths: DataFrame) -> DataFrame:
    """Prepend to each path the latest path that arrives at its source before it departs.

    Paths with no such predecessor are dropped.
    """
    arrivals = paths.groupBy("dst", "at").agg(F.max(struct("departs", "src")))
    joined = as_of_join(
        paths, arrivals.toDF("src", "departs", "start"), ["src"], "departs", strict=True
    )
    return joined.filter(col("match").isNotNull()).select(
        "match.start.*", "dst", "at", "id"
    )


def find_roots(parents: DataFrame) -> DataFrame:
    """Return each `node` and its single `parent`, with its `root` and `depth`.

    `root` and `depth` are null if the ancestor chain reaches a cycle. Uses pointer jumping, which
    doubles the distance covered in each iteration.
    """
    resolved_count = count_if("done")
    state = snapshot(
        parents.select(
            "node",
            "parent",
            col("parent").alias("root"),
            lit(1).cast("long").alias("depth"),
            lit(False).alias("done"),
        ),
        finished=resolved_count,
    )
    # Each iteration makes progress while any unresolved node has a root. The rest lead into cycles.
    previous_count = -1
    while previous_count < state.totals["finished"] < state.count:
        previous_count = state.totals["finished"]
        ancestors = state.rows.select(
            col("node").alias("root"), struct("root", "depth", "done").alias("above")
        )
        updated = (
            state.rows.filter(~col("done"))
            .join(ancestors, "root", "left")
            .select(
                "node",
                "parent",
                coalesce("above.root", "root"),
                col("depth") + coalesce("above.depth", lit(0)),
                coalesce("above.done", lit(True)),
            )
        )
        state = state.advance(
            state.rows.filter("done").union(updated), finished=resolved_count
        )

    resolved_cols = [
        when(col("done"), col(name)).alias(name) for name in ("root", "depth")
    ]
    return state.rows.select("node", "parent", *resolved_cols)
