"""PageRank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from ledgermill.scratch import snapshot
from ledgermill.session import rows_per_task, estimate_task_count


def page_rank(
    edges: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return each `node` with its `score` after a fixed number of iterations. Scores sum to 1.

    Edges are deduplicated, and dangling nodes distribute their score across all nodes. The edges
    are partitioned once and cached, so each iteration shuffles only scores. Edges of high-degree
    nodes are salted (`lane`), and the node's score is replicated to each salt bucket.
    """
    distinct_edges = snapshot(edges.select("src", "dst").distinct())
    dangling_weight = F.sum(when(col("outgoing") == 0, col("weight")))
    # A node's weight is its score times the number of nodes.
    state = snapshot(
        distinct_edges.rows.select(posexplode(array("src", "dst")).alias("end", "node"))
        .groupBy("node")
        .agg(count_if(col("end") == 0).alias("outgoing"), lit(1.0).alias("weight")),
        stranded=dangling_weight,
    )
    num_nodes = max(state.count, 1)
    salted_edges = (
        distinct_edges.rows.withColumnRenamed("src", "node")
        .join(state.rows, "node")
        .select(
            "node",
            pmod(xxhash64("dst"), _lanes(edges.sparkSession)).alias("lane"),
            "dst",
        )
        .repartition(
            estimate_task_count(edges.sparkSession, distinct_edges.count),
            "node",
            "lane",
        )
        .sortWithinPartitions("node", "lane")
        .persist()
    )
    try:
        for iteration in range(iterations):
            base_weight = (
                1 - damping + damping * (state.totals["stranded"] or 0) / num_nodes
            )
            weight = (col("received") * damping + base_weight).alias("weight")
            weights = _propagate_scores(state.rows, salted_edges).select(
                "node", "outgoing", weight
            )
            # Retain the initial snapshot: lost cache partitions are recomputed from it.
            state = (state.advance if iteration else snapshot)(
                weights, stranded=dangling_weight
            )
    finally:
        salted_edges.unpersist()
    return state.rows.select("node", (col("weight") / num_nodes).alias("score"))


def _lanes(spark: SparkSession) -> Column:
    return ceil(col("outgoing") / rows_per_task(spark))


def _propagate_scores(nodes: DataFrame, salted_edges: DataFrame) -> DataFrame:
    """Split each node's weight across its outgoing edges and sum per destination as `received`."""
    contributions = nodes.filter(col("outgoing") > 0).select(
        "node",
        explode(sequence(lit(0), _lanes(nodes.sparkSession) - 1)).alias("lane"),
        (col("weight") / col("outgoing")).alias("share"),
    )
    return (
        salted_edges.join(contributions, ["node", "lane"])
        .select(col("dst").alias("node"), lit(0).alias("outgoing"), "share")
        .union(nodes.select("node", "outgoing", lit(0.0)))
        .groupBy("node")
        .agg(F.max("outgoing").alias("outgoing"), F.sum("share").alias("received"))
    )
