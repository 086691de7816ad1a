"""Edge and label transformations shared by the graph algorithms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from ledgermill.operators.joins import lookup
from ledgermill.scratch import snapshot


def remove_self_loops(edges: DataFrame) -> DataFrame:
    """Keep only edges whose source and destination differ."""
    return edges.filter(col("src") != col("dst"))


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return deduplicated undirected edges, with the smaller node as `src`."""
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    return edges.select(*endpoints).distinct()


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap `src` and `dst`, leaving other columns unchanged."""
    return edges.withColumns({"src": col("dst"), "dst": col("src")})


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    return edges.unionByName(reverse_edges(edges))


def relabel(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Replace each node in `columns` with its `label`, leaving unlabelled nodes unchanged."""
    for column in columns:
        mapping = labels.select(col("node").alias(column), col("label").alias("_label"))
        df = (
            df.join(mapping, column, "left")
            .withColumn(column, coalesce("_label", column))
            .select(*df.columns)
        )
    return df


def assign_group_ids(labels: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return each `node` with its label's minimum node (`group`) and `size`, within `scope`."""
    members = snapshot(labels).rows
    group_keys = [*scope, "label"]
    groups = members.groupBy(*group_keys).agg(
        F.min("node").alias("group"), count("*").alias("size")
    )
    return lookup(members, groups, group_keys, "inner").select(
        *scope, "node", "group", "size"
    )
