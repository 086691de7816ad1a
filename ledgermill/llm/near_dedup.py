"""Near-duplicate detection by weighted MinHash over TF-IDF shingles, verified by weighted Jaccard.

Texts that share an LSH band are candidates, candidates that meet the threshold form edges, and each
connected component is a cluster. Buckets are not capped, yet candidate pairs are never materialized:

1. Texts whose unique shingles alone keep them below the threshold are pruned before sketching.
2. Buckets with the same leader form a block. Each block is split into tiles of bounded size that
   all include the leader. A task links a tile's candidates, skipping those already connected.
3. In a block with multiple tiles, texts outside the largest cluster are compared with every tile.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    left,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from ledgermill.llm.corpus import (
    LOW_RESOURCE_CONF,
    id_sort_fields,
    or_empty,
    read_table,
    unpack_row,
    pack_row,
)
from ledgermill.llm.shingles import HASH, WEIGHT, build_shingle_vectors
from ledgermill.llm.weighted_minhash import WeightedMinHashSampler
from ledgermill.operators.graph.components import connected_components
from ledgermill.operators.joins import broadcast_if_small, lookup
from ledgermill.scratch import passing_snapshots, snapshot
from ledgermill.session import shuffle_partitions, tuned

# Prevents floating-point error from rejecting a similarity exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-7
# Fixed overhead of each text in a tile, measured in shingles.
_PER_TEXT_COST = 500
# Maximum number of smaller tiles that a full tile can be split into.
_MAX_SPLITS = 8
# Grouping keys for one comparison task: a tile and the batch of queries (`party`) compared with it.
_COMPARISON_KEYS = ("leader", "tile", "party")


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. The default bands miss 1 in 14,000 pairs at the threshold."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 24
    rows_per_band: int = 5
    shingles_per_tile: int = 1_000_000


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with its cluster's smallest id (`class_id`) and `class_size`.

    Case and ASCII punctuation are ignored. Text shorter than a shingle becomes a single shingle,
    so null, empty and blank texts form one cluster. Null ids sort last, and duplicate rows are
    counted separately. A similarity equal to the threshold is a match. Empty input gives empty
    output. Only the id and text columns are read.
    """
    return _assign_clusters(docs, config).select(
        "doc_id", col("keeper.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to one row per cluster, keeping the smallest id and preserving all columns."""
    is_canonical = (struct(*id_sort_fields(), "key") == col("keeper")).alias("stays")
    join_key = struct("doc_id", "key").alias("identity")
    key_counts = _assign_clusters(docs, config).groupBy(join_key, is_canonical).count()
    duplicates = snapshot(
        key_counts.filter(~col("stays") | (col("count") > 1)),
        repeated=count_if("stays"),
    )
    keyed_df = docs.select(pack_row(), "doc_id", _text_key()).select("row", join_key)
    deduped_df = keyed_df.join(
        broadcast_if_small(duplicates.rows, duplicates.count), "identity", "anti"
    )
    if repeated_count := duplicates.totals["repeated"]:
        repeated_keys = broadcast_if_small(
            duplicates.rows.filter("stays"), repeated_count
        )
        repeated_rows = keyed_df.join(repeated_keys, "identity", "semi")
        canonical_rows = repeated_rows.groupBy("identity").agg(
            min_by("row", to_json("row")).alias("row")
        )
        deduped_df = deduped_df.unionByName(canonical_rows)
    return unpack_row(deduped_df)


def _text_key() -> Column:
    return unhex(left(sha2(or_empty("text"), 256), lit(32))).alias("key")


def _assign_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each document's id, text `key`, cluster size and canonical document (`keeper`)."""
    texts = docs.select("doc_id", _text_key(), or_empty("text").alias("text"))
    with passing_snapshots() as temp_snapshot, tuned(
        docs.sparkSession, LOW_RESOURCE_CONF
    ):
        keys = temp_snapshot(
            texts.select("doc_id", "key", octet_length("text").alias("bytes"))
        ).rows
        text_count, total_bytes = (
            keys.drop("doc_id").distinct().agg(count("*"), F.sum("bytes")).first()
        )
        shingle_size = config.shingle_words
        min_shared_ratio = config.threshold - _ROUNDING_TOLERANCE
        sketch_fn = WeightedMinHashSampler(config.bands, config.rows_per_band).band_keys
        vectors = build_shingle_vectors(
            texts,
            text_count,
            total_bytes or 0,
            shingle_size,
            min_shared_ratio,
            sketch_fn,
        )
        cost = (octet_length("shingles") / HASH.itemsize).cast("long") + _PER_TEXT_COST
        clusters = _link(temp_snapshot(vectors.withColumn("cost", cost)).rows, config)
        members = snapshot(_with_cluster(keys.drop("bytes"), clusters)).rows
    summaries = members.groupBy("class").agg(
        F.min(struct(*id_sort_fields(), "key")).alias("keeper"),
        count("*").alias("class_size"),
    )
    return lookup(members, summaries, "class", "inner")


def _link(vectors: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the connected components of the texts that have at least one near duplicate."""
    with passing_snapshots() as temp_snapshot:
        members = temp_snapshot(
            _assign_tiles(_assign_bucket_leaders(vectors), config), tiles=F.max("tiles")
        )
        edges = temp_snapshot(
            _verify_candidates(_within_tile_groups(members.rows), vectors, config)
        ).rows
        clusters = connected_components(edges)
        if (members.totals["tiles"] or 0) > 1:
            multi_tile_df = temp_snapshot(
                _with_cluster(members.rows.filter(col("tiles") > 1), clusters)
            ).rows
            cross_tile_edges = temp_snapshot(
                _verify_candidates(
                    _cross_tile_groups(multi_tile_df, config), vectors, config
                )
            )
            if cross_tile_edges.count:
                clusters = connected_components(
                    edges.unionByName(cross_tile_edges.rows)
                )
        return clusters


def _assign_bucket_leaders(vectors: DataFrame) -> DataFrame:
    """Pair each text with each distinct bucket `leader`, the member with lowest `private` weight."""
    entries = vectors.select("key", "cost", "private", explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min(struct("private", "key"))["key"].alias("leader"),
        count("*").alias("members"),
    )
    entries_with_leader = lookup(
        entries, buckets.filter(col("members") > 1), "bucket", "inner"
    )
    return entries_with_leader.select("leader", "key", "cost").distinct()


def _assign_tiles(
    members: DataFrame,
    config: SimilarityConfig,
    index_col: str = "tile",
    count_col: str = "tiles",
) -> DataFrame:
    """Hash-partition each leader's members into bounded tiles, adding the tile index and count.

    Large blocks are split further than required while there are enough tasks for all tile pairs.
    """
    load = F.sum("cost") / config.shingles_per_tile
    max_parallel_tiles = math.isqrt(shuffle_partitions(members.sparkSession))
    parallel_tiles = least(ceil(load * _MAX_SPLITS), lit(max_parallel_tiles))
    tile_count = greatest(ceil(load), parallel_tiles).alias(count_col)
    members_with_count = lookup(
        members, members.groupBy("leader").agg(tile_count), "leader", "inner"
    )
    return members_with_count.withColumn(
        index_col, pmod(xxhash64("key"), col(count_col))
    )


def _within_tile_groups(members: DataFrame) -> DataFrame:
    """Build one comparison group per tile, containing its members and their leader."""
    tiles = when(col("key") == col("leader"), _index_range("tiles")).otherwise(
        array("tile")
    )
    singletons = members.withColumns({"class": col("key"), "party": lit(0)})
    return _with_comparison_roles(
        singletons.withColumn("tile", explode(tiles)), asks=True, answers=True
    )


def _cross_tile_groups(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Pair each tile with each batch of texts outside the leader's largest cluster."""
    cluster_sizes = members.groupBy("leader", "class").count()
    largest_clusters = cluster_sizes.groupBy("leader").agg(
        F.max(struct("count", "class"))["class"].alias("main")
    )
    unmerged_df = lookup(members, largest_clusters, "leader").filter(
        col("class") != col("main")
    )
    queries = _assign_tiles(unmerged_df, config, "party", "parties")
    targets = lookup(
        members, queries.select("leader", "parties").distinct(), "leader", "inner"
    )
    replicated_queries = queries.withColumn("tile", explode(_index_range("tiles")))
    replicated_targets = targets.withColumn("party", explode(_index_range("parties")))
    return _with_comparison_roles(replicated_queries, asks=True).union(
        _with_comparison_roles(replicated_targets, answers=True)
    )


def _index_range(count_col: str) -> Column:
    return sequence(lit(0).cast("long"), col(count_col) - 1)


def _with_comparison_roles(
    texts: DataFrame, asks: bool = False, answers: bool = False
) -> DataFrame:
    roles = lit(asks).alias("asks"), lit(answers).alias("answers")
    return texts.select(*_COMPARISON_KEYS, "key", "class", *roles)


def _with_cluster(df: DataFrame, clusters: DataFrame) -> DataFrame:
    assignments = clusters.select(col("node").alias("key"), col("group").alias("class"))
    return lookup(df, assignments, "key").withColumn("class", coalesce("class", "key"))


def _verify_candidates(
    comparison_groups: DataFrame, vectors: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def verify_group(texts: pa.Table) -> pa.Table:
        edges = _find_spanning_edges(
            texts.sort_by("private"), config.threshold - _ROUNDING_TOLERANCE
        )
        edge_array = pa.array(
            edges, pa.struct({"src": pa.binary(), "dst": pa.binary()})
        )
        return pa.Table.from_struct_array(edge_array)

    return (
        comparison_groups.join(vectors.drop("cost"), "key")
        .groupBy(*_COMPARISON_KEYS)
        .applyInArrow(verify_group, "src binary, dst binary")
    )


def _find_spanning_edges(
    texts: pa.Table, threshold: float
) -> list[tuple[bytes, bytes]]:
    """Return edges that merge the clusters of matching queries (`asks`) and targets (`answers`)."""
    keys = texts["key"].to_pylist()
    weights = [np.frombuffer(buffer, WEIGHT) for buffer in texts["weights"].to_pylist()]
    lengths = np.array([len(vector) for vector in weights])
    shingles = np.frombuffer(b"".join(texts["shingles"].to_pylist()), HASH)
    shingle_indices = np.split(
        np.unique(shingles, return_inverse=True)[1], np.cumsum(lengths)[:-1]
    )
    shared_weights = np.array([vector.sum(dtype=float) for vector in weights])
    total_weights = shared_weights + texts["private"].to_numpy()
    bands = texts["bands"].combine_chunks().flatten().to_numpy().reshape(len(keys), -1)
    clusters = np.unique(texts["class"].to_numpy(), return_inverse=True)[1]
    is_target = texts["answers"].to_numpy().copy()

    edges = []
    dense_query = np.zeros(len(shingles), WEIGHT)
    for query in np.flatnonzero(texts["asks"].to_numpy()):
        is_target[query] = False
        # Minimum intersection weight for the weighted Jaccard similarity to reach the threshold.
        min_overlap = (
            (total_weights + total_weights[query]) * threshold / (1 + threshold)
        )
        is_eligible = (
            is_target
            & (clusters != clusters[query])
            & (np.minimum(shared_weights, shared_weights[query]) >= min_overlap)
        )
        candidates = np.flatnonzero(is_eligible)
        candidates = candidates[(bands[candidates] == bands[query]).any(axis=1)]
        if not len(candidates):
            continue
        dense_query[shingle_indices[query]] = weights[query]
        min_weights = np.minimum(
            dense_query[
                np.concatenate([shingle_indices[candidate] for candidate in candidates])
            ],
            np.concatenate([weights[candidate] for candidate in candidates]),
        )
        dense_query[shingle_indices[query]] = 0
        overlap = np.add.reduceat(
            min_weights,
            np.cumsum(lengths[candidates]) - lengths[candidates],
            dtype=float,
        )
        for candidate in candidates[overlap >= min_overlap[candidates]]:
            if clusters[candidate] != clusters[query]:
                clusters[clusters == clusters[candidate]] = clusters[query]
                edges.append((keys[query], keys[candidate]))
    return edges


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and a similarity threshold of 0.8."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))
