"""Native and token transfer graph analysis: PageRank, communities and trading rings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgermill.functions.addresses import is_nonzero_address
from ledgermill.operators.graph.communities import find_communities
from ledgermill.operators.graph.cycles import strong_components
from ledgermill.operators.graph.edges import remove_self_loops
from ledgermill.operators.graph.page_rank import page_rank
from ledgermill.plans.selections import filter_nfts, filter_positive_value
from ledgermill.sources.tables import FolderTables


def _counterparty_edges(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Build sender-to-receiver edges, excluding self-loops, mints and burns."""
    transfers = df.filter(
        is_nonzero_address("from_address") & is_nonzero_address("to_address")
    )
    endpoints = col("from_address").alias("src"), col("to_address").alias("dst")
    return remove_self_loops(transfers.select(*endpoints, *extra_cols))


def transfer_edges(transactions: DataFrame, transfers: DataFrame) -> DataFrame:
    """Build a sender-to-receiver edge for each native payment and token transfer."""
    return _counterparty_edges(filter_positive_value(transactions)).union(
        _counterparty_edges(transfers)
    )


def find_trading_rings(transfers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Find strongly connected components in each NFT collection's transfer graph."""
    nft_edges = filter_nfts(_counterparty_edges(transfers, "token_address"), contracts)
    rings = strong_components(nft_edges.withColumnRenamed("token_address", "graph"))
    return rings.toDF("token_address", "address", "ring_id", "ring_size")


def address_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score addresses with ten iterations of PageRank over native and token transfers."""
    tables = FolderTables(spark, data_dir)
    edges = transfer_edges(tables.transactions, tables.token_transfers)
    return page_rank(edges).toDF("address", "score")


def address_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the transfer graph, each identified by its minimum address."""
    tables = FolderTables(spark, data_dir)
    edges = transfer_edges(tables.transactions, tables.token_transfers)
    return find_communities(edges).toDF("address", "community_id", "community_size")


def nft_trading_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find address groups that transfer a collection's NFTs in cycles, a sign of wash trading."""
    tables = FolderTables(spark, data_dir)
    return find_trading_rings(tables.token_transfers, tables.contracts)
