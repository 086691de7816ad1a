"""Native payment graph analysis: connected components, k-core and temporal reachability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, desc

from ledgermill.operators.graph.components import connected_components
from ledgermill.operators.graph.cores import k_core
from ledgermill.operators.graph.paths import earliest_arrivals
from ledgermill.plans.selections import payments
from ledgermill.sources.tables import FolderTables


def _payment_edges(transactions: DataFrame) -> DataFrame:
    edges = payments(transactions).select(
        "from_address", "to_address", "block_timestamp", "hash"
    )
    return edges.toDF("src", "dst", "at", "id")


def cluster_addresses(transactions: DataFrame) -> DataFrame:
    """Label each sender and receiver with its connected component's minimum address and size."""
    return connected_components(_payment_edges(transactions)).toDF(
        "address", "cluster_id", "cluster_size"
    )


def find_core_addresses(transactions: DataFrame, min_degree: int = 3) -> DataFrame:
    """Find the k-core, in which each address has at least `min_degree` core counterparties."""
    return k_core(_payment_edges(transactions), min_degree).toDF(
        "address", "core_partners", "all_partners"
    )


def find_top_payer(transactions: DataFrame) -> str | None:
    """Return the address that sent the most payments, breaking ties by lowest address."""
    counts = (
        _payment_edges(transactions)
        .groupBy("src")
        .agg(count_distinct("id").alias("payments"))
    )
    top_payer = counts.orderBy(desc("payments"), "src").first()
    return top_payer["src"] if top_payer else None


def find_reachable_addresses(transactions: DataFrame, origin: str | None) -> DataFrame:
    """Find addresses that funds from `origin` could reach, with the earliest time and payment."""
    return earliest_arrivals(_payment_edges(transactions), origin).toDF(
        "address", "reached_at", "via_txn"
    )


def address_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster addresses connected directly or transitively by native payments."""
    return cluster_addresses(FolderTables(spark, data_dir).transactions)


def payment_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 3-core of the payment graph, which excludes one-off and relay addresses."""
    return find_core_addresses(FolderTables(spark, data_dir).transactions)


def trace_funds(
    spark: SparkSession, data_dir: str, origin: str | None = None
) -> DataFrame:
    """Trace funds forward in time from `origin`, defaulting to the most frequent payer."""
    transactions = FolderTables(spark, data_dir).transactions
    return find_reachable_addresses(
        transactions, origin or find_top_payer(transactions)
    )
