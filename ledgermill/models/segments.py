"""Cluster addresses into segments by their sending and receiving activity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    log1p,
)

from ledgermill.models.fitting import feature_array, with_vectors
from ledgermill.scratch import create_scratch_folder, snapshot
from ledgermill.sinks.parquet import ParquetTable
from ledgermill.sinks.table import Table
from ledgermill.sources.tables import FolderTables

COUNT_COLUMNS = ("txns_out", "txns_in", "transfers_out", "transfers_in")


def activity_counts(transactions: DataFrame, transfers: DataFrame) -> DataFrame:
    """Count the distinct transactions and token transfers each address sent and received."""

    def explode_roles(df: DataFrame, prefix: str, *key_cols: str) -> DataFrame:
        sender_role = lit(f"{prefix}_out")
        receiver_role = lit(f"{prefix}_in")
        address_by_role = create_map(
            sender_role, "from_address", receiver_role, "to_address"
        )
        deduplicated = df.select(*key_cols, "from_address", "to_address").distinct()
        return deduplicated.select(explode(address_by_role).alias("role", "address"))

    return (
        explode_roles(transactions, "txns", "hash")
        .union(explode_roles(transfers, "transfers", "transaction_hash", "log_index"))
        .filter(col("address").isNotNull())
        .groupBy("address")
        .agg(*[count_if(col("role") == name).alias(name) for name in COUNT_COLUMNS])
    )


def segment_addresses(
    transactions: DataFrame,
    transfers: DataFrame,
    centroid_table: Table,
    num_segments: int = 8,
) -> DataFrame:
    """Return each address with its activity counts and `segment`.

    Each segment's centroid and size are written to `centroid_table`.

    K-means runs on log-transformed counts. Most addresses have the same counts as many others, so
    the model is trained on distinct feature vectors, weighted by their number of addresses.
    """
    activity = snapshot(activity_counts(transactions, transfers))
    log_counts = [log1p(name) for name in COUNT_COLUMNS]
    addresses = with_vectors(activity.rows.select("*", feature_array(*log_counts)))
    if activity.count:
        weighted_features = addresses.groupBy("features").count()
        model = KMeans(k=num_segments, weightCol="count", seed=1, tol=0.01).fit(
            weighted_features
        )
        addresses = model.transform(addresses)
    else:
        addresses = addresses.withColumn("prediction", lit(0))

    segment = col("prediction").cast("long").alias("segment")
    segmented = addresses.select("address", *COUNT_COLUMNS, segment)
    centroid = array(*map(avg, log_counts)).alias("centre")
    size = count("*").alias("size")
    centroid_table.write(segmented.groupBy("segment").agg(centroid, size), "replace")
    return segmented


def address_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every active address to one of eight k-means segments."""
    tables = FolderTables(spark, data_dir)
    centroid_table = ParquetTable(create_scratch_folder(spark, "model"))
    return segment_addresses(
        tables.transactions, tables.token_transfers, centroid_table
    )
