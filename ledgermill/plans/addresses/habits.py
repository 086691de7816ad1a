"""Top counterparties and cohort retention for senders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, desc, isnotnull

from ledgermill.functions.times import utc_day
from ledgermill.operators.joins import union_all
from ledgermill.operators.ranking import top_per_group
from ledgermill.plans.selections import filter_value_calls, filter_positive_value
from ledgermill.sources.tables import FolderTables, Tables


def rank_counterparties(tables: Tables, top_n: int = 3) -> DataFrame:
    """Return each sender's `top_n` recipients by distinct transaction count."""
    sources = (
        tables.token_transfers,
        filter_positive_value(tables.transactions).withColumnRenamed(
            "hash", "transaction_hash"
        ),
        filter_value_calls(tables.traces),
    )
    pair_keys = ["from_address", "to_address"]
    pair_counts = (
        union_all(*[df.select(*pair_keys, "transaction_hash") for df in sources])
        .filter(
            (col("from_address") != col("to_address")) & isnotnull("transaction_hash")
        )
        .groupBy(*pair_keys)
        .agg(count_distinct("transaction_hash").alias("txn_count"))
    )
    ranked = top_per_group(
        pair_counts, ["from_address"], [desc("txn_count"), "to_address"], top_n
    )
    return ranked.select("from_address", "place", "to_address", "txn_count")


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Group senders into cohorts by first active day and compute daily retention."""
    # Both windows process at most one row per day for each partition key.
    first_day = F.min("ds").over(Window.partitionBy("from_address"))
    cohort_size = F.max("active_senders").over(Window.partitionBy("cohort_day"))
    return (
        transactions.select("from_address", utc_day("block_timestamp").alias("ds"))
        .distinct()
        .withColumn("cohort_day", first_day)
        .groupBy(
            "cohort_day", datediff("ds", "cohort_day").cast("long").alias("days_later")
        )
        .agg(count("*").alias("active_senders"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_senders") / col("cohort_size"))
    )


def top_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's top three counterparties across native, internal and token transfers."""
    return rank_counterparties(FolderTables(spark, data_dir))


def sender_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily retention for sender cohorts defined by first active day."""
    return cohort_retention(FolderTables(spark, data_dir).transactions)
