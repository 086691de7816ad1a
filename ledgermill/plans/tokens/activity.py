"""Token activity: daily rankings, swaps and audience overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    struct,
    unix_date,
    when,
)

from ledgermill.functions.addresses import is_nonzero_address
from ledgermill.functions.times import utc_day
from ledgermill.operators.joins import lookup
from ledgermill.operators.ranking import top_per_group
from ledgermill.operators.similarity import find_similar_sets
from ledgermill.sources.tables import FolderTables


def rank_daily_tokens(transfers: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top tokens by transfer count, with their share and previous-day count."""
    day = utc_day("block_timestamp").alias("ds")
    counts = (
        transfers.select("transaction_hash", "log_index", "token_address", day)
        # Applying this filter to both uses of `counts` lets Spark compute it only once.
        .filter(col("ds").isNotNull())
        .distinct()
        .groupBy("ds", "token_address")
        .agg(count("*").alias("transfers"))
    )
    totals = counts.groupBy("ds").agg(F.sum("transfers").alias("all_transfers"))
    prev_day = (
        Window.partitionBy("token_address")
        .orderBy(unix_date("ds"))
        .rangeBetween(-1, -1)
    )
    with_previous = counts.withColumn("previous", F.sum("transfers").over(prev_day))
    return (
        top_per_group(
            with_previous, ["ds"], [desc("transfers"), "token_address"], top_n
        )
        .join(totals, "ds")
        .select(
            "ds",
            "place",
            "token_address",
            "transfers",
            (col("transfers") / col("all_transfers")).alias("day_share"),
            coalesce("previous", lit(0)).alias("previous_transfers"),
        )
    )


def find_swaps(transactions: DataFrame, transfers: DataFrame) -> DataFrame:
    """Find transactions where the sender's first token sent differs from the last one received."""
    legs = transfers.withColumnRenamed("transaction_hash", "txn_hash").select(
        "txn_hash", "log_index", "token_address", "value", "from_address", "to_address"
    )
    traders = transactions.select(
        col("hash").alias("txn_hash"),
        col("block_timestamp").alias("txn_ts"),
        col("from_address").alias("trader"),
    )
    leg = struct("log_index", "token_address", "value")
    return (
        lookup(legs.distinct(), traders.distinct(), "txn_hash", "inner")
        .groupBy(*traders.columns)
        .agg(
            F.min(when(col("from_address") == col("trader"), leg)).alias("sold"),
            F.max(when(col("to_address") == col("trader"), leg)).alias("bought"),
            count("*").alias("legs"),
        )
        .filter(col("sold.token_address") != col("bought.token_address"))
        .select(
            *traders.columns,
            col("sold.token_address").alias("sold_token"),
            col("sold.value").alias("sold_value"),
            col("bought.token_address").alias("bought_token"),
            col("bought.value").alias("bought_value"),
            "legs",
        )
    )


def find_similar_audiences(
    transfers: DataFrame, threshold: float = 0.3, min_audience: int = 10
) -> DataFrame:
    """Find token pairs whose receiver sets have a Jaccard similarity of at least `threshold`."""
    audiences = transfers.filter(is_nonzero_address("to_address")).select(
        col("token_address").alias("set"), col("to_address").alias("member")
    )
    pairs = find_similar_sets(audiences, threshold, min_audience)
    return pairs.toDF("token_a", "token_b", "similarity", "audience_a", "audience_b")


def top_tokens_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten most transferred tokens for each day."""
    return rank_daily_tokens(FolderTables(spark, data_dir).token_transfers)


def token_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transactions in which the sender swapped one token for another."""
    tables = FolderTables(spark, data_dir)
    return find_swaps(tables.transactions, tables.token_transfers)


def similar_token_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report token pairs with similar sets of receiving addresses."""
    return find_similar_audiences(FolderTables(spark, data_dir).token_transfers)
