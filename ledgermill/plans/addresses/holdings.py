"""Native coin balances, withdrawal income and net flows per address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, unix_date

from ledgermill.functions.times import utc_day
from ledgermill.operators.joins import lookup, union_all
from ledgermill.operators.running import Rows, running, total
from ledgermill.plans.selections import successful_value_traces, payouts
from ledgermill.sources.tables import FolderTables

# Conversion factor from withdrawal amounts (gwei) to base units (wei).
WITHDRAWAL_UNIT = 10**9


def rank_balances(balances: DataFrame, contracts: DataFrame) -> DataFrame:
    """Rank funded addresses by descending balance, with the cumulative share including ties."""
    funded = balances.filter(col("eth_balance") > 0)
    balance_totals = running(
        funded.groupBy("eth_balance").agg(
            count("*").alias("holders"),
            F.sum(col("eth_balance").cast("double")).alias("held"),
        ),
        [],
        ["eth_balance"],
        richer=total(col("holders"), Rows.AFTER),
        held_above=total(col("held"), Rows.AFTER),
        held_below=total(col("held"), Rows.BEFORE),
    ).fillna(0, ["richer", "held_above", "held_below"])
    cumulative_balance = col("held_above") + col("held")
    balance_ranks = balance_totals.select(
        "eth_balance",
        (col("richer") + 1).alias("place"),
        (cumulative_balance / (cumulative_balance + col("held_below"))).alias(
            "cumulative_share"
        ),
    )
    contract_flags = contracts.select(
        "address", lit(True).alias("is_contract")
    ).distinct()
    return (
        lookup(funded, balance_ranks, "eth_balance", "inner")
        .join(contract_flags, "address", "left")
        .fillna(False, ["is_contract"])
        .select("address", "eth_balance", "place", "cumulative_share", "is_contract")
    )


def compute_daily_income(blocks: DataFrame) -> DataFrame:
    """Aggregate withdrawals by address and day, with a trailing seven-day sum.

    Days on which an address has no withdrawals are omitted.
    """
    # The window runs after aggregation, so it sees at most one row per address per day.
    week_window = (
        Window.partitionBy("address").orderBy(unix_date("ds")).rangeBetween(-6, 0)
    )
    return (
        payouts(blocks)
        .groupBy("address", utc_day("block_timestamp").alias("ds"))
        .agg(count("*").alias("payouts"), F.sum("amount").alias("amount"))
        .withColumn("week_amount", F.sum("amount").over(week_window))
    )


def compute_net_flows(traces: DataFrame, blocks: DataFrame) -> DataFrame:
    """Compute each address's exact balance `change` from successful traces and withdrawals."""
    legs = array(
        struct(col("to_address").alias("address"), col("value").alias("change")),
        struct(
            col("from_address").alias("address"), (0 - col("value")).alias("change")
        ),
    )
    income = payouts(blocks).select(
        "address", (col("amount") * WITHDRAWAL_UNIT).alias("change")
    )
    return (
        union_all(successful_value_traces(traces).select(inline(legs)), income)
        .filter(col("address").isNotNull())
        .groupBy("address")
        .agg(F.sum("change").alias("change"))
    )


def balance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all funded addresses by balance to show native coin concentration."""
    tables = FolderTables(spark, data_dir)
    return rank_balances(tables.balances, tables.contracts)


def withdrawal_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and trailing seven-day withdrawal income per receiving address."""
    return compute_daily_income(FolderTables(spark, data_dir).blocks)
