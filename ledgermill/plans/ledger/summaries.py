"""Daily summaries of the ledger and its sources, and call tree rollups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    length,
    lit,
    replace,
    sequence,
    timestamp_seconds,
    when,
)

from ledgermill.functions.times import utc_day
from ledgermill.operators.joins import union_all
from ledgermill.plans.ledger.transfers import build_unified_ledger
from ledgermill.sources.tables import FolderTables
from ledgermill.sources.templates import run_template

DAILY_ROWS_TEMPLATE = """
    SELECT :table_name AS table_name,
           date_from_unix_date(CAST(floor(unix_seconds(block_timestamp) / 86400) AS INT)) AS ds,
           count(*) AS row_count,
           count(DISTINCT block_number) AS block_count,
           min(block_timestamp) AS first_ts,
           max(block_timestamp) AS last_ts
    FROM IDENTIFIER(:table_name)
    WHERE block_timestamp >= :range_start AND block_timestamp < :range_stop
    GROUP BY 2
"""


def compute_daily_volume(ledger: DataFrame) -> DataFrame:
    """Compute transfer count, distinct receivers and total quantity by day, type and asset."""
    day = utc_day(timestamp_seconds("txn_ts")).alias("ds")
    return ledger.groupBy(day, "transfer_type", "contract_address").agg(
        count("*").alias("transfers"),
        count_distinct("to_address").alias("receivers"),
        F.sum("quantity").alias("total_quantity"),
    )


def roll_up_calls(traces: DataFrame) -> DataFrame:
    """Aggregate the descendants of each non-leaf call: count, failures and value transferred.

    A call's path identifies all its ancestors, so exploding it by depth avoids a self-join or a
    pass per level. The exploded rows are partially aggregated before the shuffle.
    """
    calls = traces.filter(col("transaction_hash").isNotNull()).distinct()
    path = coalesce("trace_address", lit(""))
    transfers_value = (col("status") == 1) & (col("call_type") == "call")
    exploded_calls = calls.select(
        "transaction_hash",
        path.alias("path"),
        _depth(path).alias("own_depth"),
        (col("status") == 0).alias("failed"),
        when(transfers_value, col("value")).alias("moved"),
    ).withColumn("depth", explode(sequence(lit(0), "own_depth")))

    is_descendant = col("depth") < col("own_depth")
    call_path = call_function("substring_index", col("path"), lit(","), col("depth"))
    return (
        exploded_calls.groupBy(
            "transaction_hash", call_path.alias("call_path"), col("depth").cast("long")
        )
        .agg(
            bool_or(~is_descendant).alias("occurs"),
            count_if(is_descendant).alias("calls_below"),
            count_if(is_descendant & col("failed")).alias("failed_below"),
            coalesce(F.sum(when(is_descendant, col("moved"))), lit(0)).alias(
                "value_below"
            ),
        )
        .filter(col("occurs") & (col("calls_below") > 0))
        .drop("occurs")
    )


def _depth(path: Column) -> Column:
    comma_count = length(path) - length(replace(path, lit(",")))
    return when(path == "", 0).otherwise(comma_count + 1)


def daily_transfer_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the ledger by day, transfer type and asset. Sums exclude invalid amounts."""
    return compute_daily_volume(
        build_unified_ledger(FolderTables(spark, data_dir), strict=False)
    )


def bound_range_query(
    spark: SparkSession,
    data_dir: str,
    from_date: str = "2023-12-17",
    to_date: str = "2023-12-18",
) -> DataFrame:
    """Count daily rows and blocks in three source tables using a parameterized SQL template."""
    tables = FolderTables(spark, data_dir)
    dates = {"from_date": from_date, "to_date": to_date}
    return union_all(
        *[
            run_template(
                tables, DAILY_ROWS_TEMPLATE, {"table_name": table_name, **dates}
            )
            for table_name in (
                "chain_transactions",
                "chain_token_transfers",
                "chain_traces",
            )
        ]
    )


def call_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and native value of each call's descendants within its transaction."""
    return roll_up_calls(FolderTables(spark, data_dir).traces)
