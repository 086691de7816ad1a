"""Checks for missing, duplicate or incorrect records in the ledger and serving table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from ledgermill.functions.amounts import amount_error_reason
from ledgermill.functions.times import utc_day
from ledgermill.operators.joins import lookup
from ledgermill.plans.ledger.enrichment import enrich_by_block
from ledgermill.plans.selections import (
    filter_fungible_tokens,
    payments,
    filter_value_calls,
)
from ledgermill.scratch import create_scratch_folder
from ledgermill.sinks.parquet import ParquetTable
from ledgermill.sources.tables import FolderTables


def find_invalid_amounts(transfers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return distinct fungible transfers with a null ledger quantity, along with the reason."""
    reason = amount_error_reason(col("value")).alias("reason")
    invalid = transfers.select(
        "transaction_hash", "log_index", "token_address", "value", reason
    )
    invalid = invalid.filter(col("reason").isNotNull()).distinct()
    return filter_fungible_tokens(invalid, contracts).select(*invalid.columns)


def classify_internal_transfers(
    traces: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Aggregate internal transfers by day and category: 'failed', 'doubled' or 'genuine'.

    A top-level call is 'doubled' if its transaction made the same payment, so the ledger counts it
    twice. Only top-level calls need the join, so all others are pre-aggregated by day.
    """
    join_key = struct("transaction_hash", "from_address", "to_address", "value")
    external = payments(transactions).withColumnRenamed("hash", "transaction_hash")
    external = external.select(
        join_key.alias("payment"), lit(True).alias("paid")
    ).distinct()

    is_failed = col("status").eqNullSafe(0)
    call_totals = (
        filter_value_calls(traces)
        .groupBy(
            utc_day("block_timestamp").alias("ds"),
            is_failed.alias("failed"),
            when(~is_failed & isnull("trace_address"), join_key).alias("payment"),
        )
        .agg(count("*").alias("row_count"), F.sum("value").alias("total_value"))
    )
    category = (
        when(col("failed"), "failed").when(col("paid"), "doubled").otherwise("genuine")
    )
    return (
        call_totals.join(external, "payment", "left")
        .groupBy("ds", category.alias("verdict"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("total_value").alias("total_value"),
        )
    )


def reconcile(
    served: DataFrame, transactions: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Return transactions that differ between the serving table and its source.

    The `finding` column is one of:

    - 'missing': in a block with a contract, but absent from the serving table.
    - 'unknown': in the serving table, but absent from the source.
    - 'amount': at least one served row has a quantity that differs from the source.
    """
    served_stats = (
        served.filter(col("txn_hash").isNotNull())
        .groupBy("txn_hash")
        .agg(
            count("*").alias("served_rows"),
            count("quantity").alias("quantities"),
            F.min("quantity").alias("least"),
            F.max("quantity").alias("greatest"),
        )
    )
    source = lookup(
        transactions.select(
            col("hash").alias("txn_hash"), "block_number", "value"
        ).distinct(),
        contracts.select("block_number", lit(True).alias("expected")).distinct(),
        "block_number",
    )
    value = col("value")
    amounts_match = (
        col("least").eqNullSafe(value)
        & col("greatest").eqNullSafe(value)
        & (value.isNull() | (col("quantities") == col("served_rows")))
    )
    finding = (
        when(isnull("served_rows"), when(col("expected"), "missing"))
        .when(isnull("block_number"), "unknown")
        .when(~amounts_match, "amount")
    )
    return (
        source.join(served_stats, "txn_hash", "full")
        .select(
            "txn_hash",
            finding.alias("finding"),
            coalesce("served_rows", lit(0)).alias("served_rows"),
            value.alias("source_value"),
        )
        .filter(col("finding").isNotNull())
    )


def find_mismatched_days(
    stored: DataFrame, expected: DataFrame, timestamp_col: str
) -> DataFrame:
    """Return the days on which two tables differ, including in duplicates, with their row counts.

    Each table is reduced to a daily count and checksum (a sum of 64-bit row hashes), so only
    aggregates are shuffled. Rows with a null timestamp are grouped under a null day.
    """
    # Spark's hash skips nulls, so also hash a null indicator for each column.
    hash_inputs = [
        expr for name in expected.columns for expr in (isnull(name), col(name))
    ]
    row_hash = xxhash64(*hash_inputs).cast("decimal(28,0)")

    def compute_signed_hashes(df: DataFrame, sign: int) -> DataFrame:
        day = utc_day(timestamp_col).alias("ds")
        return df.select(day, lit(sign).alias("sign"), (row_hash * sign).alias("hash"))

    return (
        compute_signed_hashes(stored, 1)
        .union(compute_signed_hashes(expected, -1))
        .groupBy("ds")
        .agg(
            count_if(col("sign") > 0).alias("stored_rows"),
            count_if(col("sign") < 0).alias("expected_rows"),
            F.sum("hash").alias("imbalance"),
        )
        .filter((col("stored_rows") != col("expected_rows")) | (col("imbalance") != 0))
        .drop("imbalance")
    )


def quarantine_token_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write fungible transfers with invalid amounts to a quarantine table and return its rows."""
    tables = FolderTables(spark, data_dir)
    quarantine = ParquetTable(create_scratch_folder(spark, "quarantine"))
    quarantine.write(
        find_invalid_amounts(tables.token_transfers, tables.contracts), "replace"
    )
    return quarantine.read()


def internal_transfer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much internal volume comes from failed calls or double-counted payments."""
    tables = FolderTables(spark, data_dir)
    return classify_internal_transfers(tables.traces, tables.transactions)


def reconcile_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or unexpected transactions and amount mismatches in the serving table."""
    tables = FolderTables(spark, data_dir)
    return reconcile(tables.served, tables.transactions, tables.contracts)


def stale_served_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days for which a refresh would change the serving table."""
    tables = FolderTables(spark, data_dir)
    return find_mismatched_days(
        tables.served, enrich_by_block(tables, require_token=True), "txn_ts"
    )
