"""Source data quality checks: duplicates, referential integrity, block gaps and audit sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    sha2,
    struct,
    when,
)

from ledgermill.functions.addresses import is_well_formed
from ledgermill.functions.times import utc_day
from ledgermill.operators.gaps import find_gaps
from ledgermill.operators.joins import lookup, union_all
from ledgermill.operators.ranking import top_per_group
from ledgermill.sources.schemas import DEDUP_KEYS
from ledgermill.sources.tables import FolderTables, Tables

CHECKED_TABLES = ("chain_transactions", "chain_token_transfers", "chain_traces")
RULES = (
    "repeated",
    "unknown_block",
    "unknown_transaction",
    "null_value",
    "bad_address",
)


def count_violations(tables: Tables) -> DataFrame:
    """Count the violations of each rule per table. A schema mismatch raises immediately.

    Rows are pre-aggregated before each join, so joins process per-key counts instead of raw rows.
    """
    for name in (*CHECKED_TABLES, "chain_blocks"):
        tables.check_schema(name)
    txn_hashes = tables.transactions.select(
        col("hash").alias("transaction_hash")
    ).distinct()
    block_numbers = tables.blocks.select(col("number").alias("block_number")).distinct()

    def sum_counts(df: DataFrame, *keys: str) -> DataFrame:
        metrics = [name for name in ("rows", *RULES) if name in df.columns]
        return df.groupBy("table_name", *keys).agg(
            *[F.sum(name).alias(name) for name in metrics]
        )

    def count_orphans(df: DataFrame, parent_keys: DataFrame, rule: str) -> DataFrame:
        (key,) = parent_keys.columns
        joined = lookup(df, parent_keys.withColumn("known", lit(True)), key)
        return joined.withColumn(
            rule, when(isnotnull(key) & isnull("known"), col("rows"))
        )

    counts = union_all(
        *[_row_level_violations(tables.read(name), name) for name in CHECKED_TABLES]
    )
    counts = sum_counts(counts, "block_number", "transaction_hash")
    counts = sum_counts(
        count_orphans(counts, txn_hashes, "unknown_transaction"), "block_number"
    )
    counts = count_orphans(counts, block_numbers, "unknown_block")

    def sum_for_table(name: str, column: str) -> Column:
        return coalesce(F.sum(when(col("table_name") == name, col(column))), lit(0))

    # Use a single global aggregate so that empty tables still appear in the report.
    report_rows = [
        struct(
            lit(name).alias("table_name"),
            lit(rule).alias("rule_name"),
            sum_for_table(name, "rows").alias("row_count"),
            sum_for_table(name, rule).alias("bad_rows"),
        )
        for name in CHECKED_TABLES
        for rule in RULES
    ]
    return counts.agg(array(*report_rows).alias("lines")).select(inline("lines"))


def _row_level_violations(df: DataFrame, table_name: str) -> DataFrame:
    """Count duplicates, null values and malformed addresses for each distinct row."""
    is_transactions = table_name == "chain_transactions"
    # A null receiver is valid for a contract creation transaction.
    receiver_ok = coalesce(is_well_formed("to_address"), lit(is_transactions))
    addresses_ok = is_well_formed("from_address").eqNullSafe(True) & receiver_ok
    txn = lit(None).cast("string") if is_transactions else col("transaction_hash")
    flagged = df.withColumns(
        {
            "transaction_hash": txn,
            "has_value": isnotnull("value"),
            "addresses_ok": addresses_ok,
        }
    )
    dedup_keys = DEDUP_KEYS.get(table_name, df.columns)
    check_columns = ["transaction_hash", "block_number", "has_value", "addresses_ok"]
    row_count = col("count")
    return (
        flagged.groupBy(*dict.fromkeys([*dedup_keys, *check_columns]))
        .count()
        .select(
            lit(table_name).alias("table_name"),
            "transaction_hash",
            "block_number",
            row_count.alias("rows"),
            (row_count - 1).alias("repeated"),
            when(~col("has_value"), row_count).alias("null_value"),
            when(~col("addresses_ok"), row_count).alias("bad_address"),
        )
    )


def find_missing_block_ranges(blocks: DataFrame, transactions: DataFrame) -> DataFrame:
    """Find gaps in the block number sequence and count the transactions in each gap."""
    intervals = blocks.select(
        col("number").alias("start"), (col("number") + 1).alias("stop")
    )
    txn_blocks = transactions.select("hash", col("block_number").alias("at")).distinct()
    return find_gaps(intervals, txn_blocks).select(
        col("gap_start").alias("first_missing"),
        (col("gap_stop") - 1).alias("last_missing"),
        (col("gap_stop") - col("gap_start")).alias("missing_blocks"),
        col("points").alias("txn_count"),
    )


def sample_by_day(
    transactions: DataFrame, size: int = 100, seed: str = "audit"
) -> DataFrame:
    """Sample up to `size` transactions per day, taking those with the lowest seeded hash.

    The sample is deterministic for a given seed, regardless of row order. Each day's sampling
    weights sum to that day's transaction count.
    """
    day = utc_day("block_timestamp").alias("ds")
    population = transactions.select(
        col("hash").alias("txn_hash"), day, "value"
    ).distinct()
    seeded_hash = sha2(concat(lit(f"{seed}:"), "txn_hash"), 256)
    weights = population.groupBy("ds").agg(
        (count("*") / least(count("*"), lit(size))).alias("weight")
    )
    sampled = top_per_group(population, ["ds"], [seeded_hash], size)
    return sampled.join(weights, "ds").select("txn_hash", "ds", "value", "weight")


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, orphaned rows, null values and malformed addresses in the sources."""
    return count_violations(FolderTables(spark, data_dir))


def block_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing block ranges and the number of transactions that reference them."""
    tables = FolderTables(spark, data_dir)
    return find_missing_block_ranges(tables.blocks, tables.transactions)


def daily_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 100 transactions per day for manually auditing loads."""
    return sample_by_day(FolderTables(spark, data_dir).transactions)
