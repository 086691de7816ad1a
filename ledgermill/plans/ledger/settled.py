"""The settled ledger for accounting: successful transfers, deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from ledgermill.functions.amounts import DEFAULT_DECIMALS
from ledgermill.operators.joins import union_all
from ledgermill.plans.ledger.transfers import (
    external_entries,
    flagged_token_entries,
    trace_entries,
    withdrawal_entries,
)
from ledgermill.plans.selections import successful_value_traces
from ledgermill.plans.tokens.deployments import with_deployment
from ledgermill.sources.tables import FolderTables, Tables


def build_settled_ledger(tables: Tables, decimals: int = DEFAULT_DECIMALS) -> DataFrame:
    """Build the unified ledger without the duplicate and reverted transfers that inflate totals.

    Source rows are deduplicated, and token transfers are classified only by the active deployment.
    Top-level calls duplicate their transaction and are excluded; if the call failed, the
    transaction is excluded too. Other traces that transfer value, including rewards and
    self-destruct payouts, are kept unless a failed ancestor call reverted them.
    """
    path = col("trace_address")
    is_top_level = col("failed_path").isNull()
    failed = tables.traces.filter(col("status") == 0).select("transaction_hash", path)
    failed = failed.distinct().toDF("failed_hash", "failed_path")
    successful_transactions = tables.transactions.distinct().join(
        failed.filter(is_top_level), col("hash") == col("failed_hash"), "left_anti"
    )
    in_subtree = is_top_level | path.startswith(concat("failed_path", lit(",")))
    internal_traces = (
        successful_value_traces(tables.traces)
        .filter(path.isNotNull() | col("transaction_hash").isNull())
        .join(
            failed,
            (col("transaction_hash") == col("failed_hash")) & in_subtree,
            "left_anti",
        )
    )
    transfers = with_deployment(tables.token_transfers.distinct(), tables.contracts)
    return union_all(
        flagged_token_entries(transfers, decimals),
        external_entries(successful_transactions, decimals),
        trace_entries(internal_traces, decimals),
        withdrawal_entries(tables.blocks.distinct(), decimals),
    )


def settled_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all successful transfers, deduplicated, in the ledger schema."""
    return build_settled_ledger(FolderTables(spark, data_dir))
