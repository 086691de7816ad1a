"""The unified ledger: token transfers, native payments, internal calls and withdrawals.

The ledger reflects the source data as is. It has no natural key and is not deduplicated, so rows
may differ only in their random `id`. All transformations are stateless and support streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_seconds, when

from ledgermill.days import DayRange, filter_by_day_range
from ledgermill.functions.addresses import ZERO_ADDRESS
from ledgermill.functions.amounts import (
    DEFAULT_DECIMALS,
    safe_amount,
    scale_amount,
    strict_amount,
)
from ledgermill.functions.text import row_id
from ledgermill.operators.joins import union_all
from ledgermill.plans.selections import (
    filter_value_calls,
    filter_positive_value,
    withdrawals,
)
from ledgermill.sources.tables import FolderTables, Tables

# Codes for the transfer_type column.
EXTERNAL = 1
INTERNAL = 2
WITHDRAWAL = 3
FUNGIBLE = 10
NFT = 200

# Placeholder token_id for non-NFT transfers.
NO_TOKEN_ID = "0"


def _to_ledger_schema(source: DataFrame, **overrides: Column) -> DataFrame:
    """Project `source` to the ledger schema, using `overrides` for source-specific columns."""
    defaults = {
        "txn_hash": col("transaction_hash"),
        "block_hash": col("block_hash"),
        "transfer_type": overrides.pop("transfer_type").cast("long"),
        "ref_index": lit(0).cast("long"),
        "block_number": col("block_number"),
        "txn_ts": unix_seconds("block_timestamp"),
        "contract_address": lit(ZERO_ADDRESS),
        "from_address": col("from_address"),
        "to_address": col("to_address"),
        "token_id": lit(NO_TOKEN_ID),
        "quantity": overrides.pop("quantity"),
        "operator_address": lit(ZERO_ADDRESS),
        "id": row_id("block_timestamp"),
    }
    return source.select(
        *[expr.alias(name) for name, expr in (defaults | overrides).items()]
    )


def token_entries(
    transfers: DataFrame, contracts: DataFrame, decimals: int = DEFAULT_DECIMALS
) -> DataFrame:
    """Build one ledger entry per token transfer and deployment at the token's address.

    A transfer with no matching deployment gets one entry. The contracts table grows with the
    chain, so broadcasting is left to Spark's size threshold. In a shuffle join, adaptive query
    execution handles skew from high-volume tokens.
    """
    nft_flags = contracts.select(col("address").alias("token_address"), "is_erc721")
    return flagged_token_entries(
        transfers.join(nft_flags, "token_address", "left"), decimals
    )


def flagged_token_entries(
    transfers: DataFrame, decimals: int = DEFAULT_DECIMALS
) -> DataFrame:
    """Build ledger entries from token transfers that already have an `is_erc721` column.

    For NFTs, `value` is the token ID and the quantity is 1. Otherwise, `value` is parsed as an
    amount and becomes null if invalid.
    """
    is_nft, value = col("is_erc721"), col("value")
    return _to_ledger_schema(
        transfers,
        transfer_type=when(is_nft, NFT).otherwise(FUNGIBLE),
        ref_index=col("log_index"),
        contract_address=col("token_address"),
        token_id=when(is_nft, value).otherwise(NO_TOKEN_ID),
        quantity=when(is_nft, 1.0).otherwise(
            scale_amount(safe_amount(value), decimals)
        ),
    )


def external_entries(
    transactions: DataFrame, decimals: int = DEFAULT_DECIMALS
) -> DataFrame:
    """Build ledger entries for native value sent by transactions, including contract creations."""
    return _to_ledger_schema(
        filter_positive_value(transactions),
        txn_hash=col("hash"),
        transfer_type=lit(EXTERNAL),
        quantity=scale_amount(col("value"), decimals),
    )


def internal_entries(traces: DataFrame, decimals: int = DEFAULT_DECIMALS) -> DataFrame:
    """Build ledger entries for calls with native value, including top-level and failed calls."""
    return trace_entries(filter_value_calls(traces), decimals)


def trace_entries(traces: DataFrame, decimals: int = DEFAULT_DECIMALS) -> DataFrame:
    """Convert traces to internal transfer entries without filtering them."""
    return _to_ledger_schema(
        traces,
        transfer_type=lit(INTERNAL),
        quantity=scale_amount(col("value"), decimals),
    )


def withdrawal_entries(
    blocks: DataFrame, decimals: int = DEFAULT_DECIMALS, strict: bool = True
) -> DataFrame:
    """Build ledger entries for withdrawals, identified by withdrawal index.

    The protocol sets the amounts, so an invalid one raises an error. If `strict` is False, it
    becomes null instead.
    """
    parse_amount = strict_amount if strict else safe_amount
    return _to_ledger_schema(
        withdrawals(blocks),
        txn_hash=col("index").cast("string"),
        transfer_type=lit(WITHDRAWAL),
        ref_index=col("index"),
        from_address=lit(ZERO_ADDRESS),
        to_address=col("address"),
        quantity=scale_amount(parse_amount(col("amount")), decimals),
    )


def build_unified_ledger(
    tables: Tables,
    day_range: DayRange | None = None,
    decimals: int = DEFAULT_DECIMALS,
    strict: bool = True,
) -> DataFrame:
    """Union the four transfer sources for blocks in `day_range`; divide amounts by 10^decimals."""
    transfers, transactions, traces = (
        filter_by_day_range(source, "block_timestamp", day_range)
        for source in (tables.token_transfers, tables.transactions, tables.traces)
    )
    return union_all(
        token_entries(transfers, tables.contracts, decimals),
        external_entries(transactions, decimals),
        internal_entries(traces, decimals),
        withdrawal_entries(
            filter_by_day_range(tables.blocks, "timestamp", day_range), decimals, strict
        ),
    )


def all_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all token and native transfers in the ledger schema."""
    return build_unified_ledger(FolderTables(spark, data_dir))


def token_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger entries for token transfers, classified as fungible or NFT by contract."""
    tables = FolderTables(spark, data_dir)
    return token_entries(tables.token_transfers, tables.contracts)


def external_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger entries for native payments made directly by transactions."""
    return external_entries(FolderTables(spark, data_dir).transactions)


def internal_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger entries for native payments made by traced calls."""
    return internal_entries(FolderTables(spark, data_dir).traces)


def withdrawal_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger entries for withdrawals, unnested from their blocks."""
    return withdrawal_entries(FolderTables(spark, data_dir).blocks)
