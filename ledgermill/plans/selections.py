"""Shared filters and predicates that define payments, NFT collections and finished runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, inline, lit

from ledgermill.functions.amounts import is_digits
from ledgermill.operators.joins import lookup

# Sort columns that put token transfers in on-chain order.
TRANSFER_ORDER = ["block_timestamp", "block_number", "log_index", "transaction_hash"]


def filter_positive_value(df: DataFrame) -> DataFrame:
    """Keep transactions or traces with a positive native amount."""
    return df.filter(col("value") > 0)


def payments(transactions: DataFrame) -> DataFrame:
    """Return transactions that send a positive amount to an address, without deduplicating."""
    return filter_positive_value(transactions).filter(col("to_address").isNotNull())


def filter_value_calls(traces: DataFrame) -> DataFrame:
    """Keep the call traces that the ledger counts as internal transfers.

    Delegate calls are excluded because they report the caller's value without transferring it. The
    same filter drops traces with a null call type, such as rewards and contract creations.
    """
    calls = filter_positive_value(traces).filter(col("call_type") != "delegatecall")
    return calls.filter(col("from_address").isNotNull() & col("to_address").isNotNull())


def successful_value_traces(traces: DataFrame) -> DataFrame:
    """Return distinct successful traces that move value: calls, creations, payouts and rewards."""
    moves_value = coalesce("call_type", lit("call")) == "call"
    return (
        filter_positive_value(traces)
        .filter((col("status") == 1) & moves_value)
        .distinct()
    )


def withdrawals(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per withdrawal. Null and empty arrays produce no rows."""
    return blocks.select(
        col("hash").alias("block_hash"),
        col("number").alias("block_number"),
        col("timestamp").alias("block_timestamp"),
        inline("withdrawals"),
    )


def payouts(blocks: DataFrame) -> DataFrame:
    """Deduplicate blocks and return withdrawals with a receiver and amount of up to 19 digits."""
    is_valid = col("address").isNotNull() & is_digits(col("amount"), at_most=19)
    return (
        withdrawals(blocks.distinct())
        .filter(is_valid)
        .select("block_timestamp", "address", col("amount").cast("decimal(28,0)"))
    )


def contract_flags(contracts: DataFrame) -> DataFrame:
    """Aggregate `is_erc721` per `token_address`: true if any flag is true, null if all are null."""
    by_address = contracts.groupBy(col("address").alias("token_address"))
    return by_address.agg(F.max("is_erc721").alias("is_erc721"))


def _nft_collections(contracts: DataFrame) -> DataFrame:
    return (
        contracts.filter("is_erc721")
        .select(col("address").alias("token_address"))
        .distinct()
    )


def filter_nfts(df: DataFrame, contracts: DataFrame) -> DataFrame:
    """Keep rows whose token was ever deployed as an ERC-721 contract."""
    return lookup(df, _nft_collections(contracts), "token_address", "left_semi")


def filter_fungible_tokens(df: DataFrame, contracts: DataFrame) -> DataFrame:
    """Keep rows whose token was never deployed as an ERC-721 contract, including unknown tokens."""
    return lookup(df, _nft_collections(contracts), "token_address", "left_anti")


def has_failed() -> Column:
    """Check whether a run failed."""
    return col("state") == "failed"


def is_terminal_state() -> Column:
    """Check whether a run's state is `success` or `failed`."""
    return col("state").isin("success", "failed")


def finished_runs(runs: DataFrame) -> DataFrame:
    """Return runs in a terminal state with a non-null `end_date`."""
    return runs.filter(is_terminal_state() & col("end_date").isNotNull())
