"""NFT ownership. Each item is identified by its collection address and `token_id`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when

from ledgermill.functions.addresses import ZERO_ADDRESS
from ledgermill.operators.running import Rows, nearest, running, total
from ledgermill.plans.selections import TRANSFER_ORDER, filter_nfts
from ledgermill.sources.tables import FolderTables

ITEM_KEY = ["token_address", "token_id"]


def item_transfers(transfers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return NFT transfers with a non-null `token_id`, with `to_address` renamed to `owner`."""
    df = transfers.withColumnsRenamed({"value": "token_id", "to_address": "owner"})
    df = df.filter(col("token_id").isNotNull())
    return filter_nfts(
        df.select(*ITEM_KEY, *TRANSFER_ORDER, "from_address", "owner"), contracts
    )


def build_ownership_history(transfers: DataFrame, contracts: DataFrame) -> DataFrame:
    """List each NFT's owners in order. `linked` marks initial mints and prior-owner transfers."""
    history = running(
        item_transfers(transfers, contracts).distinct(),
        ITEM_KEY,
        TRANSFER_ORDER,
        step_no=total(lit(1)),
        # Wrap in a struct so that a null previous owner is not skipped.
        previous=nearest(struct("owner"), Rows.BEFORE),
        held_until=nearest(col("block_timestamp"), Rows.AFTER),
    )
    expected_sender = when(isnull("previous"), ZERO_ADDRESS).otherwise(
        col("previous.owner")
    )
    return history.select(
        *ITEM_KEY,
        "step_no",
        "owner",
        col("block_timestamp").alias("held_from"),
        "held_until",
        (col("from_address") == expected_sender).eqNullSafe(True).alias("linked"),
    )


def nft_ownership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each NFT's ownership history, with holding periods and chain-of-custody breaks."""
    tables = FolderTables(spark, data_dir)
    return build_ownership_history(tables.token_transfers, tables.contracts)
