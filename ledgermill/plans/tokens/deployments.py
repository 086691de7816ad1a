"""Contract deployment history, including redeployments to the same address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ledgermill.operators.joins import as_of_join
from ledgermill.operators.running import Rows, nearest, running, total
from ledgermill.plans.ledger.transfers import FUNGIBLE, NFT
from ledgermill.sources.tables import FolderTables


def _deduplicate_deployments(contracts: DataFrame) -> DataFrame:
    """Return one row per address and block, resolving `is_erc721` as true > false > null."""
    return contracts.groupBy("address", "block_number").agg(
        F.max("is_erc721").alias("is_erc721")
    )


def build_version_history(contracts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per address, with each deployment valid until the next one."""
    versions = running(
        _deduplicate_deployments(contracts).withColumnRenamed(
            "block_number", "valid_from"
        ),
        ["address"],
        ["valid_from"],
        valid_to=nearest(col("valid_from"), Rows.AFTER),
        version_no=total(lit(1)),
    )
    return versions.select(
        "address", "valid_from", "valid_to", "version_no", "is_erc721"
    )


def with_deployment(transfers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Add `deployed_block` and `is_erc721` from the token's latest deployment as of each block."""
    deployments = _deduplicate_deployments(contracts).withColumnRenamed(
        "address", "token_address"
    )
    return as_of_join(transfers, deployments, ["token_address"], "block_number").select(
        *transfers.columns,
        col("match.block_number").alias("deployed_block"),
        "match.is_erc721",
    )


def classify_as_of(transfers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Deduplicate transfers and classify each by the deployment active at its block."""
    keys = ["transaction_hash", "log_index", "token_address"]
    enriched = with_deployment(
        transfers.select(*keys, "block_number").distinct(), contracts
    )
    transfer_type = when(col("is_erc721"), NFT).otherwise(FUNGIBLE).cast("long")
    return enriched.select(
        *keys, "deployed_block", transfer_type.alias("transfer_type")
    )


def contract_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the deployments at each contract address with their valid block ranges."""
    return build_version_history(FolderTables(spark, data_dir).contracts)


def classify_transfers_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify token transfers with an as-of join, so redeployments do not duplicate rows."""
    tables = FolderTables(spark, data_dir)
    return classify_as_of(tables.token_transfers, tables.contracts)
