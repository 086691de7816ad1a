"""Volumes, positions and supply of fungible tokens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    struct,
)

from ledgermill.functions.addresses import is_nonzero_address, is_zero_address
from ledgermill.functions.amounts import DEFAULT_DECIMALS, is_digits
from ledgermill.functions.big_integers import (
    LIMB_COUNT,
    MAX_DIGITS,
    split_into_limbs,
    limbs_to_string,
)
from ledgermill.functions.times import utc_day
from ledgermill.plans.selections import filter_fungible_tokens
from ledgermill.sources.tables import FolderTables


def _integer_transfers(transfers: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated transfers whose value is a non-negative integer."""
    valid_transfers = transfers.filter(is_digits(col("value"), MAX_DIGITS))
    return valid_transfers.select(
        "transaction_hash",
        "log_index",
        "token_address",
        "block_timestamp",
        "value",
        *columns,
    ).distinct()


def _limb_sums(prefix: str, factor: Column) -> list[Column]:
    """Build per-limb sums of `value` multiplied by `factor` (-1, 0 or 1)."""
    limbs = split_into_limbs(col("value"))
    return [F.sum(limb * factor).alias(f"{prefix}_{i}") for i, limb in enumerate(limbs)]


def _limb_columns(prefix: str) -> list[Column]:
    return [col(f"{prefix}_{i}") for i in range(LIMB_COUNT)]


def compute_scaled_volume(
    transfers: DataFrame, tokens: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Compute each token's daily volume, scaled by its latest valid `decimals` (default 6)."""
    latest_decimals = (
        tokens.filter(is_digits(col("decimals"), at_most=2))
        .withColumn("decimals", col("decimals").try_cast("long"))
        .groupBy(col("address").alias("token_address"))
        .agg(F.max(struct("block_number", "decimals"))["decimals"].alias("reported"))
    )
    daily = (
        _integer_transfers(transfers)
        .groupBy("token_address", utc_day("block_timestamp").alias("ds"))
        .agg(
            count("*").alias("transfers"),
            F.sum(col("value").cast("double")).alias("amount"),
        )
    )
    decimals = coalesce("reported", lit(DEFAULT_DECIMALS))
    return (
        filter_fungible_tokens(daily, contracts)
        .join(latest_decimals, "token_address", "left")
        .select(
            "token_address",
            "ds",
            decimals.alias("decimals"),
            isnull("reported").alias("assumed"),
            "transfers",
            (col("amount") / F.pow(10.0, decimals)).alias("volume"),
        )
    )


def compute_net_positions(transfers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Compute exact, non-zero net positions (received minus sent) per token and address."""
    sides = array(
        struct(col("to_address").alias("holder"), lit(1).alias("sign")),
        struct(col("from_address").alias("holder"), lit(-1).alias("sign")),
    )
    positions = (
        _integer_transfers(transfers, "from_address", "to_address")
        .select("*", inline(sides))
        .filter(is_nonzero_address("holder"))
        .groupBy("token_address", "holder")
        .agg(
            *_limb_sums("net", col("sign")),
            F.max("block_timestamp").alias("last_moved"),
        )
    )
    net_amount = limbs_to_string(_limb_columns("net")).alias("net_amount")
    return (
        filter_fungible_tokens(positions, contracts)
        .select("token_address", "holder", net_amount, "last_moved")
        .filter(col("net_amount") != "0")
    )


def compute_supply_changes(transfers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Compute each token's exact mints, burns and cumulative net on days with a mint or burn."""
    is_mint = is_zero_address("from_address")
    is_burn = is_zero_address("to_address")
    daily = (
        _integer_transfers(
            transfers.filter(is_mint | is_burn), "from_address", "to_address"
        )
        .groupBy("token_address", utc_day("block_timestamp").alias("ds"))
        .agg(
            *_limb_sums("minted", is_mint.cast("int")),
            *_limb_sums("burned", is_burn.cast("int")),
        )
    )
    minted = _limb_columns("minted")
    burned = _limb_columns("burned")
    # Each token has at most one row per day here, so hot tokens do not skew the window.
    cumulative_window = Window.partitionBy("token_address").orderBy("ds")
    net_supply = [
        F.sum(mint - burn).over(cumulative_window) for mint, burn in zip(minted, burned)
    ]
    return filter_fungible_tokens(daily, contracts).select(
        "token_address",
        "ds",
        limbs_to_string(minted).alias("minted"),
        limbs_to_string(burned).alias("burned"),
        limbs_to_string(net_supply).alias("net_supply"),
    )


def token_volume_in_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily volume of each fungible token, scaled by the token's decimals."""
    tables = FolderTables(spark, data_dir)
    return compute_scaled_volume(
        tables.token_transfers, tables.tokens, tables.contracts
    )


def token_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each address's exact net position in each fungible token."""
    tables = FolderTables(spark, data_dir)
    return compute_net_positions(tables.token_transfers, tables.contracts)


def token_supply_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact daily mints, burns and cumulative supply change for each fungible token."""
    tables = FolderTables(spark, data_dir)
    return compute_supply_changes(tables.token_transfers, tables.contracts)
