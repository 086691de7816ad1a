"""FIFO matching of payments to the receipts (lots) that funded them.

An address's receipts form consecutive intervals of cumulative amount, as do the covered portions
of its payments. A payment consumes exactly the lots whose intervals it overlaps. Running totals
therefore replace a queue, and a high-volume address can be distributed across many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    isnull,
    lit,
    posexplode,
    struct,
    unix_micros,
    when,
)

from ledgermill.functions.times import MICROS_PER_SECOND
from ledgermill.operators.running import Rows, greatest, nearest, running, total
from ledgermill.plans.selections import payments
from ledgermill.scratch import snapshot
from ledgermill.sources.tables import FolderTables

_ORDER = ["block_timestamp", "block_number", "transaction_index", "hash"]


def match_lots(transactions: DataFrame) -> DataFrame:
    """Split each payment into numbered parts: one per lot consumed, plus any uncovered amount."""
    legs = snapshot(_build_payment_legs(transactions)).rows
    uncovered = legs.select(
        col("move").alias("payment"), col("uncovered").alias("amount")
    ).filter(col("amount") > 0)
    parts = _match_intervals(legs).unionByName(uncovered, allowMissingColumns=True)
    numbered_parts = running(
        parts.withColumns({"txn_hash": col("payment.hash"), "is_rest": isnull("lot")}),
        ["txn_hash"],
        ["is_rest", "end"],
        part_no=total(lit(1)),
    )
    held_micros = unix_micros("payment.block_timestamp") - unix_micros(
        "lot.block_timestamp"
    )
    return numbered_parts.select(
        "txn_hash",
        "part_no",
        "payment.from_address",
        col("payment.block_timestamp").alias("txn_ts"),
        col("lot.hash").alias("lot_hash"),
        col("lot.from_address").alias("lot_sender"),
        "amount",
        call_function("div", held_micros, lit(MICROS_PER_SECOND)).alias("held_seconds"),
    )


def _coalesce_zero(col_name: str) -> Column:
    return coalesce(col_name, lit(0))


def _build_payment_legs(transactions: DataFrame) -> DataFrame:
    """Explode each payment into sender and receiver legs, each with its interval `end`."""
    payments_df = payments(transactions).filter(
        col("from_address") != col("to_address")
    )
    is_receipt = col("side") == 1
    value = col("value")
    legs = (
        payments_df.select(*_ORDER, "from_address", "to_address", value)
        .distinct()
        .select(
            "*",
            posexplode(array("from_address", "to_address")).alias("side", "address"),
        )
    )
    totals = running(
        legs.drop("to_address"),
        ["address"],
        _ORDER,
        received=total(when(is_receipt, value).otherwise(0)),
        sent=total(when(is_receipt, 0).otherwise(value)),
    )
    # The cumulative uncovered amount equals the running maximum of the deficit.
    deficit = F.greatest(col("sent") - col("received"), lit(0))
    peaks = running(totals, ["address"], _ORDER, earlier=greatest(deficit, Rows.BEFORE))
    max_deficit = F.greatest(deficit, _coalesce_zero("earlier"))
    return peaks.select(
        "address",
        is_receipt.alias("is_receipt"),
        struct("hash", "from_address", "block_timestamp").alias("move"),
        value,
        when(is_receipt, col("received"))
        .otherwise(col("sent") - max_deficit)
        .alias("end"),
        (max_deficit - _coalesce_zero("earlier")).alias("uncovered"),
    )


def _match_intervals(legs: DataFrame) -> DataFrame:
    """Match the interval before each endpoint to the first lot and payment ending at or past it."""
    endpoints = (
        legs.filter(col("uncovered") < col("value"))
        .groupBy("address", "end")
        .agg(
            F.max(when(col("is_receipt"), col("move"))).alias("lot"),
            F.max(when(~col("is_receipt"), col("move"))).alias("payment"),
        )
    )
    intervals = running(
        endpoints,
        ["address"],
        ["end"],
        start=nearest(col("end"), Rows.BEFORE),
        next_lot=nearest(col("lot"), Rows.AFTER),
        next_payment=nearest(col("payment"), Rows.AFTER),
    )
    return intervals.select(
        coalesce("payment", "next_payment").alias("payment"),
        coalesce("lot", "next_lot").alias("lot"),
        (col("end") - _coalesce_zero("start")).alias("amount"),
        "end",
    ).filter(col("payment").isNotNull())


def match_payment_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each native payment to the receipts that funded it, with their holding periods."""
    return match_lots(FolderTables(spark, data_dir).transactions)
