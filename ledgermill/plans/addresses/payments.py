"""Native payment history: address statements, return payments and large payment alerts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    inline,
    lit,
    struct,
    timestamp_micros,
    try_divide,
    try_multiply,
    unix_micros,
    when,
)

from ledgermill.functions.times import MICROS_PER_SECOND
from ledgermill.operators.joins import as_of_join
from ledgermill.operators.running import running, total
from ledgermill.plans.selections import payments
from ledgermill.sources.tables import FolderTables

_MICROSECOND = timedelta(microseconds=1)


def _distinct_payments(transactions: DataFrame, *extra_cols: str) -> DataFrame:
    renamed = payments(transactions).withColumnsRenamed(
        {"hash": "txn_hash", "block_timestamp": "txn_ts"}
    )
    return renamed.select(
        "txn_hash", "txn_ts", "from_address", "to_address", "value", *extra_cols
    ).distinct()


def build_statements(transactions: DataFrame) -> DataFrame:
    """Build a sender 'out' row and a receiver 'in' row per payment, with running net totals."""

    def build_leg(
        address_col: str, counterparty_col: str, amount: Column, is_in: bool
    ) -> Column:
        return struct(
            col(address_col).alias("address"),
            col(counterparty_col).alias("counterparty"),
            amount.alias("amount"),
            lit(is_in).alias("is_in"),
        )

    # Subtract from zero to preserve all 38 digits; Spark's unary minus preserves only 34.
    legs = array(
        build_leg("from_address", "to_address", 0 - col("value"), False),
        build_leg("to_address", "from_address", col("value"), True),
    )
    order_cols = ["txn_ts", "block_number", "transaction_index", "txn_hash"]
    payments_df = _distinct_payments(transactions, "block_number", "transaction_index")
    statement_lines = running(
        payments_df.select(*order_cols, inline(legs)),
        ["address"],
        [*order_cols, "is_in"],
        running_net=total(col("amount")),
    )
    direction = when(col("is_in"), "in").otherwise("out").alias("direction")
    return statement_lines.select(
        "address",
        "txn_hash",
        direction,
        "txn_ts",
        "counterparty",
        "amount",
        "running_net",
    )


def find_return_payments(
    transactions: DataFrame, max_delay: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Match each payment to the next payment in the opposite direction within `max_delay`."""
    join_keys = ["from_address", "to_address"]
    payments_df = (
        _distinct_payments(transactions)
        .filter(col("from_address") != col("to_address"))
        .select(*join_keys, unix_micros("txn_ts").alias("at"), "txn_hash", "value")
    )
    return_candidates = payments_df.groupBy(
        col("to_address").alias("from_address"),
        col("from_address").alias("to_address"),
        "at",
    ).agg(F.min(struct("txn_hash", "value")).alias("payment"))
    delay_micros = col("match.at") - col("at")
    return (
        as_of_join(
            payments_df, return_candidates, join_keys, "at", forward=True, strict=True
        )
        .filter(delay_micros <= max_delay // _MICROSECOND)
        .select(
            "txn_hash",
            col("match.payment.txn_hash").alias("return_hash"),
            col("value").alias("sent_value"),
            col("match.payment.value").alias("returned_value"),
            floor(delay_micros / MICROS_PER_SECOND).alias("delay_seconds"),
        )
    )


def find_large_payments(
    transactions: DataFrame,
    factor: int = 5,
    min_history: int = 3,
    lookback: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Find payments above `factor` times the sender's mean payment over the preceding `lookback`.

    A sliding window would re-aggregate a high-volume sender's entire lookback for every payment.
    Instead, each payment is added to the sender's running totals once and subtracted once, when
    the lookback expires.
    """
    txn_micros = unix_micros("txn_ts")
    value = col("value")

    def build_event(event_time: Column, count_delta: int, txn_hash: Column) -> Column:
        return struct(
            event_time.alias("at"),
            # At equal timestamps, events that read the totals sort before those that update them.
            lit(count_delta != 0).alias("is_change"),
            lit(count_delta).alias("change"),
            txn_hash.alias("txn_hash"),
        )

    null_hash = lit(None).cast("string")
    events = array(
        build_event(txn_micros, 0, col("txn_hash")),
        build_event(txn_micros, 1, null_hash),
        build_event(txn_micros + lookback // _MICROSECOND, -1, null_hash),
    )
    totals = running(
        _distinct_payments(transactions).select(
            "from_address", "value", F.hash("txn_hash").alias("spread"), inline(events)
        ),
        ["from_address"],
        ["at", "is_change", "spread"],
        history_count=total(col("change")),
        history_total=total(value * col("change")),
    )
    count = col("history_count")
    total_paid = col("history_total")
    # If the left product overflows 38 digits, it must be the larger side of the comparison.
    is_large = coalesce(try_multiply(value, count) > total_paid * factor, lit(True))
    return totals.filter(~col("is_change") & (count >= min_history) & is_large).select(
        "txn_hash",
        "from_address",
        timestamp_micros("at").alias("txn_ts"),
        "value",
        "history_count",
        try_divide(total_paid.cast("double"), count).alias("history_mean"),
    )


def address_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address's incoming and outgoing native payments with a running net total."""
    return build_statements(FolderTables(spark, data_dir).transactions)


def returned_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose receiver sent a payment back within 24 hours."""
    return find_return_payments(FolderTables(spark, data_dir).transactions)


def large_payment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments above five times the sender's mean over the previous 24 hours."""
    return find_large_payments(FolderTables(spark, data_dir).transactions)
