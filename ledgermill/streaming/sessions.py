"""Streaming sessionization of each sender's transactions."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from ledgermill.days import DayRange
from ledgermill.functions.times import MICROS_PER_SECOND, period_number
from ledgermill.operators.joins import lookup, union_all
from ledgermill.scratch import create_scratch_folder, snapshot
from ledgermill.sinks.parquet import DayTable
from ledgermill.streaming.batches import Progress
from ledgermill.streaming.feeds import Feeds

SESSION_GAP = timedelta(minutes=30)


def merge_sessions(sessions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each sender's sessions that overlap or are at most `gap` (in whole seconds) apart.

    Sessions starting in the same `gap`-sized time bucket always merge, so they are pre-aggregated
    before the shuffle. The window then processes one row per bucket, even for hot senders.
    """
    seconds = int(gap.total_seconds())
    aggregations = [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("txn_count").alias("txn_count"),
        F.sum("total_value").alias("total_value"),
    ]
    window = Window.partitionBy("from_address").orderBy("first_ts")
    previous_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new = (
        unix_micros("first_ts") - unix_micros(previous_end)
        > seconds * MICROS_PER_SECOND
    )
    return (
        sessions.groupBy("from_address", period_number("first_ts", seconds))
        .agg(*aggregations)
        .withColumn("is_new", is_new)
        .withColumn("session", count_if("is_new").over(window))
        .groupBy("from_address", "session")
        .agg(*aggregations)
        .drop("session")
    )


def start_sessions(
    transactions: DataFrame,
    target: DayTable,
    checkpoint: Progress,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Start a stream that maintains open and closed sessions, partitioned by day of `last_ts`.

    Each micro-batch merges sessions only for the senders it contains and rewrites only the
    partitions that changed. A late row may merge two existing sessions.
    """
    if target.time_column != "last_ts":
        raise ValueError("sessions must be partitioned by last_ts")

    def to_single_txn_sessions(df: DataFrame) -> DataFrame:
        return df.select(
            "from_address",
            col("block_timestamp").alias("first_ts"),
            col("block_timestamp").alias("last_ts"),
            lit(1).cast("long").alias("txn_count"),
            coalesce("value", lit(0)).alias("total_value"),
        )

    def upsert_sessions(batch: DataFrame, load_id: str) -> None:
        (earliest,) = batch.agg(unix_seconds(F.min("block_timestamp"))).first()
        if earliest is None:
            return
        # Sessions that ended more than `gap` before the batch's earliest row cannot change.
        lookback_range = DayRange((datetime.fromtimestamp(earliest, UTC) - gap).date())
        recent = target.read_partitions(target.partitions_in(lookback_range))
        existing = lookup(
            recent, batch.select("from_address").distinct(), "from_address", "left_semi"
        )
        merged = merge_sessions(union_all(to_single_txn_sessions(batch), existing), gap)
        # Diff merged (+1) against existing (-1) sessions; unchanged sessions sum to zero.
        signed = union_all(
            merged.withColumn("sign", lit(1)), existing.withColumn("sign", lit(-1))
        )
        changes = snapshot(
            signed.groupBy(*existing.columns)
            .agg(F.sum("sign").alias("sign"))
            .filter("sign != 0"),
            days=collect_set(target.partition_name(existing)),
        )
        days = changes.totals["days"]
        deletes = changes.rows.filter("sign < 0")
        unchanged = target.read_partitions(days).join(
            deletes, ["from_address", "first_ts"], "left_anti"
        )
        inserts = changes.rows.filter("sign > 0").drop("sign")
        target.replace_partitions(
            union_all(unchanged, inserts), also=days, load_id=load_id
        )
        changes.discard()

    target.create(to_single_txn_sessions(transactions).schema)
    projected = transactions.select("hash", "block_timestamp", "from_address", "value")
    return checkpoint.start_on_first_deliveries(projected, ["hash"], upsert_sessions)


def stream_sender_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sender's transactions with a 30-minute inactivity gap."""
    work_dir = create_scratch_folder(spark, "stream")
    target = DayTable(work_dir / "sessions", "last_ts")
    start_sessions(
        Feeds(spark, data_dir).transactions, target, Progress(work_dir)
    ).awaitTermination()
    return target.read()
