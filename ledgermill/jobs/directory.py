"""Incrementally maintain a directory of all addresses from loads whose date ranges may overlap.

Distinct day and token counts are not additive, and neither are overlapping loads. Each load
therefore overwrites its days in a daily activity table, then re-aggregates the affected addresses.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    lit,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from ledgermill.days import DAY_COLUMN, DayRange, filter_by_day_range
from ledgermill.files import SharedPath
from ledgermill.functions.times import utc_day
from ledgermill.jobs.maintenance import MergeReport, merge_by_key
from ledgermill.operators.joins import is_broadcastable, broadcast_if_small
from ledgermill.scratch import Snapshot, passing_snapshots
from ledgermill.sinks.parquet import BucketTable, DayTable
from ledgermill.sources.tables import Tables

# For loads of up to this many days, each task writes one file per day. Longer loads are
# repartitioned by day first to avoid writing too many small files.
_SHORT_RANGE_DAYS = 31


@dataclass(frozen=True)
class AddressDirectory:
    """A folder containing the `entries` table and the daily `activity` table it is built from."""

    folder: SharedPath
    buckets: int = 16

    @property
    def entries(self) -> BucketTable:
        return BucketTable(self.folder / "entries", ["address"], self.buckets)

    @property
    def activity(self) -> DayTable:
        return DayTable(self.folder / "activity", DAY_COLUMN)

    def load(self, tables: Tables, days: DayRange) -> MergeReport:
        """Load the events in `days`. Idempotent, and safe to rerun after an interruption."""
        activity = self.activity
        if _count_days_with_events(tables, days) <= _SHORT_RANGE_DAYS:
            activity = activity.with_files(lambda df: df)
        with passing_snapshots() as materialize:
            activity.replace_days(_daily_activity(tables, days, materialize), days)
        return merge_by_key(
            self.entries,
            _build_entries(_get_activity_history(activity, days), tables),
            "address",
        )


def _count_days_with_events(tables: Tables, days: DayRange) -> int:
    transactions, transfers = (
        filter_by_day_range(events, "block_timestamp", days).select(
            utc_day("block_timestamp")
        )
        for events in (tables.transactions, tables.token_transfers)
    )
    return transactions.union(transfers).distinct().count()


def _deduplicate_events(
    events: DataFrame, materialize: Callable[..., Snapshot]
) -> DataFrame:
    """Deduplicate events. Only rows whose hash repeats are shuffled for a full comparison."""
    hashed = events.withColumn("mark", xxhash64(*events.columns))
    duplicates = materialize(
        hashed.groupBy("mark").count().filter(col("count") > 1).select("mark")
    )
    dup_hashes = broadcast_if_small(duplicates.rows, duplicates.count)
    candidates = hashed.join(dup_hashes, "mark", "semi").drop("mark")
    return (
        hashed.join(dup_hashes, "mark", "anti")
        .drop("mark")
        .unionByName(candidates.distinct())
    )


def _daily_activity(
    tables: Tables, days: DayRange, materialize: Callable[..., Snapshot]
) -> DataFrame:
    """Aggregate activity by address, day and token. A null token means the native coin."""
    timestamp, sender, receiver = map(
        col, ("block_timestamp", "from_address", "to_address")
    )
    funding = when(
        (col("value") > 0) & (sender != receiver), struct(timestamp, "hash", sender)
    )
    transactions = filter_by_day_range(
        tables.transactions, "block_timestamp", days
    ).select("hash", timestamp, sender, receiver, funding.alias("funding"))
    transfers = filter_by_day_range(
        tables.token_transfers, "block_timestamp", days
    ).select(
        "transaction_hash", "log_index", timestamp, sender, receiver, "token_address"
    )
    is_incoming = col("side") == 1
    return (
        _deduplicate_events(transactions, materialize)
        .unionByName(
            _deduplicate_events(transfers, materialize), allowMissingColumns=True
        )
        .select("*", posexplode(array(sender, receiver)).alias("side", "address"))
        .filter(col("address").isNotNull())
        .groupBy("address", utc_day(timestamp).alias(DAY_COLUMN), "token_address")
        .agg(
            F.min(timestamp).alias("first_seen"),
            F.max(timestamp).alias("last_seen"),
            count_if(~is_incoming).alias("sent"),
            count_if(is_incoming).alias("received"),
            F.min(when(is_incoming, col("funding"))).alias("funding"),
        )
    )


def _get_activity_history(activity: DayTable, days: DayRange) -> DataFrame:
    """Return the full history of addresses active in `days`, flagging those days as `is_loaded`.

    Other addresses are filtered out only when a broadcast join is possible. A shuffle join would
    cost more than aggregating them too.
    """
    existing = activity.read()
    partitions = activity.partitions_in(days)
    history = existing.withColumn(
        "is_loaded", activity.partition_name(existing).isin(sorted(partitions))
    )
    active_addresses = activity.read_partitions(partitions).select("address")
    (address_count,) = active_addresses.agg(approx_count_distinct("address")).first()
    if is_broadcastable(existing.sparkSession, address_count):
        return history.join(broadcast(active_addresses.distinct()), "address", "semi")
    return history


def _build_entries(history: DataFrame, tables: Tables) -> DataFrame:
    """Build a directory entry for each address with activity in the current load."""
    contracts = tables.contracts.select(
        "address", lit(True).alias("is_contract")
    ).distinct()
    # Days per address are few enough for collect_set, but tokens may not be.
    token_counts = (
        history.filter(col("token_address").isNotNull())
        .groupBy("address")
        .agg(count_distinct("token_address").alias("token_count"))
    )
    return (
        history.groupBy("address")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            size(collect_set(DAY_COLUMN)).cast("long").alias("active_days"),
            F.sum("sent").alias("sent"),
            F.sum("received").alias("received"),
            F.min("funding")["from_address"].alias("funded_by"),
            bool_or("is_loaded").alias("is_loaded"),
        )
        .filter("is_loaded")
        .join(token_counts, "address", "left")
        .select(
            "address",
            "first_seen",
            "last_seen",
            "active_days",
            coalesce("token_count", lit(0)).alias("token_count"),
            "sent",
            "received",
            "funded_by",
        )
        .join(contracts, "address", "left")
        .fillna(False, ["is_contract"])
        .join(tables.balances.select("address", "eth_balance"), "address", "left")
    )
