"""Streaming queries over token transfers: hourly activity, NFT owners and transfer initiators."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from ledgermill.files import SharedPath
from ledgermill.functions.addresses import is_zero_address
from ledgermill.functions.times import hour_start
from ledgermill.operators.joins import union_all
from ledgermill.plans.selections import TRANSFER_ORDER
from ledgermill.plans.tokens.nfts import ITEM_KEY, item_transfers
from ledgermill.scratch import create_scratch_folder
from ledgermill.sinks.folded import MergeOnReadTable
from ledgermill.sinks.parquet import DayTable
from ledgermill.sinks.table import Table
from ledgermill.sources.schemas import DEDUP_KEYS
from ledgermill.streaming.batches import Progress
from ledgermill.streaming.feeds import Feeds

TRANSFER_KEY = DEDUP_KEYS["chain_token_transfers"]


def start_hourly_activity(
    transfers: DataFrame, target: DayTable, checkpoint: Progress
) -> StreamingQuery:
    """Maintain hourly transfer, mint and burn counts per token. Late rows update their event hour."""

    def to_counts(df: DataFrame) -> DataFrame:
        return df.select(
            "token_address",
            hour_start("block_timestamp").alias("hour_start"),
            lit(1).cast("long").alias("transfers"),
            is_zero_address("from_address").cast("long").alias("mints"),
            is_zero_address("to_address").cast("long").alias("burns"),
            col("block_number").alias("last_block"),
        )

    def aggregate_counts(counts: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("transfers", "mints", "burns")]
        last_block = F.max("last_block").alias("last_block")
        return counts.groupBy("token_address", "hour_start").agg(*sums, last_block)

    def upsert_counts(batch: DataFrame, load_id: str) -> None:
        merged = aggregate_counts(
            union_all(to_counts(batch), target.read_alongside(to_counts(batch)))
        )
        target.replace_partitions(merged, load_id=load_id)

    target.create(to_counts(transfers).schema)
    projected = transfers.drop("block_hash", "value")
    return checkpoint.start_on_first_deliveries(projected, TRANSFER_KEY, upsert_counts)


def owner_table(
    path: SharedPath, retention: timedelta | None = None
) -> MergeOnReadTable:
    """Return a table of each NFT's latest transfer in chain order, ignoring stale or duplicate rows."""

    def get_latest_transfers(df: DataFrame) -> DataFrame:
        latest = F.max(struct(*TRANSFER_ORDER, "owner")).alias("last")
        return df.groupBy(*ITEM_KEY).agg(latest).select(*ITEM_KEY, "last.*")

    return MergeOnReadTable(path, get_latest_transfers, retention)


def start_nft_owners(
    transfers: DataFrame,
    contracts: DataFrame,
    target: MergeOnReadTable,
    checkpoint: Progress,
) -> StreamingQuery:
    """Upsert each micro-batch's NFT transfers into an `owner_table`."""
    target.create(target.combine(item_transfers(transfers, contracts)).schema)
    return checkpoint.start(
        transfers,
        lambda batch, load_id: target.upsert(item_transfers(batch, contracts), load_id),
    )


def start_initiators(
    transfers: DataFrame, transactions: DataFrame, target: Table, checkpoint: Progress
) -> StreamingQuery:
    """Join each transfer to its transaction's sender and append it once both have arrived."""
    join_keys = ["transaction_hash", "block_timestamp"]
    events = transfers.select(
        *join_keys,
        lit(True).alias("is_transfer"),
        "log_index",
        "token_address",
        "from_address",
    ).union(
        transactions.select(
            "hash", "block_timestamp", lit(False), lit(0), lit(None), "from_address"
        )
    )

    def join_initiators(
        transfer_side: DataFrame, transaction_side: DataFrame
    ) -> DataFrame:
        senders = transaction_side.filter(~col("is_transfer"))
        by_owner = col("from_address").eqNullSafe(col("initiator")).alias("by_owner")
        return (
            transfer_side.filter("is_transfer")
            .join(
                senders.select(*join_keys, col("from_address").alias("initiator")),
                join_keys,
            )
            .select(
                *TRANSFER_KEY, "token_address", "initiator", by_owner, "block_timestamp"
            )
        )

    def append_matches(batch: DataFrame, load_id: str) -> None:
        history = checkpoint.seen.read_alongside(batch)
        matched = union_all(
            join_initiators(batch, union_all(batch, history)),
            join_initiators(history, batch),
        )
        target.write(matched, load_id=load_id)

    target.create(join_initiators(events, events).schema)
    return checkpoint.start_on_first_deliveries(
        events,
        [*TRANSFER_KEY, "is_transfer"],
        append_matches,
        ["token_address", "from_address"],
    )


def stream_hourly_token_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly transfer, mint and burn counts per token from the transfer stream."""
    work_dir = create_scratch_folder(spark, "stream")
    target = DayTable(work_dir / "activity", "hour_start")
    transfers = Feeds(spark, data_dir).token_transfers
    start_hourly_activity(transfers, target, Progress(work_dir)).awaitTermination()
    return target.read()


def stream_nft_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current owner of each NFT from a stream of out-of-order transfers."""
    sources = Feeds(spark, data_dir)
    work_dir = create_scratch_folder(spark, "stream")
    target = owner_table(work_dir / "owners")
    query = start_nft_owners(
        sources.token_transfers, sources.contracts, target, Progress(work_dir)
    )
    query.awaitTermination()
    return current_owners(target)


def current_owners(latest_transfers: MergeOnReadTable) -> DataFrame:
    """Read each NFT's owner, acquisition time and transaction from the `start_nft_owners` table."""
    owners = latest_transfers.read().select(
        *ITEM_KEY, "owner", "block_timestamp", "transaction_hash"
    )
    return owners.toDF(*ITEM_KEY, "owner", "owned_since", "txn_hash")


def stream_transfer_initiators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each token transfer's initiator by joining the transfer and transaction streams."""
    sources = Feeds(spark, data_dir)
    work_dir = create_scratch_folder(spark, "stream")
    target = DayTable(work_dir / "initiators", "block_timestamp")
    query = start_initiators(
        sources.token_transfers, sources.transactions, target, Progress(work_dir)
    )
    query.awaitTermination()
    return target.read().drop("block_timestamp")
