"""Append-only streaming ingestion of the ledger, deduplicated transactions and CSV shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from ledgermill.days import DAY_COLUMN
from ledgermill.files import SharedPath
from ledgermill.functions.amounts import DEFAULT_DECIMALS
from ledgermill.functions.times import utc_day
from ledgermill.jobs.rehearsals.staging import staging_area
from ledgermill.plans.ledger.transfers import build_unified_ledger
from ledgermill.scratch import create_scratch_folder, snapshot
from ledgermill.sinks.line_files import with_original_paths
from ledgermill.sinks.parquet import DayTable, ParquetTable
from ledgermill.sinks.table import Table
from ledgermill.sources.csv_shards import (
    DELIVERED_TRANSFERS,
    ShardFormat,
    Shards,
    path_below,
)
from ledgermill.sources.schemas import LEDGER, TEXT
from ledgermill.sources.tables import FolderTables
from ledgermill.streaming.batches import Progress, find_new_rows
from ledgermill.streaming.feeds import MAX_FILES_PER_BATCH, Feeds

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def start_ledger(
    sources: Feeds,
    target: SharedPath,
    checkpoint: Progress,
    decimals: int = DEFAULT_DECIMALS,
) -> StreamingQuery:
    """Build the unified ledger from four streams and append it to daily Parquet partitions.

    Spark's file sink logs each batch's files, so a restart neither loses nor duplicates rows, and
    written IDs remain stable. Contracts are read as of the start of the stream.
    """
    day = utc_day(timestamp_seconds("txn_ts"))
    ledger_df = build_unified_ledger(sources, decimals=decimals).withColumn(
        DAY_COLUMN, day
    )
    return (
        checkpoint.writer(ledger_df)
        .partitionBy(DAY_COLUMN)
        .start(str(target), format="parquet")
    )


def start_transactions(
    transactions_df: DataFrame, target: DayTable, checkpoint: Progress
) -> StreamingQuery:
    """Append incoming transactions, deduplicating by hash against the target table."""
    target.create(transactions_df.schema)

    def append_new_rows(batch_df: DataFrame, load_id: str) -> None:
        deduplicated = find_new_rows(target, batch_df, ["hash"])
        target.write(deduplicated.rows, load_id=load_id)
        deduplicated.discard()

    return checkpoint.start(transactions_df, append_new_rows)


def start_shard_import(
    staging_root: SharedPath,
    shard_format: ShardFormat,
    target: Table,
    quarantine: Table,
    checkpoint: Progress,
) -> StreamingQuery:
    """Ingest incoming files, routing valid records to `target` and invalid ones to `quarantine`.

    A file that cannot be fully read loads no rows and is quarantined with a null record.
    """
    reader = staging_root.spark.readStream.format("binaryFile").schema(
        _BINARY_FILE_SCHEMA
    )
    reader = reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=MAX_FILES_PER_BATCH
    )
    file_paths_df = reader.load(staging_root.pattern).select(path_below(staging_root))
    target.create(StructType([*shard_format.schema, StructField("file_path", TEXT)]))

    def route_records(batch_df: DataFrame, load_id: str) -> None:
        # Safe to collect: a batch contains at most MAX_FILES_PER_BATCH paths.
        shards = Shards(staging_root, recursive=True).only(
            [path for (path,) in batch_df.collect()]
        )
        parsed = shards.parse(shard_format)
        corrupt_files = snapshot(
            shards.tally(parsed).filter(~col("is_whole")).select("file_path")
        )
        records_df = parsed.rows.join(
            broadcast(corrupt_files.rows), "file_path", "left_anti"
        )
        invalid_df = records_df.filter(~col("is_good")).select("file_path", "record")
        quarantine.write(
            invalid_df.unionByName(corrupt_files.rows, allowMissingColumns=True),
            load_id=load_id,
        )
        target.write(
            records_df.filter("is_good").select("row.*", "file_path"), load_id=load_id
        )
        parsed.discard()
        corrupt_files.discard()

    return checkpoint.start(file_paths_df, route_records)


def stream_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ledger table from four streams and return its key columns."""
    scratch_dir = create_scratch_folder(spark, "stream")
    start_ledger(
        Feeds(spark, data_dir), scratch_dir / "ledger", Progress(scratch_dir)
    ).awaitTermination()
    ledger_df = spark.read.schema(LEDGER).parquet((scratch_dir / "ledger").pattern)
    return ledger_df.select(
        "txn_hash", "transfer_type", "ref_index", "block_number", "txn_ts", "to_address"
    )


def stream_dedupe_transactions(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Return transactions deduplicated by a stream of at least `batches` micro-batches."""
    scratch_dir = create_scratch_folder(spark, "stream")
    transactions_df = FolderTables(spark, data_dir).transactions
    files_per_batch = len(transactions_df.inputFiles()) // batches
    sources = Feeds(
        spark, data_dir, files_per_batch=min(files_per_batch, MAX_FILES_PER_BATCH)
    )
    if not sources.files_per_batch:
        # Micro-batches consume whole files, so repartition the input if it has too few.
        sources = Feeds(spark, str(scratch_dir / "feed"), files_per_batch=1)
        transactions_df.repartition(batches).write.parquet(
            str(sources.location("chain_transactions"))
        )

    target = DayTable(scratch_dir / "transactions", "block_timestamp")
    start_transactions(
        sources.transactions, target, Progress(scratch_dir)
    ).awaitTermination()
    return target.read()


def stream_staged_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the entire staging area as a file stream and return the valid records."""
    staging_root = staging_area(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "stream")
    target = DayTable(scratch_dir / "served")
    quarantine = ParquetTable(scratch_dir / "quarantine")
    query = start_shard_import(
        staging_root, DELIVERED_TRANSFERS, target, quarantine, Progress(scratch_dir)
    )
    query.awaitTermination()
    return with_original_paths(target.read())
