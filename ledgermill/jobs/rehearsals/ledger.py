"""Dry runs of the jobs that load the ledger and balances tables."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    lit,
    timestamp_seconds,
)

from ledgermill.days import DayRange
from ledgermill.functions.times import utc_day
from ledgermill.jobs.directory import AddressDirectory
from ledgermill.jobs.maintenance import roll_forward
from ledgermill.jobs.migration import all_balances, migrate, standard_profiles
from ledgermill.jobs.refresh import refresh_ledger
from ledgermill.jobs.staged_load import FIRST_DAY, LAST_DAY
from ledgermill.scratch import create_scratch_folder
from ledgermill.sinks.parquet import DayTable, ParquetTable
from ledgermill.sinks.table import TableExists
from ledgermill.sources.tables import FolderTables

OVERLAPPING_LOADS = ((FIRST_DAY, "2023-12-20"), ("2023-12-17", LAST_DAY))


def migrate_ledger(
    spark: SparkSession,
    data_dir: str,
    from_date: str = "2023-12-20",
    to_date: str = "2023-12-20",
) -> DataFrame:
    """Run the migration and return control totals per target. Balances use transfer type 0."""
    scratch_dir = create_scratch_folder(spark, "migration")
    balances = ParquetTable(scratch_dir / "balances")
    ledger = DayTable(scratch_dir / "all_transfers")
    migrate(
        FolderTables(spark, data_dir),
        from_date,
        to_date,
        standard_profiles(balances, ledger),
    )
    return (
        ledger.read()
        .select(lit(ledger.path.name).alias("target"), "transfer_type", "to_address")
        .union(balances.read().select(lit(balances.path.name), lit(0), "address"))
        .groupBy("target", "transfer_type")
        .agg(
            count("*").alias("row_count"),
            count_distinct("to_address").alias("addresses"),
        )
    )


def refresh_ledger_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two overlapping loads and count rows and distinct ids by day, transfer type and load."""
    tables = FolderTables(spark, data_dir)
    target = DayTable(create_scratch_folder(spark, "ledger"))
    for load_no, (from_date, to_date) in enumerate(OVERLAPPING_LOADS, start=1):
        refresh_ledger(tables, from_date, to_date, target, load_no)
    return (
        target.read()
        .groupBy(
            utc_day(timestamp_seconds("txn_ts")).alias("ds"), "transfer_type", "load_no"
        )
        .agg(count("*").alias("row_count"), count_distinct("id").alias("id_count"))
        .select("ds", "transfer_type", "row_count", "id_count", "load_no")
    )


def balances_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balances table as copied by the migration, with all of its source columns."""
    target = ParquetTable(create_scratch_folder(spark, "balances"))
    target.write(all_balances(FolderTables(spark, data_dir)))
    return target.read()


def balances_write_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a new table's totals after each of four writes: fail, append, fail and replace."""
    balances = FolderTables(spark, data_dir).balances
    target = ParquetTable(create_scratch_folder(spark, "modes") / "balances")
    results = []
    for write_no, mode in enumerate(("fail", "append", "fail", "replace"), start=1):
        try:
            target.write(balances, mode)
            written = True
        except TableExists:
            written = False
        totals = target.read().agg(
            lit(write_no).cast("long").alias("write_no"),
            lit(mode).alias("write_mode"),
            lit(written).alias("written"),
            count("*").alias("row_count"),
            coalesce(F.sum("eth_balance"), lit(0)).alias("total_balance"),
        )
        # Collect the single totals row eagerly, before the next write changes the table.
        results.append(totals.toArrow())
    return spark.createDataFrame(pa.concat_tables(results))


def roll_balances_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all native coin flows and return the balances with each address's merge outcome."""
    tables = FolderTables(spark, data_dir)
    target = ParquetTable(create_scratch_folder(spark, "balances"))
    target.write(tables.balances)
    roll_forward(tables, target, load_id="all-flows")
    return target.read()


def maintain_address_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address's activity, first funder and balance after two overlapping loads."""
    tables = FolderTables(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "directory")
    for days in (
        DayRange.parse("1970-01-01", "2023-12-20"),
        DayRange.parse("2023-12-17"),
    ):
        AddressDirectory(scratch_dir).load(tables, days)
    return AddressDirectory(scratch_dir).entries.read()
