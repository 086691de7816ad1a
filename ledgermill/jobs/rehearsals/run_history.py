"""Dry run of the run history export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermill.days import DayRange
from ledgermill.functions.times import utc_day
from ledgermill.jobs.run_export import FIRST_DAY, export_runs
from ledgermill.scratch import create_scratch_folder
from ledgermill.sinks.parquet import DayTable
from ledgermill.sources.tables import FolderTables


def export_run_history(
    spark: SparkSession,
    data_dir: str,
    from_date: str = FIRST_DAY,
    project_id: str = "demo",
) -> DataFrame:
    """Backfill the day-partitioned history table via JSON Lines staging and return its rows."""
    tables = FolderTables(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "history")
    target = DayTable(scratch_dir / "history", "end_date")
    days = DayRange.parse(from_date)
    export_runs(
        tables.runs, tables.tags, days, scratch_dir / "staging", target, project_id
    )
    return target.read().withColumn("ds", utc_day("end_date"))
