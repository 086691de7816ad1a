"""Health metrics for scheduled jobs: failures, outages, concurrency and data coverage gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from ledgermill.functions.run_settings import settings_entries
from ledgermill.functions.times import seconds_between, utc_day
from ledgermill.operators.gaps import find_gaps
from ledgermill.operators.ranking import exact_median
from ledgermill.operators.running import Rows, nearest, running, total
from ledgermill.plans.selections import finished_runs, has_failed
from ledgermill.sources.tables import FolderTables


def compute_health_by_tag(runs: DataFrame, tags: DataFrame) -> DataFrame:
    """Aggregate finished runs, failures, median duration and mean queue wait by tag and day."""

    def elapsed(start: str, end: str) -> Column:
        return when(col(end) >= col(start), seconds_between(start, end))

    finished = finished_runs(runs).withColumn("ds", utc_day("end_date"))
    dag_tags = tags.select("dag_id", col("name").alias("tag"))
    keys = ["tag", "ds"]
    queue_wait = elapsed("queued_at", "start_date")
    totals = (
        finished.groupBy("dag_id", "ds")
        .agg(
            count("*").alias("runs"),
            count_if(has_failed()).alias("failures"),
            F.sum(queue_wait).alias("waited"),
            count(queue_wait).alias("waits"),
        )
        .join(dag_tags, "dag_id")
        .groupBy(*keys)
        .agg(
            F.sum("runs").alias("run_count"),
            F.sum("failures").alias("failed_runs"),
            try_divide(F.sum("waited"), F.sum("waits")).alias("mean_wait_seconds"),
        )
    )
    durations = finished.select(
        "dag_id", "ds", elapsed("start_date", "end_date").alias("seconds")
    )
    medians = exact_median(durations.join(dag_tags, "dag_id"), keys, "seconds")
    median = col("median").alias("median_seconds")
    return totals.join(medians, keys, "left").select(
        *keys, "run_count", "failed_runs", median, "mean_wait_seconds"
    )


def find_outages(runs: DataFrame) -> DataFrame:
    """Find each job's streaks of consecutive failures by grouping on the next successful run."""
    order_by = ["end_date", "id"]
    with_recovery = running(
        finished_runs(runs).select("dag_id", *order_by, has_failed().alias("failed")),
        ["dag_id"],
        order_by,
        recovery=nearest(when(~col("failed"), struct(*order_by)), Rows.AFTER),
    )
    return (
        with_recovery.filter("failed")
        .groupBy("dag_id", "recovery")
        .agg(
            F.min(struct(*order_by))["id"].alias("first_run"),
            count("*").alias("failures"),
            F.min("end_date").alias("first_failed_at"),
            F.max("end_date").alias("last_failed_at"),
        )
        .withColumn("recovered_at", col("recovery.end_date"))
        .drop("recovery")
    )


def compute_peak_concurrency(runs: DataFrame) -> DataFrame:
    """Compute daily run starts and the peak concurrency at those starts, using a sweep line."""
    events = array(
        struct(col("start_date").alias("at"), lit(1).alias("change")),
        struct(col("end_date").alias("at"), lit(-1).alias("change")),
    )
    deltas = (
        runs.filter(col("end_date") > col("start_date"))
        .select(inline(events))
        .groupBy("at")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("started"),
        )
    )
    peak = F.min(struct(-col("in_progress"), "at"))
    return (
        running(deltas, [], ["at"], in_progress=total(col("change")))
        .filter(col("started") > 0)
        .groupBy(utc_day("at").alias("ds"))
        .agg(
            F.sum("started").alias("started"),
            F.max("in_progress").alias("peak_runs"),
            peak["at"].alias("peak_at"),
        )
    )


def find_coverage_gaps(runs: DataFrame) -> DataFrame:
    """Find gaps between a job's successful data intervals and count the failed runs in each."""
    start = col("data_interval_start")
    stop = col("data_interval_end")
    interval_runs = runs.filter(
        col("run_type").isin("scheduled", "backfill") & start.isNotNull()
    )
    successful_runs = interval_runs.filter((col("state") == "success") & (stop > start))
    gaps = find_gaps(
        successful_runs.select("dag_id", start.alias("start"), stop.alias("stop")),
        interval_runs.filter(has_failed()).select("dag_id", start.alias("at")),
        ["dag_id"],
    )
    return gaps.withColumnsRenamed({"gap_stop": "gap_end", "points": "failed_runs"})


def count_runs_by_root_job(runs: DataFrame) -> DataFrame:
    """Count runs by the `root_dag_id` in their `conf` and flag whether that job has any runs."""
    root_dag_id = settings_entries(col("conf"), ["root_dag_id"], text_only=True)[0]
    known_dags = runs.select(
        col("dag_id").alias("root_dag_id"), lit(True).alias("root_known")
    )
    return (
        runs.filter(col("conf").isNotNull())
        .select(root_dag_id.alias("root_dag_id"), "dag_id", "state", "end_date")
        .filter(col("root_dag_id").isNotNull())
        .groupBy("root_dag_id")
        .agg(
            count("*").alias("run_count"),
            count_distinct("dag_id").alias("job_count"),
            count_if(has_failed()).alias("failed_runs"),
            F.max("end_date").alias("last_end"),
        )
        .join(known_dags.distinct(), "root_dag_id", "left")
        .fillna(False, ["root_known"])
    )


def tag_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily failure counts, run durations and queue waits for each tag."""
    tables = FolderTables(spark, data_dir)
    return compute_health_by_tag(tables.runs, tables.tags)


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each job's outages and recovery timestamps."""
    return find_outages(FolderTables(spark, data_dir).runs)


def run_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily peak run concurrency for sizing the scheduler."""
    return compute_peak_concurrency(FolderTables(spark, data_dir).runs)


def uncovered_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data intervals that a scheduled job never processed successfully."""
    return find_coverage_gaps(FolderTables(spark, data_dir).runs)


def root_job_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate triggered runs and their failures by the root job in their `conf`."""
    return count_runs_by_root_job(FolderTables(spark, data_dir).runs)
