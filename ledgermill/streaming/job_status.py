"""Maintain a status table for scheduled jobs from the stream of run records."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from ledgermill.files import SharedPath
from ledgermill.plans.runs.history import with_tags
from ledgermill.plans.selections import finished_runs, has_failed
from ledgermill.scratch import create_scratch_folder
from ledgermill.sinks.folded import MergeOnReadTable
from ledgermill.streaming.batches import Progress
from ledgermill.streaming.feeds import Feeds


def status_table(
    path: SharedPath, retention: timedelta | None = None
) -> MergeOnReadTable:
    """Return a table of each job's last finished run, tags at that run, and run/failure counts."""

    def merge_statuses(statuses_df: DataFrame) -> DataFrame:
        latest_run = F.max(struct("last_end", "last_run", "last_state", "tags"))
        return statuses_df.groupBy("dag_id").agg(
            *[
                latest_run[name].alias(name)
                for name in ("last_run", "last_state", "last_end")
            ],
            *[F.sum(name).alias(name) for name in ("run_count", "failed_runs")],
            latest_run["tags"].alias("tags"),
        )

    return MergeOnReadTable(path, merge_statuses, retention)


def start_job_status(
    runs_df: DataFrame,
    tags_df: DataFrame,
    target: MergeOnReadTable,
    checkpoint: Progress,
) -> StreamingQuery:
    """Upsert job statuses from each micro-batch's finished runs into a `status_table`."""
    run_statuses_df = finished_runs(runs_df).select(
        "dag_id",
        col("id").alias("last_run"),
        col("state").alias("last_state"),
        col("end_date").alias("last_end"),
        lit(1).cast("long").alias("run_count"),
        has_failed().cast("long").alias("failed_runs"),
        lit(None).cast("string").alias("tags"),
    )

    def upsert_batch(batch_df: DataFrame, load_id: str) -> None:
        target.upsert(
            with_tags(target.combine(batch_df).drop("tags"), tags_df), load_id
        )

    target.create(run_statuses_df.schema)
    return checkpoint.start(run_statuses_df, upsert_batch)


def stream_job_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the run records and return the status of every job with a finished run."""
    sources = Feeds(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "stream")
    target = status_table(scratch_dir / "status")
    start_job_status(
        sources.runs, sources.tags, target, Progress(scratch_dir)
    ).awaitTermination()
    return target.read()
