"""Intermediate results, materialized to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgermill.files import NO_SUCCESS_MARKER, SharedPath, WorkFolder


def is_local_mode(spark: SparkSession) -> bool:
    """Check whether tasks run in the driver process and share its disk and memory."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def _create_work_folder(spark: SparkSession, purpose: str) -> WorkFolder:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.gettempdir()
    folder = WorkFolder(SharedPath(spark, root), f"ledgermill-{purpose}")
    folder.remove_on_exit()
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> SharedPath:
    """A new, empty folder under `spark.checkpoint.dir` that lasts until the application ends."""
    return _create_work_folder(spark, purpose).path


@dataclass(frozen=True)
class Snapshot:
    """A materialized DataFrame, with the row count and metrics observed while writing it."""

    rows: DataFrame
    count: int
    totals: dict[str, Any]
    _folder: WorkFolder

    def discard(self) -> None:
        """Delete the snapshot's files immediately. `rows` cannot be read afterwards."""
        self._folder.remove()

    def in_session(self, spark: SparkSession) -> Snapshot:
        """Return this snapshot bound to another session, so that session's settings apply."""
        df = spark.read.schema(self.rows.schema).parquet(
            (self._folder.path / "rows").pattern
        )
        return replace(self, rows=df)

    def advance(self, rows: DataFrame, **totals: Column) -> Snapshot:
        """Materialize the next iteration's state, then discard this snapshot."""
        next_snapshot = snapshot(rows, **totals)
        self.discard()
        return next_snapshot


def snapshot(rows: DataFrame, **totals: Column) -> Snapshot:
    """Materialize `rows` to truncate lineage, computing the `totals` aggregates in the same pass.

    The result is written as Parquet rather than checkpointed, so downstream steps get column
    pruning and accurate size statistics for choosing join strategies.
    """
    spark = rows.sparkSession
    folder = _create_work_folder(spark, "snapshot")
    table_path = folder.path / "rows"
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in totals.items()]
    writer = rows.observe(observation, F.count("*").alias("_rows"), *metric_exprs).write
    writer.options(**NO_SUCCESS_MARKER).parquet(str(table_path))
    metrics = observation.get
    materialized = spark.read.schema(rows.schema).parquet(table_path.pattern)
    return Snapshot(materialized, metrics.pop("_rows"), metrics, folder)


@contextmanager
def passing_snapshots() -> Iterator[Callable[..., Snapshot]]:
    """Yield a `snapshot` wrapper whose results are discarded when the context exits."""
    with ExitStack() as cleanup:

        def create_snapshot(rows: DataFrame, **totals: Column) -> Snapshot:
            result = snapshot(rows, **totals)
            cleanup.callback(result.discard)
            return result

        yield create_snapshot
