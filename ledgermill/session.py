"""Spark session creation, configuration and task sizing."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROWS_PER_TASK = "spark.ledgermill.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 50_000

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Optimize skewed joins even when doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a call site for every column expression slows the building of wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Any other session gives the same results."""
    options = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create an isolated session with the config of `spark`, overridden by `settings`."""
    session = spark.newSession()
    inherited = session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if inherited.get(key) != value:
            session.conf.set(key, value)
    return session


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override settings. Other threads see them, so they must not affect results."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a single key is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which also caps the useful parallelism for a hot key."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(
    spark: SparkSession, row_count: int, task_size: int | None = None
) -> int:
    """Estimate the tasks needed for `row_count` rows, between 1 and the shuffle partition count."""
    return max(
        1,
        min(
            math.ceil(row_count / (task_size or rows_per_task(spark))),
            shuffle_partitions(spark),
        ),
    )
