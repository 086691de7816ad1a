"""Find the gaps in a set of intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, when

from ledgermill.operators.running import Rows, greatest, running


def find_gaps(
    intervals: DataFrame, points: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per gap between a group's intervals, with the number of points inside it.

    `intervals` has the key columns, `start` and `stop`. Intervals are half-open and may touch,
    overlap, nest or repeat. `points` has the key columns and `at`. The result has the key columns,
    `gap_start`, `gap_stop` and `points`. A single sweep-line pass avoids both a range join and
    enumerating the values in a gap.
    """
    events = (
        intervals.select(*keys, col("start").alias("at"), "stop")
        .unionByName(points.select(*keys, "at"), allowMissingColumns=True)
        .groupBy(*keys, "at")
        .agg(F.max("stop").alias("stop"), count_if(isnull("stop")).alias("points"))
    )
    cumulative = running(
        events, keys, ["at"], gap_start=greatest(col("stop"), Rows.BEFORE)
    )
    is_interval_start = col("stop").isNotNull()
    return (
        cumulative.filter(col("at") >= col("gap_start"))
        .groupBy(*keys, "gap_start")
        .agg(
            F.min(when(is_interval_start, col("at"))).alias("gap_stop"),
            F.sum(when(is_interval_start, 0).otherwise(col("points"))).alias("points"),
        )
        .filter(col("gap_stop") > col("gap_start"))
    )
