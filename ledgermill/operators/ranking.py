"""Top-N rows and exact medians per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, row_number

from ledgermill.operators.running import Rows, running, total


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return each group's first `limit` rows by `order_by`, with a 1-based rank in `place`.

    Spark's window group limit optimisation keeps only each task's top rows before the shuffle
    (for limits up to 1,000 by default), so a skewed group is never sent to one task in full.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn("place", rank).filter(col("place") <= limit)
    return top_rows.withColumn("place", col("place").cast("long"))


def exact_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the exact `median` of each group's non-null values.

    For an even count, this is the mean of the two middle values. Uses cumulative counts because
    Spark's built-in `median` holds all of a group's values in memory.
    """
    value_counts = df.filter(col(column).isNotNull()).groupBy(*keys, column).count()
    cumulative_counts = running(
        value_counts,
        keys,
        [column],
        lesser=total(col("count"), Rows.BEFORE),
        greater=total(col("count"), Rows.AFTER),
    )
    imbalance = F.abs(coalesce("lesser", lit(0)) - coalesce("greater", lit(0)))
    middle_values = cumulative_counts.filter(imbalance <= col("count"))
    return middle_values.groupBy(*keys).agg(avg(column).alias("median"))
