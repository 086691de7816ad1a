"""Skew-tolerant joins for data with hot keys."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from ledgermill.operators.running import Rows, nearest, running
from ledgermill.session import rows_per_task, shuffle_partitions


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def is_broadcastable(spark: SparkSession, count: int) -> bool:
    """Return whether a table of `count` narrow rows is small enough to broadcast."""
    return count <= 4 * rows_per_task(spark)


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its known row `count` fits in a few tasks.

    Spark estimates a filtered table at its unfiltered size, and would shuffle the other side of the
    join before learning the actual size.
    """
    return broadcast(rows) if is_broadcastable(rows.sparkSession, count) else rows


def lookup(
    rows: DataFrame, summary: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed rows to a summary with one row per join key.

    Spark broadcasts the summary if it is small enough, and otherwise splits skewed partitions at
    run time. However, AQE skips the split if the join shares a shuffle with an aggregation before
    or after it, leaving the hot key in one task. Adding the key's hash to the join keys forces
    dedicated shuffles, so skew join optimisation can always apply.
    """
    keys = [on] if isinstance(on, str) else on
    # Cast first: equal values only have the same hash if they have the same type.
    key_hash = xxhash64(*[col(key).try_cast(rows.schema[key].dataType) for key in keys])
    rows, summary = rows.withColumn("_hash", key_hash), summary.withColumn(
        "_hash", key_hash
    )
    return rows.join(summary, ["_hash", *keys], how).drop("_hash")


def fan_out_join(
    first: DataFrame, key: str, *others: tuple[DataFrame, Literal["inner", "left"]]
) -> DataFrame:
    """Join several tables many-to-many on one key, salting keys that produce large outputs.

    Spark detects skew from input bytes, so it misses keys where a few rows per side multiply into
    millions. This estimates each key's cost from row counts instead. For a skewed key, the largest
    side is distributed across salt buckets and the other sides are replicated to each bucket. All
    other keys use a regular join.
    """
    sides = [(first, "inner"), *others]
    skewed_keys = _find_skewed_keys(sides, key).toArrow()
    is_skewed = col(key).isin(skewed_keys[key].to_pylist())
    unsalted = first.filter(~is_skewed.eqNullSafe(True))
    for side, how in others:
        unsalted = unsalted.join(side.filter(~is_skewed), key, how)
    if not len(skewed_keys):
        return unsalted

    skewed_keys_df = broadcast(first.sparkSession.createDataFrame(skewed_keys))
    joined = _in_lanes(first.filter(is_skewed), 0, key, skewed_keys_df)
    for side_index, (side, how) in enumerate(others, start=1):
        salted = _in_lanes(
            side.filter(is_skewed), side_index, key, skewed_keys_df
        ).drop("_largest")
        salted = salted.withColumn("_matched", lit(True)).hint("merge")
        joined = joined.join(salted, [key, "_lane"], how)
        # Drop false non-matches from salt buckets that received no rows from the largest side.
        is_largest_side = col("_largest").eqNullSafe(side_index)
        joined = joined.filter(col("_matched") | ~is_largest_side).drop("_matched")
    return unsalted.unionByName(joined.drop("_lane", "_largest"))


def _find_skewed_keys(sides: Sequence[tuple[DataFrame, str]], key: str) -> DataFrame:
    """Return the most skewed keys, each with its largest side and salt bucket count.

    Returns at most as many keys as there are shuffle partitions. Any key dropped by that limit
    costs less than an average partition.
    """
    spark = sides[0][0].sparkSession
    num_partitions = shuffle_partitions(spark)
    tagged = [
        side.select(key, lit(i).alias("side")) for i, (side, _) in enumerate(sides)
    ]
    sizes = [count_if(col("side") == i) for i in range(len(sides))]
    factors = [
        greatest(size, lit(int(how == "left"))).cast("double")
        for size, (_, how) in zip(sizes, sides)
    ]
    cost = greatest(reduce(operator.mul, factors), *sizes)
    largest_side = array_position(array(*sizes), greatest(*sizes)) - 1
    return (
        union_all(*tagged)
        .groupBy(key)
        .agg(
            ceil(cost / rows_per_task(spark)).alias("tasks"),
            largest_side.alias("_largest"),
        )
        .filter((col("tasks") > 1) & col(key).isNotNull())
        .orderBy(desc("tasks"), key)
        .limit(num_partitions)
        .select(key, "_largest", least("tasks", lit(num_partitions)).alias("_lanes"))
    )


def _in_lanes(side: DataFrame, number: int, key: str, heavy: DataFrame) -> DataFrame:
    """Salt one join side: distribute its rows where it is a key's largest side, else replicate."""
    num_partitions = shuffle_partitions(side.sparkSession)
    # Salting by row position spreads even duplicate rows. Sorting makes retries deterministic.
    salted = side.sortWithinPartitions(
        xxhash64(*side.columns), *side.columns
    ).withColumn("_turn", xxhash64(monotonically_increasing_id()))
    num_salts = coalesce("_lanes", lit(1))
    salts = when(col("_largest") == number, array(pmod("_turn", num_salts)))
    salts = salts.otherwise(sequence(lit(0), num_salts - 1))
    # Map a key's salt buckets to consecutive partitions so that no two share a task.
    offset = F.hash(col(key).cast(heavy.schema[key].dataType)).cast("long")
    partition_id = pmod(offset + col("_lane"), num_partitions).cast("int")
    return (
        salted.join(heavy, key, "left")
        .select(*side.columns, "_largest", explode(salts).alias("_lane"))
        .withColumn("_lane", partition_id)
        .repartitionById(num_partitions, "_lane")
    )


def as_of_join(
    rows: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    time: str,
    *,
    forward: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Join each row to the nearest candidate in `time` with equal `keys`, as the struct `match`.

    Matches the latest candidate at or before the row's time or, with `forward`, the earliest at or
    after it. `strict` excludes equal times. `match` holds the candidate's non-key columns, or null
    if there is no match. Candidates must be unique by keys and time. No key or time may be null.

    Both sides are unioned and sorted, so cost scales with the sum of their sizes, not the product.
    """
    value_cols = [name for name in candidates.columns if name not in keys]
    # On equal times, sort candidates inside the window frame, or outside it if `strict`.
    tiebreaker = 1 if forward != strict else -1
    right = candidates.select(
        *keys, time, lit(tiebreaker).alias("_tie"), struct(*value_cols).alias("_offer")
    )
    # The row hash allows rows with the same key and time to be split across slices.
    left = rows.withColumns({"_tie": lit(0), "_spread": F.hash(*rows.columns)})
    matched = running(
        left.unionByName(right, allowMissingColumns=True),
        keys,
        [time, "_tie", "_spread"],
        match=nearest(col("_offer"), Rows.AFTER if forward else Rows.BEFORE),
    )
    return matched.filter(col("_tie") == 0).select(*rows.columns, "match")
