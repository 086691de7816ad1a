"""Single-pass approximate aggregations that shuffle mergeable sketches instead of rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    timestamp_seconds,
    unix_date,
)

from ledgermill.days import DayRange
from ledgermill.functions.times import utc_day
from ledgermill.operators.joins import union_all
from ledgermill.plans.ledger.transfers import external_entries, internal_entries
from ledgermill.scratch import create_scratch_folder
from ledgermill.session import shuffle_partitions
from ledgermill.sinks.parquet import DayTable
from ledgermill.sources.tables import FolderTables

# A HyperLogLog sketch of 2^14 registers takes at most 16 KiB and has a standard error below 1%.
_SKETCH_BITS = 14
# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 2_000


def _address_sketch(address_col: str) -> Column:
    # Add a prefix so empty strings are counted; the sketch otherwise skips them like nulls.
    return hll_sketch_agg(concat(lit("@"), address_col), _SKETCH_BITS)


def count_active_addresses(*sources: DataFrame) -> DataFrame:
    """Return daily row counts with estimated daily and cumulative distinct active addresses."""
    day = utc_day("block_timestamp").alias("ds")
    parties = array("from_address", "to_address")
    leg_dfs = [
        df.select(day, posexplode(parties).alias("side", "address")) for df in sources
    ]
    daily_sketches = (
        union_all(*leg_dfs)
        .groupBy("ds")
        .agg(
            count_if(col("side") == 0).alias("row_count"),
            _address_sketch("address").alias("sketch"),
        )
    )
    # An unpartitioned window is safe here because there is only one sketch per day.
    window = Window.orderBy("ds").rowsBetween(Window.unboundedPreceding, 0)
    return daily_sketches.select(
        "ds",
        "row_count",
        hll_sketch_estimate("sketch").alias("active_addresses"),
        hll_sketch_estimate(hll_union_agg("sketch").over(window)).alias(
            "addresses_so_far"
        ),
    )


def build_receiver_sketches(transfers: DataFrame) -> DataFrame:
    """Build a receiver `sketch` per token and day that can be merged over any date range."""
    return (
        transfers.filter(col("to_address").isNotNull())
        .groupBy("token_address", utc_day("block_timestamp").alias("ds"))
        .agg(_address_sketch("to_address").alias("sketch"))
    )


def estimate_receivers(sketches: DataFrame, day_range: DayRange) -> DataFrame:
    """Estimate the number of distinct receivers per token within `day_range`."""
    return (
        sketches.filter(day_range.holds_day(col("ds")))
        .groupBy("token_address")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("receivers"))
    )


def estimate_trailing_receivers(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct receivers per token and day over a trailing window of `days` days."""
    window = (
        Window.partitionBy("token_address")
        .orderBy(unix_date("ds"))
        .rangeBetween(1 - days, 0)
    )
    receiver_count = hll_sketch_estimate(hll_union_agg("sketch").over(window))
    return sketches.select(
        "token_address", "ds", receiver_count.alias(f"receivers_{days}d")
    )


def estimate_quantity_quantiles(ledger: DataFrame) -> DataFrame:
    """Return the count and approximate p50, p90 and p99 quantity per day and transfer type."""
    day = utc_day(timestamp_seconds("txn_ts")).alias("ds")
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "quantity", list(percentiles.values()), _QUANTILE_ACCURACY
    )
    return ledger.groupBy(day, "transfer_type").agg(
        count("*").alias("transfers"),
        *[quantiles[index].alias(name) for index, name in enumerate(percentiles)],
    )


def find_frequent_callees(traces: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all addresses that receive at least `min_share` of calls, and none below half of that.

    The frequent-items sketch has an error of at most 3.5 / max_items_tracked of all calls, which
    here is under a quarter of `min_share`. A cutoff of 0.75 * `min_share` meets both guarantees.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(16 / min_share)
    sketch = call_function(
        "approx_top_k_accumulate", col("to_address"), lit(max_items_tracked)
    )
    merged = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
    )
    frequent_items = call_function("approx_top_k_estimate", merged, lit(top_k))
    # Merge sketches in two stages so the final task's input does not grow with the file count.
    merge_group = spark_partition_id() % math.isqrt(
        shuffle_partitions(traces.sparkSession)
    )
    return (
        traces.filter(col("to_address").isNotNull())
        .withColumn("group", merge_group)
        .groupBy("group")
        .agg(sketch.alias("sketch"), count("*").alias("calls"))
        # Spark cannot merge zero sketches. Group by a constant so empty input yields no rows.
        .groupBy(lit("all"))
        .agg(frequent_items.alias("frequent"), F.sum("calls").alias("total_calls"))
        .select(inline("frequent").alias("address", "call_count"), "total_calls")
        .filter(col("call_count") >= col("total_calls") * (0.75 * min_share))
    )


def approx_active_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct addresses across three source tables."""
    tables = FolderTables(spark, data_dir)
    return count_active_addresses(
        tables.transactions, tables.token_transfers, tables.traces
    )


def approx_weekly_token_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct receivers per token over a trailing week from stored sketches."""
    table = DayTable(create_scratch_folder(spark, "sketches"), "ds")
    table.replace_partitions(
        build_receiver_sketches(FolderTables(spark, data_dir).token_transfers)
    )
    return estimate_trailing_receivers(table.read())


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of external and internal native payments."""
    tables = FolderTables(spark, data_dir)
    entries = union_all(
        external_entries(tables.transactions), internal_entries(tables.traces)
    )
    return estimate_quantity_quantiles(entries)


def approx_hot_callees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that receive at least 0.2% of all traced calls, with estimated counts."""
    return find_frequent_callees(FolderTables(spark, data_dir).traces)
