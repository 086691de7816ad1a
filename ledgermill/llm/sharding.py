"""Sharding by best-fit-decreasing bin packing, co-locating each group of documents in one shard.

Best fit is sequential, and a corpus has far more groups than fit in one task. Tasks therefore first
pack bounded partitions of the groups into buckets, each a small fraction of a shard. Buckets are
packed recursively until there are at most a few hundred per shard, and then into shards. Packing
uses only sizes; the texts are shuffled once, to join them to their shard assignments.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    crc32,
    floor,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from ledgermill.files import SharedPath
from ledgermill.llm.bins import best_fit_decreasing, balanced_capacity
from ledgermill.llm.corpus import or_empty, read_table, unpack_row, pack_row
from ledgermill.operators.joins import lookup
from ledgermill.operators.running import running, total
from ledgermill.scratch import Snapshot, snapshot
from ledgermill.session import rows_per_task, shuffle_partitions

_BUCKETS_PER_SHARD = 256
# Packing to a capacity leaves one underfilled shard per task, so give each this many shards' worth.
_SHARDS_PER_TASK = 256

Packer = Callable[[Sequence[int]], list[int]]


@dataclass(frozen=True)
class _ShardSpec:
    """The target shard capacity or count, and the item limit for packing directly into shards."""

    capacity: int | None
    shards: int | None
    all_bytes: int
    max_items: int

    def into_parcels(self, sizes: Sequence[int]) -> list[int]:
        # All but one of a task's buckets are over half full, so the recursion converges quickly.
        return best_fit_decreasing(
            sizes, math.ceil(4 * self.all_bytes / self.max_items)
        )

    def into_shards(self, sizes: Sequence[int]) -> list[int]:
        capacity = self.capacity or balanced_capacity(sizes, self.shards)
        return best_fit_decreasing(sizes, capacity, self.shards)


def stored_size(text: Column | str) -> Column:
    """Return the UTF-8 byte length of the text, plus one byte for its terminator."""
    return octet_length(or_empty(text)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Assign each document a `shard` and a `slot` within it, numbered consecutively from 0.

    Pass either `capacity` in bytes, to pack into few shards of that size, or a number of `shards`,
    whose sizes then differ by at most the largest group or bucket. Rows with the same `group` key
    (the text by default) share a shard; a group that exceeds the capacity gets its own shard.

    Null text has size 1 and is grouped with empty text. Null ids and duplicate rows each get a
    slot. Size ties between groups are broken by hash. Empty input produces no shards. Existing
    `shard` and `slot` columns are overwritten, and all other columns pass through.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    # A hash collision only puts two groups in the same shard. The `strand` column salts the group
    # key, so that row numbering for a hot key is spread over all tasks.
    spark = docs.sparkSession
    keyed = docs.select(
        pack_row(),
        xxhash64(or_empty("text") if group is None else group).alias("item"),
        pmod(xxhash64("doc_id"), shuffle_partitions(spark)).alias("strand"),
        stored_size("text").alias("bytes"),
        lit(1).alias("rows"),
    )
    salted_sizes = snapshot(_sum_sizes(keyed, "item", "strand"), bytes=F.sum("bytes"))
    total_bytes = salted_sizes.totals["bytes"] or 1
    num_buckets = _BUCKETS_PER_SHARD * (shards or math.ceil(total_bytes / capacity))
    spec = _ShardSpec(
        capacity, shards, total_bytes, max(num_buckets, rows_per_task(spark))
    )
    assignments = _assign_bins(
        _sum_sizes(salted_sizes.rows, "item"), salted_sizes.count, spec
    )

    preceding_rows = F.sum("rows").over(
        Window.partitionBy("item").orderBy("strand")
    ) - col("rows")
    start_slots = salted_sizes.rows.join(assignments, "item").select(
        "item", "strand", "bin", (col("first") + preceding_rows).alias("first")
    )
    row_number = F.row_number().over(
        Window.partitionBy("item", "strand").orderBy("row.doc_id")
    )
    numbered = keyed.join(
        start_slots.hint("shuffle_hash"), ["item", "strand"]
    ).withColumn("turn", row_number)
    return unpack_row(
        numbered, shard=col("bin").cast("int"), slot=col("first") + col("turn") - 1
    )


def write_shards(
    sharded: DataFrame, folder: SharedPath, rows_per_file: int = 100_000
) -> None:
    """Write Parquet to a new folder, partitioned by `shard`, with each file sorted by `slot`."""
    file_index = floor(col("slot") / rows_per_file)
    sorted_docs = sharded.repartition("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.option("maxRecordsPerFile", rows_per_file).parquet(
        str(folder), partitionBy="shard"
    )


def _sum_sizes(rows: DataFrame, *keys: Column | str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")
    )


def _assign_bins(items: DataFrame, max_count: int, spec: _ShardSpec) -> DataFrame:
    """Assign each of at most `max_count` items a shard (`bin`) and a starting slot (`first`)."""
    items_per_task = rows_per_task(items.sparkSession)
    if max_count > spec.max_items:
        packed = _pack(items, math.ceil(max_count / items_per_task), spec.into_parcels)
        buckets = _sum_sizes(packed.rows, col("bin").alias("item"))
        assignments = _assign_bins(buckets, packed.totals["bins"], spec)
    else:
        # Balancing a fixed number of shards needs a single task; packing to a capacity does not.
        num_partitions = math.ceil(
            max_count / max(items_per_task, _SHARDS_PER_TASK * _BUCKETS_PER_SHARD)
        )
        if spec.shards or num_partitions <= 1:
            return _pack(items, 1, spec.into_shards).rows.select("item", "bin", "first")
        packed = _pack(items, num_partitions, spec.into_shards)
        bins = running(
            packed.rows.where("first = 0"), [], ["bin"], number=total(lit(1))
        )
        assignments = bins.select("bin", col("number") - 1, "first")
    return lookup(
        packed.rows, assignments.toDF("bin", "shard", "offset"), "bin", "inner"
    ).select(
        "item", col("shard").alias("bin"), (col("offset") + col("first")).alias("first")
    )


def _pack(items: DataFrame, num_partitions: int, packer: Packer) -> Snapshot:
    """Bin-pack each hash partition independently; `first` is an item's row offset in its bin."""

    def pack_partition(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.drop(columns="share").sort_values("item")
        pdf["bin"] = [
            local_bin * num_partitions + key[0]
            for local_bin in packer(pdf["bytes"].tolist())
        ]
        return pdf.assign(first=pdf.groupby("bin")["rows"].cumsum() - pdf["rows"])

    packed = (
        items.withColumn("share", pmod(xxhash64("item"), num_partitions))
        .groupBy("share")
        .applyInPandas(
            pack_partition, "item long, bytes long, rows long, bin long, first long"
        )
    )
    return snapshot(packed, bins=count_if(col("first") == 0))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of similar byte size, co-locating identical texts."""
    return assign_shards(read_table(spark, data_dir, "documents"), shards=8).select(
        "doc_id",
        stored_size("text").alias("size"),
        crc32(or_empty("text").cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
