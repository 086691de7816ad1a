"""Compact the small files that repeated appends leave in a table's daily partitions."""

from __future__ import annotations

import logging
import math
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, map_from_arrays, pmod, xxhash64

from ledgermill.days import DAY_COLUMN, DayRange
from ledgermill.sinks.parquet import MAX_ROWS_PER_FILE, DayTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PartitionStats:
    """File, size and row statistics for one partition."""

    files: int
    bytes: int
    rows: int
    most_rows_in_a_file: int

    def is_compact(self, max_rows: int) -> bool:
        within_file_limit = self.files <= math.ceil(2 * self.rows / max_rows)
        return within_file_limit and self.most_rows_in_a_file <= max_rows


def compact(
    table: DayTable, days: DayRange | None = None, max_rows: int = MAX_ROWS_PER_FILE
) -> dict[str, tuple[PartitionStats, PartitionStats]]:
    """Rewrite partitions whose files exceed `max_rows` or are on average less than half full.

    Returns the before and after statistics for each partition. Old files are kept until the new
    ones are complete and the row counts match. The table's `retention` controls their deletion.
    """
    before = _collect_partition_stats(
        table, None if days is None else table.partitions_in(days)
    )
    rows_to_compact = {
        name: stats.rows
        for name, stats in before.items()
        if not stats.is_compact(max_rows)
    }
    after = dict(before)
    if rows_to_compact:
        file_counts = [
            math.ceil(row_count / max_rows) for row_count in rows_to_compact.values()
        ]
        files_per_partition = map_from_arrays(
            lit(list(rows_to_compact)), lit(file_counts)
        )

        def repartition_for_write(df: DataFrame) -> DataFrame:
            bucket = pmod(
                xxhash64(*df.columns), files_per_partition[table.partition_name(df)]
            )
            return df.repartition(DAY_COLUMN, bucket)

        table.with_files(repartition_for_write, max_rows).replace_partitions(
            table.read_partitions(rows_to_compact),
            expected_rows=sum(rows_to_compact.values()),
        )
        after |= _collect_partition_stats(table, rows_to_compact)
    for name in sorted(rows_to_compact):
        log.info(
            "compacted %s of %s from %s to %s", name, table, before[name], after[name]
        )
    return {name: (before[name], after[name]) for name in sorted(before)}


def _collect_partition_stats(
    table: DayTable, partitions: Collection[str] | None
) -> dict[str, PartitionStats]:
    df = table.read() if partitions is None else table.read_partitions(partitions)
    file_size = col("_metadata.file_size").alias("bytes")
    stats_df = (
        df.select(
            table.partition_name(df).alias("name"), "_metadata.file_name", file_size
        )
        .groupBy("name", "file_name", "bytes")
        .count()
        .groupBy("name")
        .agg(count("*"), F.sum("bytes"), F.sum("count"), F.max("count"))
    )
    return {name: PartitionStats(*stats) for name, *stats in stats_df.collect()}
