"""A merge-on-read table with one row per key, where upserts write only the changed keys."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from ledgermill.files import SharedPath
from ledgermill.sinks.parquet import PartitionedTable
from ledgermill.sources.schemas import TEXT

_MAX_RECENT_FILES = 64
_BYTES_PER_FILE = 2**25


class _LayeredTable(PartitionedTable):
    partition_by = ("layer",)
    layout = "a base layer with recent changes"

    def _partition_value(self, df: DataFrame) -> Column:
        return col("layer")


class MergeOnReadTable:
    """A table that appends changes and uses `combine` to merge them into one row per key on read.

    Changes are compacted into the base layer once they exceed its size, which keeps write
    amplification low. `combine` must be associative and commutative. A plain Parquet reader sees
    the unmerged rows.
    """

    def __init__(
        self,
        path: SharedPath,
        combine: Callable[[DataFrame], DataFrame],
        retention: timedelta | None = None,
    ) -> None:
        self.combine = combine
        self._layers = _LayeredTable(path, ["layer"], retention)

    def create(self, schema: StructType) -> None:
        self._layers.create(StructType([*schema, StructField("layer", TEXT)]))

    def read(self) -> DataFrame:
        return self.combine(self._layers.read())

    def upsert(self, df: DataFrame, load_id: str | None = None) -> int:
        """Upsert rows and return the number of keys written. Idempotent for a given `load_id`."""
        layer = "recent" if (self._layers.path / "layer=base").exists() else "base"
        rows_written = self._layers.write(self._folded(df, layer), load_id=load_id)
        self._compact()
        return rows_written

    def _compact(self) -> None:
        recent_partitions = ["layer=recent"]
        file_count, size_bytes = (self._layers.path / recent_partitions[0]).usage()
        if size_bytes > (self._layers.path / "layer=base").usage()[1]:
            self._layers.replace_partitions(
                self._folded(self._layers.read(), "base"), also=recent_partitions
            )
        elif file_count > _MAX_RECENT_FILES + size_bytes // _BYTES_PER_FILE:
            changes_df = self._layers.read_partitions(recent_partitions)
            self._layers.replace_partitions(self._folded(changes_df, "recent"))

    def _folded(self, df: DataFrame, layer: str) -> DataFrame:
        return self.combine(df).withColumn("layer", lit(layer))
