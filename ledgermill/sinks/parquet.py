"""Plain Parquet tables, updated by staging new partitions and renaming them into place.

Spark's dynamic partition overwrite cannot empty a partition, and loses rows if a job that rewrites
a table from itself fails mid-commit. Each write therefore takes three steps in the table folder:

1. Spark writes the new rows to `_staged/`. A failure here leaves the table unchanged.
2. The commit journal, `_publishing.json`, records what to swap. The write is now committed; if it
   is interrupted, the next access to the table completes it.
3. Old partitions move to `_replaced/`, new ones move into place, and the journal moves to `_loads/`.

If `retention` is set, a table instance deletes replaced files after that period, but only those it
wrote itself. Files from earlier runs are never deleted here; `_replaced/` is safe to expire at any
time. Any Parquet reader can read the table, but these classes do not support concurrent jobs.
"""

from __future__ import annotations

import copy
import json
import time
from abc import abstractmethod
from collections import deque
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass
from datetime import date, timedelta
from typing import Self
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    lit,
    pmod,
    timestamp_seconds,
    xxhash64,
)
from pyspark.sql.types import DateType, LongType, StructType

from ledgermill.days import DAY_COLUMN, DayRange, midnight
from ledgermill.files import (
    NO_SUCCESS_MARKER,
    REPLACED_DIR,
    WrittenFiles,
    SharedPath,
    WorkFolder,
)
from ledgermill.functions.times import utc_day
from ledgermill.sinks.table import RowsOutsideRange, Table, TimeSeriesTable
from ledgermill.sources.schemas import align_to_schema

MAX_ROWS_PER_FILE = 5_000_000

_METADATA_FILE = "_table.json"
_COMMIT_JOURNAL_FILE = "_publishing.json"
_DAY_LAYOUT_PREFIX = "partitioned by the day of "
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class _StagedCommit:
    """A commit journal entry listing the partitions or files to add and remove."""

    stage: str
    load_id: str
    rows: int
    added: list[str]
    retired: list[str]


class ParquetTable(Table):
    """An unpartitioned Parquet table."""

    partition_by: Sequence[str] = ()
    layout = "unpartitioned"

    def __init__(self, path: SharedPath, retention: timedelta | None = None) -> None:
        self.path = path
        self.retention = retention
        self._rows_per_file = MAX_ROWS_PER_FILE
        self._own_files = WrittenFiles()
        self._replacements: deque[tuple[float, str]] = deque()

    def __str__(self) -> str:
        return str(self.path)

    def exists(self) -> bool:
        self._publish()
        return (self.path / _METADATA_FILE).exists() or bool(self._parts())

    def has_load(self, load_id: str) -> bool:
        self._publish()
        return self._load_record(load_id).exists()

    def loads(self) -> list[str]:
        """Return the IDs of all committed loads."""
        self._publish()
        records = (self.path / "_loads").data_files()
        return [unquote(record.name.removesuffix(".json")) for record in records]

    def read(self) -> DataFrame:
        return self._read([self.path])

    def create(self, schema: StructType) -> None:
        if not self.exists():
            self._change(None, lambda _: set(), schema=schema)

    def schema(self) -> StructType:
        self._publish()
        if not (self.path / _METADATA_FILE).exists():
            return self._found_schema()
        metadata = json.loads((self.path / _METADATA_FILE).read_text())
        if metadata["layout"] != self.layout:
            raise ValueError(f"{self} is {metadata['layout']}, not {self.layout}")
        return StructType.fromJson(metadata["schema"])

    def _found_schema(self) -> StructType:
        """Infer the schema of an externally written table."""
        return self.path.spark.read.parquet(self.path.pattern).schema

    def _read(self, folders: Sequence[SharedPath]) -> DataFrame:
        schema = self.schema()
        reader = self.path.spark.read.schema(schema).option("basePath", str(self.path))
        return reader.parquet(*[folder.pattern for folder in folders]).select(
            *schema.names
        )

    def _parts(self) -> set[str]:
        """Return the partition names, or the file names if the table is unpartitioned."""
        self._publish()
        return {entry.name for entry in self.path.entries() if not entry.is_hidden}

    def _load_record(self, load_id: str) -> SharedPath:
        return self.path / "_loads" / f"{quote(load_id, safe='')}.json"

    def _write(self, df: DataFrame, overwrite: bool, load_id: str | None) -> int:
        if not overwrite:
            return self._change(df, lambda _: set(), load_id)
        if self.exists():
            # Raises unless the folder contains a table with this layout.
            self.schema()
        return self._change(df, lambda _: self._parts(), load_id, df.schema)

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Prepare the DataFrame for writing."""
        return df

    def _change(
        self,
        df: DataFrame | None,
        get_replaced_parts: Callable[[set[str]], set[str]],
        load_id: str | None = None,
        schema: StructType | None = None,
        expected_rows: int | None = None,
    ) -> int:
        """Stage and commit `df`, replacing the partitions or files `get_replaced_parts` returns.

        If given, `schema` becomes the table schema. Otherwise `df` must match any existing schema.
        """
        if schema is None and df is not None:
            if self.exists():
                df = align_to_schema(df, self.schema(), str(self))
            else:
                schema = df.schema

        staging = WorkFolder(self.path / "_staged", "load")
        folder = staging.path / "rows"
        try:
            row_count = 0 if df is None else self._stage(df, folder)
            if expected_rows not in (None, row_count):
                raise RuntimeError(
                    f"{row_count} rows were staged for {self}, not {expected_rows}"
                )
            if self.retention is not None:
                self._own_files.claim(folder)
            added = {entry.name for entry in folder.entries() if not entry.is_hidden}
            replaced = get_replaced_parts(added)
            if schema is not None:
                metadata = {"layout": self.layout, "schema": schema.jsonValue()}
                (folder / _METADATA_FILE).create(json.dumps(metadata))
                added, replaced = added | {_METADATA_FILE}, replaced | {_METADATA_FILE}
            staging_id = staging.path.name
            commit = _StagedCommit(
                staging_id,
                load_id or staging_id,
                row_count,
                sorted(added),
                sorted(replaced),
            )
            (staging.path / _COMMIT_JOURNAL_FILE).create(json.dumps(asdict(commit)))
        except Exception:
            staging.remove()
            raise
        (staging.path / _COMMIT_JOURNAL_FILE).move_to(self.path / _COMMIT_JOURNAL_FILE)
        self._publish()
        staging.remove()
        if self.retention is not None:
            self._replacements.append(
                (time.monotonic() + self.retention.total_seconds(), staging_id)
            )
            while self._replacements and self._replacements[0][0] <= time.monotonic():
                self._own_files.remove_from(
                    self.path / REPLACED_DIR / self._replacements.popleft()[1]
                )
        return row_count

    def _stage(self, df: DataFrame, folder: SharedPath) -> int:
        observation = Observation()
        writer = self._arranged(df).observe(observation, count("*").alias("rows")).write
        writer.options(
            **NO_SUCCESS_MARKER, maxRecordsPerFile=self._rows_per_file
        ).parquet(str(folder), partitionBy=list(self.partition_by))
        return observation.get["rows"]

    def _publish(self) -> None:
        """Apply the pending commit, if any. Every step is safe to retry after a failure."""
        if not (self.path / _COMMIT_JOURNAL_FILE).exists():
            return
        commit = _StagedCommit(
            **json.loads((self.path / _COMMIT_JOURNAL_FILE).read_text())
        )
        staging_path = self.path / "_staged" / commit.stage / "rows"
        pending = [name for name in commit.added if (staging_path / name).exists()]
        published = set(commit.added).difference(pending)
        for name in commit.retired:
            if name not in published and (self.path / name).exists():
                (self.path / name).move_to(
                    self.path / REPLACED_DIR / commit.stage / name
                )
        for name in pending:
            source = staging_path / name
            destination = self.path / name
            if destination.exists():
                for file in source.data_files():
                    (source / file.name).move_to(destination / file.name)
            else:
                source.move_to(destination)
        (self.path / _COMMIT_JOURNAL_FILE).move_to(self._load_record(commit.load_id))


class PartitionedTable(ParquetTable):
    """A table partitioned by a value derived from `key`, so writes touch only affected partitions.

    Partitions are identified by folder name, such as `ds=2023-12-17`.
    """

    def __init__(
        self, path: SharedPath, key: Sequence[str], retention: timedelta | None = None
    ) -> None:
        super().__init__(path, retention)
        self.key = list(key)
        # Rebalancing writes one file per small partition and splits skewed partitions across tasks.
        self._deal = lambda df: df.hint("rebalance", *self.partition_by)

    def with_files(
        self,
        repartition_fn: Callable[[DataFrame], DataFrame],
        rows_per_file: int = MAX_ROWS_PER_FILE,
    ) -> Self:
        """Return a copy that writes the same table with custom repartitioning and rows per file."""
        table = copy.copy(self)
        table._deal, table._rows_per_file = repartition_fn, rows_per_file
        return table

    @abstractmethod
    def _partition_value(self, df: DataFrame) -> Column: ...

    def partition_name(self, df: DataFrame) -> Column:
        """Return a column expression for each row's partition name."""
        value = coalesce(self._partition_value(df).cast("string"), lit(_NULL_PARTITION))
        return concat(lit(f"{self.partition_by[0]}="), value)

    def read_partitions(self, names: Collection[str]) -> DataFrame:
        """Read the given partitions without listing files in the others."""
        return self._read(
            [self.path / name for name in sorted(self._parts() & set(names))]
        )

    def read_alongside(self, df: DataFrame) -> DataFrame:
        """Read the existing partitions that the rows of `df` map to."""
        if not self._parts():
            return self.read().limit(0)
        # Safe to collect: the result is bounded by the number of days or buckets.
        (names,) = df.agg(collect_set(self.partition_name(df))).first()
        return self.read_partitions(names)

    def replace_partitions(
        self,
        df: DataFrame,
        also: Collection[str] = (),
        load_id: str | None = None,
        expected_rows: int | None = None,
    ) -> int:
        """Overwrite the partitions present in `df`, clear those in `also`, and keep the rest.

        Raise without modifying the table if the row count differs from `expected_rows`.
        """
        if load_id is not None and self.has_load(load_id):
            return 0
        return self._change(
            df, lambda staged: staged | set(also), load_id, None, expected_rows
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        (partition_column,) = self.partition_by
        return self._deal(df.withColumn(partition_column, self._partition_value(df)))

    def _found_schema(self) -> StructType:
        (partition_column,) = self.partition_by
        if any(not part.startswith(f"{partition_column}=") for part in self._parts()):
            raise ValueError(
                f"{self} holds files outside its {partition_column}= partitions"
            )
        fields = super()._found_schema()
        return StructType(
            [
                field
                for field in fields
                if field.name != partition_column or partition_column in self.key
            ]
        )


class DayTable(PartitionedTable, TimeSeriesTable):
    """A table partitioned by the UTC day of a timestamp, date or epoch-seconds column."""

    partition_by = (DAY_COLUMN,)

    def __init__(
        self,
        path: SharedPath,
        time_column: str = "txn_ts",
        retention: timedelta | None = None,
    ) -> None:
        super().__init__(path, [time_column], retention)
        self.time_column = time_column
        self.layout = _DAY_LAYOUT_PREFIX + time_column

    @staticmethod
    def stored_time_column(path: SharedPath) -> str | None:
        """Return the time column from the metadata at `path`, or None if it is not a `DayTable`."""
        if not (path / _METADATA_FILE).exists():
            return None
        return (
            json.loads((path / _METADATA_FILE).read_text())["layout"].partition(
                _DAY_LAYOUT_PREFIX
            )[2]
            or None
        )

    def _partition_value(self, df: DataFrame) -> Column:
        if self.time_column not in df.columns:
            raise ValueError(f"the rows have no time column {self.time_column!r}")
        data_type = df.schema[self.time_column].dataType
        value = col(self.time_column)
        if isinstance(data_type, DateType):
            return value
        return utc_day(
            timestamp_seconds(value) if isinstance(data_type, LongType) else value
        )

    def partitions_in(self, days: DayRange) -> set[str]:
        return {name for name in self._parts() if _parse_partition_date(name) in days}

    def replace_days(self, df: DataFrame, days: DayRange) -> int:
        def get_replaced_parts(staged: set[str]) -> set[str]:
            if out_of_range := sorted(
                name for name in staged if _parse_partition_date(name) not in days
            ):
                raise RowsOutsideRange(
                    f"rows of {', '.join(out_of_range)} lie outside {days.label}"
                )
            return self.partitions_in(days)

        return self._change(df, get_replaced_parts)

    def _delete_days(self, days: DayRange, to_midnight: bool) -> None:
        # Drop whole partitions without scanning them. Only the last day can have rows to retain.
        last_day_df = self.read_partitions([f"{DAY_COLUMN}={days.last}"])
        retained_df = None
        if to_midnight:
            data_type = last_day_df.schema[self.time_column].dataType
            cutoff = midnight(days.last)
            typed_cutoff = {
                DateType(): days.last,
                LongType(): int(cutoff.timestamp()),
            }.get(data_type, cutoff)
            retained_df = last_day_df.filter(col(self.time_column) > lit(typed_cutoff))
        self._change(retained_df, lambda _: self.partitions_in(days))


class BucketTable(PartitionedTable):
    """A hash-partitioned table in which each key always maps to the same bucket."""

    partition_by = ("bucket",)

    def __init__(self, path: SharedPath, key: Sequence[str], num_buckets: int) -> None:
        super().__init__(path, key)
        self.buckets = num_buckets
        self.layout = f"partitioned into {num_buckets} buckets of {', '.join(key)}"

    def _partition_value(self, df: DataFrame) -> Column:
        return pmod(xxhash64(*self.key), lit(self.buckets))


def _parse_partition_date(partition: str) -> date | None:
    value = partition.removeprefix(f"{DAY_COLUMN}=")
    return None if value == _NULL_PARTITION else date.fromisoformat(value)
