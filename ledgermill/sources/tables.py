"""Read source tables from Parquet files or the Spark catalog.

Sources may contain duplicates. Blocks and transactions with the same hash are identical, as are
token transfers with the same transaction hash and log index. Queries can therefore select just the
key and the columns they need before deduplicating, which minimizes the shuffle.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ledgermill.days import DAY_COLUMN, with_day_source
from ledgermill.files import SharedPath
from ledgermill.sinks.parquet import DayTable
from ledgermill.sources.schemas import require_columns, get_schema


def _table(name: str) -> property:
    return property(lambda tables: tables.read(name), doc=f"The table {name}.")


class Tables(ABC):
    """Base class for reading ledger and scheduler tables by name.

    `day_columns` maps each `ds`-partitioned table to the time column its UTC day is derived from.
    """

    def __init__(
        self, spark: SparkSession, day_columns: Mapping[str, str] | None = None
    ) -> None:
        self.spark = spark
        self.day_columns = dict(day_columns or {})

    @abstractmethod
    def as_stored(self, name: str) -> DataFrame:
        """Read a table with its stored schema."""

    def read(self, name: str) -> DataFrame:
        """Read a table with at least its declared columns."""
        df = self._scan(name)
        time_column = self._day_column(name) if DAY_COLUMN in df.columns else None
        return with_day_source(df, time_column) if time_column else df

    def _scan(self, name: str) -> DataFrame:
        return self.as_stored(name)

    def _day_column(self, name: str) -> str | None:
        return self.day_columns.get(name)

    def check_schema(self, name: str) -> None:
        """Validate that the stored table has every declared column with the expected type."""
        require_columns(self.as_stored(name).schema, get_schema(name), name)

    blocks = _table("chain_blocks")
    transactions = _table("chain_transactions")
    contracts = _table("chain_contracts")
    tokens = _table("chain_tokens")
    token_transfers = _table("chain_token_transfers")
    traces = _table("chain_traces")
    balances = _table("chain_balances")
    served = _table("served_transfers")
    staged_lines = _table("staged_lines")
    runs = _table("dag_run")
    tags = _table("dag_tag")


class FolderTables(Tables):
    """Tables stored at `<folder>/<name>.parquet` as a single file, a folder or daily partitions."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        day_columns: Mapping[str, str] | None = None,
    ) -> None:
        super().__init__(spark, day_columns)
        self.folder = SharedPath(spark, folder)

    def location(self, name: str) -> SharedPath:
        return self.folder / f"{name}.parquet"

    def as_stored(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.location(name).pattern)

    def _scan(self, name: str) -> DataFrame:
        return self.spark.read.schema(get_schema(name)).parquet(
            self.location(name).pattern
        )

    def _day_column(self, name: str) -> str | None:
        return super()._day_column(name) or DayTable.stored_time_column(
            self.location(name)
        )


class CatalogTables(Tables):
    """Tables in a Spark catalog namespace, backed by any connector."""

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        day_columns: Mapping[str, str] | None = None,
    ) -> None:
        super().__init__(spark, day_columns)
        self.namespace = namespace

    def as_stored(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.namespace}.{name}")
