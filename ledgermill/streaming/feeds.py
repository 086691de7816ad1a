"""Read source tables as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgermill.files import SharedPath
from ledgermill.sources.schemas import get_schema
from ledgermill.sources.tables import FolderTables

MAX_FILES_PER_BATCH = 1_000
STREAMING_TABLES = frozenset(
    {
        "chain_blocks",
        "chain_transactions",
        "chain_token_transfers",
        "chain_traces",
        "dag_run",
    }
)


class Feeds(FolderTables):
    """Reads a folder's append-only tables as streams and the rest as static DataFrames."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        files_per_batch: int = MAX_FILES_PER_BATCH,
    ) -> None:
        super().__init__(spark, folder)
        self.files_per_batch = files_per_batch

    def read(self, name: str) -> DataFrame:
        if name not in STREAMING_TABLES:
            return super().read(name)
        location = self.location(name)
        return read_parquet_stream(
            self.spark, location, get_schema(name), self.files_per_batch
        )


def read_parquet_stream(
    spark: SparkSession,
    table_path: SharedPath,
    schema: StructType,
    files_per_batch: int,
) -> DataFrame:
    """Stream a Parquet table stored as a single file, a folder or partition folders."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file stream source requires a directory or glob, so use a glob to support single files.
    folder, _, name = table_path.pattern.rpartition("/")
    return reader.option("recursiveFileLookup", True).parquet(f"{folder}/{{{name}}}")
