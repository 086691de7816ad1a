"""Sink for a managed Spark catalog table that is partitioned by day and queryable by name."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from ledgermill.days import DAY_COLUMN
from ledgermill.functions.times import utc_day
from ledgermill.session import with_settings
from ledgermill.sources.schemas import align_to_schema, empty_dataframe


class CatalogDayTable:
    """A catalog table partitioned by `ds`, which defaults to the UTC date of `time_column`."""

    def __init__(self, spark: SparkSession, name: str, time_column: str) -> None:
        self.spark = spark
        self.name = name
        self.time_column = time_column

    def __str__(self) -> str:
        return self.name

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def replace_partitions(self, df: DataFrame) -> int:
        """Overwrite only the partitions present in `df`, creating the table if it does not exist.

        The catalog's own commit replaces the partitions. If interrupted, retry the same call.
        """
        if DAY_COLUMN not in df.columns:
            df = df.withColumn(DAY_COLUMN, utc_day(self.time_column))
        empty_df = empty_dataframe(self.spark, df.schema)
        empty_df.write.saveAsTable(
            self.name, "parquet", "ignore", partitionBy=DAY_COLUMN
        )
        table_columns = self.spark.catalog.listColumns(self.name)
        if [column.name for column in table_columns if column.isPartition] != [
            DAY_COLUMN
        ]:
            raise ValueError(f"{self} is not partitioned by {DAY_COLUMN}")

        # Static overwrite would replace the whole table, so use dynamic mode in its own session.
        session = with_settings(
            self.spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
        )
        session.catalog.setCurrentCatalog(self.spark.catalog.currentCatalog())
        session.catalog.setCurrentDatabase(self.spark.catalog.currentDatabase())
        view = f"rows_{uuid4().hex}"
        metrics = Observation()
        align_to_schema(df, self.read().schema, self.name).createGlobalTempView(view)
        try:
            source = session.table(
                f"{session.conf.get('spark.sql.globalTempDatabase')}.{view}"
            )
            output = source.hint("rebalance", DAY_COLUMN).observe(
                metrics, count("*").alias("n")
            )
            output.write.insertInto(self.name, overwrite=True)
        finally:
            self.spark.catalog.dropGlobalTempView(view)
        self.spark.catalog.refreshTable(self.name)
        return metrics.get["n"]
