"""Contract creation lineage, from direct creator to root deployer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from ledgermill.operators.graph.paths import find_roots
from ledgermill.sources.tables import FolderTables


def trace_creators(traces: DataFrame) -> DataFrame:
    """Return each contract's first successful creator, root deployer and lineage depth."""
    creations = traces.filter((col("trace_type") == "create") & (col("status") == 1))
    first_creation = F.min(struct("block_timestamp", "block_number", "from_address"))
    creators = (
        creations.dropna(subset=["from_address", "to_address"])
        .groupBy(col("to_address").alias("node"))
        .agg(first_creation["from_address"].alias("parent"))
    )
    return find_roots(creators).toDF(
        "contract_address", "creator", "root_deployer", "depth"
    )


def contract_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each created contract through its factory contracts to the root deployer."""
    return trace_creators(FolderTables(spark, data_dir).traces)
