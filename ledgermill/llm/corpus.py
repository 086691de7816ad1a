"""Corpus table access and column helpers shared by all operators.

A document has a `doc_id`, a `text` and a `source`. All are nullable and ids may not be unique, so
no operator joins back to a document on `doc_id`. Null text is treated as an empty string.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    replace,
    struct,
)

from ledgermill.sources.tables import FolderTables

WHITESPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
MARKUP_SYMBOL = r"[#*$%&|<>]"

# Settings for full-text jobs. Small Arrow batches keep off-heap memory low, and shuffle files are
# deleted when a query finishes instead of at a later garbage collection.
LOW_RESOURCE_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels` or `pages` table with its stored schema."""
    return FolderTables(spark, data_dir).as_stored(name)


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(or_empty(text), lit(WORD), 0)


def remove_whitespace(text: Column | str) -> Column:
    # Literal replacements operate on bytes, so chaining them is cheaper than a single regex.
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITESPACE, or_empty(text))


def pack_row() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the `row` struct and add `columns`, replacing any with the same name."""
    row = reduce(lambda acc, field: acc.withField(*field), columns.items(), col("row"))
    return df.select(row.alias("row")).select("row.*")


def id_sort_fields(column: str = "doc_id") -> list[Column]:
    """Return struct fields that sort by id, nulls last."""
    return [col(column).isNull().alias("lacks_id"), col(column)]
