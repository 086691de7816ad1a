"""Synthetic test documents, covering every edge case the operators are expected to handle."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row key size count bytes item first digest locator class identity words host lines line "
    "found new quality copies weight target bucket _metadata _hash _slice a.b"
).split()


def prose(seed: int, length: int = 80, vocabulary: int = 5_000) -> str:
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(length))


def replace_words(text: str, *positions: int, mark: str = "edit") -> str:
    words = text.split(" ")
    return " ".join(
        f"{mark}{i}" if i in positions else word for i, word in enumerate(words)
    )


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\r\n\x0b\x0c", "a"),
    (None, prose(4), "b"),
    (None, None, None),
    *[(5, prose(5), "b")] * 3,
    (6, prose(6), "b"),
    (6, prose(7), "a"),
    (7, prose(4), ""),
    (8, prose(8, 60_000), "c"),
    (9, "x" * 50_000, "c"),
    (10, "İ 雾 🜁 é \0 <|endoftext|>", "é"),
    (-(2**63), "?!", "c"),
    (2**63 - 1, "one", "c"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = True
) -> DataFrame:
    """Build a documents DataFrame, adding extra columns to test name collisions if `clashing`."""
    extra_columns = [lit(name).alias(name) for name in CONFLICTING_COLUMNS if clashing]
    return make_dataframe(spark, DOCUMENT_SCHEMA, rows).select("*", *extra_columns)


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    return [(doc_id, text, "web") for doc_id, text in enumerate(texts)]


def with_extra_columns(rows: Iterable[tuple]) -> list[tuple]:
    """Extend each row with the values of the extra columns that `documents` adds."""
    return [(*row, *CONFLICTING_COLUMNS) for row in rows]
