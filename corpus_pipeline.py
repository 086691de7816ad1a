"""Five-stage pipeline that turns raw documents into training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve the input columns, including any extra ones. Every stage treats null text as
empty, allows null or duplicate ids, never truncates text, and returns no rows for empty input.
See each operator's docstring for its tie-breaking rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgermill.llm.corpus import read_table
from ledgermill.llm.exact_dedup import drop_exact_duplicates
from ledgermill.llm.mixing import cycled_weights, mix_sources
from ledgermill.llm.near_dedup import drop_near_duplicates
from ledgermill.llm.packing import build_piece_index, build_training_sequences
from ledgermill.llm.toxicity import train_model, drop_toxic_documents
from ledgermill.scratch import snapshot


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in `sf_dir`."""
    return drop_toxic_documents(docs, train_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents ignoring whitespace, keeping the longest and, on ties, the first."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 5, 2, 1: up to three copies per document, same id."""
    return mix_sources(docs, cycled_weights([5, 2, 1])).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return each piece with its token `ids` and position."""
    return build_piece_index(build_training_sequences(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = None
    for _, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        checkpoint = checkpoint.advance(stage_df) if checkpoint else snapshot(stage_df)
        docs = checkpoint.rows
    return docs
