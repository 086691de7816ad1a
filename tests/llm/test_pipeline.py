"""End-to-end pipeline tests: each stage feeds the next, and all stages handle edge-case rows."""

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import col

import corpus_pipeline
from tests.llm.support import EDGE_CASE_ROWS, documents, replace_words, prose
from tests.support import make_dataframe, read_records


def count_doc_ids(df):
    return Counter(row.doc_id for row in df.select("doc_id").collect())


def test_each_stage_removes_expected_documents(spark, datasets, tmp_path):
    data_dir = datasets["sf0.01"]
    # The toxic words come from the sample dataset's labelled documents.
    injected_rows = {
        "toxicity": (300, f"{prose(300)} stupid worthless idiot", "d"),
        "exact_dedup": (301, prose(101, 2_000).replace(" ", "\n"), "d"),
        "near_dedup": (302, replace_words(prose(102, 2_000), 7), "e"),
    }
    dropped_edge_case_ids = {
        "toxicity": [],
        "exact_dedup": [1, 2, None, None, 5, 5],
        "near_dedup": [],
    }
    clean_rows = [
        (doc_id, prose(doc_id, 2_000), "de"[doc_id % 2]) for doc_id in range(100, 140)
    ]
    docs = input_df = documents(
        spark, [*EDGE_CASE_ROWS, *clean_rows, *injected_rows.values()]
    )
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        before = count_doc_ids(docs)
        docs = spark.read.parquet(str(tmp_path / name))
        if name in injected_rows:
            assert (
                count_doc_ids(docs)
                + Counter([injected_rows[name][0], *dropped_edge_case_ids[name]])
                == before
            )
        elif name == "mixing":
            assert (
                set(count_doc_ids(docs)) <= set(before)
                and max(count_doc_ids(docs).values()) >= 3
            )
        else:
            assert count_doc_ids(docs.filter("start = 0")) == before
        assert name == "packing" or docs.dtypes == input_df.dtypes


def test_pipeline_deduplicates_and_filters_sample_dataset(spark, datasets):
    data_dir = datasets["sf0.01"]
    packed_counts = count_doc_ids(
        corpus_pipeline.run(spark, data_dir).filter(col("start") == 0)
    )
    texts = {
        doc["doc_id"]: "".join(doc["text"].split())
        for doc in read_records(data_dir, "documents")
    }
    toxic_ids = {
        label["doc_id"] for label in read_records(data_dir, "labels") if label["toxic"]
    }
    assert (
        len({texts[doc_id] for doc_id in packed_counts})
        == len(packed_counts)
        > len(texts) / 2
    )
    assert (
        len(toxic_ids & set(packed_counts)) < len(toxic_ids) / 5
        and max(packed_counts.values()) <= 3
    )


def test_empty_tables_return_no_sequences(spark, tmp_path):
    pq.write_table(documents(spark, []).toArrow(), tmp_path / "documents.parquet")
    labels_df = make_dataframe(spark, "doc_id long, toxic int", [])
    pq.write_table(labels_df.toArrow(), tmp_path / "labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
