"""Tests for the maximal segment scan against a brute-force reference, and the model on held-out data.

The toxic words used here are made up and have no meaning.
"""

import zlib
from itertools import combinations
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from ledgermill.llm.toxicity import (
    document_toxicity,
    fit_toxicity,
    is_held_out,
    maximal_segments,
    score_toxicity,
    train_model,
    drop_toxic_documents,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    prose,
    with_extra_columns,
)
from tests.support import assert_rows, make_dataframe, read_records

LABEL_SCHEMA = "doc_id long, toxic int"


def reference_spans(scores, low, high):
    spans = list(combinations(range(low, high + 1), 2))
    start, end = max(
        spans, key=lambda s: (sum(scores[slice(*s)]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[start:end]) <= 0:
        return []
    best = (start, end - 1, sum(scores[start:end]))
    return [
        *reference_spans(scores, low, start),
        best,
        *reference_spans(scores, end, high),
    ]


@settings(max_examples=500)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    actual = [
        (segment.first, segment.last, segment.score)
        for segment in maximal_segments(scores)
    ]
    assert actual == reference_spans(scores, 0, len(scores))


def test_scan_runs_in_linear_time_on_decreasing_prefix_sums():
    assert len(maximal_segments([1, -2] * 100_000)) == 100_000


def rant(seed, length=80):
    rng = Random(seed)
    words = prose(seed, length).split()
    for _ in range(3):
        words.insert(
            rng.randrange(length), rng.choice(["Blarg!", f"zork{rng.randrange(999)}"])
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    # One toxic text has 60 near-duplicates; the model must not learn their benign words.
    near_duplicates = [f"{rant(0)} harmless echo{n}" for n in range(60)]
    rows = make_document_rows(
        [*map(rant, range(40)), *near_duplicates, *map(prose, range(100, 400))]
    )
    labels = [(n, int(n < 100)) for n in range(400)] + [
        (None, 1),
        (150, None),
        (3, 0),
        (999, 1),
    ]
    docs = documents(
        spark, [*rows, *rows[:5], (None, "unlabelled", None), (399, None, None)]
    )
    return fit_toxicity(docs, make_dataframe(spark, LABEL_SCHEMA, labels))


def test_model_learns_only_toxic_words_and_stems(model):
    assert set(model.stems) == {"blarg$", "zork"} and model.other_tokens < 0
    assert model.decay == pytest.approx(1, abs=0.01)


def test_finds_offsets_of_all_toxic_passages_in_long_text(spark, model):
    passages = ["ZORKED and blarg", "zorkish w1 w2 zorks"]
    text = f"İ 🜁 {prose(1, 40_000)} {passages[0]}, {prose(2, 40_000)} {passages[1]}"
    (row,) = score_toxicity(
        documents(spark, make_document_rows([text])), model
    ).collect()
    assert [text[passage.start : passage.end] for passage in row.passages] == passages
    assert row.score > 0.7 and all(passage.expected < 0.05 for passage in row.passages)


def test_same_toxic_word_scores_lower_in_longer_text(spark, model):
    texts = [f"{prose(1, length)} blarg" for length in (100, 3_000, 100_000)]
    rows = (
        score_toxicity(documents(spark, make_document_rows(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert rows[0].score > rows[1].score > rows[2].score


def test_keeps_edge_case_rows_and_drops_toxic_rows(spark, model):
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (None, rant(900), None), *[(5, rant(901), "b")] * 2]
    )
    assert_rows(drop_toxic_documents(docs, model), with_extra_columns(EDGE_CASE_ROWS))
    scored_df = score_toxicity(
        documents(spark, EDGE_CASE_ROWS).withColumn("score", lit("old")), model
    )
    assert_rows(scored_df.drop("score", "passages"), with_extra_columns(EDGE_CASE_ROWS))
    assert all(
        0 < row.score < 0.1 and row.passages == [] for row in scored_df.collect()
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(5, 1), (6, 1)], [(1, 1), (5, 0)]])
def test_flags_nothing_without_examples_of_both_classes(spark, labels):
    docs = documents(spark, EDGE_CASE_ROWS)
    degenerate_model = fit_toxicity(docs, make_dataframe(spark, LABEL_SCHEMA, labels))
    assert drop_toxic_documents(docs, degenerate_model).count() == len(EDGE_CASE_ROWS)


def test_held_out_precision_and_recall_on_sample_dataset(spark, datasets):
    data_dir = datasets["sf0.1"]
    rows = document_toxicity(spark, data_dir).collect()
    ids = [doc["doc_id"] for doc in read_records(data_dir, "documents")]
    assert sorted(row.doc_id for row in rows) == sorted(ids)
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    labels = {
        label["doc_id"]: label["toxic"] for label in read_records(data_dir, "labels")
    }
    outcomes = [(labels.get(row.doc_id), row.predicted) for row in rows if row.held_out]
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((0, 1))) > 0.97
    assert true_positives / (true_positives + outcomes.count((1, 0))) > 0.88


def test_held_out_labels_do_not_leak_into_training(spark, datasets, tmp_path):
    data_dir = datasets["sf0.01"]
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    flipped = when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet").withColumn(
        "toxic", flipped
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert train_model(spark, str(tmp_path)) == train_model(spark, data_dir)
