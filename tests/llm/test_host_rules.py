"""Tests for text quality metrics, beta prior fitting and host rejection."""

from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgermill.catalog import get_reference_sql
from ledgermill.llm.host_rules import (
    fit_beta_prior,
    extract_domain,
    apply_quality_rules,
    evaluate_document_quality,
    text_measures,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, make_document_rows, prose
from tests.support import assert_matches_sql, assert_rows, make_dataframe, read_records

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def test_sample_dataset_matches_reference_sql_and_labels(spark, datasets):
    data_dir = datasets["sf0.01"]
    result = evaluate_document_quality(spark, data_dir)
    assert_matches_sql(
        result.select(BASE_COLUMNS), data_dir, get_reference_sql(text_measures)
    )
    good_ids = {
        label["doc_id"]
        for label in read_records(data_dir, "labels")
        if label["quality"]
    }
    assert all(
        row.kept != row.base_failed
        for row in result.collect()
        if row.doc_id in good_ids
    )


def test_edge_cases_and_repetitive_text_match_reference_sql(spark, tmp_path):
    rng = Random(1)
    random_texts = [
        "".join(rng.choices("ab# \n\r", k=rng.randrange(200))) for _ in range(200)
    ]
    docs = documents(
        spark, [*EDGE_CASE_ROWS, *make_document_rows([*random_texts, "spam " * 50_000])]
    )
    pq.write_table(
        docs.select("doc_id", "text").toArrow(), tmp_path / "documents.parquet"
    )
    assert_matches_sql(
        apply_quality_rules(docs).select(BASE_COLUMNS),
        str(tmp_path),
        get_reference_sql(text_measures),
    )


def test_metrics_match_hand_computed_values(spark):
    texts = ["a b c\nx\na b c\n\n\n", "é é é é", "a a a", "<🜁> 5%"]
    expected = [
        (0, 7, 7, 0, 1, 6),
        (1, 4, 4, 0, 0, 4),
        (2, 3, 3, 0, 0, 0),
        (3, 2, 5, 3, 0, 0),
    ]
    assert_rows(
        apply_quality_rules(documents(spark, make_document_rows(texts))).select(
            BASE_COLUMNS[:-1]
        ),
        expected,
    )


def test_rejects_only_hosts_with_many_failures(spark, tiny_tasks):
    source_counts = {
        "https://www.Spam.example/a": (36, 40),
        "new.example": (2, 3),
        None: (36, 40),
    }
    source_counts |= {f"site{n}.example": (2, 40) for n in range(40)}
    rows = [
        (n, "short" if n < failed else prose(n), source)
        for source, (failed, total) in source_counts.items()
        for n in range(total)
    ]
    result = apply_quality_rules(documents(spark, rows)).collect()
    assert {row.host for row in result if row.host_rejected} == {"spam.example"}
    assert all(
        row.kept == (row.n_words > 1 and row.host != "spam.example") for row in result
    )


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_fit_beta_prior_recovers_distribution_parameters():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 60, 20_000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    sums = sizes.sum(), failures.sum(), (sizes**2).sum(), (failures**2 / sizes).sum()
    assert fit_beta_prior(len(sizes), *sums) == pytest.approx((2, 8), rel=0.05)


def test_extracts_normalized_domain(spark):
    domains_by_url = {
        "HTTP://me@WWW.A.example:80/x@y?z": "a.example",
        " src1 ": "src1",
        None: "",
    }
    df = make_dataframe(spark, "url string", zip(domains_by_url))
    assert_rows(df.select("url", extract_domain("url")), domains_by_url.items())
