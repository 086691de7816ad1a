"""Tests for source mixing: target sizes against an iterative reference, and sampling guarantees."""

from collections import Counter, defaultdict
from itertools import cycle
from random import Random

import pytest
from pyspark.sql.functions import when

from ledgermill.llm.mixing import (
    cycled_weights,
    mix_documents,
    mix_sources,
    named_weights,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, prose, with_extra_columns
from tests.support import assert_rows, read_records


def expected_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = dict(zip(sources, cycle([5, 2, 1]))), {}
    while True:
        uncapped = [source for source in sources if source not in targets]
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[s] for s in uncapped
        )
        capped = {
            s: 3 * sizes[s] for s in uncapped if scale * weights[s] > 3 * sizes[s]
        }
        if not capped:
            return targets | {source: scale * weights[source] for source in uncapped}
        targets |= capped


def assert_mixed(report, rows):
    doc_sizes = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, text, source in rows
    ]
    assert_rows([(row.doc_id, row.source, row.size) for row in report], doc_sizes)
    by_source = defaultdict(list)
    for row in report:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in expected_targets(sizes).items():
        source_rows, epochs = by_source[source], int(target / max(sizes[source], 1))
        max_size = max(count * row.size for row, count in Counter(source_rows).items())
        assert abs(sum(row.taken for row in source_rows) - target) <= max_size / 2
        for row in source_rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert (
                epochs <= row.copies <= min(epochs + 1, 3)
                and row.taken == row.copies * row.size
            )


def test_sample_dataset_mix_meets_targets(spark, datasets):
    docs = read_records(datasets["sf0.01"], "documents")
    rows = [(doc["doc_id"], doc["text"], doc["source"]) for doc in docs]
    assert_mixed(mix_documents(spark, datasets["sf0.01"]).collect(), rows)


def test_skewed_mix_is_independent_of_row_order_and_partitioning(spark, request):
    rng = Random(1)
    sources = ["hot"] * 40 + [None, "Z", "é", "￿", "🜁", *[f"s{n}" for n in range(40)]]
    rows = [(n, prose(n, rng.randrange(60)), rng.choice(sources)) for n in range(400)]
    baseline = (
        mix_sources(documents(spark, rows), cycled_weights([5, 2, 1]))
        .report()
        .collect()
    )
    assert_mixed(baseline, rows)
    request.getfixturevalue("tiny_tasks")
    repartitioned = mix_sources(
        documents(spark, rows[::-1]).repartition(3), cycled_weights([5, 2, 1])
    )
    assert_rows(repartitioned.report(), baseline)


def test_edge_case_output_matches_reported_copy_counts(spark):
    rows = [*EDGE_CASE_ROWS, *[(100 + n, prose(n, 2_000), "d") for n in range(40)]]
    mix = mix_sources(documents(spark, rows), cycled_weights([5, 2, 1]))
    report = mix.report().collect()
    assert_mixed(report, rows)
    copies = {(row.doc_id, row.source): row.copies for row in report}
    expected = [row for row in rows for _ in range(copies[row[0], row[2]])]
    assert_rows(mix.documents(), with_extra_columns(expected))


def test_empty_input_returns_empty_mix(spark):
    mix = mix_sources(documents(spark, []), cycled_weights([1]))
    assert mix.report().collect() == mix.documents().collect() == []


def test_samples_documents_in_proportion_to_quality(spark):
    rows = [(n, "word", "wanted" if n < 20_000 else "unwanted") for n in range(21_000)]
    mix = mix_sources(
        documents(spark, rows, clashing=False),
        named_weights({"wanted": 1}),
        share=0.04,
        quality=lambda row, words: when(row["doc_id"] % 2 == 0, 0.75).otherwise(0.25),
    )
    sampled_ids = [row.doc_id for row in mix.documents().collect()]
    assert (
        len(set(sampled_ids)) == len(sampled_ids) == 840 and max(sampled_ids) < 20_000
    )
    assert sum(doc_id % 2 == 0 for doc_id in sampled_ids) / len(
        sampled_ids
    ) == pytest.approx(0.75, abs=0.05)
