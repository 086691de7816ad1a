"""Tests for bin packing against a brute-force reference, and for sharding invariants."""

import zlib
from collections import Counter, defaultdict
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from ledgermill.llm import sharding
from ledgermill.llm.bins import best_fit_decreasing, balanced_capacity
from ledgermill.llm.sharding import assign_shards, shard_documents, write_shards
from ledgermill.session import ROWS_PER_TASK
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    with_extra_columns,
)
from tests.support import TINY_TASKS, assert_rows, read_records, session_settings

sizes = st.lists(st.integers(1, 120), max_size=80)


@settings(max_examples=200)
@given(sizes)
def test_best_fit_decreasing_matches_brute_force(items):
    free_space, expected = [], {}
    for index in sorted(range(len(items)), key=lambda index: -items[index]):
        candidates = [
            (free, bin_id)
            for bin_id, free in enumerate(free_space)
            if free >= items[index]
        ]
        expected[index] = min(candidates)[1] if candidates else len(free_space)
        free_space += [100] * (not candidates)
        free_space[expected[index]] -= items[index]
    assert dict(enumerate(best_fit_decreasing(items, 100))) == expected


@settings(max_examples=200)
@given(sizes, st.integers(1, 9))
def test_loads_differ_by_at_most_largest_item_for_fixed_bin_count(items, num_bins):
    loads = [0] * num_bins
    for size, bin_id in zip(
        items, best_fit_decreasing(items, balanced_capacity(items, num_bins), num_bins)
    ):
        loads[bin_id] += size
    assert max(loads) - min(loads) <= max(items, default=0)


def test_search_tree_stays_balanced_on_sorted_input():
    items = list(range(30_001, 60_000))
    assert len(set(best_fit_decreasing(items, 60_000))) == len(items)


def shard_sizes(rows):
    """Assert that slots are contiguous and no text spans shards; return sorted shard sizes in bytes."""
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    loads = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[row.text or ""].add(row.shard)
        loads[row.shard] += len((row.text or "").encode()) + 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert sorted(loads) == list(range(len(loads)))
    return sorted(loads.values())


@pytest.fixture
def small_tasks(spark):
    with session_settings(spark, TINY_TASKS | {ROWS_PER_TASK: 500}):
        yield


def generate_texts():
    rng = Random(1)
    return [f"{number}" + "x" * rng.randrange(200) for number in range(5_000)]


def test_remaining_shards_stay_balanced_with_skewed_group(spark, small_tasks):
    docs = documents(
        spark,
        make_document_rows(generate_texts() + ["hot" * 40] * 2_500),
        clashing=False,
    )
    *other_loads, hot_load = shard_sizes(assign_shards(docs, shards=4).collect())
    assert (
        hot_load == 2_500 * 121
        and len(other_loads) == 3
        and other_loads[-1] < 1.02 * other_loads[0]
    )


def test_respects_capacity_with_minimum_shard_count(spark, small_tasks):
    docs = documents(spark, make_document_rows(generate_texts()), clashing=False)
    loads = shard_sizes(assign_shards(docs, capacity=90_000).collect())
    assert loads[-1] <= 90_000 and len(loads) == -(-sum(loads) // 90_000)


def test_shard_ids_are_contiguous_across_tasks(spark, small_tasks, monkeypatch):
    monkeypatch.setattr(sharding, "_SHARDS_PER_TASK", 5)
    docs = documents(spark, make_document_rows(generate_texts()), clashing=False)
    loads = shard_sizes(assign_shards(docs, capacity=5_000).collect())
    assert loads[-1] <= 5_000 and 1 < sum(load < 4_900 for load in loads) <= 4


def test_assigns_slots_to_edge_case_rows_and_preserves_columns(spark):
    docs = documents(spark, EDGE_CASE_ROWS).withColumn("shard", lit("old"))
    sharded_df = assign_shards(docs, shards=3)
    assert len(shard_sizes(sharded_df.collect())) == 3
    assert_rows(sharded_df.drop("shard", "slot"), with_extra_columns(EDGE_CASE_ROWS))


def test_empty_input_returns_no_shards(spark):
    assert assign_shards(documents(spark, []), capacity=10).collect() == []


@pytest.mark.parametrize("goal", [{}, {"shards": 0}, {"shards": 2, "capacity": 9}])
def test_rejects_invalid_sizing_options(spark, goal):
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), **goal)


def test_custom_groups_are_colocated_in_written_shards(spark, folder):
    sharded_df = assign_shards(
        documents(spark, EDGE_CASE_ROWS, False), shards=2, group=col("source")
    )
    write_shards(sharded_df, folder / "shards", rows_per_file=4)
    written_df = spark.read.parquet(str(folder / "shards"))
    assert_rows(written_df.select(*sharded_df.columns), sharded_df)
    assert written_df.select("source", "shard").distinct().count() == len(
        {r[2] for r in EDGE_CASE_ROWS}
    )


def test_shards_sample_dataset_evenly(spark, datasets):
    rows = shard_documents(spark, datasets["sf0.01"]).collect()
    docs = read_records(datasets["sf0.01"], "documents")
    texts = {doc["doc_id"]: doc["text"].encode() for doc in docs}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert_rows([row[:4] for row in rows], expected)
    loads = [sum(row.size for row in rows if row.shard == shard) for shard in range(8)]
    assert max(loads) < 1.001 * min(loads)
