"""Tests for streaming exact deduplication: selection rules, persistent state and hash collisions."""

import psutil
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr, length
from pyspark.sql.types import StructType

from ledgermill.catalog import get_reference_sql
from ledgermill.llm import exact_dedup
from ledgermill.llm.exact_dedup import (
    Deduplication,
    exact_copies,
    drop_exact_duplicates,
)
from ledgermill.streaming.batches import Progress
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    prose,
    with_extra_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    session_settings,
    stop_at_move,
)


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture
def landing(folder):
    return folder / "landing [a+b] 100%"


@pytest.fixture
def deliver(spark, landing):
    def append_file(*rows):
        docs = documents(spark, [(*row, "web") for row in rows], clashing=False)
        docs.coalesce(1).write.mode("append").parquet(str(landing))

    return append_file


def make_dedup_stream(landing, folder, **options):
    return Deduplication(
        landing, StructType.fromDDL(DOCUMENT_SCHEMA), Progress(folder / "s"), **options
    )


def get_decisions(stream):
    return stream.decisions().select("doc_id", "keep_id", "group_size", "kept")


def test_sample_dataset_matches_reference_sql(spark, datasets):
    data_dir = datasets["sf0.01"]
    assert_matches_sql(
        exact_copies(spark, data_dir), data_dir, get_reference_sql(exact_copies)
    )


def test_deduplicates_edge_cases_by_longest_text_then_smallest_id(spark):
    dropped = [(1, None, "a"), (2, "", None), (None, None, None), (None, prose(4), "b")]
    expected = set(EDGE_CASE_ROWS).difference(dropped)
    assert_rows(
        drop_exact_duplicates(documents(spark, EDGE_CASE_ROWS)),
        with_extra_columns(expected),
    )


def test_empty_input_returns_no_rows(spark):
    deduped = drop_exact_duplicates(documents(spark, []))
    assert deduped.collect() == [] and deduped.columns == documents(spark, []).columns


def test_streams_source_folder_in_place_unless_filtered(spark, landing, deliver):
    deliver((1, "a"), (2, "a"), (3, "b"))
    docs = spark.read.parquet(landing.pattern.removeprefix("file:"))
    assert set(docs.inputFiles()) < set(drop_exact_duplicates(docs).inputFiles())
    assert_rows(
        drop_exact_duplicates(docs.filter("doc_id > 1")).select("doc_id"), [(2,), (3,)]
    )


def test_single_run_closes_state_stores(spark):
    def get_open_lock_files():
        jvm = psutil.Process(spark.sparkContext._gateway.proc.pid)
        return {file.path for file in jvm.open_files() if file.path.endswith("/LOCK")}

    locks_before = get_open_lock_files()
    deduped = drop_exact_duplicates(
        documents(spark, make_document_rows(["a b", "ab", "c"]))
    )
    assert get_open_lock_files() <= locks_before
    assert_rows(deduped.select("doc_id"), [(0,), (2,)])


def test_state_persists_across_runs_and_crashes(
    spark, folder, landing, deliver, tiny_tasks
):
    stream = make_dedup_stream(landing, folder)
    deliver((5, "a b"), (6, "other"))
    stream.catch_up()
    deliver((2, "ab"), (9, " a\n b"), (3, "new"))
    with pytest.raises(StreamingQueryException, match="Stopped"), stop_at_move(1):
        stream.catch_up()
    stream.catch_up()

    expected = [(5, 9, 3, False), (2, 9, 3, False), (9, 9, 3, True)]
    assert_rows(get_decisions(stream), [*expected, (6, 6, 1, True), (3, 3, 1, True)])
    first_seen = stream.links.read().select(
        "doc_id", "first.doc_id", "first.locator.row"
    )
    assert_rows(first_seen, [(5, 5, 0), (2, 5, 0), (9, 5, 0), (6, 6, 1), (3, 3, 2)])
    assert "RocksDB" in (stream.progress.folder / "checkpoint/offsets/1").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_detects_duplicates_after_clock_moves_backward(
    folder, landing, deliver, monkeypatch
):
    stream = make_dedup_stream(landing, folder)
    deliver((1, "a b"))
    stream.catch_up()
    yesterday = current_timestamp() - expr("INTERVAL 1 DAY")
    monkeypatch.setattr(F, "current_timestamp", lambda: yesterday)
    deliver((2, "ab"))
    assert_rows(get_decisions(stream.catch_up()), [(1, 1, 2, True), (2, 1, 2, False)])


def test_resolves_hash_collisions_by_comparing_bytes(folder, landing, deliver):
    stream = make_dedup_stream(landing, folder, digest=length, files_per_batch=1)
    deliver((1, "cat"), (2, "dog"), (3, "c at"))
    deliver((4, "d o g"), (5, "owl"), (6, "cat"))
    cat_decisions = [(1, 3, 3, False), (3, 3, 3, True), (6, 3, 3, False)]
    expected = [*cat_decisions, (2, 4, 2, False), (4, 4, 2, True), (5, 5, 1, True)]
    assert_rows(get_decisions(stream.catch_up()), expected)


@pytest.mark.parametrize("broadcast_pages", [0, 9])
def test_deduplicates_multi_page_file(
    spark, landing, deliver, monkeypatch, broadcast_pages
):
    monkeypatch.setattr(exact_dedup, "_MAX_BROADCAST_PAGES", broadcast_pages)
    deliver(
        *[
            (doc_id, "hot" if doc_id % 3 == 0 else str(doc_id))
            for doc_id in range(40_000)
        ]
    )
    deduped = drop_exact_duplicates(spark.read.parquet(landing.pattern)).select(
        "doc_id"
    )
    assert_rows(
        deduped, [(doc_id,) for doc_id in range(40_000) if doc_id % 3 or doc_id == 0]
    )
