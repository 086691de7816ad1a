"""Check streams against their reference SQL under out-of-order data, duplicates and a crash."""

from concurrent.futures import ThreadPoolExecutor
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgermill.catalog import get_reference_sql
from ledgermill.sinks.parquet import DayTable
from ledgermill.sources.schemas import SCHEMAS, columns
from ledgermill.streaming import ingest, job_status, sessions, tokens
from ledgermill.streaming.batches import Progress
from ledgermill.streaming.feeds import STREAMING_TABLES, Feeds
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    data_files,
    make_dataframe,
    stop_at_move,
)

NUM_INPUT_BATCHES = 3


@pytest.fixture
def source(datasets):
    return datasets["awkward"]


@pytest.fixture
def feeds(spark, tmp_path):
    return Feeds(spark, str(tmp_path / "feed"))


@pytest.fixture
def progress(folder):
    return Progress(folder / "progress")


@pytest.fixture
def deliver(source, tmp_path):
    """Return a function that writes one random split of each streaming table as a new input file."""

    def write_input_batch(batch_index):
        for name in SCHEMAS if batch_index == 0 else STREAMING_TABLES:
            arrow_table = pq.read_table(f"{source}/{name}.parquet")
            if name in STREAMING_TABLES:
                shuffled_indices = Random(name).sample(
                    range(len(arrow_table)), len(arrow_table)
                )
                arrow_table = arrow_table.take(
                    shuffled_indices[batch_index::NUM_INPUT_BATCHES]
                )
            (table_dir := tmp_path / "feed" / f"{name}.parquet").mkdir(
                parents=True, exist_ok=True
            )
            pq.write_table(arrow_table, table_dir / f"{batch_index}.parquet")

    return write_input_batch


@pytest.fixture
def run_roughly(deliver):
    """Run a stream after each input batch, injecting one crash just after the sink commits."""

    def run(start_stream):
        for batch_index in range(NUM_INPUT_BATCHES):
            deliver(batch_index)
            if batch_index == 1:
                with pytest.raises(
                    StreamingQueryException, match="Stopped"
                ), stop_at_move(2):
                    start_stream().awaitTermination()
            start_stream().awaitTermination()

    return run


def test_ledger_preserves_written_rows_on_batch_replay(
    spark, source, feeds, folder, progress, deliver
):
    def run_ledger_stream():
        ingest.start_ledger(feeds, folder / "ledger", progress).awaitTermination()
        return spark.read.parquet(str(folder / "ledger"))

    deliver(0)
    initial_rows = set(run_ledger_stream().collect())
    # Simulate a crash between writing the batch and committing it to the checkpoint.
    (progress.folder / "checkpoint/commits/0").move_to(folder / "lost commit")
    deliver(1)
    deliver(2)
    final_df = run_ledger_stream()
    assert (
        initial_rows < set(final_df.collect())
        and final_df.select("id").distinct().count() == final_df.count()
    )
    keys = [
        "txn_hash",
        "transfer_type",
        "ref_index",
        "block_number",
        "txn_ts",
        "to_address",
    ]
    assert_matches_sql(
        final_df.select(keys), source, get_reference_sql(ingest.stream_ledger)
    )


def test_transactions(source, feeds, folder, progress, run_roughly):
    target = DayTable(folder / "target", "block_timestamp")
    run_roughly(lambda: ingest.start_transactions(feeds.transactions, target, progress))
    assert_matches_sql(
        target.read(), source, get_reference_sql(ingest.stream_dedupe_transactions)
    )


def test_multi_file_table_is_streamed_in_place(spark, source, feeds, deliver):
    for batch_index in range(NUM_INPUT_BATCHES):
        deliver(batch_index)
    query = ingest.stream_dedupe_transactions
    assert_matches_sql(
        query(spark, str(feeds.folder)), source, get_reference_sql(query)
    )


def test_hourly_activity(source, feeds, folder, progress, run_roughly):
    target = DayTable(folder / "target", "hour_start")
    run_roughly(
        lambda: tokens.start_hourly_activity(feeds.token_transfers, target, progress)
    )
    assert_matches_sql(
        target.read(), source, get_reference_sql(tokens.stream_hourly_token_activity)
    )


def test_nft_owners(source, feeds, folder, progress, run_roughly):
    target = tokens.owner_table(folder / "target")
    run_roughly(
        lambda: tokens.start_nft_owners(
            feeds.token_transfers, feeds.contracts, target, progress
        )
    )
    assert_matches_sql(
        tokens.current_owners(target),
        source,
        get_reference_sql(tokens.stream_nft_owners),
    )


def test_initiators(source, feeds, folder, progress, run_roughly):
    target = DayTable(folder / "target", "block_timestamp")
    run_roughly(
        lambda: tokens.start_initiators(
            feeds.token_transfers, feeds.transactions, target, progress
        )
    )
    matched_df = target.read().drop("block_timestamp")
    assert_matches_sql(
        matched_df, source, get_reference_sql(tokens.stream_transfer_initiators)
    )


def test_sessions(source, feeds, folder, progress, run_roughly):
    target = DayTable(folder / "target", "last_ts")
    run_roughly(lambda: sessions.start_sessions(feeds.transactions, target, progress))
    assert_matches_sql(
        target.read(), source, get_reference_sql(sessions.stream_sender_sessions)
    )


def test_job_status(source, feeds, folder, progress, run_roughly):
    target = job_status.status_table(folder / "target")
    run_roughly(
        lambda: job_status.start_job_status(feeds.runs, feeds.tags, target, progress)
    )
    assert_matches_sql(
        target.read(), source, get_reference_sql(job_status.stream_job_status)
    )


def test_table_streams_support_day_partitioned_sources(spark, source, tmp_path):
    for name in SCHEMAS:
        arrow_table, table_dir = (
            pq.read_table(f"{source}/{name}.parquet"),
            tmp_path / f"{name}.parquet",
        )
        partition_dates = [f"2023-12-{10 + i % 3}" for i in range(len(arrow_table))]
        pq.write_to_dataset(
            arrow_table.append_column("ds", [partition_dates]), table_dir, ["ds"]
        )

    def assert_matches_reference(query):
        assert_matches_sql(
            query(spark.newSession(), str(tmp_path)), source, get_reference_sql(query)
        )

    queries = [
        ingest.stream_ledger,
        ingest.stream_dedupe_transactions,
        tokens.stream_hourly_token_activity,
        tokens.stream_nft_owners,
        tokens.stream_transfer_initiators,
        sessions.stream_sender_sessions,
        job_status.stream_job_status,
    ]
    with ThreadPoolExecutor(len(queries)) as pool:
        list(pool.map(assert_matches_reference, queries))


def test_late_row_rewrites_only_its_session_partition(
    spark, feeds, folder, progress, tmp_path
):
    target = DayTable(folder / "target", "last_ts")

    def ingest_transactions(*timestamps):
        rows = [(ts, "0xa", at(ts)) for ts in timestamps]
        transactions_df = make_dataframe(
            spark, "hash string, from_address string, block_timestamp timestamp", rows
        )
        transactions_df.write.mode("append").parquet(
            str(feeds.location("chain_transactions"))
        )
        sessions.start_sessions(feeds.transactions, target, progress).awaitTermination()
        return data_files(tmp_path / "target")

    initial_files = ingest_transactions(
        "2023-12-01 10:00", "2023-12-01 11:00", "2023-12-02", "2023-12-03"
    )
    assert {
        file.parent.name
        for file in initial_files ^ ingest_transactions("2023-12-01 10:30")
    } == {"ds=2023-12-01"}
    assert_rows(target.read().select("txn_count"), [(3,), (1,), (1,)])
