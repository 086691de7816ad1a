"""Tests for job side effects: staging folders, reports, idempotency and failure recovery."""

import gzip
import logging
from itertools import count

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, when

from ledgermill.days import DayRange
from ledgermill.jobs import staged_load
from ledgermill.jobs.compaction import compact
from ledgermill.jobs.directory import AddressDirectory, _deduplicate_events
from ledgermill.jobs.maintenance import (
    MergeReport,
    merge_by_key,
    remove_repeats,
    roll_forward,
)
from ledgermill.plans.ledger.settled import settled_transfers
from ledgermill.plans.ledger.summaries import daily_transfer_volume
from ledgermill.plans.ledger.transfers import all_transfers, build_unified_ledger
from ledgermill.scratch import passing_snapshots
from ledgermill.sinks.catalog import CatalogDayTable
from ledgermill.sinks.parquet import DayTable, ParquetTable
from ledgermill.sources.schemas import columns
from ledgermill.sources.tables import FolderTables
from tests.support import (
    TINY_TASKS,
    Stopped,
    assert_rows,
    at,
    data_files,
    make_dataframe,
    session_settings,
    count_shuffled_rows,
    stop_at_move,
    write_tables,
)


@pytest.fixture
def tables(spark, datasets):
    return FolderTables(spark, datasets["sf0.001"])


@pytest.fixture
def delivery(folder):
    """Create a folder of synthetic CSV shards, one of them deliberately corrupt."""
    contents = {
        "a.csv": "a,1\na,1\n",
        "b.csv": "b,2\nb,two\n",
        "c.csv": "",
        "d.csv": "d,4",
    }
    for name, text in contents.items():
        (folder / "delivery" / name).create(text)
    return folder / "delivery"


def test_staged_load_clears_only_its_staging_folder_and_keeps_new_shards(
    tables, folder
):
    staging_folder = folder / "eth_from_2023-12-14_to_2023-12-23"
    sibling_file = folder / f"{staging_folder.name}_retry" / "part-old.csv"
    for stale_file in (
        staging_folder / "part-old.csv",
        staging_folder / "transfers_000000000000.csv",
        sibling_file,
    ):
        stale_file.create("left over\n")
    target = DayTable(folder / "served")
    result = staged_load.load_range(
        tables, "2023-12-14", "2023-12-23", folder, target, "eth"
    )
    assert not result.failed_shards and result.loaded_rows == target.read().count() > 0
    file_names = [file.name for file in staging_folder.data_files()]
    assert (
        sibling_file.exists()
        and file_names
        and all(name.startswith("part-0") for name in file_names)
    )


@pytest.mark.parametrize(
    ("day", "name", "target"),
    [
        ("soon", "eth", "t"),
        ("2023-12-14", "../eth", "t"),
        ("2023-12-14", "t", "t_from_2023-12-14"),
    ],
)
def test_backfill_validates_arguments_before_writing(tables, folder, day, name, target):
    with pytest.raises(ValueError):
        staged_load.backfill(tables, day, folder, DayTable(folder / target), name)
    assert not folder.entries()


@pytest.mark.parametrize("damaged", [False, True])
def test_backfill_removes_staging_folder_only_if_no_shard_failed(
    tables, folder, monkeypatch, damaged
):
    original_export_csv = staged_load.export_csv

    def export_with_corrupt_shard(df, destination):
        export = original_export_csv(df, destination)
        (destination / "part-damaged.csv").create("cut sho")
        return export

    if damaged:
        monkeypatch.setattr(staged_load, "export_csv", export_with_corrupt_shard)
    target = DayTable(folder / "served")
    result = staged_load.backfill(tables, "2018-01-01", folder, target)
    assert_rows(result.failed, [("part-damaged.csv",)] * damaged)
    assert (folder / "transfers_from_2018-01-01").exists() == damaged
    assert target.read().count() == result.loaded_rows > 0


def test_ledger_scales_only_non_nft_amounts_by_decimals(tables):
    decimals_6_df, decimals_18_df = (
        build_unified_ledger(tables, decimals=decimals).drop("id")
        for decimals in (6, 18)
    )
    factor = when(col("transfer_type") == 200, 1).otherwise(1e12)
    assert_rows(
        decimals_18_df.withColumn("quantity", col("quantity") * factor), decimals_6_df
    )


def test_ledger_raises_on_invalid_withdrawal_amount(spark, tmp_path):
    block = {"hash": "0xb", "number": 1, "withdrawals": [{"index": 1, "amount": "n/a"}]}
    with pytest.raises(PySparkException, match="amount: n/a"):
        all_transfers(spark, write_tables(tmp_path, chain_blocks=[block])).collect()


def test_daily_volume_counts_invalid_withdrawal_but_excludes_its_amount(
    spark, tmp_path
):
    withdrawals = [
        {"address": "0xa", "amount": amount} for amount in ("n/a", "3000000")
    ]
    block = {"hash": "0xb", "timestamp": at("2023-12-17"), "withdrawals": withdrawals}
    volume_df = daily_transfer_volume(
        spark, write_tables(tmp_path, chain_blocks=[block])
    )
    assert_rows(
        volume_df.select("transfer_type", "transfers", "total_quantity"), [(3, 2, 3.0)]
    )


def test_settled_transfers_include_rewards_and_payouts_but_not_reverted_calls(
    spark, tmp_path
):
    fields = ("to_address", "transaction_hash", "trace_address", "call_type", "status")
    traces = [
        ("reward", None, None, None, 1),
        ("repeat of the transaction", "0x1", None, "call", 1),
        ("payout", "0x1", "0", None, 1),
        ("failed", "0x1", "1", "call", 0),
        ("undone", "0x1", "1,0,2", "call", 1),
        ("sibling", "0x1", "10", "call", 1),
        ("failed at the top", "0x2", None, "call", 0),
        ("undone from the top", "0x2", "0", "call", 1),
    ]
    rows = [dict(zip(fields, trace), value=10**6) for trace in traces * 2]
    settled_df = settled_transfers(spark, write_tables(tmp_path, chain_traces=rows))
    assert_rows(settled_df.select("to_address"), zip(["reward", "payout", "sibling"]))


def test_merge_moves_keys_across_partitions_and_rewrites_only_affected_ones(
    spark, folder, tmp_path
):
    schema = "key string, txn_ts timestamp"
    day1 = at("2023-12-01")
    day2 = at("2023-12-02")
    day3 = at("2023-12-03")
    target = DayTable(folder)
    target.write(make_dataframe(spark, schema, [("other", day3)]))
    unaffected_files = data_files(tmp_path)
    target.write(
        make_dataframe(spark, schema, [("moved", day1), ("moved", None), (None, day2)])
    )
    upserts = [("moved", day2), ("new", day2)]
    for expected_report in (
        MergeReport(replaced=1, inserted=1),
        MergeReport(replaced=2, inserted=0),
    ):
        assert (
            merge_by_key(target, make_dataframe(spark, schema, upserts), "key")
            == expected_report
        )
        assert_rows(target.read(), [*upserts, (None, day2), ("other", day3)])
    assert unaffected_files <= data_files(tmp_path)


def test_incremental_roll_forward_is_idempotent_and_matches_full_run(tables, folder):
    full_table, incremental_table = (
        ParquetTable(folder / name) for name in ("whole", "parts")
    )
    for table in (full_table, incremental_table):
        table.write(tables.balances)
    roll_forward(tables, full_table, "all")
    day_ranges = [
        DayRange.parse("2017-01-01", "2023-12-17"),
        DayRange.parse("2023-12-18"),
    ]
    for day_range in day_ranges * 2:
        roll_forward(tables, incremental_table, day_range.label, day_range)
    assert_rows(
        incremental_table.read().drop("outcome"), full_table.read().drop("outcome")
    )
    overlapping_range = DayRange.parse("2023-12-17", "2023-12-17")
    with pytest.raises(ValueError, match="from_2017-01-01_to_2023-12-17"):
        roll_forward(
            tables, incremental_table, overlapping_range.label, overlapping_range
        )


def test_compaction_rewrites_only_partitions_exceeding_limits(spark, folder, tmp_path):
    table = DayTable(folder)
    for day, row_count in [(1, 4), (2, 1), (2, 1), (2, 1), (3, 11), (4, 1), (4, 1)]:
        rows = [(number, at(f"2023-12-0{day}")) for number in range(row_count)]
        table.write(make_dataframe(spark, "number int, txn_ts timestamp", rows))
    original_data = table.read().toArrow()
    original_files = data_files(tmp_path)
    report = compact(table, DayRange.parse("2023-12-01", "2023-12-03"), max_rows=5)
    assert [(before.files, after.files) for before, after in report.values()] == [
        (1, 1),
        (3, 1),
        (1, 3),
    ]
    assert {file.parent.name[-1] for file in original_files & data_files(tmp_path)} == {
        "1",
        "4",
    }
    assert_rows(table.read(), original_data)


def test_interrupted_directory_load_can_be_retried(tables, folder):
    baseline = AddressDirectory(folder / "once", 2)
    retried = AddressDirectory(folder / "twice", 2)
    inserted = baseline.load(tables, day_range := DayRange.parse("2023-12-17")).inserted
    with pytest.raises(Stopped), stop_at_move(3):
        retried.load(tables, day_range)
    assert retried.load(tables, day_range) == MergeReport(replaced=0, inserted=inserted)
    assert retried.load(tables, day_range) == MergeReport(replaced=inserted, inserted=0)
    assert_rows(retried.entries.read(), baseline.entries.read())


def test_deduplicate_events_shuffles_only_duplicates(spark):
    events = [
        (f"0x{number:064x}", None if number % 2 else "0xa") for number in range(2_000)
    ]
    events_df = make_dataframe(
        spark, "hash string, to_address string", [*events, *events[:5], events[0]]
    )
    with passing_snapshots() as materialize:
        deduplicated_df = _deduplicate_events(events_df, materialize)
        assert 0 < count_shuffled_rows(deduplicated_df) <= 11
        assert_rows(deduplicated_df, events)


def test_large_directory_load_replaces_only_matching_addresses(spark, tables, folder):
    baseline = AddressDirectory(folder / "few", 2)
    multi_task = AddressDirectory(folder / "many", 2)
    day_ranges = DayRange.parse("2023-12-14", "2023-12-18"), DayRange.parse(
        "2023-12-18", "2023-12-19"
    )
    reports = [baseline.load(tables, day_range) for day_range in day_ranges]
    with session_settings(spark, TINY_TASKS):
        assert [
            multi_task.load(tables, day_range) for day_range in day_ranges
        ] == reports
    assert 0 < reports[1].replaced < reports[0].inserted
    assert_rows(multi_task.entries.read(), baseline.entries.read())


def test_replace_partitions_rejects_unpartitioned_catalog_table(spark):
    df = make_dataframe(spark, "end_date timestamp", [(at("2023-12-01"),)])
    df.withColumn("ds", lit(None).cast("date")).write.saveAsTable("flat_history")
    with pytest.raises(ValueError, match="not partitioned"):
        CatalogDayTable(spark, "flat_history", "end_date").replace_partitions(df)
