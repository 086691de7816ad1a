"""Tests for source reads: parameter binding, schema validation and predicate pushdown."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ledgermill import scratch
from ledgermill.days import DayRange, filter_by_day_range
from ledgermill.plans.ledger.summaries import bound_range_query
from ledgermill.plans.ledger.transfers import external_entries, build_unified_ledger
from ledgermill.plans.quality.source_checks import daily_audit_sample
from ledgermill.plans.runs.health import root_job_rollup
from ledgermill.plans.runs.notifications import run_status_report
from ledgermill.plans.tokens.activity import top_tokens_daily
from ledgermill.sinks.parquet import DayTable
from ledgermill.sources.tables import CatalogTables, FolderTables
from tests.support import assert_rows, at, final_plan, session_settings

DAYS = DayRange.parse("2023-12-17", "2023-12-18")
PUSHED_RANGE_FILTER_PATTERN = re.compile(
    r"PushedFilters: \[[^\]\n]*GreaterThanOrEqual\([^\]\n]*LessThan\("
)


@pytest.fixture
def data(datasets):
    return datasets["sf0.001"]


@pytest.fixture
def tables(spark, data):
    return FolderTables(spark, data)


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 5000}):
        yield


def test_ledger_pushes_filters_to_all_scans_without_shuffle_or_python_udfs(tables):
    plan = final_plan(build_unified_ledger(tables, DAYS))
    assert len(PUSHED_RANGE_FILTER_PATTERN.findall(plan)) == 4
    assert not re.search("hashpartitioning|Python|trace_address", plan)


def test_parameterized_range_filter_is_pushed_down(spark, data):
    assert (
        len(
            PUSHED_RANGE_FILTER_PATTERN.findall(
                final_plan(bound_range_query(spark, data))
            )
        )
        == 3
    )


def test_union_of_adjacent_ranges_matches_full_range(spark, data):
    first_day_df, second_day_df = (
        bound_range_query(spark, data, d, d) for d in ("2023-12-17", "2023-12-18")
    )
    assert_rows(first_day_df.union(second_day_df), bound_range_query(spark, data))


def test_day_range_filter_prunes_partitions(spark, tables, folder):
    partitioned = FolderTables(spark, str(folder))
    DayTable(partitioned.location("chain_traces"), "block_timestamp").write(
        tables.traces
    )
    pruned_df, unpartitioned_df = (
        filter_by_day_range(t.traces, "block_timestamp", DAYS)
        for t in (partitioned, tables)
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*2023-12-17[^\]]*2023-12-18", final_plan(pruned_df)
    )
    assert_rows(pruned_df.drop("ds"), unpartitioned_df)


@pytest.mark.parametrize("declared", [{}, {"dag_run": "execution_date"}])
def test_filter_on_non_partition_date_column_keeps_matching_rows(
    spark, tables, folder, declared
):
    backdated_df = tables.runs.withColumn("execution_date", lit(at("2020-01-01")))
    partitioned = FolderTables(spark, str(folder), declared)
    backdated_df.withColumn("ds", lit("2020-01-01")).write.parquet(
        str(partitioned.location("dag_run")), partitionBy="ds"
    )
    expected = filter_by_day_range(backdated_df, "end_date", DAYS)
    assert not expected.isEmpty()
    assert_rows(
        filter_by_day_range(partitioned.runs, "end_date", DAYS).drop("ds"), expected
    )
    plan = final_plan(filter_by_day_range(partitioned.runs, "execution_date", DAYS))
    assert ("PartitionFilters: []" not in plan) == bool(declared)


@pytest.mark.parametrize("query", [run_status_report, root_job_rollup])
def test_settings_are_decoded_once(spark, data, query):
    assert final_plan(query(spark, data)).count("decode_settings(") == 1


@pytest.mark.parametrize("query", [top_tokens_daily, daily_audit_sample])
def test_top_n_and_totals_share_one_scan(spark, data, query):
    assert final_plan(query(spark, data)).count("FileScan") == 1


def test_catalog_tables_match_folder_tables(spark, tables):
    spark.sql("CREATE NAMESPACE chain")
    tables.transactions.write.saveAsTable("chain.chain_transactions")
    sources = CatalogTables(spark, "chain"), tables
    assert_rows(
        *[external_entries(source.transactions).drop("id") for source in sources]
    )


def test_snapshots_are_written_to_shared_checkpoint_dir(spark):
    snapshot = scratch.snapshot(spark.range(5), top=F.max("id"))
    assert (snapshot.count, snapshot.totals) == (5, {"top": 4})
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or ""
    assert all(
        f"{checkpoint_dir}/ledgermill-snapshot-" in file
        for file in snapshot.rows.inputFiles()
    )
