"""Tests that approximate aggregations stay within their error bounds of the exact results."""

import math
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ledgermill.days import DayRange
from ledgermill.plans.ledger import estimates
from ledgermill.sources.tables import FolderTables
from tests.support import read_records

on_all_tables = pytest.mark.parametrize(
    "data_dir", ["sf0.1", "awkward", "empty"], indirect=True
)


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def receivers_by_token_and_day(data_dir):
    receivers = defaultdict(lambda: defaultdict(set))
    for row in read_records(data_dir, "chain_token_transfers"):
        if row["to_address"] is not None:
            receivers[row["token_address"]][row["block_timestamp"].date()].add(
                row["to_address"]
            )
    return receivers


@on_all_tables
def test_active_addresses(spark, data_dir):
    active_by_day = defaultdict(set)
    counts = Counter()
    for table in ("chain_transactions", "chain_token_transfers", "chain_traces"):
        for row in read_records(data_dir, table):
            counts[day := row["block_timestamp"].date()] += 1
            active_by_day[day] |= {row["from_address"], row["to_address"]} - {None}
    rows = sorted(estimates.approx_active_addresses(spark, data_dir).collect())
    cumulative_addresses = set()
    assert [(row.ds, row.row_count) for row in rows] == sorted(counts.items())
    for row in rows:
        cumulative_addresses |= active_by_day[row.ds]
        assert is_within_tolerance(row.active_addresses, len(active_by_day[row.ds]))
        assert is_within_tolerance(row.addresses_so_far, len(cumulative_addresses))


@on_all_tables
def test_weekly_receivers(spark, data_dir):
    receivers = receivers_by_token_and_day(data_dir)
    rows = estimates.approx_weekly_token_receivers(spark, data_dir).collect()
    expected_keys = [(token, day) for token in receivers for day in receivers[token]]
    assert sorted(row[:2] for row in rows) == sorted(expected_keys)
    for token, day, estimate in rows:
        window = [
            addresses
            for ds, addresses in receivers[token].items()
            if 0 <= (day - ds).days < 7
        ]
        assert estimate >= 1 and is_within_tolerance(
            estimate, len(set().union(*window))
        )


def test_daily_sketches_merge_over_arbitrary_date_range(spark, datasets):
    data_dir = datasets["sf0.01"]
    days = DayRange(date(2018, 1, 1), date(2023, 12, 16))
    sketches_df = estimates.build_receiver_sketches(
        FolderTables(spark, data_dir).token_transfers
    )
    estimated = dict(estimates.estimate_receivers(sketches_df, days).collect())
    for token, by_day in receivers_by_token_and_day(data_dir).items():
        exact = set().union(
            *[addresses for day, addresses in by_day.items() if day in days]
        )
        assert (token in estimated) == bool(exact) and is_within_tolerance(
            estimated.get(token, 0), len(exact)
        )


@on_all_tables
def test_payment_quantiles(spark, data_dir):
    calls = [
        row
        for row in read_records(data_dir, "chain_traces")
        if row["call_type"] not in (None, "delegatecall")
        and None not in (row["from_address"], row["to_address"])
    ]
    groups = defaultdict(list)
    for kind, rows in ((1, read_records(data_dir, "chain_transactions")), (2, calls)):
        for row in rows:
            if (row["value"] or 0) > 0:
                groups[row["block_timestamp"].date(), kind].append(
                    float(row["value"]) / 1e6
                )

    rows = estimates.approx_payment_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(v)) for key, v in groups.items()
    )
    for day, kind, count, *quantiles in rows:
        values = sorted(groups[day, kind])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.002) * count) - 1, 0)
            max_rank = min(math.ceil((probability + 0.002) * count), count - 1)
            assert values[min_rank] <= estimate <= values[max_rank]


def assert_finds_frequent(rows, counts):
    expected_total = counts.total()
    assert {a for a, n in counts.items() if n >= 0.002 * expected_total} <= {
        row.address for row in rows
    }
    for address, estimate, total_calls in rows:
        assert (
            total_calls == expected_total and counts[address] >= 0.001 * expected_total
        )
        assert abs(estimate - counts[address]) <= 0.001 * expected_total


@on_all_tables
def test_hot_callees(spark, data_dir):
    counts = Counter(
        row["to_address"] for row in read_records(data_dir, "chain_traces")
    )
    del counts[None]
    assert_finds_frequent(
        estimates.approx_hot_callees(spark, data_dir).collect(), counts
    )


def test_hot_callees_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 2000
    address = (
        when(bucket < 4, "just enough")
        .when(bucket == 4, "too few")
        .otherwise(F.hex("id"))
    )
    calls_df = spark.range(400_000).select(address.alias("to_address"))
    counts = Counter(calls_df.toArrow()["to_address"].to_pylist())
    assert_finds_frequent(estimates.find_frequent_callees(calls_df).collect(), counts)
