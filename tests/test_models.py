"""Tests that the models beat simple baselines on held-out data and have no data leakage."""

import json
import math
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import median

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit

from ledgermill.functions.addresses import ZERO_ADDRESS
from ledgermill.models.next_tokens import HISTORY_END, hit_rate, predict_next_tokens
from ledgermill.models.nft_flag import (
    train_and_score_tokens,
    learn_nft_flag,
    score_tokens,
)
from ledgermill.models.run_outcomes import (
    TRAINING_END,
    predict_run_duration,
    predict_run_failure,
    with_job_history,
)
from ledgermill.models.segments import address_segments, segment_addresses
from ledgermill.models.unusual_addresses import score_unusual_addresses
from ledgermill.plans.selections import finished_runs, has_failed
from ledgermill.sinks.parquet import ParquetTable
from ledgermill.sources.tables import FolderTables
from tests.support import assert_rows, at, read_records, run_sql, write_tables

on_all_tables = pytest.mark.parametrize(
    "data_dir", ["sf0.1", "awkward", "empty"], indirect=True
)


def area_under_roc(pairs):
    positives, negatives = (
        np.array([s for s, label in pairs if label == target])
        for target in (True, False)
    )
    return (np.sign(positives[:, None] - negatives[None, :]).mean() + 1) / 2


def test_nft_classifier_is_trained_saved_and_evaluated(spark, datasets, folder):
    tables = FolderTables(spark, datasets["sf0.1"])
    scored_df = train_and_score_tokens(tables.token_transfers, tables.contracts, folder)
    auc = area_under_roc(
        scored_df.filter("split = 'test'").select("score", "known_flag").collect()
    )
    assert auc >= 0.9
    metrics = json.loads((folder / "quality.json").read_text())
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)
    assert_rows(
        score_tokens(tables.token_transfers, folder),
        scored_df.drop("known_flag", "split"),
    )


def test_held_out_labels_do_not_affect_scores(spark, datasets, folder):
    tables = FolderTables(spark, datasets["sf0.01"])
    flipped_label = col("is_erc721") != col("address").rlike("[0-3]$")
    scored_dfs = [
        train_and_score_tokens(
            tables.token_transfers, contracts_df, folder / name
        ).drop("known_flag")
        for name, contracts_df in (
            ("true", tables.contracts),
            ("flipped", tables.contracts.withColumn("is_erc721", flipped_label)),
        )
    ]
    assert_rows(*scored_dfs)


@pytest.mark.parametrize("data_dir", ["awkward", "empty"], indirect=True)
def test_every_token_has_split_and_score(spark, data_dir):
    scored_df = learn_nft_flag(spark, data_dir)
    expected_sql = """
        SELECT token_address, bool_or(is_erc721) AS flag,
               if(flag IS NULL, 'unlabelled', if(token_address[-1] < '4', 'test', 'train')), true
        FROM chain_token_transfers LEFT JOIN chain_contracts ON address = token_address
        GROUP BY token_address
    """
    result_df = scored_df.withColumn("score", col("score").between(0, 1))
    assert_rows(result_df, run_sql(data_dir, expected_sql))


def test_job_history_includes_only_other_runs_finished_before_queue_time(
    spark, datasets, tiny_tasks
):
    runs_df = finished_runs(FolderTables(spark, datasets["awkward"]).runs).dropna(
        subset="queued_at"
    )
    rows, expected = runs_df.collect(), []
    for run in rows:
        past_failure_flags = [
            other.state == "failed"
            for other in rows
            if other.dag_id == run.dag_id
            and max(other.end_date, other.queued_at) < run.queued_at
        ]
        expected.append(
            (run.id, len(past_failure_flags), float(sum(past_failure_flags)))
        )
    history_df = with_job_history(runs_df, "queued_at", has_failed())
    assert_rows(history_df.select("id", "past_runs", "past_total"), expected)


@on_all_tables
def test_predict_run_failure(spark, data_dir):
    predictions_df = predict_run_failure(spark, data_dir)
    expected_sql = f"""
        SELECT id, dag_id, state = 'failed', true FROM dag_run
        WHERE state IN ('success', 'failed') AND end_date IS NOT NULL
          AND queued_at >= '{TRAINING_END}'
    """
    assert_rows(
        predictions_df.withColumn("risk", col("risk").between(0, 1)),
        run_sql(data_dir, expected_sql),
    )
    if data_dir.endswith("sf0.1"):
        assert area_under_roc(predictions_df.select("risk", "failed").collect()) >= 0.65


@on_all_tables
def test_predict_run_duration(spark, data_dir):
    runs = [
        run | {"seconds": (run["end_date"] - run["start_date"]).total_seconds()}
        for run in read_records(data_dir, "dag_run")
        if run["state"] == "success" and run["start_date"] and run["end_date"]
    ]
    runs = [run for run in runs if run["seconds"] > 0]
    expected = [
        (r["id"], r["dag_id"], r["seconds"])
        for r in runs
        if r["start_date"] >= TRAINING_END
    ]
    rows = predict_run_duration(spark, data_dir).collect()
    assert_rows([row[:3] for row in rows], expected)
    assert all(0 < row.predicted_seconds < math.inf for row in rows)
    if data_dir.endswith("sf0.1"):
        baseline = median(
            run["seconds"] for run in runs if run["end_date"] < TRAINING_END
        )
        error = median(
            abs(math.log(row.predicted_seconds / row.actual_seconds)) for row in rows
        )
        assert error <= 0.5 * median(
            abs(math.log(baseline / row.actual_seconds)) for row in rows
        )


@on_all_tables
def test_segments_depend_on_activity_counts_and_have_low_variance(spark, data_dir):
    activity = defaultdict(lambda: [0, 0, 0, 0])
    for offset, table in ((0, "chain_transactions"), (2, "chain_token_transfers")):
        for row in {tuple(row.items()) for row in read_records(data_dir, table)}:
            activity[dict(row)["from_address"]][offset] += 1
            activity[dict(row)["to_address"]][offset + 1] += 1
    activity.pop(None, None)
    rows = address_segments(spark, data_dir).collect()
    assert_rows(
        [row[:5] for row in rows],
        [(address, *counts) for address, counts in activity.items()],
    )
    assert {row.segment for row in rows} <= set(range(8))
    assert len({row[1:] for row in rows}) == len({row[1:5] for row in rows})
    if data_dir.endswith("sf0.1"):
        features = np.log1p([row[1:5] for row in rows])
        labels = np.array([r.segment for r in rows])
        inertia = sum(
            (labels == n).sum() * features[labels == n].var(0).sum()
            for n in set(labels)
        )
        assert inertia <= 0.3 * len(rows) * features.var(0).sum()


def test_segment_centroids_and_sizes_are_saved(spark, datasets, folder):
    tables = FolderTables(spark, datasets["sf0.001"])
    centroid_table = ParquetTable(folder)
    rows = segment_addresses(
        tables.transactions, tables.token_transfers, centroid_table
    ).collect()
    centroid_rows = centroid_table.read().collect()
    assert {row.segment: row["size"] for row in centroid_rows} == Counter(
        row.segment for row in rows
    )
    for segment, centroid, _ in centroid_rows:
        features = np.log1p([row[1:5] for row in rows if row.segment == segment])
        assert centroid == pytest.approx(features.mean(0))


@on_all_tables
def test_next_tokens_exclude_seen_tokens_and_beat_popularity_baseline(spark, data_dir):
    history = defaultdict(set)
    holdout = defaultdict(set)
    for row in read_records(data_dir, "chain_token_transfers"):
        split = history if row["block_timestamp"] < HISTORY_END else holdout
        split[row["to_address"]].add(row["token_address"])
    tokens = set().union(*history.values())
    non_wallets = {
        None,
        ZERO_ADDRESS,
        *(row["address"] for row in read_records(data_dir, "chain_contracts")),
    }
    wallets = [
        wallet
        for wallet in history
        if wallet not in non_wallets and history[wallet] != tokens
    ]

    predictions_df = predict_next_tokens(spark, data_dir)
    recommendations = defaultdict(list)
    for address, rank, token in sorted(predictions_df.collect()):
        recommendations[address].append(token)
        assert rank == len(recommendations[address])
    assert sorted(recommendations) == sorted(wallets)
    for wallet in wallets:
        candidates = tokens - history[wallet]
        assert (
            len(set(recommendations[wallet]) & candidates)
            == len(recommendations[wallet])
            == min(5, len(candidates))
        )

    eval_wallets = [
        wallet for wallet in wallets if (holdout[wallet] & tokens) - history[wallet]
    ]
    hits = sum(
        bool(holdout[wallet] & set(recommendations[wallet])) for wallet in eval_wallets
    )
    transfers_df = FolderTables(spark, data_dir).token_transfers
    is_history = col("block_timestamp") < lit(HISTORY_END)
    metrics = hit_rate(
        predictions_df,
        transfers_df.filter(is_history),
        transfers_df.filter(~is_history),
    )
    assert (metrics["wallets"], metrics["hits"]) == (len(eval_wallets), hits)
    if data_dir.endswith("sf0.1"):
        popular = [
            t
            for t, _ in Counter(t for w in wallets for t in history[w]).most_common(200)
        ]
        baseline_hits = [
            set([t for t in popular if t not in history[w]][:5]) & holdout[w]
            for w in eval_wallets
        ]
        assert hits >= 2 * sum(map(bool, baseline_hits))


def test_injected_burst_of_large_payments_has_highest_anomaly_score(
    spark, datasets, tmp_path
):
    table_names = ("chain_transactions", "chain_token_transfers", "chain_traces")
    tables = {name: read_records(datasets["sf0.01"], name) for name in table_names}
    tables["chain_transactions"] += [
        {
            "hash": f"0xplanted{n}",
            "block_timestamp": at("2023-12-20 03:00") + timedelta(seconds=n),
            "from_address": "0xplanted",
            "to_address": f"0xmule{n}",
            "value": 10**25,
        }
        for n in range(14)
    ]
    scored_df = score_unusual_addresses(spark, write_tables(tmp_path, **tables))
    assert scored_df.orderBy(desc("score")).first().address == "0xplanted"


@pytest.mark.parametrize("data_dir", ["awkward", "empty"], indirect=True)
def test_every_address_has_one_finite_anomaly_score(spark, data_dir):
    expected_sql = f"""
        SELECT DISTINCT address, true FROM (
            SELECT unnest([from_address, to_address]) AS address FROM chain_transactions
            UNION SELECT unnest([from_address, to_address]) FROM chain_token_transfers
            UNION SELECT unnest([from_address, to_address]) FROM chain_traces
                  WHERE value > 0 AND call_type <> 'delegatecall'
                    AND from_address || to_address || trace_address IS NOT NULL
        ) WHERE address <> '{ZERO_ADDRESS}'
    """
    scored_df = score_unusual_addresses(spark, data_dir)
    assert_rows(
        scored_df.select("address", col("score").between(0, 99)),
        run_sql(data_dir, expected_sql),
    )


def test_addresses_flagged_by_analysts_score_higher(spark, datasets):
    scored_df = score_unusual_addresses(spark, datasets["sf0.1"])
    scores = dict(scored_df.select("address", "score").collect())
    closed_reviews = [
        row
        for row in read_records(datasets["sf0.1"], "address_reviews")
        if row["verdict"]
    ]
    pairs = [
        (scores.get(row["address"], 0.0), row["verdict"] == "unusual")
        for row in closed_reviews
    ]
    assert area_under_roc(pairs) > 0.8
