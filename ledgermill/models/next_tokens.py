"""Predict which tokens a wallet will receive next, based on what similar wallets received.

Wallets belong to the same cohort if they share a top token: one of the two tokens they received
most often. A token's score for a wallet is the highest share of wallets that received it in any of
the wallet's cohorts. Ties, and tokens unseen in those cohorts, fall back to global popularity. Each
wallet is in at most two cohorts, so the cost is linear in the size of the history, whereas
generating token pairs per wallet would be quadratic.
"""

from __future__ import annotations

from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    sequence,
    size,
    struct,
    to_json,
)

from ledgermill.functions.addresses import is_nonzero_address
from ledgermill.models.fitting import report_metrics
from ledgermill.operators.joins import fan_out_join, lookup
from ledgermill.operators.ranking import top_per_group
from ledgermill.operators.running import running, total
from ledgermill.scratch import create_scratch_folder, snapshot
from ledgermill.sources.tables import FolderTables

HISTORY_END = datetime(2023, 12, 22, tzinfo=UTC)

_TOP_TOKEN_COUNT = 2
# Smoothing term added to every cohort's size to down-weight shares from small cohorts.
_SMALL_COHORT_SIZE = 10
_PAIR_KEYS = ["address", "token_address"]
_RANKING_ORDER = ["by_share", "by_popularity", "token_address"]


def recommend_tokens(
    history: DataFrame, contracts: DataFrame, top_k: int = 5
) -> DataFrame:
    """Return each wallet's `top_k` tokens from the history, excluding those it already received."""
    receive_counts = (
        history.filter(is_nonzero_address("to_address"))
        .groupBy(col("to_address").alias("address"), "token_address")
        .agg(count("*").alias("times"))
    )
    contract_addresses = contracts.select("address").distinct()
    received = snapshot(
        lookup(receive_counts, contract_addresses, "address", "left_anti")
    ).rows
    top_tokens = top_per_group(
        received, ["address"], [desc("times"), "token_address"], _TOP_TOKEN_COUNT
    )
    # A cohort key is an array of one top token. The empty array is the cohort of all wallets.
    global_key = array().cast("array<string>")
    cohorts = snapshot(
        top_tokens.groupBy("address")
        .agg(collect_list(array("token_address")).alias("circles"))
        .join(received.groupBy("address").agg(count("*").alias("owned")), "address")
        .select(
            "address",
            "owned",
            explode(array_append("circles", global_key)).alias("circle"),
        )
    ).rows

    # At least `top_k` of a cohort's first `owned + top_k` tokens are new to the wallet. Lower-ranked
    # tokens can never be recommended, so pruning them does not change the result.
    ranks = explode(sequence(lit(1), col("owned") + top_k)).alias("rank")
    join_key = to_json(struct("circle", "rank")).alias("seat")
    wallet_keys = cohorts.select("address", "circle", ranks).select("address", join_key)
    ranked = _rank_tokens_by_cohort(history, received, cohorts).select(
        join_key, *_RANKING_ORDER
    )
    # Every wallet joins to the top ranks of the global cohort, so those hot keys are salted.
    candidates = (
        fan_out_join(wallet_keys, "seat", (snapshot(ranked).rows, "inner"))
        .groupBy(*_PAIR_KEYS)
        .agg(
            F.min("by_share").alias("by_share"),
            F.min("by_popularity").alias("by_popularity"),
        )
        .join(received, _PAIR_KEYS, "left_anti")
    )
    recommended = top_per_group(candidates, ["address"], _RANKING_ORDER, top_k)
    return recommended.select("address", "place", "token_address")


def _rank_tokens_by_cohort(
    history: DataFrame, received: DataFrame, cohorts: DataFrame
) -> DataFrame:
    """Return each cohort's tokens with their `rank` and the two negated scores used to rank them."""
    popularity = (
        history.select("token_address", lit(0).alias("wallets"))
        .union(received.select("token_address", lit(1)))
        .groupBy("token_address")
        .agg((-F.sum("wallets")).alias("by_popularity"))
    )
    members = cohorts.filter(size("circle") > 0)
    sizes = members.groupBy("circle").agg(
        (count("*") + _SMALL_COHORT_SIZE).alias("size")
    )
    counts = (
        members.join(received, "address").groupBy("circle", "token_address").count()
    )
    by_share = (-col("count") / col("size")).alias("by_share")
    scores = lookup(
        lookup(counts, sizes, "circle"), popularity, "token_address"
    ).select("circle", "token_address", by_share, "by_popularity")
    global_scores = popularity.select(
        array(), "token_address", lit(0.0), "by_popularity"
    )
    return running(
        scores.union(global_scores), ["circle"], _RANKING_ORDER, rank=total(lit(1))
    )


def hit_rate(
    recommended: DataFrame, history: DataFrame, holdout: DataFrame
) -> dict[str, Any]:
    """Compute the share of wallets that received a recommended token in the holdout period.

    A wallet is only evaluated if it has recommendations and, during the holdout period, received a
    token that appears in the history but is new to that wallet.
    """
    history_pairs, holdout_pairs = (
        df.select(col("to_address").alias("address"), "token_address")
        for df in (history, holdout)
    )
    new_pairs = lookup(
        holdout_pairs.distinct().join(history_pairs, _PAIR_KEYS, "left_anti"),
        history_pairs.select("token_address").distinct(),
        "token_address",
        "left_semi",
    )
    return (
        new_pairs.join(recommended, _PAIR_KEYS, "left")
        .groupBy("address")
        .agg((count("place") > 0).alias("hit"))
        .join(recommended, "address", "left_semi")
        .agg(
            count("*").alias("wallets"),
            count_if("hit").alias("hits"),
            avg(col("hit").cast("int")).alias("hit_rate"),
        )
        .first()
        .asDict()
    )


def predict_next_tokens(
    spark: SparkSession, data_dir: str, history_end: datetime = HISTORY_END
) -> DataFrame:
    """Recommend five tokens per wallet from the history, and evaluate on later transfers."""
    tables = FolderTables(spark, data_dir)
    is_history = col("block_timestamp") < lit(history_end)
    history = tables.token_transfers.filter(is_history)
    recommended = snapshot(recommend_tokens(history, tables.contracts)).rows
    metrics = hit_rate(recommended, history, tables.token_transfers.filter(~is_history))
    report_metrics(create_scratch_folder(spark, "model"), metrics)
    return recommended
