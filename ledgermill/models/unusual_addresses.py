"""Compute anomaly scores for addresses, to prioritise them for review.

For each feature, an address is scored by the surprisal -log2(p), where p is the fraction of its
peers with an equal or higher value. Peers have a similar activity level, so high activity alone
does not make every feature anomalous. The method needs no labels or tuning, and each score is
explainable. Compare Li et al., "ECOD: Unsupervised Outlier Detection Using Empirical Cumulative
Distribution Functions" (2022).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    struct,
    when,
)

from ledgermill.functions.addresses import is_nonzero_address
from ledgermill.functions.times import SECONDS_PER_HOUR, period_number
from ledgermill.operators.joins import union_all
from ledgermill.plans.selections import filter_value_calls
from ledgermill.scratch import snapshot
from ledgermill.sources.tables import FolderTables, Tables

FEATURE_GROUPS = {
    "timing_score": ("busiest_hour", "hours_of_day"),
    "amount_score": ("largest_sent", "largest_received"),
    "counterparty_score": (
        "receivers",
        "senders",
        "two_way_partners",
        "closest_partner",
    ),
}
# Peer groups are power-of-two buckets of the event count. The last holds all counts from 2^6 up.
_TOP_PEER_GROUP = 6
# Features are bucketed on a log2 scale, with four buckets per doubling.
_STEPS_PER_DOUBLING = 4


def _address_events(tables: Tables) -> DataFrame:
    """Return one row per party for each transaction, token transfer and internal value call."""

    def deduplicate_events(
        df: DataFrame, native_value: Column, *keys: str
    ) -> DataFrame:
        hour = period_number("block_timestamp", SECONDS_PER_HOUR).alias("hour")
        amount = native_value.cast("double").alias("amount")
        return (
            df.select(*keys, "from_address", "to_address", hour, amount)
            .distinct()
            .drop(*keys)
        )

    def build_side(address_col: str, counterparty_col: str, sent: bool) -> Column:
        parties = col(address_col).alias("address"), col(counterparty_col).alias(
            "partner"
        )
        return struct(*parties, lit(sent).alias("sent"))

    internal_calls = filter_value_calls(tables.traces).filter(
        col("trace_address").isNotNull()
    )
    events = union_all(
        deduplicate_events(tables.transactions, col("value"), "hash"),
        deduplicate_events(
            tables.token_transfers, lit(None), "transaction_hash", "log_index"
        ),
        deduplicate_events(
            internal_calls, col("value"), "transaction_hash", "trace_address"
        ),
    )
    sides = array(
        build_side("from_address", "to_address", sent=True),
        build_side("to_address", "from_address", sent=False),
    )
    return events.select("hour", "amount", inline(sides)).filter(
        is_nonzero_address("address")
    )


def address_features(tables: Tables) -> DataFrame:
    """Compute each address's `events` count and the features listed in `FEATURE_GROUPS`."""
    events = snapshot(_address_events(tables)).rows
    sent = col("sent")
    event_count = count("*").alias("events")
    timing_features = (
        events.groupBy("address", "hour")
        .agg(event_count)
        .groupBy("address")
        .agg(
            F.sum("events").alias("events"),
            F.max("events").alias("busiest_hour"),
            bit_count(bit_or(expr("shiftleft(1, pmod(hour, 24))"))).alias(
                "hours_of_day"
            ),
        )
    )
    flow_features = (
        events.groupBy("address", "partner")
        .agg(
            event_count,
            bool_or(sent).alias("gave"),
            bool_or(~sent).alias("got"),
            F.max(when(sent, col("amount"))).alias("most_sent"),
            F.max(when(~sent, col("amount"))).alias("most_received"),
        )
        .groupBy("address")
        .agg(
            F.max("most_sent").alias("largest_sent"),
            F.max("most_received").alias("largest_received"),
            count_if("gave").alias("receivers"),
            count_if("got").alias("senders"),
            count_if(col("gave") & col("got")).alias("two_way_partners"),
            F.max("events").alias("closest_partner"),
        )
    )
    return timing_features.join(flow_features, "address")


def score_features(features_df: DataFrame) -> DataFrame:
    """Return each address's maximum surprisal per feature group, and their sum as `score`.

    `reason` names the feature with the highest positive surprisal, if any.
    """
    feature_cols = [
        name for group_cols in FEATURE_GROUPS.values() for name in group_cols
    ]
    peer_group = least(floor(log2("events")), lit(_TOP_PEER_GROUP)).alias("peers")
    buckets = [
        floor(log2(greatest(name, lit(0)) + 1) * _STEPS_PER_DOUBLING).alias(name)
        for name in feature_cols
    ]
    id_cols = ["address", "events", "peers"]
    bucketed = snapshot(
        features_df.select("address", "events", peer_group, *buckets)
    ).rows.unpivot(id_cols, feature_cols, "trait", "step")

    # Values below 10^38 span at most 505 buckets, so this table has under 30,000 rows at any scale.
    peer_window = Window.partitionBy("peers", "trait")
    tail_count = F.sum("count").over(peer_window.orderBy(desc("step")))
    surprisal = log2(F.sum("count").over(peer_window) / tail_count)
    surprisals = (
        bucketed.groupBy("peers", "trait", "step")
        .count()
        .withColumn("surprise", surprisal)
    )

    group_scores = {
        group: F.max(when(col("trait").isin(*group_cols), col("surprise")))
        for group, group_cols in FEATURE_GROUPS.items()
    }
    candidate_reason = when(col("surprise") > 0, struct("surprise", "trait"))
    return (
        bucketed.join(broadcast(surprisals), ["peers", "trait", "step"])
        .groupBy("address", "events")
        .agg(
            *[score.alias(group) for group, score in group_scores.items()],
            sum(group_scores.values()).alias("score"),
            F.max(candidate_reason)["trait"].alias("reason"),
        )
    )


def score_unusual_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every active address by how anomalous its timing, amounts and counterparties are."""
    return score_features(address_features(FolderTables(spark, data_dir)))
