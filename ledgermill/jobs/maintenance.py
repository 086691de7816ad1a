"""Jobs that rewrite an existing table in place: merges and deduplication."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from ledgermill.days import DayRange, filter_by_day_range
from ledgermill.operators.joins import lookup, union_all
from ledgermill.plans.addresses.holdings import compute_net_flows
from ledgermill.plans.ledger.enrichment import enrich_by_block
from ledgermill.scratch import snapshot
from ledgermill.sinks.parquet import ParquetTable, PartitionedTable
from ledgermill.sinks.table import Table
from ledgermill.sources.tables import Tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeReport:
    """Counts of the keys replaced and inserted by a merge."""

    replaced: int
    inserted: int


def merge_by_key(
    target: PartitionedTable, source_df: DataFrame, key: str
) -> MergeReport:
    """Upsert `source_df` by `key`, replacing matching rows in any partition. Null keys never match.

    A single scan of the key column finds the affected partitions, and only those are rewritten.
    """
    staged = snapshot(
        source_df, partitions=collect_set(target.partition_name(source_df))
    )
    target.create(source_df.schema)
    source_keys = staged.rows.select(key).dropna().distinct()
    target_df = target.read()
    key_partitions = target_df.select(
        key, target.partition_name(target_df).alias("partition")
    ).distinct()
    is_matched = col("partition").isNotNull()
    matched_partitions, replaced, inserted = (
        source_keys.join(key_partitions, key, "left")
        .agg(
            collect_set("partition"),
            count_distinct(when(is_matched, col(key))),
            count_if(~is_matched),
        )
        .first()
    )
    affected_partitions = {*matched_partitions, *staged.totals["partitions"]}
    retained_df = lookup(
        target.read_partitions(affected_partitions), source_keys, key, "left_anti"
    )
    target.replace_partitions(
        union_all(staged.rows, retained_df), also=affected_partitions
    )
    staged.discard()
    log.info(
        "merged into %s: %d keys replaced, %d inserted", target, replaced, inserted
    )
    return MergeReport(replaced, inserted)


def merge_served(
    tables: Tables, target: PartitionedTable, days: DayRange | None = None
) -> MergeReport:
    """Upsert deduplicated, enriched rows into the serving table by transaction hash."""
    enriched = enrich_by_block(tables, days, require_token=True, distinct=True)
    return merge_by_key(target, enriched, "txn_hash")


def remove_repeats(target: Table) -> DataFrame:
    """Deduplicate the table in place. Return its rows with their original counts in `copies`."""
    target_df = target.read()
    row_counts = snapshot(
        target_df.groupBy(*target_df.columns).agg(count("*").alias("copies"))
    ).rows
    target.write(row_counts.drop("copies"), "replace")
    return row_counts


def roll_forward(
    tables: Tables, balances: ParquetTable, load_id: str, days: DayRange | None = None
) -> int:
    """Add the native coin flows in `days` to the balances. Each `load_id` is applied only once.

    The `outcome` column records whether this load 'updated' an address, 'inserted' it, or left it
    'unchanged'. A null opening balance is treated as zero once the address has a flow. Raises
    ValueError if an earlier load's id is the label of a date range that overlaps `days`.
    """
    for previous_id in balances.loads():
        if previous_id != load_id and (applied_range := DayRange.of_label(previous_id)):
            if days is None or days.overlaps(applied_range):
                raise ValueError(f"{balances} already holds the flows {previous_id}")
    flows = compute_net_flows(
        filter_by_day_range(tables.traces, "block_timestamp", days),
        filter_by_day_range(tables.blocks, "timestamp", days),
    )
    opening_balance = col("eth_balance")
    change = col("change")
    outcome = when(change.isNull(), "unchanged").when(col("known"), "updated")
    closing_balances = (
        balances.read()
        .withColumn("known", lit(True))
        .join(flows, "address", "full")
        .withColumn(
            "eth_balance", coalesce(opening_balance + change, change, opening_balance)
        )
        .withColumn("outcome", outcome.otherwise("inserted"))
        .drop("known", "change")
    )
    return balances.write(closing_balances, "replace", load_id)
