"""Mix sources to target weights using weighted sampling without replacement.

Each source gets a word budget, which is filled with full epochs first. For the remaining partial
epoch, each document gets an exponentially distributed sampling key divided by its quality weight,
and the smallest keys are selected until the budget is met. See Efraimidis and Spirakis, "Weighted
random sampling with a reservoir" (2006).

The result is one cutoff key per source, so the texts are never sorted. All running sums are
computed in slices to handle both skewed and high-cardinality sources.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    map_from_arrays,
    regexp_count,
    shiftrightunsigned,
    size,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from ledgermill.llm.corpus import (
    MARKUP_SYMBOL,
    or_empty,
    read_table,
    unpack_row,
    pack_row,
    words,
)
from ledgermill.operators.joins import broadcast_if_small
from ledgermill.operators.running import Rows, running, total
from ledgermill.scratch import Snapshot, snapshot

# Adds a `weight` column to a DataFrame with one row per `source`.
WeightsFn = Callable[[DataFrame], DataFrame]
# Computes a positive quality score from a document's row struct and word array.
QualityFn = Callable[[Column, Column], Column]

_MIN_QUALITY = 0.01
# Small enough to spread the sort of a skewed source across many tasks, even in a small corpus.
_KEYS_PER_SLICE = 1_000


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightsFn:
    """Assign weights by source name, using `default` for unlisted and null sources."""
    weight_map = map_from_arrays(
        lit(list(weights)), lit([float(w) for w in weights.values()])
    )
    weight = coalesce(try_element_at(weight_map, "source"), lit(default))
    return lambda sources: sources.withColumn("weight", weight)


def cycled_weights(cycle: Sequence[float]) -> WeightsFn:
    """Assign the weights in `cycle` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged_df = sources.withColumn("unnamed", col("source").isNull())
        ranked_df = running(flagged_df, [], ["unnamed", "source"], rank=total(lit(1)))
        cycle_idx = ((col("rank") - 1) % len(cycle)).cast("int")
        return ranked_df.withColumn(
            "weight", get(lit([float(w) for w in cycle]), cycle_idx)
        )

    return assign_weights


def prose_quality(row: Column, its_words: Column) -> Column:
    """Score ordinary prose as 1, penalizing low lexical diversity and heavy markup."""
    word_count = greatest(size(its_words), lit(1))
    diversity = least(lit(1.0), 4 * size(array_distinct(its_words)) / word_count)
    return diversity * (
        1 - regexp_count(or_empty(row["text"]), lit(MARKUP_SYMBOL)) / word_count
    )


@dataclass(frozen=True)
class Mix:
    """A sampling plan that sets each document's copy count. `quotas` has one row per source."""

    _drawn: DataFrame
    _measured: DataFrame
    quotas: Snapshot

    def report(self) -> DataFrame:
        """Return the `copies` and words `taken` for each document, including dropped ones."""
        sampled_words = (col("size") * col("copies")).alias("taken")
        return self._with_copies(self._measured).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "source",
            "quality",
            "copies",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with one unchanged row per sampled copy of a document."""
        exploded_copies = explode(array_repeat(lit(0), "copies"))
        return unpack_row(self._with_copies(self._drawn).select("row", exploded_copies))

    def _with_copies(self, df: DataFrame) -> DataFrame:
        quotas = self.quotas.rows.withColumnRenamed("source", "quota_source")
        joined_df = df.join(
            broadcast_if_small(quotas, self.quotas.count),
            col("source").eqNullSafe(col("quota_source")),
        )
        extra_copy = when(col("key") <= col("cut_off"), 1).otherwise(0)
        return joined_df.withColumn("copies", (col("epochs") + extra_copy).cast("int"))


def mix_sources(
    docs: DataFrame,
    weights: WeightsFn,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    quality: QualityFn = prose_quality,
    seed: int = 0,
) -> Mix:
    """Allocate `share` times the corpus word count across sources and sample documents to match.

    Each target is capped at `max_epochs` times the source's size, and the excess is redistributed
    by weight. Documents are never split, so a source misses its target by at most half the size of
    the document at its cutoff. Sampling is deterministic given the rows and the seed.

    Null is treated as a separate source. Text without words has size 0, and sources without words
    or weight are excluded. Quality scores that are null or below 0.01 become 0.01. Rows with the
    same id and text share a sampling key and count as one document at the cutoff. Empty input gives
    an empty mix. Other columns pass through `Mix.documents` regardless of their names.
    """
    doc_hash = xxhash64(lit(seed), "row.doc_id", "row.text")
    uniform = (shiftrightunsigned(doc_hash, 12) + 0.5) / 2**52
    weight = greatest(quality(col("row"), col("words")), lit(_MIN_QUALITY))
    keyed_df = (
        docs.select(pack_row(), "doc_id", "source", words("text").alias("words"))
        .withColumns({"size": size("words").cast("long"), "quality": weight})
        .withColumn("key", -log(uniform) / col("quality"))
        .drop("words")
    )
    metrics = snapshot(keyed_df.drop("row"), words=F.sum("size"))
    sources = metrics.rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = _compute_targets(
        weights(sources), share * (metrics.totals["words"] or 0), max_epochs
    )
    return Mix(
        keyed_df, metrics.rows, targets.advance(_with_cutoffs(metrics.rows, targets))
    )


def _compute_targets(sources: DataFrame, budget: float, max_epochs: int) -> Snapshot:
    """Compute each source's `target` word count and number of full `epochs` by water filling.

    Sources saturate in ascending order of limit / weight. Each gives a candidate level (words per
    unit of weight) assuming all earlier sources are saturated. The true level is the maximum.
    """
    limit = col("source_size") * max_epochs
    weight = col("weight")
    running_totals = running(
        sources.withColumn("full_at", try_divide(limit, weight)),
        [],
        ["full_at", "source"],
        spent=total(when(weight > 0, limit), Rows.BEFORE),
        later_weight=total(weight, Rows.AFTER),
    )
    running_totals = snapshot(
        running_totals.fillna(0, ["spent", "later_weight"]),
        level=F.max(try_divide(budget - col("spent"), weight + col("later_weight"))),
    )
    target = least(limit, weight * (running_totals.totals["level"] or 0.0))
    epochs = coalesce(floor(try_divide(target, "source_size")), lit(0))
    return running_totals.advance(
        running_totals.rows.select(
            "source", "source_size", target.alias("target"), epochs.alias("epochs")
        )
    )


def _with_cutoffs(metrics_df: DataFrame, targets: Snapshot) -> DataFrame:
    """Add `cut_off`: the largest key that moves a source's partial epoch closer to its target."""
    key_sizes = metrics_df.groupBy(col("source").alias("of"), "key").agg(
        F.sum("size").alias("size")
    )
    running_totals = running(
        key_sizes, ["of"], ["key"], _KEYS_PER_SLICE, so_far=total(col("size"))
    )
    same_source = col("source").eqNullSafe(col("of"))
    remaining_words = col("target") - col("epochs") * col("source_size")
    cutoffs = (
        running_totals.join(
            broadcast_if_small(targets.rows, targets.count), same_source
        )
        .filter(col("so_far") - col("size") / 2 < remaining_words)
        .groupBy("of")
        .agg(F.max("key").alias("cut_off"))
    )
    return targets.rows.join(cutoffs, same_source, "left").drop("of")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report words sampled per document for a same-size mix with source weights cycling 5, 2, 1."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), cycled_weights([5, 2, 1])
    ).report()
