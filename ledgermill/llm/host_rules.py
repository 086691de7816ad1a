"""Host-level quality filtering: drop all documents from hosts with a high failure rate.

Each text is checked against a few rules, and failures are aggregated by domain. A raw failure rate
could reject a host based on a single page, so each rate is shrunk toward the corpus mean using a
beta prior fitted across all hosts. The host verdicts are then joined back to the documents.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    xxhash64,
)

from ledgermill.llm.corpus import (
    MARKUP_SYMBOL,
    WORD,
    or_empty,
    read_table,
    remove_whitespace,
    words,
)
from ledgermill.operators.joins import broadcast_if_small
from ledgermill.scratch import Snapshot, snapshot

# A trigram key packs the trigram's position into the low bits and its hash into the high bits.
_POSITION_BITS = 31
_POSITION_MASK = 2**_POSITION_BITS - 1
# Lower and upper bounds on the prior's effective sample size, in documents.
_PRIOR_WEIGHTS = (2.0, 10_000.0)


@dataclass(frozen=True)
class QualityRules:
    """Document and host quality thresholds. The first two fields define the base rules."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_symbol_percent: int = 20
    max_repeated_line_percent: int = 50
    max_mean_word_length: int = 20
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        repetitive = 100 * col("n_repeat_words") > self.max_repeated_percent * col(
            "n_words"
        )
        return (col("n_words") < self.min_words) | repetitive

    def any_failed(self) -> Column:
        return (
            self.base_failed()
            | (100 * col("n_symbols") > self.max_symbol_percent * col("word_chars"))
            | (
                100 * col("n_dup_lines")
                > self.max_repeated_line_percent * col("n_lines")
            )
            | (col("word_chars") > self.max_mean_word_length * col("n_words"))
        )


def extract_domain(url: Column | str) -> Column:
    """Extract the lowercase host from a URL or hostname, without `www.`. Return '' for null."""
    pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
    return regexp_extract(lower(trim(or_empty(url))), pattern, 1)


def apply_quality_rules(
    docs: DataFrame, host: Column | None = None, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per document with its quality metrics, host verdict and `kept` flag.

    A document is kept unless it fails a rule or its host is rejected. `host` defaults to the
    domain of `source`.

    Null text has no words and fails. Documents without a host are grouped under one host that is
    never rejected. Null ids and duplicate rows get no special handling. A rate equal to its
    threshold passes. Empty input gives empty output. Only the id, text and host columns are read.
    """
    docs_with_host = docs.select(
        "doc_id",
        or_empty(extract_domain("source") if host is None else host).alias("host"),
        "text",
    )
    metrics_df = snapshot(
        text_measures(docs_with_host).withColumns(
            {"base_failed": rules.base_failed(), "any_failed": rules.any_failed()}
        )
    ).rows
    hosts = host_failure_rates(metrics_df)
    rejected = (col("host_failure_rate") > rules.max_host_failure_rate) & (
        col("host") != ""
    )
    verdicts = hosts.rows.select(
        "host", "host_failure_rate", rejected.alias("host_rejected")
    )
    return metrics_df.join(broadcast_if_small(verdicts, hosts.count), "host").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~col("any_failed") & ~col("host_rejected")).alias("kept"),
        "any_failed",
        *verdicts.columns,
    )


def text_measures(named: DataFrame) -> DataFrame:
    """Replace `text` with the metrics used by the quality rules, without a shuffle.

    `n_repeat_words` counts the words covered by trigrams that occur more than once. Sorting
    trigrams as strings is slow, so they are sorted by hash first, and only those with a
    duplicate hash are compared by their text.
    """
    word_count = size("words")
    text = or_empty("text")

    def get_trigram(pos: Column) -> list[Column]:
        return [get("words", pos + offset) for offset in range(3)]

    def encode_key(pos: Column) -> Column:
        return xxhash64(*get_trigram(pos)).bitwiseAND(~_POSITION_MASK).bitwiseOR(pos)

    def decode_key(key: Column) -> Column:
        pos = key.bitwiseAND(_POSITION_MASK).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(pos)).alias("words"), pos.alias("place")
        )

    positions = F.slice(
        sequence(lit(0), word_count), 1, greatest(word_count - 2, lit(0))
    )
    candidate_keys = _filter_adjacent_duplicates(
        "keys", lambda key: shiftright(key, _POSITION_BITS)
    )
    repeat_starts = _filter_adjacent_duplicates(
        "suspects", lambda trigram: trigram["words"]
    )["place"]
    repeat_positions = flatten(
        transform(repeat_starts, lambda pos: array(pos, pos + 1, pos + 2))
    )
    metrics = {
        "n_words": word_count,
        "word_chars": length(remove_whitespace(text)),
        "n_symbols": regexp_count(text, lit(MARKUP_SYMBOL)),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": size(array_distinct(repeat_positions)),
    }
    # Give each array its own column so that it is not recomputed for every element.
    return (
        named.withColumn("words", words(text))
        .withColumn("lines", F.filter(split(text, "\n"), lambda line: line.rlike(WORD)))
        .withColumn("keys", sort_array(transform(positions, encode_key)))
        .withColumn("suspects", sort_array(transform(candidate_keys, decode_key)))
        .withColumns({name: metric.cast("long") for name, metric in metrics.items()})
        .drop("text", "words", "lines", "keys", "suspects")
    )


def _filter_adjacent_duplicates(
    array_col: str, key_fn: Callable[[Column], Column]
) -> Column:
    """Keep the elements of a sorted array whose key equals the previous or next element's key."""

    def has_duplicate(item: Column, i: Column) -> Column:
        return key_fn(item).isin(
            key_fn(get(array_col, i - 1)), key_fn(get(array_col, i + 1))
        )

    return F.filter(array_col, has_duplicate)


def host_failure_rates(metrics_df: DataFrame) -> Snapshot:
    """Compute the `documents` and `failures` counts and smoothed `host_failure_rate` per `host`."""
    doc_count = col("documents").cast("double")
    failures = col("failures").cast("double")
    hosts = snapshot(
        metrics_df.groupBy("host").agg(
            count("*").alias("documents"), count_if("any_failed").alias("failures")
        ),
        documents=F.sum(doc_count),
        failures=F.sum(failures),
        squared_sizes=F.sum(doc_count * doc_count),
        squared_rates=F.sum(failures * failures / doc_count),
    )
    alpha, beta = (
        fit_beta_prior(hosts.count, **hosts.totals) if hosts.count else (1.0, 1.0)
    )
    rate = (failures + alpha) / (doc_count + alpha + beta)
    return hosts.advance(hosts.rows.withColumn("host_failure_rate", rate))


def fit_beta_prior(
    host_count: int,
    documents: float,
    failures: float,
    squared_sizes: float,
    squared_rates: float,
) -> tuple[float, float]:
    """Fit a beta prior to the host failure rates by the method of moments; return (alpha, beta).

    `squared_rates` is the sum of squared host rates weighted by document count. Only variance
    beyond sampling noise counts: the lower this overdispersion, the stronger the prior. See
    Kleinman, "Proportions with extraneous variance" (1973).
    """
    min_weight, max_weight = _PRIOR_WEIGHTS
    mean = failures / documents
    bernoulli_var = mean * (1 - mean)
    excess_var = squared_rates - failures * mean - bernoulli_var * (host_count - 1)
    max_excess_var = bernoulli_var * (
        documents - squared_sizes / documents - (host_count - 1)
    )
    weight = (
        min(max(max_excess_var / excess_var - 1, min_weight), max_weight)
        if min(excess_var, max_excess_var) > 1e-9
        else max_weight
    )
    return mean * weight, (1 - mean) * weight


def evaluate_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict, using its source as the host."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"))
