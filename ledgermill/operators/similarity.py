"""Set similarity join using prefix filtering, with a MinHash fallback for unselective prefixes.

See Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins in Data Cleaning"
(2006), and Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from ledgermill.operators.joins import fan_out_join, lookup
from ledgermill.operators.running import Rows, running, total
from ledgermill.scratch import snapshot

# MinHash LSH settings for sets with a high-frequency member in their prefix. The number of bands is
# chosen to cap the false negative rate for pairs exactly at the similarity threshold.
_HASHES_PER_BAND = 3
_MAX_MISS_PROBABILITY = 0.01
# Prevents floating-point rounding from excluding a pair that lies exactly on a bound.
_ROUNDING_TOLERANCE_FACTOR = 1 - 1e-9


def find_similar_sets(
    members: DataFrame, threshold: float, min_size: int = 1, crowd: int = 200
) -> DataFrame:
    """Find pairs of sets with at least `min_size` members and Jaccard similarity >= `threshold`.

    `members` has the columns `set` and `member`. The result has `set_a` and `set_b` (with
    `set_a < set_b`), their exact `similarity`, `size_a` and `size_b`.

    Each set's members are sorted by ascending frequency. Similar sets overlap too much to do so
    only in their suffixes, so only prefixes are joined. Very frequent members fall in the suffixes
    and generate no candidate pairs, but still count towards similarity.

    A member that still appears in more than `crowd` prefixes would pair all of those sets. They are
    paired by MinHash LSH instead, with at least 99% recall for pairs that depend on that member.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must lie above 0 and at most at 1, not at {threshold}"
        )
    ranked = snapshot(_rank_members(members, min_size)).rows
    shared_members = ranked.filter("is_shared").select("set", "member")
    small = col("small")
    large = col("large")
    overlap = col("count")
    verified_pairs = (
        _find_candidate_pairs(ranked, threshold, crowd)
        .withColumn("set", small["set"])
        .join(shared_members, "set")
        .withColumn("set", large["set"])
        .join(shared_members, ["set", "member"], "left_semi")
        .groupBy("small", "large")
        .count()
        .filter(overlap >= _min_overlap(threshold))
    )
    is_ordered = small["set"] < large["set"]
    set_a = when(is_ordered, small).otherwise(large)
    set_b = when(is_ordered, large).otherwise(small)
    return verified_pairs.select(
        set_a["set"].alias("set_a"),
        set_b["set"].alias("set_b"),
        (overlap / (small["size"] + large["size"] - overlap)).alias("similarity"),
        set_a["size"].alias("size_a"),
        set_b["size"].alias("size_b"),
    )


def _rank_members(members: DataFrame, min_size: int) -> DataFrame:
    """Rank members by frequency, adding set `size`, later member count (`behind`) and `is_shared`."""
    members = members.select("set", "member").distinct()
    frequencies = members.groupBy("member").agg(count("*").alias("sets"))
    ranked = running(
        lookup(members, frequencies, "member"),
        ["set"],
        ["sets", "member"],
        place=total(lit(1)),
        behind=total(lit(1), Rows.AFTER),
    )
    return (
        ranked.fillna(0, ["behind"])
        .withColumn("size", col("place") + col("behind"))
        .filter(col("size") >= min_size)
        .select("set", "member", "size", "behind", (col("sets") > 1).alias("is_shared"))
    )


def _find_candidate_pairs(ranked: DataFrame, threshold: float, crowd: int) -> DataFrame:
    """Return candidate (`small`, `large`) set pairs from prefix filtering and MinHash LSH."""

    def get_prefixes(side: str, min_overlap_ratio: float) -> DataFrame:
        suffix_length = (
            ceil(col("size") * (min_overlap_ratio * _ROUNDING_TOLERANCE_FACTOR)) - 1
        )
        return ranked.filter(
            col("is_shared") & (col("behind") >= suffix_length)
        ).select(
            "member",
            struct("size", "set").alias(side),
            col("behind").alias(f"{side}_behind"),
        )

    # The overlap covers a greater fraction of the smaller set, so that set has a longer suffix.
    smaller = get_prefixes("small", 2 * threshold / (1 + threshold))
    larger = get_prefixes("large", threshold)
    hot_members = snapshot(
        smaller.groupBy("member").count().filter(col("count") > crowd)
    )
    small, large = col("small"), col("large")
    may_match = (small < large) & (
        small["size"] >= large["size"] * (threshold * _ROUNDING_TOLERANCE_FACTOR)
    )
    # Positional filter: overlap is at most the first common member plus those after it in both sets.
    max_overlap = 1 + least("small_behind", "large_behind")
    selective_prefixes = lookup(smaller, hot_members.rows, "member", "left_anti")
    pairs = fan_out_join(selective_prefixes, "member", (larger, "inner"))
    pairs = pairs.filter(max_overlap >= _min_overlap(threshold)).select(
        "small", "large"
    )
    if hot_members.count:
        lsh_set_ids = lookup(larger, hot_members.rows, "member", "left_semi").select(
            "large.set"
        )
        lsh_members = lookup(ranked, lsh_set_ids.distinct(), "set", "left_semi")
        bands = snapshot(_minhash_bands(lsh_members, threshold))
        sides = [bands.rows.toDF("band", side) for side in ("small", "large")]
        pairs = pairs.union(
            fan_out_join(sides[0], "band", (sides[1], "inner")).drop("band")
        )
    return pairs.filter(may_match).distinct()


def _minhash_bands(ranked: DataFrame, threshold: float) -> DataFrame:
    """Return one row per set and MinHash band, with the band's key and the set's size and ID."""
    num_bands = math.ceil(
        -math.log(_MAX_MISS_PROBABILITY) / threshold**_HASHES_PER_BAND
    )
    min_hashes = [
        F.min(xxhash64("band", lit(i), "member")) for i in range(_HASHES_PER_BAND)
    ]
    return (
        ranked.withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .groupBy("set", "size", "band")
        .agg(xxhash64(*min_hashes).alias("key"))
        .select("key", struct("size", "set").alias("described"))
    )


def _min_overlap(threshold: float) -> Column:
    return (col("small.size") + col("large.size")) * (
        threshold / (1 + threshold) * _ROUNDING_TOLERANCE_FACTOR
    )
