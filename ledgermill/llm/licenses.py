"""Licence detection by matching digests of normalized text.

Copies of a licence differ in case, punctuation, wrapping, list markers, copyright lines and
spelling. Normalization removes these differences, so a hash join against the digests of known texts
finds them. Both the full text and each individual line are looked up, since a notice inside a
document is usually on its own line. Any other change in wording prevents a match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    array_repeat,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    greatest,
    lit,
    lower,
    max_by,
    octet_length,
    posexplode_outer,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from ledgermill.llm.corpus import or_empty, read_table
from ledgermill.llm.license_texts import known_licenses
from ledgermill.operators.joins import broadcast_if_small
from ledgermill.scratch import snapshot

# Ordered from least to most restrictive.
TERMS = ("permissive", "copyleft", "restricted")

# Maps equivalent spellings to their canonical form.
_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "whilst": "while",
}
# A copyright notice. Requiring a year or symbol excludes lines that merely start with "copyright".
_COPYRIGHT_LINE = r"copyright:? *+(?:\(c\)|©|[\[<{]|\d{4}).*|© .*|(?:©|\(c\)) *+\d{4}.*"
_LIST_MARK = r"(?:\d{1,2}|[a-z])[.)][ \t]"
_LINE_PREFIX = rf"\n[^\p{{L}}\p{{N}}\n©(]*+(?:{_COPYRIGHT_LINE}|\(?{_LIST_MARK})"


def normalize_lines(text: Column | str) -> Column:
    """Reduce text to letters and digits in canonical spelling, with a newline before each line."""
    lowered = replace(lower(concat(lit("\n"), or_empty(text))), lit("&"), lit("and"))
    # Remove spaces first so that the second regex has far fewer matches to replace.
    without_spaces = replace(regexp_replace(lowered, _LINE_PREFIX, "\n"), lit(" "))
    alphanumeric = regexp_replace(without_spaces, r"[^a-z\n\p{L}\p{N}]+", "")
    return reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)),
        _SPELLINGS.items(),
        alphanumeric,
    )


def scan_licenses(docs: DataFrame, reference_df: DataFrame | None = None) -> DataFrame:
    """Return one row per document with the known licences matching its full text or any line.

    `reference_df` defaults to `known_licenses` and must have the same columns. The result contains
    the normalized `text_digest`; the `text_license` matching the full text; the `notices`, with
    1-based line numbers; all matched `licenses`; and their most restrictive `terms`.

    Null text is treated as empty, and text without letters or digits never matches. A reference
    text listed under two ids matches both, with the smaller id as `text_license`. Reference rows
    without an id are ignored, and conflicting terms resolve to the most restrictive. Null ids and
    duplicate rows are preserved. Empty input gives empty output. Only id and text are read.
    """
    reference_df = (
        known_licenses(docs.sparkSession) if reference_df is None else reference_df
    )
    variants = reference_df.select(
        "license_id", "terms", _join_lines(normalize_lines("text")).alias("text")
    )
    strictness = array_position(lit(list(TERMS)), col("terms"))
    strictest_terms = max_by("terms", strictness).alias("terms")
    digests = snapshot(
        variants.filter((col("text") != "") & col("license_id").isNotNull())
        .groupBy("license_id", _digest("text"), octet_length("text").alias("bytes"))
        .agg(strictest_terms),
        longest=F.max("bytes"),
    )
    # Line 0 represents the full text. Lines longer than every reference text cannot match.
    line = col("line")
    is_full_text = col("line") == 0
    doc_keys = ("doc_id", "text_digest", "layout")
    candidates = (
        docs.select("doc_id", normalize_lines("text").alias("lines"))
        .select(
            "doc_id",
            sha2(_join_lines(col("lines")), 256).alias("text_digest"),
            xxhash64("lines").alias("layout"),
            split("lines", "\n").alias("lines"),
        )
        .select(*doc_keys, posexplode_outer("lines").alias("line", "unit"))
        .filter(octet_length("unit") <= (digests.totals["longest"] or 0))
        .withColumn(
            "digest", when(is_full_text, col("text_digest")).otherwise(_digest("unit"))
        )
    )
    joined_df = candidates.join(
        broadcast_if_small(digests.rows, digests.count), "digest", "left"
    )
    notice = when(~is_full_text, struct(line, "license_id"))
    summaries = (
        joined_df.filter(is_full_text | col("license_id").isNotNull())
        .groupBy(*doc_keys)
        .agg(
            collect_set(when(is_full_text, col("license_id"))).alias("entire"),
            sort_array(collect_set(notice)).alias("notices"),
            sort_array(collect_set("license_id")).alias("licenses"),
            strictest_terms,
            count_if(is_full_text).alias("lookups"),
        )
    )
    copy_count = (col("lookups") / greatest(size("entire"), lit(1))).cast("int")
    return summaries.withColumn(
        "repeat", explode(array_repeat(lit(0), copy_count))
    ).select(
        "doc_id",
        "text_digest",
        array_min("entire").alias("text_license"),
        "notices",
        "licenses",
        "terms",
    )


def _join_lines(lines: Column) -> Column:
    return replace(lines, lit("\n"))


def _digest(text_col: str) -> Column:
    return sha2(text_col, 256).alias("digest")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the documents table for known licences."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
