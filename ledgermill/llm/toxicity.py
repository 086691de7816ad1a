"""Detect toxic passages as the maximal scoring segments of a text's token log-odds.

Training selects the word stems that distinguish toxic documents and estimates their log-odds under
a Dirichlet prior. All other tokens share one slightly negative score, so a segment only extends
while toxic tokens are dense enough. One linear scan finds every maximal segment (Ruzzo and Tompa,
"A linear time algorithm for finding all maximal scoring subsequences", 1999).

In clean text the top segment score follows an extreme-value distribution that depends on the text
length (Karlin and Altschul, 1990 and 1993). This gives each passage an E-value (its expected number
of chance occurrences) and each document a combined surprisal over its passages, which a logistic
calibration curve maps to a score.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    concat,
    crc32,
    desc,
    explode,
    least,
    left,
    lit,
    log,
    posexplode_outer,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from ledgermill.llm.batches import chunk_by_size, iter_rows
from ledgermill.llm.corpus import or_empty, read_table, unpack_row, pack_row
from ledgermill.scratch import snapshot

THRESHOLD = 0.7

_TOKEN_PATTERN = re.compile(r"\w+")
# A stem is a 3 to 12 character prefix of a token, taken after appending this end marker.
_END, _SHORTEST_STEM, _LONGEST_STEM = "$", 3, 12
# Dirichlet pseudocount per stem, split in proportion to the token counts of the two classes.
_PRIOR_TOKENS = 0.5
_MIN_LOG_ODDS = 2.0
_MIN_DRIFT = 0.005

_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
        "expected": pa.float64(),
    }
)
_SCORE_RESULT_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "surprise": pa.float64(),
        "passages": pa.list_(_PASSAGE_TYPE),
    }
)


class Segment(NamedTuple):
    """An inclusive index range, `first` to `last`, with the cumulative sums before and after it."""

    first: int
    last: int
    before: float
    after: float

    @property
    def score(self) -> float:
        return self.after - self.before


def maximal_segments(scores: Sequence[float] | np.ndarray) -> list[Segment]:
    """Return all maximal scoring segments in linear time, using the Ruzzo-Tompa algorithm."""
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    segments: list[Segment] = []
    # For each segment, the index of the nearest earlier one that starts from a lower prefix sum.
    prev_lower: list[int] = []
    for i in np.flatnonzero(np.greater(scores, 0)).tolist():
        current = Segment(i, i, float(prefix_sums[i]), float(prefix_sums[i + 1]))
        j = len(segments) - 1
        while True:
            while j >= 0 and segments[j].before >= current.before:
                j = prev_lower[j]
            if j < 0 or segments[j].after >= current.after:
                break
            current = current._replace(
                first=segments[j].first, before=segments[j].before
            )
            merge_start, j = j, prev_lower[j]
            del segments[merge_start:], prev_lower[merge_start:]
        segments.append(current)
        prev_lower.append(j)
    return segments


def _folded(text: str) -> str:
    # U+0130 is the only letter that expands when lowercased, which would shift passage offsets.
    return text.replace("İ", "I").lower()


@dataclass(frozen=True)
class ToxicityModel:
    """Token log-odds, extreme-value parameters for clean text, and the score calibration curve."""

    stems: Mapping[str, float]
    other_tokens: float
    # A clean text of n tokens is expected to contain `rate * n * exp(-decay * s)` segments above s.
    decay: float = 1.0
    rate: float = 1.0
    slope: float = 0.0
    intercept: float = 0.0

    def finding(self, text: Column | str) -> Column:
        """Return a struct column with the text's `score`, `surprise` and significant `passages`."""
        by_prefix: dict[str, list[tuple[str, float]]] = {}
        for stem, log_odds in self.stems.items():
            by_prefix.setdefault(stem[:_SHORTEST_STEM].rstrip(_END), []).append(
                (stem, log_odds)
            )

        def score_tokens(lowercased: str) -> np.ndarray:
            tokens = _TOKEN_PATTERN.findall(lowercased)
            scores = np.full(len(tokens), self.other_tokens)
            for i, token in enumerate(tokens):
                for stem, log_odds in by_prefix.get(token[:_SHORTEST_STEM], ()):
                    if (token + _END).startswith(stem):
                        scores[i] = log_odds
            return scores

        @arrow_udf(from_arrow_type(_SCORE_RESULT_TYPE))
        def score_texts(texts: pa.Array) -> pa.Array:
            lowercased = (_folded(value.as_py()) for value in texts)
            return pa.array(
                [self._weigh(doc, score_tokens(doc)) for doc in lowercased],
                _SCORE_RESULT_TYPE,
            )

        return score_texts(or_empty(text))

    def _weigh(
        self, lowercased: str, scores: np.ndarray
    ) -> tuple[float, float, list[tuple]]:
        def normalize_score(segment: Segment) -> float:
            return self.decay * segment.score - math.log(
                max(self.rate * len(scores), 1)
            )

        significant = [
            seg for seg in maximal_segments(scores) if normalize_score(seg) > 0
        ]
        spans = (
            [token.span() for token in _TOKEN_PATTERN.finditer(lowercased)]
            if significant
            else []
        )
        passages = [
            (
                spans[seg.first][0],
                spans[seg.last][1],
                seg.score,
                math.exp(-normalize_score(seg)),
            )
            for seg in significant
        ]
        surprisal = _surprisal(sorted(map(normalize_score, significant), reverse=True))
        logit = self.intercept + self.slope * math.log1p(surprisal)
        return (1 + math.tanh(logit / 2)) / 2, surprisal, passages


def _surprisal(normalized_scores: Sequence[float]) -> float:
    """Return the negative log p-value of the sum of the top r segment scores, maximized over r.

    In clean text, the probability of reaching a sum t well above r is approximately
    exp(-t) t^(r-1) / (r! (r-1)!).
    """
    max_surprisal = total = 0.0
    for count, score in enumerate(normalized_scores, start=1):
        total += score
        log_factor = (
            (count - 1) * math.log(total) - math.lgamma(count + 1) - math.lgamma(count)
        )
        max_surprisal = max(max_surprisal, total - max(log_factor, 0.0))
    return max_surprisal


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_labels: int = 40_000,
    max_stems: int = 50_000,
) -> ToxicityModel:
    """Fit a model on the documents in `labels`, where `toxic` is 1 for toxic and 0 for clean.

    Uses at most `max_labels` ids, sampled by hash, and the `max_stems` most significant candidate
    stems. These limits bound the data that is broadcast and collected. Null ids and labels are
    dropped. An id with multiple labels is toxic if any label is, and an id with multiple texts uses
    the lexicographically greatest. If either class has no examples, the model flags nothing.
    """
    sampled_labels = (
        labels.where(col("doc_id").isNotNull() & col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg((F.max("toxic").cast("int") == 1).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
    )
    examples = snapshot(
        docs.select("doc_id", or_empty("text").alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
    )
    model = _fit_log_odds(_deduplicate_toxic_examples(examples.rows), max_stems)
    calibration_data = examples.rows.select(
        model.finding("text")["surprise"], "toxic"
    ).toArrow()
    examples.discard()
    surprisals, toxic = (
        column.to_numpy().astype(float) for column in calibration_data.columns
    )
    if not model.stems:
        base_rate = min((toxic.sum() + 1) / (len(toxic) + 2), 0.5)
        return replace(model, intercept=math.log(base_rate / (1 - base_rate)))
    intercept, slope = _fit_calibration_curve(np.log1p(surprisals), toxic)
    return replace(model, intercept=intercept, slope=slope)


def _deduplicate_toxic_examples(examples: DataFrame, num_hashes: int = 4) -> DataFrame:
    """Drop near-duplicate toxic examples, which would make all of their rare words look toxic.

    Uses MinHash over word trigrams. A match on any one hash counts as a duplicate.
    """
    multipliers = (
        np.random.default_rng(0).integers(2**63, size=(num_hashes, 1), dtype=np.uint64)
        * 2
        + 1
    )

    @arrow_udf("array<long>")
    def compute_minhashes(texts: pa.Array) -> pa.Array:
        def compute_signature(text: str) -> np.ndarray:
            tokens = [*_TOKEN_PATTERN.findall(_folded(text)), "", "", ""]
            trigrams = map(
                " ".join, zip(tokens, tokens[1:], tokens[2 : max(len(tokens) - 3, 3)])
            )
            hashes = np.array(
                [zlib.crc32(trigram.encode()) for trigram in trigrams], np.uint64
            )
            return (hashes * multipliers).min(axis=1).astype(np.int64)

        return pa.array(
            [compute_signature(text.as_py()) for text in texts], pa.list_(pa.int64())
        )

    minhashes = examples.where("toxic").select(
        "doc_id", posexplode_outer(compute_minhashes("text")).alias("mark", "hash")
    )
    min_doc_id = F.min("doc_id").over(Window.partitionBy("mark", "hash"))
    duplicates = minhashes.withColumn("first", min_doc_id).where(
        col("doc_id") != col("first")
    )
    return examples.join(broadcast(duplicates.select("doc_id")), "doc_id", "anti")


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each token's document frequency per class. Repeats within a text add no evidence."""
    for chunk in chunk_by_size(
        iter_rows(batches), lambda row: len(row[0]), limit=2**24
    ):
        counts_by_label = {True: Counter(), False: Counter()}
        for text, is_toxic in chunk:
            counts_by_label[is_toxic].update(set(_TOKEN_PATTERN.findall(_folded(text))))
        for is_toxic, counts in counts_by_label.items():
            yield pa.record_batch(
                {
                    "token": pa.array(list(counts), pa.string()),
                    "is_toxic": pa.repeat(is_toxic, len(counts)),
                    "texts": pa.array(list(counts.values()), pa.int64()),
                }
            )


def _fit_log_odds(examples: DataFrame, max_stems: int) -> ToxicityModel:
    """Fit log-odds for stems overrepresented in toxic texts, correcting for multiple testing."""
    toxic, clean = col("toxic"), col("clean")
    token_counts = snapshot(
        examples.select("text", "toxic")
        .mapInArrow(_count_tokens, "token string, is_toxic boolean, texts long")
        .groupBy(concat("token", lit(_END)).alias("token"))
        .agg(
            F.sum(when(col("is_toxic"), col("texts")).otherwise(0)).alias("toxic"),
            F.sum(when(col("is_toxic"), 0).otherwise(col("texts"))).alias("clean"),
        ),
        toxic=F.sum(toxic),
        clean=F.sum(clean),
    )
    total_toxic = token_counts.totals["toxic"]
    total_clean = token_counts.totals["clean"]
    if not total_toxic or not total_clean:
        token_counts.discard()
        return ToxicityModel({}, -_MIN_DRIFT)

    toxic_prior = total_toxic / (total_toxic + total_clean)
    stem_count = toxic + clean
    toxic_freq = (toxic + _PRIOR_TOKENS * toxic_prior) / total_toxic
    clean_freq = (clean + _PRIOR_TOKENS * (1 - toxic_prior)) / total_clean
    # The null hypothesis is that the stem is independent of the label.
    log_likelihood_ratio = sum(
        when(count > 0, count * log(count / (stem_count * prior))).otherwise(0)
        for count, prior in ((toxic, toxic_prior), (clean, 1 - toxic_prior))
    )
    lengths = sequence(
        lit(_SHORTEST_STEM), least(F.length("token"), lit(_LONGEST_STEM))
    )
    candidates = (
        token_counts.rows.where(F.length("token") >= _SHORTEST_STEM)
        .withColumn("length", explode(lengths))
        .groupBy(left("token", "length").alias("stem"))
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .select(
            "stem",
            (log_likelihood_ratio - math.log(token_counts.count)).alias("gain"),
            toxic_freq.alias("in_toxic"),
            clean_freq.alias("in_clean"),
        )
        .where(col("gain") > 0)
        .where(log(col("in_toxic") / col("in_clean")) > _MIN_LOG_ODDS)
        .orderBy(desc("gain"), "stem")
        .limit(max_stems)
        .collect()
    )
    token_counts.discard()
    selected = _select_stems({row["stem"]: row["gain"] for row in candidates})
    return _model_from_frequencies(
        {row["stem"]: row[2:] for row in candidates if row["stem"] in selected}
    )


def _select_stems(gains: Mapping[str, float]) -> set[str]:
    """Select the prefix-free set of stems with the highest total gain. Ties go to longer stems."""
    # For each prefix, the total gain and stems of the best selection among its longer stems.
    best_by_prefix: dict[str, tuple[float, list[str]]] = {}
    for length in range(_LONGEST_STEM, _SHORTEST_STEM - 1, -1):
        level, best_by_prefix = best_by_prefix, {}
        for stem in sorted(
            {stem for stem in gains if len(stem) == length} | level.keys()
        ):
            gain, selected = level.get(stem, (0.0, []))
            if gains.get(stem, 0.0) > gain:
                gain, selected = gains[stem], [stem]
            sibling_gain, sibling_stems = best_by_prefix.get(stem[:-1], (0.0, []))
            best_by_prefix[stem[:-1]] = sibling_gain + gain, sibling_stems + selected
    return {stem for _, selected in best_by_prefix.values() for stem in selected}


def _model_from_frequencies(
    frequencies: Mapping[str, tuple[float, float]],
) -> ToxicityModel:
    """Build an uncalibrated model from each stem's relative frequency in toxic and clean tokens."""
    if not frequencies:
        return ToxicityModel({}, -_MIN_DRIFT)
    toxic_freq, clean_freq = (
        np.append(column, max(1 - sum(column), _MIN_DRIFT))
        for column in zip(*frequencies.values())
    )
    scores = np.log(toxic_freq / clean_freq)
    scores[-1] = min(scores[-1], -_MIN_DRIFT)
    # Bisect for the decay: the positive root of E[exp(decay * score)] = 1 over clean tokens.
    low, high = 0.0, 8.0
    for _ in range(50):
        decay = (low + high) / 2
        low, high = (
            (decay, high) if clean_freq @ np.exp(decay * scores) < 1 else (low, decay)
        )
    # The rate (Karlin-Altschul K) assumes a steady negative drift with rare positive jumps.
    drift = clean_freq @ scores
    tilted_mean = clean_freq @ (scores * np.exp(decay * scores))
    rate = float(decay * drift**2 / abs(tilted_mean))
    return ToxicityModel(
        dict(zip(frequencies, scores.tolist())), float(scores[-1]), decay, rate
    )


def _fit_calibration_curve(
    raw_scores: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit the intercept and slope of a weakly regularized logistic regression by Newton's method."""
    design = np.column_stack([np.ones_like(raw_scores), raw_scores])
    l2_penalty = 0.1
    weights = np.zeros(2)
    for _ in range(50):
        predicted = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (
            design.T * predicted * (1 - predicted)
        ) @ design + l2_penalty * np.eye(2)
        weights += np.linalg.solve(
            hessian, design.T @ (labels - predicted) - l2_penalty * weights
        )
    # Round so that scores do not depend on the row order of the examples.
    return tuple(np.round(weights, 6).tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 and the toxic `passages` to each document.

    Each passage has zero-based `start` and `end` code point offsets, its `log_odds`, and the
    `expected` number of passages scoring as high in a clean text of that length (always below 1).

    Null or empty text gets no passages and the minimum score. Rows are scored independently, so
    null ids, duplicate rows and empty tables need no special handling. Ties go to the shorter
    segment. Existing `score` and `passages` columns are replaced, and all others pass through.
    """
    scored = docs.select(pack_row(), model.finding("text").alias("found"))
    return unpack_row(scored, score=col("found.score"), passages=col("found.passages"))


def drop_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below the threshold, unchanged."""
    return docs.where(model.finding("text")["score"] < threshold)


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout split. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def train_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a model on the labelled documents in `data_dir`, excluding the holdout split."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and toxic passages."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_model(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "passages",
    )
