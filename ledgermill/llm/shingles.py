"""TF-IDF weights for word shingles, from exact document frequencies.

A corpus has about as many distinct shingles as words, too many to broadcast their frequencies or
join them row by row. Instead, texts are hash-partitioned into blocks of bounded size. Each block
pre-aggregates its shingle counts, which are shuffled in bulk by shingle hash range. Each range sums
the partial counts and returns totals only for shingles that occur in multiple texts. This limits
skew: however common a shingle is, each block emits it at most once.
"""

from __future__ import annotations

import math
import string
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from ledgermill.llm.batches import to_record_batches, iter_rows
from ledgermill.session import shuffle_partitions

HASH = np.dtype("<u8")
COUNT = np.dtype("<i8")
WEIGHT = np.dtype("<f4")

_WORD_HASH_DTYPE = np.dtype("<u4")
_LEAST_BLOCK_BYTES = 2**20
_MOST_BLOCK_BYTES = 2**25
_PUNCTUATION = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)

_WORDS_SCHEMA = pa.schema({"key": pa.binary(), "words": pa.binary()})
_COUNTS_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "range": pa.int64(),
        "shingles": pa.binary(),
        "texts": pa.binary(),
    }
)
_VECTORS_SCHEMA = pa.schema(
    dict.fromkeys(("key", "shingles", "weights"), pa.binary())
    | {"private": pa.float64(), "bands": pa.list_(pa.int64())}
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser: a bijection whose output bits depend on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def shingle_words(text: str) -> list[bytes]:
    """Split text into lowercase words, dropping ASCII punctuation unless no words would remain."""
    lowered = text.lower().encode()
    return lowered.translate(_PUNCTUATION).split() or lowered.split()


def build_shingle_vectors(
    texts: DataFrame,
    num_distinct_texts: int,
    total_bytes: int,
    shingle_size: int,
    min_shared_fraction: float,
    sketch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """Build TF-IDF vectors for distinct texts sharing at least `min_shared_fraction` by weight.

    `texts` has a `text` column and a `key` that identifies each distinct text. A shingle's weight
    is its term frequency times its IDF from `_capped_idf`. Each vector lists the `shingles` shared
    with other texts and their `weights`, and sums the remaining weights in `private`. Its `bands`
    are the result of applying `sketch_fn` to all of the text's shingles and weights.
    """
    target_bytes = total_bytes / (4 * shuffle_partitions(texts.sparkSession))
    block_bytes = min(max(target_bytes, _LEAST_BLOCK_BYTES), _MOST_BLOCK_BYTES)
    num_blocks = max(1, math.ceil(total_bytes / block_bytes))

    def count_block_shingles(block: pa.Table) -> pa.Table:
        text_shingles = [
            _hash_shingles(words, shingle_size)[0]
            for words in _index_words_by_key(block).values()
        ]
        shingles, counts = np.unique(np.concatenate(text_shingles), return_counts=True)
        ranges, starts = np.unique(
            (shingles >> 32) * np.uint64(num_blocks) >> 32, return_index=True
        )
        block_ids = pa.repeat(block["block"][0], len(ranges))
        return pa.table(
            [
                block_ids,
                ranges,
                _split_to_binary(shingles, starts),
                _split_to_binary(counts, starts),
            ],
            schema=_COUNTS_SCHEMA,
        )

    def build_block_vectors(block: pa.Table, global_counts: pa.Table) -> pa.Table:
        global_counts = global_counts.sort_by("range")
        rows = []
        shared_shingles = _concat_from_binary(global_counts["shingles"], HASH)
        shared_freqs = _concat_from_binary(global_counts["texts"], COUNT)
        for key, words in (
            _index_words_by_key(block).items() if len(shared_shingles) else ()
        ):
            shingles, term_freqs = _hash_shingles(words, shingle_size)
            indices = np.searchsorted(shared_shingles[:-1], shingles)
            is_shared = shared_shingles[indices] == shingles
            doc_freqs = np.where(is_shared, shared_freqs[indices], 1)
            weights = (term_freqs * _capped_idf(doc_freqs, num_distinct_texts)).astype(
                WEIGHT
            )
            unshared_weight = weights[~is_shared].sum(dtype=float)
            if unshared_weight <= (1 - min_shared_fraction) * weights.sum(dtype=float):
                vector = (
                    shingles[is_shared].tobytes(),
                    weights[is_shared].tobytes(),
                    unshared_weight,
                )
                rows.append((key, *vector, sketch_fn(shingles, weights)))
        return pa.Table.from_batches(
            to_record_batches(rows, _VECTORS_SCHEMA, lambda row: len(row[1])),
            _VECTORS_SCHEMA,
        )

    by_block = (
        texts.select("key", "text")
        .mapInArrow(_hash_words, from_arrow_schema(_WORDS_SCHEMA))
        .withColumn("block", pmod(xxhash64("key"), num_blocks))
        .groupBy("block")
    )
    global_counts = (
        by_block.applyInArrow(count_block_shingles, from_arrow_schema(_COUNTS_SCHEMA))
        .groupBy("range")
        .applyInArrow(_aggregate_range_counts, from_arrow_schema(_COUNTS_SCHEMA))
    )
    cogrouped = by_block.cogroup(global_counts.groupBy("block"))
    return cogrouped.applyInArrow(
        build_block_vectors, from_arrow_schema(_VECTORS_SCHEMA)
    )


def _capped_idf(doc_freqs: np.ndarray, num_texts: int) -> np.ndarray:
    """Return the smoothed IDF of each shingle in a text, capped at the text's interquartile mean.

    IDF is 1 + ln((1 + num_texts) / (1 + doc_freqs)). Each near-duplicate makes a text's shingles
    more common, while its own edits stay rare. Without the cap, the same edit would gain weight as
    duplicates are added. Unlike the median, the interquartile mean cannot jump between duplicates.
    Shingles found in more than half of the texts are boilerplate and are excluded from the mean.
    """
    idf = 1 + np.log((1 + num_texts) / (1 + doc_freqs))
    if not len(informative_idf := np.sort(idf[2 * doc_freqs <= num_texts])):
        return idf
    trim_count = len(informative_idf) // 4
    return np.minimum(
        idf, informative_idf[trim_count : len(informative_idf) - trim_count].mean()
    )


def _hash_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the words of each text, deduplicating texts by key within the partition."""

    def iter_hashed_rows() -> Iterator[tuple[bytes, bytes]]:
        seen = set()
        for key, text in iter_rows(batches):
            if key not in seen:
                seen.add(key)
                yield key, np.fromiter(
                    map(zlib.crc32, shingle_words(text)), _WORD_HASH_DTYPE
                ).tobytes()

    return to_record_batches(iter_hashed_rows(), _WORDS_SCHEMA, lambda row: len(row[1]))


def _index_words_by_key(block: pa.Table) -> dict[bytes, bytes]:
    return dict(iter_rows(block.select(["key", "words"]).to_batches()))


def _hash_shingles(words: bytes, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's sorted shingle hashes and counts. Short texts are padded to one shingle."""
    hashes = np.frombuffer(
        words.ljust(shingle_size * _WORD_HASH_DTYPE.itemsize, b"\0"), _WORD_HASH_DTYPE
    )
    hashes, num_shingles = mix64(hashes.astype(HASH)), len(hashes) - shingle_size + 1
    combined = np.zeros(num_shingles, HASH)
    for offset in range(shingle_size):
        combined = (
            combined * np.uint64(0x9E3779B97F4A7C15)
            + hashes[offset : offset + num_shingles]
        )
    return np.unique(combined, return_counts=True)


def _aggregate_range_counts(counted: pa.Table) -> pa.Table:
    """Return, per block, the global document frequencies of shingles found in multiple texts."""
    shingles = _concat_from_binary(counted["shingles"], HASH)
    indices = np.unique(shingles, return_inverse=True)[1]
    doc_freqs = np.bincount(
        indices, _concat_from_binary(counted["texts"], COUNT)
    ).astype(COUNT)[indices]
    lengths = pc.binary_length(counted["shingles"]).to_numpy() // HASH.itemsize
    is_shared = doc_freqs > 1
    row_indices, starts = np.unique(
        np.repeat(np.arange(len(counted)), lengths)[is_shared], return_index=True
    )
    key_columns = counted.select(["block", "range"]).take(row_indices).columns
    value_columns = _split_to_binary(shingles[is_shared], starts), _split_to_binary(
        doc_freqs[is_shared], starts
    )
    return pa.table([*key_columns, *value_columns], schema=_COUNTS_SCHEMA)


def _split_to_binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split an array into slices beginning at `starts`, returning one binary value per slice."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _concat_from_binary(slices: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(slices.to_numpy()), dtype)
