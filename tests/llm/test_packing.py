"""Tests that sequence packing preserves every document's token IDs with little padding."""

import zlib
from collections import Counter, defaultdict
from random import Random
from unittest.mock import Mock

import numpy as np
import psutil
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgermill.llm import tokens
from ledgermill.llm.packing import (
    Packer,
    Piece,
    merge_leftovers,
    pack_documents,
    pack_sequences,
    build_piece_index,
    build_training_sequences,
)
from ledgermill.llm.tokens import STABLE_CHARS, TOKEN_DTYPE, Encoder, tokenizer_file
from tests.llm.support import EDGE_CASE_ROWS, documents, make_document_rows, prose
from tests.support import read_records, session_settings

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


def make_pieces(lengths):
    return [
        Piece(doc_id, 0, size, np.arange(size, dtype=TOKEN_DTYPE))
        for doc_id, size in enumerate(lengths)
    ]


def reference_token_ids(name, texts):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def test_packer_uses_best_fit_and_evicts_fullest_window():
    packer = Packer(length=10, max_open=2, max_padding=10)
    emitted = list(packer.pack(make_pieces([5, 7, 2, 6, 4, 23])))
    lengths = [
        [len(piece.ids) for piece in window.pieces]
        for window in [*emitted, *packer.open]
    ]
    assert lengths == [[7, 2], [6, 4], [10], [10], [5, 3]]


@settings(max_examples=200)
@given(st.lists(st.integers(1, 70), max_size=60), st.integers(1, 5), st.integers(0, 4))
def test_open_windows_are_bounded_and_at_most_one_exceeds_max_padding(
    lengths, max_open, max_padding
):
    packer, windows = Packer(32, max_open, max_padding), []
    for piece in make_pieces(lengths):
        windows += packer.pack([piece])
        assert len(packer.open) <= max_open
    windows += merge_leftovers(
        [p for window in packer.open for p in window.pieces], 32, max_padding
    )
    paddings = [
        32 - sum(len(piece.ids) for piece in window.pieces) for window in windows
    ]
    assert (
        min(paddings, default=0) >= 0
        and sum(padding > max_padding for padding in paddings) <= 1
    )
    pieces = [piece for window in windows for piece in window.pieces]
    assert all(piece.ids[0] == piece.start for piece in pieces)
    ids = sorted(
        (piece.doc_id, int(token_id)) for piece in pieces for token_id in piece.ids
    )
    assert ids == [
        (doc_id, token_id)
        for doc_id, size in enumerate(lengths)
        for token_id in range(size)
    ]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@settings(max_examples=3)
@given(
    st.lists(
        st.text() | st.text(STABLE_CHARS) | st.text("aΣ'sİ\u0301 \x1c\x85\n1."),
        min_size=80,
    )
)
def test_word_cache_does_not_change_token_ids(spark, name, texts):
    random_text = "".join(Random(len(texts)).choices(STABLE_CHARS, k=20_000))
    texts = [*texts, random_text, "a<|endoftext|> b\nc", "x" * 3_000] * 2
    encoded = map(Encoder(spark, tokenizer_file(name)).encode, texts)
    assert [
        np.frombuffer(buffer, TOKEN_DTYPE).tolist() for buffer in encoded
    ] == reference_token_ids(name, texts)


def test_word_is_encoded_once_per_batch_when_cache_is_full(spark, monkeypatch):
    monkeypatch.setattr(tokens, "_WORDS_REMEMBERED", 10)
    encoder = Encoder(spark, tokenizer_file(WORD_BPE))
    assert encoder.encode("") == b""
    monkeypatch.setattr(tokens, "_packed", packed_spy := Mock(wraps=tokens._packed))
    texts = ["Ledgers, ledgers", " LEDGERS\n", "", "λόγος ledgers,"] * 50
    ids = [
        np.frombuffer(buffer, TOKEN_DTYPE).tolist()
        for buffer in encoder.encode_all(texts)
    ]
    assert ids == reference_token_ids(WORD_BPE, texts)
    assert sum(bool(call.args[0]) for call in packed_spy.call_args_list) <= 3


def test_encoding_releases_working_memory(spark):
    texts = [prose(n, 1_200, vocabulary=200_000) for n in range(1_000)]
    encoder = Encoder(spark, tokenizer_file(WORD_BPE))
    process = psutil.Process()
    encoder.encode_all(texts[:5])
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    rss_before = process.memory_info().rss
    ids = encoder.encode_all(texts)
    retained_bytes = process.memory_info().rss - rss_before - sum(map(len, ids))
    assert retained_bytes < 4 * sum(map(len, texts))
    assert [np.frombuffer(ids[-1], TOKEN_DTYPE).tolist()] == reference_token_ids(
        WORD_BPE, texts[-1:]
    )


def sequence_lengths(pieces, rows):
    """Assert that every token is in exactly one piece and return the sorted sequence lengths."""
    texts = [text or "" for _, text in rows]
    tokenized = [
        (doc_id, [*ids, 1])
        for (doc_id, _), ids in zip(rows, reference_token_ids(WORD_BPE, texts))
    ]
    tokens_by_doc = defaultdict(list)
    coverage_deltas = Counter()
    lengths = Counter()
    for doc_id, token_ids in tokenized:
        tokens_by_doc[doc_id, len(token_ids)].append(np.array(token_ids, TOKEN_DTYPE))
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        span = slice(piece.start, piece.start + piece.length)
        candidates = tokens_by_doc[piece.doc_id, piece.doc_tokens]
        assert piece.ids_crc32 in [
            zlib.crc32(token_ids[span].tobytes()) for token_ids in candidates
        ]
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
        coverage_deltas.update(
            {(piece.doc_id, span.start): 1, (piece.doc_id, span.stop): -1}
        )
    for doc_id, token_ids in tokenized:
        coverage_deltas.update({(doc_id, 0): -1, (doc_id, len(token_ids)): 1})
    assert not any(coverage_deltas.values()) and max(lengths.values()) <= 2_048
    return sorted(lengths.values())


def test_packs_sample_dataset_with_little_padding(spark, datasets):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_records(datasets["sf0.01"], "documents")
    ]
    lengths = sequence_lengths(
        pack_documents(spark, datasets["sf0.01"]).collect(), rows
    )
    assert sum(lengths) > 0.995 * 2_048 * len(lengths)


def test_packs_edge_case_rows_across_partitions(spark):
    rows = [*EDGE_CASE_ROWS, *[(100 + n, prose(n, 230), None) for n in range(30)]]
    pieces = build_piece_index(
        build_training_sequences(documents(spark, rows).repartition(12))
    ).collect()
    assert sequence_lengths(pieces, [row[:2] for row in rows])[1] >= 2_048 - 16


def test_ids_stay_aligned_with_texts_across_arrow_batches(spark):
    rows = [*EDGE_CASE_ROWS, *[(100 + n, prose(n, 10 + n), None) for n in range(30)]]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        pieces = build_piece_index(
            build_training_sequences(documents(spark, rows).coalesce(1))
        ).collect()
    assert sequence_lengths(pieces, [row[:2] for row in rows])[1] >= 2_048 - 16


def test_documents_that_fit_are_not_split_when_padding_is_unlimited(spark):
    docs = documents(spark, make_document_rows(prose(n, 5 + n) for n in range(30)))
    options = {"end_id": 50_256, "length": 128, "open_windows": 2, "max_padding": 128}
    pieces = build_piece_index(
        pack_sequences(docs, tokenizer_file(BYTE_BPE), **options)
    ).collect()
    assert len(pieces) == 30 and all(
        piece.length == piece.doc_tokens for piece in pieces
    )


def test_empty_input_returns_no_sequences(spark):
    assert build_training_sequences(documents(spark, [])).collect() == []
