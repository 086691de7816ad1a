"""Encode texts as token ids, in the little-endian uint32 format that trainers memory-map."""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Sequence
from contextlib import suppress
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ledgermill.llm.batches import release_memory

TOKEN_DTYPE = np.dtype("<u4")

# Latin and Cyrillic letters and common punctuation. Unicode normalisation leaves them unchanged,
# and their categories and case mappings are the same in all Unicode versions.
_STABLE_CHAR_RANGES = ((0x20, 0x7E), (0xA0, 0x17F), (0x400, 0x45F), (0x2010, 0x2027))
STABLE_CHARS = "\t\n\r" + "".join(
    chr(n) for low, high in _STABLE_CHAR_RANGES for n in range(low, high + 1)
)
# Arrow does not treat the no-break space as whitespace, and lowercases dotted capital I to plain i.
_PLAIN_CHARS = STABLE_CHARS.replace("\u00a0", "").replace("\u0130", "")

# Cache capacity. This many words and their token ids take about 35 MB.
_WORDS_REMEMBERED = 1_000_000
_MAX_CACHED_WORD_LENGTH = 32


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


class Encoder:
    """A tokenizer that is broadcast to the executors, so only the driver needs its file."""

    def __init__(self, spark: SparkSession, file: Path) -> None:
        # Workers reuse a broadcast value across tasks, so an encoder cached in it is reused too.
        self._worker = spark.sparkContext.broadcast(
            {"json": file.read_text(encoding="utf-8")}
        )

    def encode(self, text: str) -> bytes:
        """Return the token ids of the whole text, without adding special tokens."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: Sequence[str] | pa.Array) -> list[bytes]:
        """Return each text's token ids. Batches of several MB are far faster than single texts."""
        worker_state = self._worker.value
        if "encode" not in worker_state:
            worker_state["encode"] = _select_encoder(worker_state["json"])
        texts = pa.array(texts, pa.string())
        release_memory()
        ids = worker_state["encode"](texts)
        release_memory()
        return ids


def _select_encoder(tokenizer_json: str) -> Callable[[pa.Array], list[bytes]]:
    """Use the per-word encoder if it matches the tokenizer on a probe text, else the tokenizer."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizers = (json.loads(tokenizer_json)["pre_tokenizer"] or {}).get(
        "pretokenizers", [{}]
    )
    if pattern := pre_tokenizers[0].get("pattern", {}).get("Regex"):
        word_encoder = _WordEncoder(tokenizer, pattern)
        probe = " ".join(f"a{char}{char}B {char}12{char}'s\n" for char in STABLE_CHARS)
        # Arrow rejects patterns with lookahead or lookbehind.
        with suppress(pa.ArrowInvalid):
            if word_encoder.encode(pa.array([probe])) == [
                _encode_with_tokenizer(tokenizer, probe)
            ]:
                return word_encoder.encode
    return lambda texts: [
        _encode_with_tokenizer(tokenizer, text.as_py()) for text in texts
    ]


class _WordEncoder:
    """Encodes each distinct word once, for tokenizers that lowercase and then split by regex.

    The `tokenizers` library spends most of its time tracking offsets through those two steps. For
    words of plain characters, Arrow runs them instead and the model only sees uncached parts.
    """

    def __init__(self, tokenizer: Tokenizer, pattern: str) -> None:
        added_tokens = [
            re.escape(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._pattern = pattern
        self._unusual = "|".join([f"[^{re.escape(_PLAIN_CHARS)}]", *added_tokens])
        pre_tokenize = ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str
        byte_level_map = {ord(char): pre_tokenize(char)[0][0] for char in _PLAIN_CHARS}
        tokenize = tokenizer.model.tokenize

        def encode_part(part: str) -> bytes:
            byte_level_part = part if part.isascii() else part.translate(byte_level_map)
            return _packed([token.id for token in tokenize(byte_level_part)])

        self._parts = _WordCache(encode_part)
        self._unusual_words = _WordCache(partial(_encode_with_tokenizer, tokenizer))

    def encode(self, texts: pa.Array) -> list[bytes]:
        ids = _encode_by_word(texts, self._word_ids)
        release_memory()
        return ids.to_pylist()

    def _word_ids(self, words: pa.Array) -> pa.Array:
        needs_fallback = pc.match_substring_regex(words, self._unusual)
        lowered = pc.utf8_lower(pc.if_else(needs_fallback, "", words))
        split_words = pc.replace_substring_regex(lowered, self._pattern, r"\0 ")
        ids = _encode_by_word(split_words, self._parts.ids)
        fallback_ids = self._unusual_words.ids(words.filter(needs_fallback))
        return pc.replace_with_mask(ids, needs_fallback, fallback_ids)


class _WordCache:
    """A bounded token id cache without eviction. Its arrays use a quarter of a dict's memory."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        self._encode = encode
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def ids(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word. `words` must not contain duplicates."""
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        release_memory()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        is_miss = cache_indices < 0
        new_words = words.filter(is_miss)
        new_ids = pa.array(
            [self._encode(word) for word in new_words.to_pylist()], pa.binary()
        )
        self._remember(new_words, new_ids)
        return pc.replace_with_mask(
            self._ids.take(pa.array(cache_indices, mask=is_miss)), is_miss, new_ids
        )

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        cacheable = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= _MAX_CACHED_WORD_LENGTH
        )
        if len(to_cache := cacheable[: _WORDS_REMEMBERED - len(self._words)]):
            self._words = pa.concat_arrays([self._words, words.take(to_cache)])
            release_memory()
            self._ids = pa.concat_arrays([self._ids, ids.take(to_cache)])


def _encode_by_word(
    texts: pa.Array, encode_words: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Concatenate each text's per-word token ids. `encode_words` gets each distinct word once."""
    offsets, dict_encoded = _dictionary_encode_words(texts)
    release_memory()
    ids = encode_words(dict_encoded.dictionary)
    release_memory()
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, ids.take(dict_encoded.indices)), b""
    )


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, pa.DictionaryArray]:
    """Split on whitespace and return per-text offsets and the dictionary-encoded words."""
    words = pc.ascii_split_whitespace(texts)
    release_memory()
    return words.offsets, words.flatten().dictionary_encode()


def _encode_with_tokenizer(tokenizer: Tokenizer, text: str) -> bytes:
    return _packed(tokenizer.encode(text, add_special_tokens=False).ids)


def _packed(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
