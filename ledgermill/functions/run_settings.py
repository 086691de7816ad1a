"""Deserialization of scheduler run settings, which are stored as pickled dictionaries.

The input is untrusted. Referenced globals are never imported or called, and no input fails the job.
"""

from __future__ import annotations

import io
import json
import math
import pickle
import pickletools
import re
from collections.abc import Callable, Sequence
from decimal import Decimal
from itertools import pairwise
from typing import Any, NoReturn

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, when

# Shared references let a small pickle expand to an arbitrarily large value. Cap its growth during
# serialization at this many characters, counting each item, key or value as _ITEM_SIZE.
_MAX_GROWTH = 64 * 1024 * 1024
_ITEM_SIZE = 64
# Rewrite tuple opcodes to build empty tuples. Drop frames, as the rewrite changes their lengths.
_REPLACED_OPCODES = {
    "TUPLE": pickle.POP_MARK + pickle.EMPTY_TUPLE,
    **{f"TUPLE{size}": pickle.POP * size + pickle.EMPTY_TUPLE for size in (1, 2, 3)},
    "FRAME": b"",
}
# A lone surrogate is valid in a Python string but cannot be encoded as UTF-8.
_LONE_SURROGATE = re.compile(r"[\ud800-\udfff]")
_SCALAR_ENCODER = json.JSONEncoder(ensure_ascii=False)


class _PlainDataUnpickler(pickle.Unpickler):
    def find_class(self, module: str, name: str) -> NoReturn:
        raise pickle.UnpicklingError(f"the settings name {module}.{name}")


class _RawJson(str):
    """A serialized JSON fragment that is emitted verbatim."""


def _sanitize_pickle(data: bytes) -> bytes:
    """Rewrite or reject opcodes that could exhaust memory, stack or CPU time during unpickling.

    Hashing a nested tuple can exhaust the latter two. Tuples are not JSON values, so their
    contents can be discarded.
    """
    parts = []
    for (opcode, argument, start), (_, _, end) in pairwise(pickletools.genops(data)):
        if (opcode.name.endswith("PUT") and argument > len(data) + 255) or (
            opcode.name == "FRAME" and end + argument > len(data)
        ):
            raise pickle.UnpicklingError(
                "the settings ask for more than their size accounts for"
            )
        parts.append(_REPLACED_OPCODES.get(opcode.name, data[start:end]))
    return b"".join(parts) + pickle.STOP


def load_settings(data: bytes | None) -> dict | None:
    """Unpickle the settings, returning None if they are missing, corrupt, unsafe or not a dict."""
    if not data:
        return None
    try:
        value = _PlainDataUnpickler(io.BytesIO(_sanitize_pickle(data))).load()
    except Exception:
        # Corrupt pickles can raise almost any exception type; treat them all as invalid input.
        return None
    return value if isinstance(value, dict) else None


def compact_json(value: Any, pickled_size: int) -> str | None:
    """Serialize a value as compact JSON with sorted keys, or return None if it is not serializable.

    Unlike `json.dumps`, this has no limit on nesting depth or integer length.
    """
    size_budget = _MAX_GROWTH + _ITEM_SIZE * pickled_size
    fragments = []
    stack = [value]
    while stack:
        item = stack.pop()
        if isinstance(item, _RawJson):
            fragments.append(item)
        elif (parts := _expand_json_value(item)) is None:
            return None
        else:
            stack += reversed(parts)
            size_budget -= (
                _ITEM_SIZE * len(item)
                if isinstance(item, (dict, list))
                else len(parts[0])
            )
            if size_budget < 0:
                return None
    text = "".join(fragments)
    return None if _LONE_SURROGATE.search(text) else text


def _expand_json_value(item: Any) -> list | None:
    """Expand a value into JSON tokens and child values, or return None if it is unsupported."""
    if isinstance(item, dict) and all(isinstance(key, str) for key in item):
        members = [
            (_RawJson(","), key, _RawJson(":"), item[key]) for key in sorted(item)
        ]
        return [
            _RawJson("{"),
            *[part for member in members for part in member][1:],
            _RawJson("}"),
        ]
    if isinstance(item, list):
        return [
            _RawJson("["),
            *[p for child in item for p in (_RawJson(","), child)][1:],
            _RawJson("]"),
        ]
    if type(item) is int:
        return [_RawJson(Decimal(item))]
    if (
        item is None
        or isinstance(item, (bool, str))
        or type(item) is float
        and math.isfinite(item)
    ):
        return [_RawJson(_SCALAR_ENCODER.encode(item))]
    return None


def _decode_in_batches(
    conf: Column, decode: Callable[[bytes], Any], ddl: str, arrow_type: pa.DataType
) -> Column:
    """Apply `decode` in an Arrow UDF, once per distinct value in each batch."""

    def decode_settings(batch: pa.Array) -> pa.Array:
        encoded = batch.dictionary_encode()
        values = pa.array(
            [decode(data) for data in encoded.dictionary.to_pylist()], arrow_type
        )
        return values.take(encoded.indices)

    # Mark the UDF nondeterministic so Spark does not inline it into filters and decode twice.
    return arrow_udf(decode_settings, ddl).asNondeterministic()(conf)


def settings_json(conf: Column) -> Column:
    """Convert the settings to compact JSON, or null if they are not a safe dict of JSON values."""

    def decode(data: bytes) -> str | None:
        settings = load_settings(data)
        return None if settings is None else compact_json(settings, len(data))

    return _decode_in_batches(conf, decode, "string", pa.string())


def settings_status(conf: Column, decoded: Column) -> Column:
    """Return 'absent', 'rejected' or 'ok' from the raw bytes and their `settings_json` result."""
    return (
        when(conf.isNull(), "absent").when(decoded.isNull(), "rejected").otherwise("ok")
    )


def settings_entries(
    conf: Column, keys: Sequence[str], text_only: bool = False
) -> Column:
    """Extract the values of top-level `keys` as an array, with null for missing or null entries.

    Strings are returned unchanged. Other values become compact JSON, or null if `text_only` is set.
    """

    def format_value(value: Any, pickled_size: int) -> str | None:
        as_json = None if value is None else compact_json(value, pickled_size)
        if as_json is not None and isinstance(value, str):
            return value
        return None if text_only else as_json

    def decode(data: bytes) -> list[str | None]:
        settings = load_settings(data) or {}
        return [format_value(settings.get(key), len(data)) for key in keys]

    return _decode_in_batches(conf, decode, "array<string>", pa.list_(pa.string()))
