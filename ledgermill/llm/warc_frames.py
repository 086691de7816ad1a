"""The Zstandard WARC file format: a dictionary in a skippable frame, then one frame per record.

See ISO 28500 (WARC 1.1), the IIPC's "Zstandard Compression for WARC Files", and RFC 8878.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
import zstandard

from ledgermill.llm.batches import chunk_by_size

# Magic numbers for data frames, the sixteen skippable frame types, and the dictionary frame.
_DATA_FRAME_MAGIC = zstandard.FRAME_HEADER
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER = "<II"
_MAX_FRAME_HEADER_BYTES = 18
_DICTIONARY_BYTES = 2**16
_SEARCH_BYTES = 2**12

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_REQUIRED_HEADERS_BY_TYPE = {
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
_DATE_PATTERN = re.compile(
    r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII
)
_BLANK_LINE = b"\r\n\r\n"


class CorruptArchiveError(ValueError):
    """Raised when a frame or record is malformed."""


class Record(NamedTuple):
    """The record parsed from the frame at `offset`, or the error that prevented reading it."""

    offset: int
    headers: dict[str, str] | None = None
    payload: bytes | None = None
    error: str | None = None


class FileBytes:
    """A file view with bytes-style slicing and searching that buffers one window at a time."""

    def __init__(self, file: pa.NativeFile, window_bytes: int = 2**23) -> None:
        self._file = file
        self._size = file.size()
        self._window_bytes = window_bytes
        self._start, self._window = 0, b""

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, part: slice) -> bytes:
        start, stop, _ = part.indices(self._size)
        if start < self._start or stop > self._start + len(self._window):
            self._window = self._file.read_at(
                max(stop - start, self._window_bytes), start
            )
            self._start = start
        return self._window[start - self._start : stop - self._start]

    def find(self, pattern: bytes, start: int) -> int:
        for offset in range(start, self._size, _SEARCH_BYTES):
            if (
                index := self[offset : offset + _SEARCH_BYTES + len(pattern) - 1].find(
                    pattern
                )
            ) >= 0:
                return offset + index
        return -1


Archive = bytes | FileBytes


def build_archives(records: Iterable[bytes], archive_bytes: int) -> Iterator[bytes]:
    """Yield archives of about `archive_bytes`, each with a dictionary trained on its first records.

    Each archive omits its last byte: it ends with the header of a one-byte skippable frame, whose
    content is the line feed that Spark's text writer appends.
    """
    records = iter(records)
    while samples := next(chunk_by_size(records, len, min(archive_bytes, 2**21)), None):
        try:
            dictionary = zstandard.train_dictionary(
                _DICTIONARY_BYTES, samples, k=1_024, d=8
            )
            content = dictionary.as_bytes()
            archive = bytearray(
                struct.pack(_SKIPPABLE_HEADER, _DICTIONARY_FRAME_MAGIC, len(content))
            )
            archive += content
        except zstandard.ZstdError:
            # Too few records to train a dictionary. The format makes it optional, so omit it.
            dictionary, archive = None, bytearray()
        compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
        for count, record in enumerate(chain(samples, records), start=1):
            archive += compressor.compress(record)
            if count >= len(samples) and len(archive) >= archive_bytes:
                break
        yield bytes(
            archive + struct.pack(_SKIPPABLE_HEADER, _SKIPPABLE_MAGIC_RANGE[0], 1)
        )


def read_archive(
    data: Archive, max_record_bytes: int, start: int = 0, stop: int | None = None
) -> Iterator[Record]:
    """Yield every record whose frame begins in the byte range [`start`, `stop`).

    A corrupt frame yields an error record, and reading resumes at the next frame.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = start
    if _read_magic(data, 0) == _DICTIONARY_FRAME_MAGIC:
        try:
            offset = max(offset, _find_frame_end(data, 0, max_record_bytes))
            decompressor = _create_decompressor(data, max_record_bytes)
        except (CorruptArchiveError, zstandard.ZstdError) as error:
            if start == 0:
                yield Record(0, error=str(error))
                offset = offset or _find_next_data_frame(data, 0)
    while offset < (len(data) if stop is None else stop):
        end = None
        try:
            if _read_magic(data, offset) in _SKIPPABLE_MAGIC_RANGE:
                end = _find_frame_end(data, offset, max_record_bytes)
            else:
                content, end = _decode_frame(
                    decompressor, data, offset, max_record_bytes
                )
                yield Record(offset, *_parse_record(content))
        except (CorruptArchiveError, zstandard.ZstdError) as error:
            yield Record(offset, error=str(error))
        offset = end or _find_next_data_frame(data, offset)


def split_archive(
    data: Archive, split_bytes: int, max_record_bytes: int
) -> Iterator[tuple[int, int]]:
    """Yield frame-aligned `(start, stop)` byte ranges without decompressing any frames.

    Searching for the magic number is not enough, since a payload may itself contain frames.
    """
    start = offset = 0
    while offset < len(data):
        if (
            offset - start >= split_bytes
            and data[offset : offset + len(_DATA_FRAME_MAGIC)] == _DATA_FRAME_MAGIC
        ):
            yield start, offset
            start = offset
        try:
            offset = _find_frame_end(data, offset, max_record_bytes)
        except (CorruptArchiveError, zstandard.ZstdError):
            offset = _find_next_data_frame(data, offset)
    yield start, len(data)


def _read_magic(data: Archive, offset: int) -> int:
    return int.from_bytes(data[offset : offset + 4], "little")


def _find_next_data_frame(data: Archive, offset: int) -> int:
    next_offset = data.find(_DATA_FRAME_MAGIC, offset + 1)
    return len(data) if next_offset < 0 else next_offset


def _create_decompressor(data: Archive, max_bytes: int) -> zstandard.ZstdDecompressor:
    content = data[
        struct.calcsize(_SKIPPABLE_HEADER) : _find_frame_end(data, 0, max_bytes)
    ]
    if content.startswith(_DATA_FRAME_MAGIC):
        content, _ = _decode_frame(zstandard.ZstdDecompressor(), content, 0, max_bytes)
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))


def _find_frame_end(data: Archive, start: int, max_bytes: int) -> int:
    """Find the end offset from a skippable frame's size field or a data frame's block headers."""
    if _read_magic(data, start) in _SKIPPABLE_MAGIC_RANGE:
        header_end = start + struct.calcsize(_SKIPPABLE_HEADER)
        end = header_end + int.from_bytes(data[start + 4 : header_end], "little")
        is_last = True
    else:
        header = data[start : start + _MAX_FRAME_HEADER_BYTES]
        checksum_bytes = 4 * zstandard.get_frame_parameters(header).has_checksum
        end = start + zstandard.frame_header_size(header)
        is_last = False
        while not is_last and end < len(data):
            if end - start > 2 * max_bytes:
                raise CorruptArchiveError(f"the frame claims over {max_bytes} bytes")
            block_header = int.from_bytes(data[end : end + 3], "little")
            is_last = block_header & 1
            is_rle = block_header >> 1 & 3 == 1
            size = block_header >> 3
            end += 3 + (1 if is_rle else size)
        end += checksum_bytes
    if not is_last or end > len(data):
        raise CorruptArchiveError("the frame is cut short")
    return end


def _decode_frame(
    decompressor: zstandard.ZstdDecompressor, data: Archive, start: int, max_bytes: int
) -> tuple[bytes, int]:
    """Decompress a data frame and return its content and end offset."""
    size = zstandard.frame_content_size(data[start : start + _MAX_FRAME_HEADER_BYTES])
    if size > max_bytes:
        raise CorruptArchiveError(f"the frame claims {size} bytes")
    end = _find_frame_end(data, start, max_bytes)
    return decompressor.decompress(data[start:end], max_output_size=max_bytes), end


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Validate a record and return its headers (names lowercased) and payload (no HTTP headers)."""
    head, _, rest = record.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in _VERSIONS:
        raise CorruptArchiveError("the record does not start with a known WARC version")
    fields = [line.split(":", 1) for line in lines]
    if any(len(field) < 2 for field in fields):
        raise CorruptArchiveError("a header has no colon")
    headers = {name.lower(): value.strip(" \t") for name, value in fields}
    for name in (
        *_REQUIRED_HEADERS,
        *_REQUIRED_HEADERS_BY_TYPE.get(headers.get("warc-type"), ()),
    ):
        if not headers.get(name):
            raise CorruptArchiveError(f"the header {name} is missing")
    if not _DATE_PATTERN.fullmatch(headers["warc-date"]):
        raise CorruptArchiveError("the header warc-date is no date")

    block = rest.removesuffix(_BLANK_LINE)
    if len(block) == len(rest) or (headers["content-length"].lstrip("0") or "0") != str(
        len(block)
    ):
        raise CorruptArchiveError("the block does not end where content-length says")
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _check_digest(headers, "warc-block-digest", block)
    if headers["warc-type"] != "revisit" and "warc-truncated" not in headers:
        _check_digest(headers, "warc-payload-digest", payload)
    return headers, payload


def _check_digest(headers: dict[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected = headers.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex():
            if expected.rstrip("=") != base64.b32encode(digest).decode().lower().rstrip(
                "="
            ):
                raise CorruptArchiveError(f"the content does not match {name}")
