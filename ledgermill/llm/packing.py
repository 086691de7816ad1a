"""Online, bounded-space packing of documents into training sequences.

Each task tokenises its partition and keeps a bounded number of windows open. A piece is assigned
to the best-fitting window. If none fits and the limit is reached, the fullest window is emitted.
See Csirik and Johnson, "Bounded space on-line bin packing: best is better than first" (2001).

Only the windows still open at the end of a task are shuffled, to be merged across tasks.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from operator import attrgetter
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    crc32,
    inline,
    pmod,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgermill.llm.batches import (
    to_record_batches,
    chunk_by_size,
    release_memory,
    iter_rows,
)
from ledgermill.llm.corpus import LOW_RESOURCE_CONF, or_empty, read_table
from ledgermill.llm.tokens import TOKEN_DTYPE, Encoder, tokenizer_file
from ledgermill.scratch import snapshot
from ledgermill.session import tuned

_CHUNK_BYTES = 2**23
# Estimated size of a row, excluding its text.
_ROW_OVERHEAD_BYTES = 100
_WINDOWS_PER_MERGE = 512
_SEQUENCES_PER_TASK = 2**32


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset `start`."""

    doc_id: Any
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        tail = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), tail


@dataclass
class Window:
    """A buffer for one training sequence. `room` is its remaining capacity in tokens."""

    room: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> Window:
        # Copy the slice so it does not keep the whole document's array in memory.
        self.pieces.append(piece._replace(ids=piece.ids.copy()))
        self.room -= len(piece.ids)
        return self


@dataclass
class Packer:
    """A best-fit packer that keeps at most `max_open` windows in `open`, sorted fullest first."""

    length: int
    max_open: int
    max_padding: int
    open: list[Window] = field(default_factory=list)

    def pack(self, pieces: Iterable[Piece]) -> Iterator[Window]:
        """Pack the pieces in order, yielding each window as it is closed."""
        by_room = attrgetter("room")
        for piece in pieces:
            while len(piece.ids) > self.length:
                head, piece = piece.cut(self.length)
                yield Window(self.length).add(head)
            if len(self.open) == self.max_open and len(piece.ids) > self.open[-1].room:
                fullest = self.open.pop(0)
                if fullest.room > self.max_padding:
                    head, piece = piece.cut(fullest.room)
                    fullest.add(head)
                yield fullest
            best_fit = bisect_left(self.open, len(piece.ids), key=by_room)
            window = (
                self.open.pop(best_fit)
                if best_fit < len(self.open)
                else Window(self.length)
            )
            if window.add(piece).room:
                insort(self.open, window, key=by_room)
            else:
                yield window


def merge_leftovers(
    pieces: Iterable[Piece], length: int, max_padding: int
) -> Iterator[Window]:
    """Repack a bounded number of pieces so that at most one window exceeds `max_padding`.

    The first pass uses best-fit decreasing. Windows that remain underfilled are then concatenated,
    splitting their pieces as needed.
    """
    longest_first = sorted(pieces, key=lambda piece: -len(piece.ids))
    packer = Packer(length, len(longest_first), max_padding)
    compactor = Packer(length, 1, max_padding)
    yield from packer.pack(longest_first)
    for window in packer.open:
        yield from (
            [window] if window.room <= max_padding else compactor.pack(window.pieces)
        )
    yield from compactor.open


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: Path,
    *,
    end_id: int,
    length: int = 2_048,
    open_windows: int = 64,
    max_padding: int = 16,
) -> DataFrame:
    """Return one row per sequence, with its `sequence_id`, unpadded `tokens` and `pieces`.

    Each document is encoded as its token ids followed by `end_id`. It is split if it exceeds
    `length`, or if a window would otherwise be emitted with more than `max_padding` unused tokens;
    set that to `length` to keep documents that fit intact. Sequence ids are unique but not
    consecutive. The result is materialised eagerly, so repeated reads return the same sequences.

    Null or empty text encodes to `end_id` alone. Null ids pass through, and duplicate rows are
    packed separately. Best-fit ties go to the window that was filled first. Empty input produces
    no sequences, and only the `doc_id` and `text` columns are read.
    """
    if min(length, open_windows) < 1:
        raise ValueError("the length and the number of open windows must be positive")
    encoder = Encoder(docs.sparkSession, tokenizer_path)
    end_bytes = np.array(end_id, TOKEN_DTYPE).tobytes()
    schema = StructType.fromDDL(
        "sequence_id long, tokens binary, pieces array<struct<doc_id: "
        f"{docs.schema['doc_id'].dataType.simpleString()}, "
        "start: long, length: long, doc_tokens: long, offset: long>>, is_open boolean"
    )
    arrow_schema = to_arrow_schema(schema)

    def encode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        for chunk in chunk_by_size(batches, _estimate_batch_bytes, _CHUNK_BYTES):
            doc_ids, texts = map(
                pa.concat_arrays, zip(*(batch.columns for batch in chunk))
            )
            chunk.clear()
            for doc_id, encoded in zip(doc_ids.to_pylist(), encoder.encode_all(texts)):
                ids = np.frombuffer(encoded + end_bytes, TOKEN_DTYPE)
                yield Piece(doc_id, 0, len(ids), ids)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(length, open_windows, max_padding)
        sequence_ids = _sequence_ids(merged=False)
        yield from _serialize_windows(
            packer.pack(encode_documents(batches)),
            sequence_ids,
            arrow_schema,
            is_open=False,
        )
        yield from _serialize_windows(
            packer.open, sequence_ids, arrow_schema, is_open=True
        )
        release_memory()

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = merge_leftovers(_deserialize_pieces(batches), length, max_padding)
        yield from _serialize_windows(
            windows, _sequence_ids(merged=True), arrow_schema, is_open=False
        )

    texts = docs.select("doc_id", or_empty("text").alias("text"))
    with tuned(docs.sparkSession, LOW_RESOURCE_CONF):
        packed = snapshot(
            texts.mapInArrow(pack_partition, schema), leftovers=count_if("is_open")
        )
    num_partitions = max(1, math.ceil(packed.totals["leftovers"] / _WINDOWS_PER_MERGE))
    merged = snapshot(
        packed.rows.where("is_open")
        .repartitionById(
            num_partitions, pmod(xxhash64("sequence_id"), num_partitions).cast("int")
        )
        .sortWithinPartitions("sequence_id")
        .select("tokens", "pieces")
        .mapInArrow(merge_partition, schema)
    )
    return packed.rows.where(~col("is_open")).unionByName(merged.rows).drop("is_open")


def _estimate_batch_bytes(batch: pa.RecordBatch) -> int:
    return batch.nbytes + _ROW_OVERHEAD_BYTES * len(batch)


def _sequence_ids(merged: bool) -> Iterator[int]:
    first_id = (2 * TaskContext.get().partitionId() + merged) * _SEQUENCES_PER_TASK
    return iter(range(first_id, first_id + _SEQUENCES_PER_TASK))


def _serialize_windows(
    windows: Iterable[Window],
    sequence_ids: Iterator[int],
    schema: pa.Schema,
    is_open: bool,
) -> Iterator[pa.RecordBatch]:
    def to_row(window: Window) -> tuple:
        pieces, offset = [], 0
        for doc_id, start, doc_tokens, ids in window.pieces:
            pieces.append((doc_id, start, len(ids), doc_tokens, offset))
            offset += len(ids)
        return (
            next(sequence_ids),
            b"".join(piece.ids for piece in window.pieces),
            pieces,
            is_open,
        )

    return to_record_batches(map(to_row, windows), schema, lambda row: len(row[1]))


def _deserialize_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
    for tokens, pieces in iter_rows(batches):
        for piece in pieces:
            ids = np.frombuffer(tokens, TOKEN_DTYPE)[piece["offset"] :][
                : piece["length"]
            ]
            yield Piece(piece["doc_id"], piece["start"], piece["doc_tokens"], ids)


def build_piece_index(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its position, its stored token `ids` and their checksum."""
    byte_offset, byte_length = (
        TOKEN_DTYPE.itemsize * col(name).cast("int") for name in ("offset", "length")
    )
    ids = substring("tokens", byte_offset + 1, byte_length)
    return sequences.select("sequence_id", "tokens", inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        crc32(ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        ids.alias("ids"),
    )


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Build sequences of up to 2,048 word-level BPE tokens, with end-of-document token id 1."""
    return pack_sequences(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents table and return each piece's position in the training sequences."""
    return build_piece_index(
        build_training_sequences(read_table(spark, data_dir, "documents"))
    ).drop("ids")
