"""Read, validate and write Zstandard-compressed web archives (WARC).

I/O goes through Spark's built-in reader and writer, so any storage that Spark supports works and
task retries leave no duplicate output. That reader loads whole files, so large archives are instead
split at frame boundaries, and the splits are streamed by parallel tasks.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    format_string,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    trim,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ledgermill.files import SharedPath
from ledgermill.llm.batches import to_record_batches, iter_rows
from ledgermill.llm.corpus import or_empty, read_table
from ledgermill.llm.warc_frames import (
    CorruptArchiveError,
    FileBytes,
    Record,
    build_archives,
    read_archive,
    split_archive,
)
from ledgermill.operators.joins import broadcast_if_small, lookup
from ledgermill.scratch import create_scratch_folder, snapshot

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_RECORDS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_SPLITS_SCHEMA = pa.schema(
    {"path": pa.string(), "uri": pa.string(), "start": pa.int64(), "stop": pa.int64()}
)


def read_records(
    folder: SharedPath,
    *,
    strict: bool = False,
    max_record_bytes: int = 2**30,
    split_bytes: int = 2**27,
) -> DataFrame:
    """Read archives recursively into one row per record with its location, `headers` and `payload`.

    Corrupt frames, frames that would decompress beyond `max_record_bytes`, and records with invalid
    headers, length or digests produce a row with `error` set, or fail the job if `strict` is true.
    Header names are lowercased. Empty files and folders produce no rows.

    Archives larger than `split_bytes` are read in splits of about that size through Arrow's file
    systems. For storage that only Spark supports, raise it, up to Spark's limit of 2 GB per file.
    """

    def decode_sources(
        sources: DataFrame, read_fn: Callable[..., Iterator[Record]]
    ) -> DataFrame:
        def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
            for path, *read_args in iter_rows(batches):
                for record in read_fn(*read_args):
                    if strict and record.error:
                        raise CorruptArchiveError(
                            f"{path}, byte {record.offset}: {record.error}"
                        )
                    yield path, *record

        def decode_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return to_record_batches(
                iter_records(batches),
                _RECORDS_SCHEMA,
                lambda row: 1_024 + len(row[3] or b""),
            )

        return sources.mapInArrow(decode_partition, from_arrow_schema(_RECORDS_SCHEMA))

    def read_whole_file(content: bytes) -> Iterator[Record]:
        return read_archive(content, max_record_bytes)

    def read_split(uri: str, start: int, stop: int) -> Iterator[Record]:
        with _open_file(uri) as data:
            yield from read_archive(data, max_record_bytes, start, stop)

    reader = folder.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(folder.pattern)
    is_large = col("length") > split_bytes
    small_file_records = decode_sources(
        files.where(~is_large).select("path", "content"), read_whole_file
    )
    (large_file_bytes,) = files.where(is_large).agg(F.sum("length")).first()
    if not large_file_bytes:
        return small_file_records
    splits = _plan_splits(files.where(is_large), split_bytes, max_record_bytes)
    num_partitions = math.ceil(large_file_bytes / split_bytes)
    return small_file_records.unionByName(
        decode_sources(splits.repartition(num_partitions), read_split)
    )


def _plan_splits(
    files: DataFrame, split_bytes: int, max_record_bytes: int
) -> DataFrame:
    """Compute each file's split offsets. Only the offsets are shuffled, not the file contents."""

    def iter_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for path, uri in iter_rows(batches):
            with _open_file(uri) as data:
                for start, stop in split_archive(data, split_bytes, max_record_bytes):
                    yield path, uri, start, stop

    def split_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_record_batches(
            iter_splits(batches), _SPLITS_SCHEMA, lambda row: len(row[0]) + len(row[1])
        )

    file_paths = files.select("path", "_metadata.file_path")
    return file_paths.mapInArrow(split_files, from_arrow_schema(_SPLITS_SCHEMA))


@contextmanager
def _open_file(uri: str) -> Iterator[FileBytes]:
    filesystem, path = FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))
    with filesystem.open_input_file(path) as file:
        yield FileBytes(file)


def write_pages(
    pages: DataFrame,
    folder: SharedPath,
    fetched_at: datetime,
    *,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 2**26,
) -> None:
    """Write one WARC record per page to a new folder, using Spark's default file names.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the smallest `page_id` is
    stored as a response record, and the others as revisit records that refer to it.

    Null html becomes an empty payload, a missing url becomes `about:blank`, and line breaks in a
    url are percent-encoded. Null ids sort last and get no `Page-ID` header. Rows that tie for the
    smallest id are all responses. Empty input produces no archive, and other columns are ignored.
    """
    payloads = pages.select(
        "page_id", "url", or_empty("html").alias("payload")
    ).withColumn("digest", sha2("payload", 256))
    duplicates = snapshot(
        payloads.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), count("*").alias("pages"))
        .where(col("pages") > 1)
    )

    def compress_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for archive in build_archives(
            (record for (record,) in iter_rows(batches)), archive_bytes
        ):
            yield pa.record_batch({"archive": [archive]})

    (
        payloads.join(
            broadcast_if_small(duplicates.rows, duplicates.count), "digest", "left"
        )
        .select(_format_record(fetched_at).cast("binary").alias("record"))
        .mapInArrow(compress_partition, "archive binary")
        .select(col("archive").cast("string"))
        .write.options(maxRecordsPerFile=1, lineSep="\n", compression="none")
        .text(str(folder))
    )
    duplicates.discard()


def _format_record(fetched_at: datetime) -> Column:
    page_id = col("page_id")
    first_id = col("first_id")
    is_revisit = first_id.isNotNull() & ~page_id.eqNullSafe(first_id)
    http_head = format_string(_HTTP_HEAD, octet_length("payload"))
    body = when(is_revisit, "").otherwise(col("payload"))
    url = trim("url")
    for character, escape in (("\r", "%0D"), ("\n", "%0A")):
        url = replace(url, lit(character), lit(escape))
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": lit(f"{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": when(url != "", url).otherwise("about:blank"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(first_id)),
        "Page-ID": page_id,
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_head) + octet_length(body),
    }
    lines = [
        concat(lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    ]
    blank = lit("")
    return concat_ws(
        "\r\n", lit("WARC/1.1"), *lines, blank, concat(http_head, body), blank, blank
    )


def _record_id(page_id: Column) -> Column:
    """Derive a UUID from the page id and payload digest, so a revisit can refer to its response."""
    id_hash = md5(concat_ws(" ", page_id.cast("string"), "digest"))
    return regexp_replace(
        id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Return each archived page's payload size and digest, resolving revisits to their responses.

    Both are null for a revisit whose response is missing from `records`.
    """
    headers = col("headers")
    is_revisit = headers["warc-type"] == "revisit"
    entries = snapshot(
        records.where(headers["warc-type"].isin("response", "revisit")).select(
            headers["page-id"].try_cast("long").alias("page_id"),
            headers["warc-type"].alias("record_type"),
            when(is_revisit, headers["warc-refers-to"])
            .otherwise(headers["warc-record-id"])
            .alias("stored_as"),
            octet_length("payload").cast("long").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
        )
    ).rows
    responses = entries.where(col("record_type") == "response")
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = entries.where(col("record_type") == "revisit")
    resolved = lookup(
        revisits.select("page_id", "record_type", "stored_as"), originals, "stored_as"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages to a scratch folder, read them back and return the page index."""
    folder = create_scratch_folder(spark, "archives") / "pages"
    write_pages(read_table(spark, data_dir, "pages"), folder, datetime.now(UTC))
    return build_page_index(read_records(folder, strict=True))
