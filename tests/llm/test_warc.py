"""Round-trip tests for WARC archives. The pages and corrupt records are synthetic."""

import base64
import hashlib
import io
import struct
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, spark_partition_id

from ledgermill.catalog import get_reference_sql
from ledgermill.llm.warc import archive_pages, read_records, write_pages
from ledgermill.llm.warc_frames import FileBytes, read_archive, split_archive
from tests.llm.support import prose
from tests.support import assert_matches_sql, assert_rows, at, make_dataframe

PAGE_SCHEMA = "page_id long, url string, html string"
EDGE_CASE_PAGES = [
    (1, None, None),
    (2, " ", ""),
    (3, "http://a.example/\r\nWARC-Type: forged", "\r\n\r\nWARC/1.1\r\n\0雾🜁\r\n\r\n"),
    *[(key, "http://b.example/é", "é" * 50) for key in (9, 4, 4, None, 7)],
    *[(key, "http://c.example", "x" * 99) for key in (10, 11)],
    (None, "http://d.example", prose(1, 300_000)),
]
LIMIT = 10**6


def record(block=b"hello", **overrides):
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:uuid:0>",
        "WARC-Date": "2024-01-02T03:04:05Z",
        "WARC-Target-URI": "http://a.example/",
        "WARC-Block-Digest": f"sha1:{digest}",
        "Content-Length": len(block),
    } | {name.replace("_", "-"): value for name, value in overrides.items()}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return f"WARC/1.0\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def compressed(content, **options):
    return zstandard.ZstdCompressor(write_checksum=True, **options).compress(content)


def skippable_frame(magic, content):
    return struct.pack("<II", magic, len(content)) + content


def read_in_splits(archive, split_bytes=1):
    data = FileBytes(pa.BufferReader(archive), window_bytes=64)
    splits = split_archive(data, split_bytes, LIMIT)
    return [entry for split in splits for entry in read_archive(data, LIMIT, *split)]


@pytest.mark.parametrize("pack_dictionary", [bytes, compressed])
def test_reads_externally_written_archive(pack_dictionary):
    blocks = [b"\0" * 300_000, *(prose(seed).encode() for seed in range(200))]
    records = [record(block, Note="folded\r\n\tline") for block in blocks]
    dictionary = zstandard.train_dictionary(4_096, records[1:])
    frames = [
        compressed(entry, dict_data=dictionary, write_content_size=False)
        for entry in records
    ]
    body = skippable_frame(0x184D2A51, b"an extension").join(frames)
    dictionary_frame = skippable_frame(
        0x184D2A5D, pack_dictionary(dictionary.as_bytes())
    )
    parsed = list(read_archive(dictionary_frame + body, LIMIT))
    assert [entry.payload for entry in parsed] == blocks
    assert (parsed[0].offset, parsed[0].headers["note"]) == (
        len(dictionary_frame),
        "folded line",
    )
    assert all(entry.error for entry in read_archive(body, LIMIT))
    assert read_in_splits(dictionary_frame + body, 2_000) == parsed


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (compressed(record(Content_Length=4)), "content-length"),
        (compressed(record(Content_Length="five")), "content-length"),
        (compressed(record()[:-2]), "content-length"),
        (compressed(record() * 2), "content-length"),
        (compressed(record(WARC_Record_ID=None)), "warc-record-id is missing"),
        (compressed(record(WARC_Type="revisit")), "warc-profile is missing"),
        (compressed(record(WARC_Date="yesterday")), "no date"),
        (compressed(record(Note="a\r\nb")), "no colon"),
        (compressed(record().replace(b"hello", b"jello")), "warc-block-digest"),
        (compressed(record().replace(b"1.0", b"9.9")), "version"),
        (compressed(record(b"\0" * 2 * LIMIT)), "claims"),
        (compressed(record())[:-4] + b"oops", "checksum"),
        (compressed(record())[:30], ""),
        (b"no frame at all", ""),
        (struct.pack("<II", 0x184D2A50, 9_999), "cut short"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_preserves_adjacent_records(damaged, complaint):
    valid_frame = compressed(record())
    first, corrupt, last = read_archive(valid_frame + damaged + valid_frame, LIMIT)
    assert first.payload == last.payload == b"hello"
    assert (
        corrupt.offset == len(valid_frame)
        and corrupt.payload is None
        and complaint in corrupt.error
    )
    assert read_in_splits(valid_frame + damaged + valid_frame) == [first, corrupt, last]


def test_reports_truncation_at_any_offset_within_frame():
    valid_frame = compressed(record())
    for length in range(1, len(valid_frame)):
        first, truncated = read_archive(valid_frame + valid_frame[:length], LIMIT)
        assert truncated.error and not first.error


@pytest.mark.parametrize(
    "opening",
    [
        struct.pack("<II", 0x184D2A5D, 9_999),
        skippable_frame(0x184D2A5D, compressed(b"x")[:-1]),
    ],
)
def test_reports_corrupt_dictionary_once(opening):
    parsed = read_in_splits(opening + compressed(record()) * 2)
    assert [entry.payload for entry in parsed] == [None, b"hello", b"hello"]


def test_does_not_split_on_archive_nested_in_payload():
    random_bytes = Random(0).randbytes
    block = (
        random_bytes(50_000)
        + compressed(record(random_bytes(500)))
        + random_bytes(50_000)
    )
    outer_frame = compressed(record(block), level=-5)
    assert outer_frame.count(zstandard.FRAME_HEADER) == 2
    assert [entry.payload for entry in read_in_splits(outer_frame * 3)] == [block] * 3


def test_parallel_split_read_matches_whole_file_read(folder, tmp_path):
    records = [record(prose(seed).encode()) for seed in range(200)]
    dictionary = zstandard.train_dictionary(4_096, records)
    frames = [compressed(entry, dict_data=dictionary) for entry in records]
    large_archive = (
        skippable_frame(0x184D2A5D, dictionary.as_bytes())
        + b"".join(frames)
        + b"junk" * 3_000
    )
    (tmp_path / "large [a+b] 100%.warc.zst").write_bytes(large_archive + frames[0])
    (tmp_path / "small.warc.zst").write_bytes(compressed(record()))
    unsplit_df = read_records(folder)
    split_df = read_records(folder, split_bytes=10_000)
    assert (
        split_df.sort("archive", "offset").collect()
        == unsplit_df.sort("archive", "offset").collect()
    )
    partition_sizes = [
        size for _, size in split_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 203 and max(partition_sizes) < 60


def test_reads_archive_larger_than_spark_binary_limit(folder, tmp_path):
    valid_frame = compressed(record())
    hole_size = 3 * 2**30
    with open(tmp_path / "sparse.warc.zst", "wb") as file:
        file.write(valid_frame + struct.pack("<II", 0x184D2A50, hole_size))
        last_offset = file.seek(hole_size, io.SEEK_CUR)
        file.write(valid_frame)
    records_df = read_records(folder, strict=True).select("offset", "payload")
    assert_rows(records_df, [(0, b"hello"), (last_offset, b"hello")])


def test_written_archives_round_trip_and_decode_with_standard_zstd(
    spark, folder, tmp_path
):
    pages = [
        (n, f"http://a.example/{n}", f"<p>\0雾 {prose(n)}</p>") for n in range(900)
    ]
    pages_df = make_dataframe(spark, PAGE_SCHEMA, pages).coalesce(1)
    write_pages(
        pages_df, folder / "warc", at("2024-01-02 03:04:05"), archive_bytes=150_000
    )
    records_df = read_records(folder / "warc", strict=True)
    expected = [(url, html.encode()) for _, url, html in pages]
    assert_rows(
        records_df.select(col("headers")["warc-target-uri"], "payload"), expected
    )

    decompressed = []
    for file in (tmp_path / "warc").glob("part-*"):
        magic, size = struct.unpack_from("<II", content := file.read_bytes())
        dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + size])
        decoder = zstandard.ZstdDecompressor(
            dictionary if magic == 0x184D2A5D else None
        )
        decompressed.append(
            decoder.stream_reader(io.BytesIO(content), read_across_frames=True).read()
        )
        assert magic == 0x184D2A5D or decompressed[-1].count(b"WARC/1.1") < 20
    assert (
        len(decompressed) > 1
        and b"".join(decompressed).count(b"WARC-Date: 2024-01-02T03:04:05Z") == 900
    )


def test_corruption_raises_in_strict_mode_and_is_reported_otherwise(folder, tmp_path):
    (tmp_path / "a.warc.zst").write_bytes(compressed(record()) + b"junk")
    assert_rows(read_records(folder).select(col("error").isNull()), [(True,), (False,)])
    with pytest.raises(PySparkException, match="a.warc.zst, byte"):
        read_records(folder, strict=True).collect()


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["odd", "none"])
def test_edge_case_pages_match_reference_sql(spark, tmp_path, tiny_tasks, pages):
    conflicting_columns = dict.fromkeys(
        ("payload", "digest", "first_id", "record"), lit("extra")
    )
    table = (
        make_dataframe(spark, PAGE_SCHEMA, pages)
        .withColumns(conflicting_columns)
        .toArrow()
    )
    pq.write_table(table, tmp_path / "pages.parquet")
    assert_matches_sql(
        archive_pages(spark, str(tmp_path)), tmp_path, get_reference_sql(archive_pages)
    )


def test_sample_dataset_matches_reference_sql(spark, datasets):
    data_dir = datasets["sf0.01"]
    assert_matches_sql(
        archive_pages(spark, data_dir), data_dir, get_reference_sql(archive_pages)
    )
