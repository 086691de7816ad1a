"""Tests for the write guarantees and failure recovery of table sinks."""

from contextlib import suppress
from dataclasses import replace
from datetime import timedelta
from itertools import count

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, upper

from ledgermill.days import DayRange
from ledgermill.sinks.folded import MergeOnReadTable
from ledgermill.sinks.parquet import BucketTable, DayTable
from ledgermill.sources.schemas import TIMESTAMP, TEXT, columns
from tests.support import (
    Stopped,
    assert_rows,
    at,
    data_files,
    make_dataframe,
    stop_at_move,
)

SCHEMA = columns(note=TEXT, txn_ts=TIMESTAMP)
DATE_RANGE = DayRange.parse("2023-12-17", "2023-12-18")
OUT_OF_RANGE_ROWS = [
    ("before", at("2023-12-16 23:59:59.999999")),
    ("after", at("2023-12-19")),
    (None, None),
]
LAST_DAY_ROWS = [("late", at("2023-12-18 00:00:00.000001"))]
IN_RANGE_ROWS = [
    ("first", at("2023-12-17")),
    ("midnight", at("2023-12-18")),
    *LAST_DAY_ROWS,
]
NEW_ROWS = [("new", at("2023-12-18 12:00"))] * 2


def test_parquet_files_in_other_partitions_are_unchanged(spark, folder, tmp_path):
    table = DayTable(folder)
    table.write(make_dataframe(spark, SCHEMA, OUT_OF_RANGE_ROWS))
    out_of_range_files = data_files(tmp_path)
    table.write(make_dataframe(spark, SCHEMA, IN_RANGE_ROWS))
    table.replace_partitions(make_dataframe(spark, SCHEMA, NEW_ROWS))
    assert_rows(
        spark.read.parquet(str(folder)).drop("ds"),
        OUT_OF_RANGE_ROWS + IN_RANGE_ROWS[:1] + NEW_ROWS,
    )
    table.delete_days(DATE_RANGE)
    assert data_files(tmp_path) == out_of_range_files


def test_parquet_write_is_atomic_when_interrupted_at_any_step(spark, folder):
    commit_statuses = []
    for step in count():
        table = DayTable(folder / f"stop{step}")
        table.write(make_dataframe(spark, SCHEMA, IN_RANGE_ROWS))
        updated_df = table.read().withColumn("note", upper("note"))
        with suppress(Stopped), stop_at_move(step):
            table.write(updated_df, "replace", "shout")
            break
        commit_statuses.append(table.has_load("shout"))
        expected = [
            (note.upper() if commit_statuses[-1] else note, ts)
            for note, ts in IN_RANGE_ROWS
        ]
        assert_rows(DayTable(table.path).read(), expected)
    assert commit_statuses == [False] + [True] * 7


def test_replace_days_supports_externally_written_table(spark, folder):
    df = make_dataframe(spark, SCHEMA, OUT_OF_RANGE_ROWS[1:2]).withColumn(
        "ds", lit("2023-12-19")
    )
    df.write.partitionBy("ds").parquet(str(folder / "theirs"))
    table = DayTable(folder / "theirs")
    table.replace_days(make_dataframe(spark, SCHEMA, NEW_ROWS), DATE_RANGE)
    assert_rows(table.read(), OUT_OF_RANGE_ROWS[1:2] + NEW_ROWS)


def test_incompatible_partition_layout_is_rejected(spark, folder):
    df = make_dataframe(spark, SCHEMA, NEW_ROWS)
    df.write.parquet(str(folder / "flat"))
    BucketTable(folder / "buckets", ["note"], 4).write(df)
    DayTable(folder / "other", "also").write(df.withColumn("also", col("txn_ts")))
    for name in ("flat", "buckets", "other"):
        with pytest.raises(ValueError, match=name):
            DayTable(folder / name).replace_days(df, DATE_RANGE)
        with pytest.raises(ValueError, match=name):
            DayTable(folder / name).delete_days(DATE_RANGE)


def test_retention_deletes_only_replaced_files_written_by_same_run(spark, folder):
    def read_replaced_notes():
        replaced_df = spark.read.option("recursiveFileLookup", True).parquet(
            f"{folder}/_replaced/*"
        )
        return replaced_df.select("note")

    def make_note_df(text):
        return make_dataframe(spark, SCHEMA, [(text, at("2023-12-17"))])

    DayTable(folder).write(make_note_df("earlier run"))
    hour_retention_table, zero_retention_table = (
        DayTable(folder, retention=timedelta(hours=hours)) for hours in (1, 0)
    )
    for table, text in zip(
        [zero_retention_table] * 2 + [hour_retention_table] * 2,
        ["expired", "theirs", "young", "new"],
    ):
        table.replace_partitions(make_note_df(text))
    assert_rows(read_replaced_notes(), zip(["earlier run", "theirs", "young"]))


def test_row_count_mismatch_leaves_table_unchanged(spark, folder):
    table = DayTable(folder)
    table.write(make_dataframe(spark, SCHEMA, NEW_ROWS))
    with pytest.raises(RuntimeError, match="1 rows were staged"):
        table.replace_partitions(table.read().limit(1), expected_rows=2)
    assert_rows(table.read(), NEW_ROWS)


def test_upsert_appends_deltas_and_compacts_when_they_exceed_base(
    spark, folder, tmp_path
):
    table = MergeOnReadTable(
        folder, lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))
    )

    def upsert(num_keys, load_id):
        return table.upsert(spark.range(num_keys).withColumn("n", lit(1)), load_id)

    upsert(5_000, "first")
    base_files = data_files(tmp_path)
    assert [upsert(3, "small"), upsert(3, "small")] == [
        3,
        0,
    ] and base_files < data_files(tmp_path)
    assert spark.read.parquet(str(folder)).count() == 5_003
    upsert(6_000, "large")
    assert spark.read.parquet(str(folder)).count() == 6_000
    assert_rows(table.read().groupBy("n").count(), [(3, 3), (2, 4_997), (1, 1_000)])
