"""Helpers for building tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from ledgermill.files import SharedPath
from ledgermill.session import ROWS_PER_TASK
from ledgermill.sources.schemas import SCHEMAS

Result = DataFrame | pa.Table | Iterable[tuple]

# Force small inputs through the large-input code paths: multi-task partitioning and shuffle joins.
TINY_TASKS = {ROWS_PER_TASK: 7, "spark.sql.autoBroadcastJoinThreshold": -1}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_dataframe(
    spark: SparkSession, schema: str | StructType, rows: Iterable[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write every source table as Parquet. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(rows.pop(name, []), to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    assert not rows, f"unknown tables: {list(rows)}"
    return str(folder)


def read_records(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(result: Result) -> list[tuple]:
    """Return the rows as sorted tuples, comparing floats last to limit the effect of rounding."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    def to_utc(value: Any) -> Any:
        return value.astimezone(UTC) if getattr(value, "tzinfo", None) else value

    return sorted((tuple(map(to_utc, row)) for row in result), key=sort_key)


def assert_rows(actual: Result, expected: Result) -> None:
    """Assert that the rows match, including duplicates, ignoring order and float rounding."""
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    for got, wanted in zip(actual_rows, expected_rows):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the column names, types and rows match the result of running `sql` in DuckDB."""
    expected = run_sql(data_dir, sql)
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    assert_rows(df, expected)


def _values_match(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted


def final_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute `df` and return the total number of shuffle records written."""

    def sum_shuffle_records(step: Any) -> int:
        if step.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(step.executedPlan())
        if step.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(step.plan())
        metric = step.metrics().get("shuffleRecordsWritten")
        children = step.children()
        records_written = metric.get().value() if metric.isDefined() else 0
        return records_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, Any]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def data_files(table_dir: Path) -> set[Path]:
    """Return the Parquet files in a table's partition directories."""
    return set(table_dir.glob("*=*/*.parquet"))


class Stopped(Exception):
    """Raised to simulate a killed process."""


@contextmanager
def stop_at_move(step: int) -> Iterator[None]:
    """Let `step` renames succeed, then raise `Stopped` on the next to simulate a crash."""
    original_move = SharedPath.move_to
    move_counter = count()

    def move_or_fail(source: SharedPath, destination: SharedPath) -> None:
        if next(move_counter) == step:
            raise Stopped
        original_move(source, destination)

    with patch.object(SharedPath, "move_to", move_or_fail):
        yield
