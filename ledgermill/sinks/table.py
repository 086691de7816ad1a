"""Common sink interfaces for Parquet and database tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Literal, get_args

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ledgermill.days import DayRange

IfExists = Literal["append", "fail", "replace"]
Bounds = Literal["whole_days", "midnight"]


class TableExists(RuntimeError):
    """Raised when writing to an existing table with `if_exists="fail"`."""


class RowsOutsideRange(ValueError):
    """Raised for rows outside the date range being replaced, which a rerun would duplicate."""


class Table(ABC):
    """A persistent table. Every write is fully materialized before existing rows are removed."""

    @abstractmethod
    def exists(self) -> bool: ...

    @abstractmethod
    def read(self) -> DataFrame: ...

    @abstractmethod
    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""

    @abstractmethod
    def has_load(self, load_id: str) -> bool:
        """Return whether a load with this ID has been committed."""

    def write(
        self, df: DataFrame, if_exists: IfExists = "append", load_id: str | None = None
    ) -> int:
        """Write `df`, matching columns by name, and return the number of rows written.

        A missing table is created from the DataFrame's schema. `load_id` is committed with the
        data, so repeating a write with the same ID is a no-op.
        """
        if if_exists not in get_args(IfExists):
            raise ValueError(
                f"if_exists must be one of {get_args(IfExists)}, got {if_exists!r}"
            )
        if load_id is not None and self.has_load(load_id):
            return 0
        if if_exists == "fail" and self.exists():
            raise TableExists(f"{self} exists already")
        return self._write(df, if_exists == "replace", load_id)

    @abstractmethod
    def _write(self, df: DataFrame, overwrite: bool, load_id: str | None) -> int: ...


class TimeSeriesTable(Table):
    """A table organized by the UTC day of its `time_column`."""

    time_column: str

    @abstractmethod
    def replace_days(self, df: DataFrame, days: DayRange) -> int:
        """Overwrite the date range `days` with `df` and return the number of rows written.

        Days in the range without new rows are cleared. Other days and rows with a null time are
        preserved. If any new row is out of range, raise without modifying the table.
        """

    def delete_days(self, days: DayRange, bounds: Bounds = "whole_days") -> None:
        """Delete the rows in `days`. With 'midnight', stop at 00:00 (inclusive) on the last day."""
        if bounds not in get_args(Bounds):
            raise ValueError(
                f"bounds must be one of {get_args(Bounds)}, got {bounds!r}"
            )
        self._delete_days(
            days, to_midnight=bounds == "midnight" and days.last is not None
        )

    @abstractmethod
    def _delete_days(self, days: DayRange, to_midnight: bool) -> None: ...
