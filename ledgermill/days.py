"""Date ranges of whole UTC days, used to scope every load."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

DAY_COLUMN = "ds"

_DAY_SOURCE_KEY = "day_of"


def parse_day(text: str) -> date:
    """Parse a YYYY-MM-DD date, raising ValueError for any other format."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(f"expected a date written YYYY-MM-DD, got {text!r}")
    return date.fromisoformat(text)


def midnight(day: date) -> datetime:
    """Return the start of the given day in UTC."""
    return datetime.combine(day, time.min, UTC)


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of UTC days from `first` to `last`, open-ended if `last` is None."""

    first: date
    last: date | None = None

    def __post_init__(self) -> None:
        if self.last is not None and self.last < self.first:
            raise ValueError(
                f"the range ends on {self.last}, before its start on {self.first}"
            )

    @classmethod
    def parse(cls, first: str, last: str | None = None) -> DayRange:
        return cls(parse_day(first), None if last is None else parse_day(last))

    @property
    def start(self) -> datetime:
        """The inclusive start timestamp."""
        return midnight(self.first)

    @property
    def stop(self) -> datetime | None:
        """The exclusive end timestamp, or None if the range is unbounded."""
        if self.last in (None, date.max):
            return None
        return midnight(self.last + timedelta(days=1))

    @property
    def label(self) -> str:
        """The range formatted for use in a directory name."""
        return f"from_{self.first}" + (f"_to_{self.last}" if self.last else "")

    @classmethod
    def of_label(cls, label: str) -> DayRange | None:
        """Parse a range label, returning None if it does not match the label format."""
        match = re.fullmatch(r"from_([0-9-]{10})(?:_to_([0-9-]{10}))?", label)
        return match and cls.parse(*match.groups())

    def overlaps(self, other: DayRange) -> bool:
        return self.first in other or other.first in self

    def __contains__(self, day: date | None) -> bool:
        return day is not None and self.first <= day <= (self.last or date.max)

    def holds(self, timestamp: Column) -> Column:
        """Build a timestamp range predicate from plain comparisons that support pushdown."""
        start_filter = timestamp >= lit(self.start)
        return (
            start_filter
            if self.stop is None
            else start_filter & (timestamp < lit(self.stop))
        )

    def holds_day(self, day: Column) -> Column:
        """Build a predicate that checks whether a date is in the range."""
        return day.between(lit(self.first), lit(self.last or date.max))


def with_day_source(df: DataFrame, time_column: str) -> DataFrame:
    """Record in the column metadata that `ds` is the UTC date of `time_column`."""
    return df.withMetadata(DAY_COLUMN, {_DAY_SOURCE_KEY: time_column})


def filter_by_day_range(
    df: DataFrame, time_column: str, days: DayRange | None
) -> DataFrame:
    """Return the rows whose `time_column` falls within `days`, or all rows if `days` is None.

    Partitions are pruned only if the metadata marks `ds` as derived from `time_column`. Any other
    `ds`, such as the ingestion date, does not identify which partitions contain matching rows.
    """
    if days is None:
        return df
    if (
        DAY_COLUMN in df.columns
        and df.schema[DAY_COLUMN].metadata.get(_DAY_SOURCE_KEY) == time_column
    ):
        df = df.filter(days.holds_day(col(DAY_COLUMN)))
    return df.filter(days.holds(col(time_column)))
