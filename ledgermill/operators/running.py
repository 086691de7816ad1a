"""Running aggregates and lag/lead values over ordered groups of any size.

A window function sorts each group in one task, which fails when one address or job holds a third of
a table. This module range-partitions rows into slices of roughly equal size, using sampled
boundaries. Windows run within each slice. Groups that span slices then merge in partial aggregates
from their other slices, using a table with at most two rows per boundary.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    from_json,
    get,
    last,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from ledgermill.scratch import snapshot
from ledgermill.session import estimate_task_count

_MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 32
_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class Rows(Enum):
    """The window frame that a measure aggregates over, relative to the current row."""

    SO_FAR = "the earlier rows and the current one"
    BEFORE = "the earlier rows"
    AFTER = "the later rows"

    def window(
        self, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> WindowSpec:
        # Spark evaluates a growing frame in one pass but recomputes a shrinking frame for every
        # row, so reverse the sort order to aggregate over following rows.
        direction = desc if self is Rows.AFTER else asc
        spec = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        return spec.rowsBetween(
            Window.unboundedPreceding, 0 if self is Rows.SO_FAR else -1
        )


@dataclass(frozen=True)
class Measure:
    """A running aggregate. Ignores nulls, and is null if the frame has no non-null values."""

    value: Column
    rows: Rows
    accumulate: Callable[[Column], Column]
    # Aggregates a whole slice to one value, given each row's sort key.
    summarise: Callable[[Column], Column]
    # Merges the result within a slice with the aggregate of the other slices in the frame.
    combine: Callable[[Column, Column], Column]


def total(value: Column, rows: Rows = Rows.SO_FAR) -> Measure:
    """Build a running sum of `value`. Summing a literal 1 gives row numbers."""
    return Measure(
        value, rows, F.sum, lambda _: F.sum(value), lambda a, b: coalesce(a + b, a, b)
    )


def greatest(value: Column, rows: Rows = Rows.SO_FAR) -> Measure:
    """Build a running maximum of `value`."""
    return Measure(value, rows, F.max, lambda _: F.max(value), F.greatest)


def nearest(value: Column, rows: Rows) -> Measure:
    """Build a measure for the nearest non-null value, like `lag` or `lead` ignoring nulls."""
    nearest_by = min_by if rows is Rows.AFTER else max_by
    return Measure(
        value,
        rows,
        lambda column: last(column, ignorenulls=True),
        lambda sort_key: nearest_by(value, when(value.isNotNull(), sort_key)),
        coalesce,
    )


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    rows_per_slice: int | None = None,
    **measures: Measure,
) -> DataFrame:
    """Add a column for each measure, partitioned by `keys` and sorted ascending by `order_by`.

    With no keys, the whole table is one group. Rows that tie on `order_by` stay in one slice, in
    arbitrary order. The input is materialised once, eagerly. There is one slice per
    `rows_per_slice` rows (by default, the rows per task), up to the number of shuffle partitions.
    """
    source = snapshot(rows)
    num_slices = min(
        estimate_task_count(rows.sparkSession, source.count, rows_per_slice),
        _MAX_SLICES,
    )
    if num_slices == 1:
        return source.rows.withColumns(_build_window_columns(keys, order_by, measures))

    group_key = struct(*keys) if keys else lit(0)
    keyed = source.rows.withColumn(
        "_position", struct(group_key.alias("group"), *order_by)
    )
    bounds = _cut_points(keyed, source.count, num_slices)
    sliced = _with_slice_numbers(keyed, [bound["position"] for bound in bounds])
    may_span_slices = xxhash64(group_key).isin(
        *{bound["group_hash"] for bound in bounds}
    )
    partials = _aggregate_other_slices(
        sliced.filter(may_span_slices).withColumn("_group", group_key), measures
    )
    merged_cols = {
        name: measure.combine(col(name), col("_beyond")[name])
        for name, measure in measures.items()
    }
    return (
        sliced.drop("_position")
        .repartitionById(num_slices, "_slice")
        .withColumns(_build_window_columns([*keys, "_slice"], order_by, measures))
        .withColumn("_group", group_key)
        .join(broadcast(partials), ["_group", "_slice"], "left")
        .withColumns(merged_cols)
        .select(*rows.columns, *measures)
    )


def _build_window_columns(
    partition_by: Sequence[str], order_by: Sequence[str], measures: dict[str, Measure]
) -> dict[str, Column]:
    return {
        name: measure.accumulate(measure.value).over(
            measure.rows.window(partition_by, order_by)
        )
        for name, measure in measures.items()
    }


def _cut_points(df: DataFrame, row_count: int, num_slices: int) -> list[Row]:
    """Sample `num_slices - 1` ascending range boundaries that split the rows evenly, as JSON."""
    fraction = min(1.0, num_slices * _SAMPLES_PER_SLICE / row_count)
    sample = df.sample(fraction, seed=0).agg(
        sort_array(collect_list("_position")).alias("sample")
    )

    def get_bound(index: Column) -> Column:
        sort_key = get("sample", (index / num_slices * size("sample")).cast("int"))
        return struct(
            to_json(sort_key, _LOSSLESS_JSON_OPTIONS).alias("position"),
            xxhash64(sort_key["group"]).alias("group_hash"),
        )

    return sample.select(
        transform(sequence(lit(1), lit(num_slices - 1)), get_bound)
    ).first()[0]


def _with_slice_numbers(df: DataFrame, bounds: Sequence[str]) -> DataFrame:
    """Add `_slice`, the number of boundaries at or before the row, using bitwise binary search."""
    bounds_type = ArrayType(df.schema["_position"].dataType)
    df = df.withColumn("_slice", lit(0))
    slice_prefix = col("_slice")
    for bit in reversed(range(len(bounds).bit_length())):
        pivots = ",".join(bounds[2**bit - 1 :: 2 ** (bit + 1)])
        pivot = get(
            from_json(lit(f"[{pivots}]"), bounds_type, _LOSSLESS_JSON_OPTIONS),
            slice_prefix,
        )
        next_bit = when(pivot <= col("_position"), 1).otherwise(0)
        df = df.withColumn("_slice", slice_prefix * 2 + next_bit)
    return df


def _aggregate_other_slices(
    sliced: DataFrame, measures: dict[str, Measure]
) -> DataFrame:
    """For each slice of a group, aggregate each measure over the preceding or following slices."""
    partials = sliced.groupBy("_group", "_slice").agg(
        *[
            measure.summarise(col("_position")).alias(name)
            for name, measure in measures.items()
        ]
    )
    aggregates = []
    for name, measure in measures.items():
        frame = Rows.AFTER if measure.rows is Rows.AFTER else Rows.BEFORE
        window = frame.window(["_group"], ["_slice"])
        aggregates.append(measure.accumulate(col(name)).over(window).alias(name))
    return partials.select("_group", "_slice", struct(*aggregates).alias("_beyond"))
