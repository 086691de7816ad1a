"""Exact sums of token amounts with up to 78 digits, beyond Spark's decimal precision of 38.

Each amount is split into 26-digit limbs. Limbs are summed independently with the built-in `sum`, so
partial aggregation and window functions work as usual. Carries are propagated once, at the end.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    concat,
    lit,
    lpad,
    pmod,
    regexp_replace,
    struct,
    substring,
    try_add,
    try_multiply,
    when,
)

MAX_DIGITS = 78
LIMB_COUNT = 3

# Limb sums have a precision of 38, enough to add 10^12 maximum-size amounts without overflow.
_LIMB_DIGITS = MAX_DIGITS // LIMB_COUNT
_LIMB_TYPE = "decimal(38,0)"
_BASE = Decimal(10**_LIMB_DIGITS)


def split_into_limbs(digits: Column) -> list[Column]:
    """Split an unsigned integer string into limbs, least significant first."""
    padded = lpad(digits, MAX_DIGITS, "0")
    return [
        substring(padded, index * _LIMB_DIGITS + 1, _LIMB_DIGITS).cast(_LIMB_TYPE)
        for index in reversed(range(LIMB_COUNT))
    ]


def limbs_to_string(limb_sums: Sequence[Column]) -> Column:
    """Combine signed limb sums into a decimal string without leading zeros."""
    low, middle, high = limb_sums
    # Fast path: nearly all totals fit in decimal(38,0) and skip the slower carry propagation.
    fast_path = when(
        high == 0, try_add(try_multiply(middle, lit(_BASE)), low).cast("string")
    )

    total = _propagate_carries(limb_sums)
    negative_total = concat(
        lit("-"), _propagate_carries([0 - limb for limb in limb_sums])
    )
    return coalesce(
        fast_path, when(total.startswith("-"), negative_total).otherwise(total)
    )


def _propagate_carries(limb_sums: Sequence[Column]) -> Column:
    """Return the total as a decimal string. If it is negative, only the leading '-' is valid."""

    def merge_limb(acc: Column, limb: Column) -> Column:
        total = limb + acc["carry"]
        remainder = pmod(total, lit(_BASE))
        digits = concat(
            lpad(remainder.cast("string"), _LIMB_DIGITS, "0"), acc["digits"]
        )
        carry = call_function("div", total - remainder, lit(_BASE))
        return struct(carry.alias("carry"), digits.alias("digits"))

    def format_total(acc: Column) -> Column:
        digits = concat(acc["carry"].cast("string"), acc["digits"])
        return regexp_replace(digits, r"\A0+(?=[0-9])", "")

    initial_value = struct(lit(0).cast("long").alias("carry"), lit("").alias("digits"))
    return aggregate(array(*limb_sums), initial_value, merge_limb, format_total)
