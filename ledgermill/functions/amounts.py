"""Parsing and validation of amounts stored as strings.

Spark's built-in casts are not sufficient: `double` accepts NaN, Infinity, hex and type suffixes,
while `decimal` is limited to 38 digits. Strings are therefore also validated against a regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, raise_error, trim, when

DEFAULT_DECIMALS = 6

# Maximum absolute amount: the limit of a 256-bit decimal with a scale of 38.
MAX_AMOUNT = 5.7896044618658097e38

_DECIMAL_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def is_digits(text: Column, at_most: int) -> Column:
    """Check that the string consists only of 1 to `at_most` ASCII digits."""
    return text.rlike(rf"\A[0-9]{{1,{at_most}}}\z")


def safe_amount(text: Column) -> Column:
    """Parse an amount as a double, returning null if it is malformed or out of range."""
    amount = text.try_cast("double")
    return when(text.rlike(_DECIMAL_NUMBER) & (F.abs(amount) <= MAX_AMOUNT), amount)


def strict_amount(text: Column) -> Column:
    """Parse an amount, failing the job if it is malformed or out of range. Nulls propagate."""
    error_message = concat(lit("malformed or out-of-range amount: "), text)
    return when(
        text.isNotNull(), coalesce(safe_amount(text), raise_error(error_message))
    )


def amount_error_reason(text: Column) -> Column:
    """Return why `safe_amount` is null: 'missing', 'malformed' or 'out_of_range'. Null if valid."""
    return (
        when(text.isNull() | (trim(text) == ""), "missing")
        .when(~text.rlike(_DECIMAL_NUMBER), "malformed")
        .when(safe_amount(text).isNull(), "out_of_range")
    )


def scale_amount(amount: Column, decimals: int = DEFAULT_DECIMALS) -> Column:
    """Convert an amount from base units to token units by dividing by `10**decimals`."""
    return amount.cast("double") / float(10**decimals)
