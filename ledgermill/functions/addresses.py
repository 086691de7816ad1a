"""Predicates for account addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

# The sender of mints, the recipient of burns, and the placeholder for a missing transfer party.
ZERO_ADDRESS = "0x0000000000000000000000000000000000000000"


def is_zero_address(column: str) -> Column:
    """Return true for the zero address and false for anything else, including null."""
    return col(column).eqNullSafe(ZERO_ADDRESS)


def is_nonzero_address(column: str) -> Column:
    """Check that the address is neither null nor the zero address."""
    return col(column).isNotNull() & (col(column) != ZERO_ADDRESS)


def is_well_formed(column: str) -> Column:
    """Check that the address is 0x followed by 40 lowercase hex digits. Nulls propagate."""
    return col(column).rlike(r"\A0x[0-9a-f]{40}\z")
