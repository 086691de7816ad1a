"""String expressions for row ids, URL encoding and message templates."""

from __future__ import annotations

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    pmod,
    replace,
    substring,
    url_encode,
    xxhash64,
)

MISSING_TEXT = "None"


def row_id(*columns: Column | str) -> Column:
    """Generate a random version 4 UUID whose last group is a hash of `columns`.

    Spark's `uuid()` repeats its sequence when a task is retried, possibly with a different row
    order. If a shuffle follows, output from both attempts can survive, producing duplicate ids.
    Passing the shuffle partitioning keys as `columns` prevents this.
    """
    hash_suffix = pmod(xxhash64(*columns), 9 * 10**11) + 10**11
    return concat(substring(expr("uuid()"), 1, 24), hash_suffix.cast("string"))


def form_encode(text: Column | str) -> Column:
    """URL-encode a query value, preserving letters, digits and `_.-~` and encoding spaces as +."""
    encoded = replace(url_encode(text), lit("%7E"), lit("~"))
    return replace(encoded, lit("*"), lit("%2A"))


def to_string_or_placeholder(value: Column) -> Column:
    """Cast a value to string, replacing null with `MISSING_TEXT`."""
    return coalesce(value.cast("string"), lit(MISSING_TEXT))


def fill_template(template: str, fields: Mapping[str, Column]) -> Column:
    """Replace each `{name}` placeholder with its field value. Substitution is not recursive."""
    parts = [lit("")]
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name is None:
            continue
        if name not in fields:
            raise ValueError(
                f"{template!r} names {name!r}, which is not one of {sorted(fields)}"
            )
        parts.append(to_string_or_placeholder(fields[name]))
    return concat(*parts)
