"""Export DataFrames as headerless CSV shards or JSON Lines for downstream systems."""

from __future__ import annotations

import json
from collections.abc import Sequence
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    inline,
    lit,
    nullif,
    struct,
    substr,
    substring_index,
    to_json,
)
from pyspark.sql.types import BinaryType, StructField, StructType, TimestampType

from ledgermill.files import Export, SharedPath
from ledgermill.sources.csv_shards import ShardFormat

# Spark sets the file name prefix. One task reads each shard, so the record limit caps task size.
SHARD_PREFIX = "part-"
MAX_RECORDS_PER_SHARD = 1_000_000

_CSV_DIALECT = {
    "escape": '"',
    # The default value drops NUL characters from any field that also contains a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS 'UTC'",
}
_JSON_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
}


def export_csv(
    rows: DataFrame, folder: SharedPath, max_records: int = MAX_RECORDS_PER_SHARD
) -> Export:
    """Write any flat DataFrame as lossless CSV shards, overwriting any previous export."""
    fields = [_csv_field(field) for field in rows.schema]
    fields += [lit(None).cast("string")] * (
        ShardFormat(rows.schema).width - len(fields)
    )
    writer = _create_overwrite_writer(rows.select(*fields), folder, ".csv", max_records)
    # The writer quotes records that start with the comment character. Setting it to the byte order
    # mark (BOM) prevents the reader from stripping a BOM at the start of a shard.
    writer.options(
        **_CSV_DIALECT, **_CSV_TIMESTAMP_OPTIONS, comment="\N{BYTE ORDER MARK}"
    ).csv(str(folder))
    return Export(folder)


def export_json_lines(
    rows: DataFrame,
    folder: SharedPath,
    json_columns: Sequence[str] = (),
    max_records: int = MAX_RECORDS_PER_SHARD,
) -> Export:
    """Write JSON Lines with explicit nulls and ISO timestamps, overwriting any previous export.

    Timestamps are truncated to milliseconds. The JSON strings in `json_columns` are embedded
    verbatim as nested values, since re-serializing them could alter numbers and escape sequences.
    """
    regular_struct = struct(
        *[name for name in rows.columns if name not in json_columns]
    )
    fragments = [lit("{")]
    for name in json_columns:
        fragments += [
            lit(f"{json.dumps(name)}:"),
            coalesce(name, lit("null")),
            lit(","),
        ]
    remaining_json = substr(
        to_json(
            regular_struct, _JSON_TIMESTAMP_OPTIONS | {"ignoreNullFields": "false"}
        ),
        lit(2),
    )
    _create_overwrite_writer(
        rows.select(concat(*fragments, remaining_json)), folder, ".txt", max_records
    ).text(str(folder))
    return Export(folder)


def read_json_lines(
    folder: SharedPath, schema: StructType, json_column: str | None = None
) -> DataFrame:
    """Read a JSON Lines export, returning nested values declared as strings as raw JSON.

    Spark's parser limits nesting depth, number length and key length. For a flat table exported
    with a single `json_column`, that column is therefore extracted from the start of each line as
    a substring, and only the remaining fields are parsed.
    """
    options = _JSON_TIMESTAMP_OPTIONS | {"mode": "FAILFAST"}
    if json_column is None:
        return folder.spark.read.schema(schema).options(**options).json(folder.pattern)
    flat_schema = StructType([field for field in schema if field.name != json_column])
    first_key, next_key = (
        f"{json.dumps(name)}:" for name in (json_column, flat_schema.names[0])
    )
    # Quotes inside strings are escaped, so the last match is always the top-level key.
    remaining_json = concat(
        lit("{" + next_key), substring_index("value", f",{next_key}", -1)
    )
    length = F.length("value") - F.length("rest") - len(first_key) - 1
    raw_json = nullif(substr("value", lit(len(first_key) + 2), length), lit("null"))
    return (
        folder.spark.read.text(folder.pattern, lineSep="\n")
        .withColumn("rest", remaining_json)
        .select(
            raw_json.alias(json_column),
            inline(array(from_json("rest", flat_schema, options))),
        )
        .select(*schema.names)
    )


def _csv_field(field: StructField) -> Column:
    value = col("`" + field.name.replace("`", "``") + "`")
    if isinstance(field.dataType, BinaryType):
        return F.hex(value)
    return value if isinstance(field.dataType, TimestampType) else value.cast("string")


def _create_overwrite_writer(
    rows: DataFrame, folder: SharedPath, suffix: str, max_records: int
) -> DataFrameWriter:
    """Move any previous export aside and return a writer. Raise if the folder has other content."""
    if max_records < 1:
        raise ValueError(f"a shard must hold at least one record, not {max_records}")
    for entry in folder.entries():
        is_shard = not entry.is_folder and fnmatchcase(
            entry.name, f"{SHARD_PREFIX}*{suffix}"
        )
        if not is_shard and entry.name not in ("_SUCCESS", "_temporary"):
            raise FileExistsError(
                f"{folder} holds {entry.name}, which is no part of an export"
            )
    folder.set_aside()
    return rows.write.mode("append").option("maxRecordsPerFile", max_records)
