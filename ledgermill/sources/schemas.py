"""Schema definitions for the source tables and the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
TIMESTAMP = TimestampType()
BOOLEAN = BooleanType()
# Native coin amount in base units (10^18 per coin).
NATIVE_AMOUNT = DecimalType(38, 0)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_BLOCK_FIELDS = {"block_hash": TEXT, "block_number": LONG, "block_timestamp": TIMESTAMP}

SERVED_TRANSFERS = columns(
    txn_hash=TEXT,
    block_hash=TEXT,
    transfer_type=LONG,
    ref_index=LONG,
    block_number=LONG,
    from_address=TEXT,
    to_address=TEXT,
    contract_address=TEXT,
    quantity=NATIVE_AMOUNT,
    txn_ts=TIMESTAMP,
    token_id=TEXT,
    operator_address=TEXT,
    update_time=LONG,
)

# Some unified ledger columns share a name with the serving table but differ in type or meaning.
LEDGER = columns(
    txn_hash=TEXT,
    block_hash=TEXT,
    transfer_type=LONG,
    ref_index=LONG,
    block_number=LONG,
    txn_ts=LONG,
    contract_address=TEXT,
    from_address=TEXT,
    to_address=TEXT,
    token_id=TEXT,
    quantity=DoubleType(),
    operator_address=TEXT,
    id=TEXT,
)

SCHEMAS = {
    "chain_blocks": columns(
        hash=TEXT,
        number=LONG,
        timestamp=TIMESTAMP,
        withdrawals=ArrayType(columns(index=LONG, address=TEXT, amount=TEXT)),
    ),
    "chain_transactions": columns(
        hash=TEXT,
        **_BLOCK_FIELDS,
        transaction_index=LONG,
        transaction_type=LONG,
        from_address=TEXT,
        to_address=TEXT,
        value=NATIVE_AMOUNT,
    ),
    "chain_contracts": columns(address=TEXT, block_number=LONG, is_erc721=BOOLEAN),
    "chain_tokens": columns(
        address=TEXT, symbol=TEXT, name=TEXT, decimals=TEXT, block_number=LONG
    ),
    "chain_token_transfers": columns(
        transaction_hash=TEXT,
        **_BLOCK_FIELDS,
        log_index=LONG,
        token_address=TEXT,
        from_address=TEXT,
        to_address=TEXT,
        value=TEXT,
    ),
    "chain_traces": columns(
        transaction_hash=TEXT,
        **_BLOCK_FIELDS,
        call_type=TEXT,
        from_address=TEXT,
        to_address=TEXT,
        value=NATIVE_AMOUNT,
        trace_type=TEXT,
        trace_address=TEXT,
        status=LONG,
    ),
    "chain_balances": columns(address=TEXT, eth_balance=NATIVE_AMOUNT),
    "served_transfers": SERVED_TRANSFERS,
    "staged_lines": columns(file_path=TEXT, line_no=LONG, line=TEXT),
    "dag_run": columns(
        id=LONG,
        dag_id=TEXT,
        queued_at=TIMESTAMP,
        execution_date=TIMESTAMP,
        start_date=TIMESTAMP,
        end_date=TIMESTAMP,
        state=TEXT,
        run_id=TEXT,
        external_trigger=BOOLEAN,
        run_type=TEXT,
        data_interval_start=TIMESTAMP,
        data_interval_end=TIMESTAMP,
        updated_at=TIMESTAMP,
        conf=BinaryType(),
    ),
    "dag_tag": columns(dag_id=TEXT, name=TEXT),
}

# Rows with the same values in these columns are duplicates.
DEDUP_KEYS = {
    "chain_blocks": ["hash"],
    "chain_transactions": ["hash"],
    "chain_token_transfers": ["transaction_hash", "log_index"],
}


class SchemaMismatch(ValueError):
    """Raised when columns or data types do not match the expected schema."""


def get_schema(table: str) -> StructType:
    """Return the declared schema of a source table, or raise if the table is unknown."""
    if table not in SCHEMAS:
        raise ValueError(
            f"unknown table {table!r}; the tables are {', '.join(SCHEMAS)}"
        )
    return SCHEMAS[table]


def require_columns(
    actual: StructType, expected: StructType, dataset_name: str
) -> None:
    """Raise if an expected column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = [
        f"{field.name} should be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaMismatch(f"{dataset_name}: {'; '.join(errors)}")


def align_to_schema(df: DataFrame, schema: StructType, dataset_name: str) -> DataFrame:
    """Reorder columns to match `schema`. Raise on missing or extra columns and type mismatches."""
    require_columns(df.schema, schema, dataset_name)
    if extra_columns := [name for name in df.columns if name not in schema.names]:
        raise SchemaMismatch(
            f"{dataset_name}: has no column {', '.join(extra_columns)}"
        )
    return df.select(*schema.names)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema, making every column nullable."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)
