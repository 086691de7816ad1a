"""Dry runs of the jobs that read from or write to a relational database.

They use embedded Apache Derby, which ships with Spark and runs in the driver process. Executors in
other processes cannot access it, so on a cluster `spark.ledgermill.rehearsal.jdbcUrl` must point to
a database they can reach.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit

from ledgermill.days import DayRange
from ledgermill.functions.times import day_key
from ledgermill.jobs.migration import Profile, copy_from_database
from ledgermill.jobs.refresh import refresh_served
from ledgermill.jobs.rehearsals.serving import FROM_DATE, TO_DATE
from ledgermill.jobs.run_export import read_ended_runs
from ledgermill.plans.runs.history import with_tags
from ledgermill.scratch import is_local_mode, create_scratch_folder, snapshot
from ledgermill.sinks.database import REFRESH_BATCH_SIZE, DatabaseTable
from ledgermill.sinks.parquet import ParquetTable
from ledgermill.sources.database import Database
from ledgermill.sources.tables import FolderTables

JDBC_URL = "spark.ledgermill.rehearsal.jdbcUrl"

_ADDRESS = "VARCHAR(1024)"
# Some databases pad strings before comparing them, so the join also compares lengths.
_FLAGGED_TRANSFERS = """
    SELECT t.*, c.{is_erc721} FROM {transfers} t LEFT JOIN {contracts} c
    ON c.{address} = t.{token_address} AND LENGTH(c.{address}) = LENGTH(t.{token_address})
"""

log = logging.getLogger(__name__)


def get_rehearsal_database(spark: SparkSession) -> Database:
    """Return the database set in the Spark conf, falling back to in-memory Derby."""
    if url := spark.conf.get(JDBC_URL, None):
        return Database(spark, url)
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {JDBC_URL}: executors cannot see an in-process database"
        )
    # Without this, Derby leaves a log file in the working directory.
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.System.setProperty("derby.stream.error.method", null_stream_method)
    return Database(spark, "jdbc:derby:memory:ledgermill;create=true")


@contextmanager
def _scratch_tables(spark: SparkSession) -> Iterator[Callable[..., DatabaseTable]]:
    """Yield a function that loads a DataFrame into a new table. The tables are dropped on exit."""
    database = get_rehearsal_database(spark)
    created_tables = []

    def load_table(df: DataFrame, **options: Any) -> DatabaseTable:
        table = DatabaseTable(
            database, f"rehearsal_{uuid4().hex}", df.schema, **options
        )
        log.info("loaded %d rows into %s", table.write(df), table)
        created_tables.append(table.name)
        return table

    try:
        yield load_table
    finally:
        with database.transaction() as execute:
            for name in created_tables:
                execute(f"DROP TABLE {database.quote(name)}")


def database_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the balances into a database in batches and read them back in chunks."""
    with _scratch_tables(spark) as load_table:
        balances = FolderTables(spark, data_dir).balances
        table = load_table(
            balances, column_types={"address": _ADDRESS}, chunk_column="address"
        )
        return snapshot(table.read()).rows


def database_range_refresh(
    spark: SparkSession,
    data_dir: str,
    from_date: str = FROM_DATE,
    to_date: str = TO_DATE,
) -> DataFrame:
    """Refresh a date range of a JDBC serving table in one transaction and return daily totals."""
    tables = FolderTables(spark, data_dir)
    with _scratch_tables(spark) as load_table:
        target = load_table(
            tables.served, batch_size=REFRESH_BATCH_SIZE, chunk_column="txn_ts"
        )
        refresh_served(tables, from_date, to_date, target)
        target_df = target.read()
        day = coalesce(day_key("txn_ts"), lit("none"))
        totals = target_df.groupBy(day.alias("day_key")).agg(
            count("*").alias("row_count"),
            count_distinct("txn_hash").alias("txn_count"),
            coalesce(F.sum("quantity"), lit(0)).alias("total_quantity"),
        )
        return snapshot(totals).rows


def database_run_extract(
    spark: SparkSession,
    data_dir: str,
    from_date: str = "2023-11-01",
    to_date: str = "2023-11-30",
) -> DataFrame:
    """Extract the runs that ended within a date range, with their tags, from a database."""
    tables = FolderTables(spark, data_dir)
    with _scratch_tables(spark) as load_table:
        runs = read_ended_runs(
            load_table(tables.runs), DayRange.parse(from_date, to_date)
        )
        projected = runs.select(
            "id", "dag_id", "run_id", "state", "start_date", "end_date"
        )
        tagged = with_tags(projected, load_table(tables.tags).read())
        return snapshot(tagged.withColumn("day_key", day_key("end_date"))).rows


def database_query_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join token transfers to their contract flags in a database and copy the result to Parquet."""
    tables = FolderTables(spark, data_dir)
    target = ParquetTable(create_scratch_folder(spark, "copy"))
    with _scratch_tables(spark) as load_table:
        transfers = load_table(
            tables.token_transfers, column_types={"token_address": _ADDRESS}
        )
        contracts = load_table(tables.contracts, column_types={"address": _ADDRESS})
        database = transfers.database
        names = {name: name for name in ("is_erc721", "address", "token_address")}
        names |= {
            "transfers": transfers.name,
            "contracts": contracts.name,
            "index": uuid4().hex,
        }
        quoted = {key: database.quote(name) for key, name in names.items()}
        with database.transaction() as execute:
            execute(
                "CREATE INDEX {index} ON {contracts} ({address})".format_map(quoted)
            )
        copy_from_database(
            database, [Profile(_FLAGGED_TRANSFERS.format_map(quoted), target)]
        )
    return target.read()
