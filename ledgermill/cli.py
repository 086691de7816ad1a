"""Run a load, a stream or a named query from the command line."""

from __future__ import annotations

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import Any, get_args

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgermill.catalog import named_queries
from ledgermill.days import DayRange, parse_day
from ledgermill.files import SharedPath
from ledgermill.functions.amounts import DEFAULT_DECIMALS
from ledgermill.jobs import (
    compaction,
    maintenance,
    migration,
    refresh,
    run_export,
    shard_import,
    staged_load,
)
from ledgermill.jobs.directory import AddressDirectory
from ledgermill.session import create_session
from ledgermill.sinks.catalog import CatalogDayTable
from ledgermill.sinks.database import BATCH_SIZE, REFRESH_BATCH_SIZE, DatabaseTable
from ledgermill.sinks.parquet import MAX_ROWS_PER_FILE, DayTable, ParquetTable
from ledgermill.sinks.table import Bounds, IfExists, Table
from ledgermill.sources.csv_shards import DELIVERED_TRANSFERS, Shards
from ledgermill.sources.database import Database
from ledgermill.sources.schemas import SERVED_TRANSFERS
from ledgermill.sources.tables import CatalogTables, FolderTables, Tables
from ledgermill.streaming import ingest, job_status, sessions, tokens
from ledgermill.streaming.batches import Progress
from ledgermill.streaming.feeds import Feeds

# Read credentials from the environment to keep them out of process lists and shell history.
CREDENTIALS = {"user": "LEDGERMILL_{}_USER", "password": "LEDGERMILL_{}_PASSWORD"}
CATALOG_PREFIX = "catalog:"


class Invocation(Namespace):
    """Parsed CLI options, with helpers that resolve them to sources and targets."""

    spark: SparkSession

    @property
    def tables(self) -> Tables:
        day_columns = dict(self.day_column)
        if self.data.startswith(CATALOG_PREFIX):
            return CatalogTables(
                self.spark, self.data.removeprefix(CATALOG_PREFIX), day_columns
            )
        return FolderTables(self.spark, self.data, day_columns)

    @property
    def days(self) -> DayRange:
        return DayRange.parse(self.from_date, self.to_date)

    @property
    def database(self) -> Database:
        return self.connect(self.jdbc_url, "JDBC")

    def connect(self, url: str, role: str) -> Database:
        env_vars = {key: template.format(role) for key, template in CREDENTIALS.items()}
        credentials = {
            key: os.environ[var] for key, var in env_vars.items() if var in os.environ
        }
        return Database(self.spark, url, credentials)

    def path(self, location: str) -> SharedPath:
        return SharedPath(self.spark, location)

    def table(
        self, name: str, time_column: str | None = None, **database_options: Any
    ) -> Table:
        """Return a database table if a JDBC URL is set, otherwise a Parquet table."""
        if self.jdbc_url:
            time_options = {"time_column": time_column} if time_column else {}
            return DatabaseTable(
                self.database, name, **time_options, **database_options
            )
        path = self.path(name)
        return DayTable(path, time_column) if time_column else ParquetTable(path)

    def served(self, batch_size: int = BATCH_SIZE) -> Table:
        options = {"schema": SERVED_TRANSFERS, "chunk_column": self.time_column}
        return self.table(
            self.target, self.time_column, batch_size=batch_size, **options
        )


def day(text: str) -> str:
    """Validate a YYYY-MM-DD date argument."""
    return parse_day(text).isoformat()


def hours(text: str) -> timedelta:
    """Parse a duration argument given in hours."""
    return timedelta(hours=float(text))


def pair(text: str) -> tuple[str, str]:
    """Parse a NAME=VALUE argument."""
    name, value = text.split("=")
    return name, value


OPTIONS: dict[str, dict[str, Any]] = {
    "data": {
        "required": True,
        "help": "folder of the source tables, or catalog:NAMESPACE",
    },
    "day_column": {
        "type": pair,
        "action": "append",
        "default": [],
        "help": "TABLE=COLUMN, if that table lies in ds= partitions by the day of that column",
    },
    "from_date": {
        "required": True,
        "type": day,
        "help": "first UTC day, as YYYY-MM-DD",
    },
    "to_date": {"required": True, "type": day, "help": "last UTC day, included"},
    "target": {
        "required": True,
        "help": "folder of the target, or its name in the database",
    },
    "jdbc_url": {"help": "keep the targets in this database"},
    "staging": {"required": True, "help": "root of the staging area"},
    "time_column": {"default": "txn_ts", "help": "the column that gives a row its day"},
    "if_exists": {"default": "append", "choices": get_args(IfExists)},
    "decimals": {
        "type": int,
        "default": DEFAULT_DECIMALS,
        "help": "divide amounts by 10^this",
    },
    "retention": {
        "type": hours,
        "help": "hours that the run keeps its own replaced files",
    },
}
_RANGE_OPTIONS = ("data", "day_column", "from_date", "to_date")
_SERVING_OPTIONS = ("target", "jdbc_url", "time_column")

Handler = Callable[[Invocation], object]
_COMMANDS: dict[Handler, dict[str, dict[str, Any]]] = {}


def command(
    *shared_options: str, **extra_options: dict[str, Any]
) -> Callable[[Handler], Handler]:
    """Register a function as a subcommand, with the named shared `OPTIONS` and any extra ones."""

    def register(handler: Handler) -> Handler:
        _COMMANDS[handler] = {
            name: OPTIONS[name] for name in shared_options
        } | extra_options
        return handler

    return register


@command(
    *_RANGE_OPTIONS,
    *_SERVING_OPTIONS,
    "staging",
    table_name={"default": staged_load.TABLE_NAME},
)
def load(run: Invocation) -> int:
    """Append enriched transactions for a date range, staging them as CSV shards."""
    staging = run.path(run.staging)
    target = run.served()
    result = staged_load.load_range(
        run.tables, run.from_date, run.to_date, staging, target, run.table_name
    )
    result.raise_if_failed()
    return result.loaded_rows


@command(
    *_RANGE_OPTIONS[:-1],
    *_SERVING_OPTIONS,
    "staging",
    table_name={"default": staged_load.TABLE_NAME},
)
def backfill(run: Invocation) -> int:
    """Append enriched transactions from a start date onward, then clean up the staged shards."""
    staging = run.path(run.staging)
    target = run.served()
    result = staged_load.backfill(
        run.tables, run.from_date, staging, target, run.table_name
    )
    result.raise_if_failed()
    return result.loaded_rows


@command(
    *_SERVING_OPTIONS,
    folder={"required": True, "help": "folder of the shards"},
    prefix={"default": "", "help": "import only files whose name starts with this"},
    state={"required": True, "help": "folder for the journal and the bad records"},
)
def import_shards(run: Invocation) -> int:
    """Import the delivered CSV shards that have not been imported yet."""
    shards = Shards(run.path(run.folder), run.prefix)
    journal, rejects = (
        ParquetTable(run.path(run.state) / name) for name in ("journal", "rejects")
    )
    result = shard_import.import_new_shards(
        shards, DELIVERED_TRANSFERS, run.served(), journal, rejects
    )
    if result is None:
        return 0
    result.raise_if_failed()
    return result.loaded_rows


@command(*_RANGE_OPTIONS, *_SERVING_OPTIONS)
def refresh_served(run: Invocation) -> int:
    """Overwrite a date range in the serving table."""
    target = run.served(REFRESH_BATCH_SIZE)
    return refresh.refresh_served(run.tables, run.from_date, run.to_date, target)


@command(*_RANGE_OPTIONS, "target", "jdbc_url", "decimals")
def refresh_ledger(run: Invocation) -> int:
    """Overwrite a date range in the ledger table."""
    target = run.table(run.target, "txn_ts")
    return refresh.refresh_ledger(
        run.tables, run.from_date, run.to_date, target, decimals=run.decimals
    )


@command(
    "from_date",
    "to_date",
    *_SERVING_OPTIONS,
    bounds={"default": "whole_days", "choices": get_args(Bounds)},
)
def delete_days(run: Invocation) -> None:
    """Delete a date range from a table."""
    run.table(run.target, run.time_column).delete_days(run.days, run.bounds)


@command(*_RANGE_OPTIONS, "target")
def merge_served(run: Invocation) -> maintenance.MergeReport:
    """Upsert transactions for a date range into a Parquet serving table, keyed by hash."""
    return maintenance.merge_served(
        run.tables, DayTable(run.path(run.target)), run.days
    )


@command(*_SERVING_OPTIONS)
def remove_repeats(run: Invocation) -> None:
    """Rewrite the serving table without duplicate rows."""
    maintenance.remove_repeats(run.served())


@command(*_RANGE_OPTIONS, "target")
def roll_balances(run: Invocation) -> int:
    """Apply native flows for a date range to a Parquet balances table, once per range."""
    balances = ParquetTable(run.path(run.target))
    return maintenance.roll_forward(run.tables, balances, run.days.label, run.days)


@command(
    *_RANGE_OPTIONS,
    "jdbc_url",
    "decimals",
    balances={"required": True},
    ledger={"required": True},
)
def migrate(run: Invocation) -> list[migration.LoadReport]:
    """Append all balances, and the ledger rows for a date range, to their target tables."""
    targets = run.table(run.balances), run.table(run.ledger, "txn_ts")
    profiles = migration.standard_profiles(*targets, run.decimals)
    return migration.migrate(run.tables, run.from_date, run.to_date, profiles)


@command(*_RANGE_OPTIONS, "target", "jdbc_url", "if_exists", sql={"required": True})
def copy(run: Invocation) -> list[migration.LoadReport]:
    """Run a SQL template parameterized by the date range and load the result into a target."""
    profile = migration.Profile(run.sql, run.table(run.target), run.if_exists)
    return migration.migrate(run.tables, run.from_date, run.to_date, [profile])


@command(
    "target",
    "jdbc_url",
    "if_exists",
    source_url={"required": True, "help": "the database that runs the query"},
    sql={"required": True},
)
def copy_from_database(run: Invocation) -> list[migration.LoadReport]:
    """Run a query on a source database and load the result into a target in chunks."""
    profile = migration.Profile(run.sql, run.table(run.target), run.if_exists)
    return migration.copy_from_database(
        run.connect(run.source_url, "SOURCE"), [profile]
    )


@command(
    "target",
    "time_column",
    from_date=OPTIONS["from_date"] | {"required": False},
    to_date=OPTIONS["to_date"] | {"required": False},
    max_rows={
        "type": int,
        "default": MAX_ROWS_PER_FILE,
        "help": "the most rows in a file",
    },
)
def compact(run: Invocation) -> dict:
    """Compact small files in the daily partitions of a Parquet table."""
    table = DayTable(run.path(run.target), run.time_column)
    return compaction.compact(table, run.days if run.from_date else None, run.max_rows)


@command(*_RANGE_OPTIONS, "target")
def load_directory(run: Invocation) -> maintenance.MergeReport:
    """Merge events for a date range into the address directory."""
    return AddressDirectory(run.path(run.target)).load(run.tables, run.days)


@command(
    "from_date",
    "day_column",
    "staging",
    target={"required": True, "help": "folder of the target, or catalog:TABLE"},
    data={"help": "folder of the scheduler's tables, unless they are in its database"},
    jdbc_url={"help": "the scheduler's database"},
    to_date=OPTIONS["to_date"] | {"required": False},
    project_id={},
)
def export_runs(run: Invocation) -> int:
    """Export scheduler runs that ended within a date range to daily partitions."""
    if bool(run.data) == bool(run.jdbc_url):
        raise SystemExit("give either --data or --jdbc-url")
    if run.data:
        runs_df = run.tables.runs
        tags_df = run.tables.tags
    else:
        runs_df = run_export.read_ended_runs(
            DatabaseTable(run.database, "dag_run"), run.days
        )
        tags_df = DatabaseTable(run.database, "dag_tag").read()
    if run.target.startswith(CATALOG_PREFIX):
        target = CatalogDayTable(
            run.spark, run.target.removeprefix(CATALOG_PREFIX), "end_date"
        )
    else:
        target = DayTable(run.path(run.target), "end_date")
    staging = run.path(run.staging)
    report = run_export.export_runs(
        runs_df, tags_df, run.days, staging, target, run.project_id
    )
    return report.exported_runs


def _start_stream(run: Invocation) -> StreamingQuery:
    sources = Feeds(run.spark, run.data)
    target = run.path(run.target)
    checkpoint = Progress(run.path(run.state), run.interval)
    match run.name:
        case "ledger":
            return ingest.start_ledger(sources, target, checkpoint)
        case "transactions":
            table = DayTable(target, "block_timestamp")
            return ingest.start_transactions(sources.transactions, table, checkpoint)
        case "shards":
            table = DayTable(target)
            quarantine = ParquetTable(checkpoint.folder / "quarantine")
            return ingest.start_shard_import(
                sources.folder, DELIVERED_TRANSFERS, table, quarantine, checkpoint
            )
        case "token-activity":
            table = DayTable(target, "hour_start", run.retention)
            return tokens.start_hourly_activity(
                sources.token_transfers, table, checkpoint
            )
        case "nft-owners":
            table = tokens.owner_table(target, run.retention)
            return tokens.start_nft_owners(
                sources.token_transfers, sources.contracts, table, checkpoint
            )
        case "initiators":
            inputs = sources.token_transfers, sources.transactions
            return tokens.start_initiators(
                *inputs, DayTable(target, "block_timestamp"), checkpoint
            )
        case "sessions":
            table = DayTable(target, "last_ts", run.retention)
            return sessions.start_sessions(sources.transactions, table, checkpoint)
        case _:
            table = job_status.status_table(target, run.retention)
            return job_status.start_job_status(
                sources.runs, sources.tags, table, checkpoint
            )


STREAMS = "ledger transactions shards token-activity nft-owners initiators sessions job-status"


@command(
    "retention",
    name={"required": True, "choices": STREAMS.split()},
    data={"required": True, "help": "folder of the arriving tables or shards"},
    target={"required": True, "help": "folder of the table to keep current"},
    state={"required": True, "help": "folder in which the stream keeps its place"},
    interval={
        "help": "keep running, and look for input this often, such as '1 minute'"
    },
)
def stream(run: Invocation) -> None:
    """Incrementally update a table from the files that have arrived since the last run."""
    _start_stream(run).awaitTermination()


@command(
    "data",
    "jdbc_url",
    name={"required": True, "help": "see the command `queries`"},
    target={"help": "store the result here, instead of showing its first rows"},
    if_exists=OPTIONS["if_exists"] | {"default": "fail"},
)
def query(run: Invocation) -> int | None:
    """Run a named query over a directory of tables."""
    queries = named_queries()
    if run.name not in queries:
        raise SystemExit(f"there is no query {run.name!r}")
    result_df = queries[run.name](run.spark, run.data)
    return (
        run.table(run.target).write(result_df, run.if_exists)
        if run.target
        else result_df.show()
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ledgermill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        help_text = handler.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(handler=handler)
        for option, settings in options.items():
            subparser.add_argument(f"--{option.replace('_', '-')}", **settings)
    subparsers.add_parser("queries", help="List the named queries.").set_defaults(
        handler=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its result."""
    run = _build_parser().parse_args(argv, Invocation())
    if run.handler is None:
        for name, query_fn in sorted(named_queries().items()):
            print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ledgermill").setLevel(logging.INFO)
    run.spark = SparkSession.getActiveSession() or create_session(run.handler.__name__)
    if (result := run.handler(run)) is not None:
        print(result)
