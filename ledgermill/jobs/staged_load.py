"""Load enriched transactions into the serving table via CSV shards in a staging area.

Both jobs are append-only, so reloading a range duplicates its rows. Use `refresh` to overwrite it.
"""

from __future__ import annotations

import re

from ledgermill.days import DayRange
from ledgermill.files import Export, SharedPath
from ledgermill.jobs.shard_import import ImportResult, import_trusted_shards
from ledgermill.plans.ledger.enrichment import enrich_by_block
from ledgermill.sinks.exports import SHARD_PREFIX, export_csv
from ledgermill.sinks.table import Table
from ledgermill.sources.csv_shards import ShardFormat, Shards
from ledgermill.sources.schemas import SERVED_TRANSFERS, require_columns
from ledgermill.sources.tables import Tables

FIRST_DAY = "2018-01-01"
LAST_DAY = "2100-01-01"
TABLE_NAME = "transfers"


def load_range(
    tables: Tables,
    from_date: str,
    to_date: str,
    staging_root: SharedPath,
    target: Table,
    table_name: str = TABLE_NAME,
) -> ImportResult:
    """Append a date range, staging it in `<table_name>_from_<from>_to_<to>` and keeping the shards.

    Any existing contents of that exact folder are first moved to `_replaced/` under the staging
    root. Failed shards are reported, and the remaining shards still load.
    """
    export = _export(
        tables, DayRange.parse(from_date, to_date), staging_root, target, table_name
    )
    return _import(export, target)


def backfill(
    tables: Tables,
    from_date: str,
    staging_root: SharedPath,
    target: Table,
    table_name: str = TABLE_NAME,
) -> ImportResult:
    """Append all data from `from_date` onward, staging it in `<table_name>_from_<from>`.

    Shards left by an interrupted run are replaced. This run's shards are deleted afterwards, unless
    one failed, in which case they are kept for debugging.
    """
    export = _export(
        tables, DayRange.parse(from_date), staging_root, target, table_name
    )
    result = _import(export, target)
    if not result.failed_shards:
        export.remove()
    return result


def _export(
    tables: Tables,
    days: DayRange,
    staging_root: SharedPath,
    target: Table,
    table_name: str,
) -> Export:
    if not re.fullmatch(r"[A-Za-z]\w*", table_name):
        raise ValueError(f"{table_name!r} cannot be part of a folder name")
    staging_dir = staging_root / f"{table_name}_{days.label}"
    if f"{target}/".startswith(f"{staging_dir}/") or f"{staging_dir}/".startswith(
        f"{target}/"
    ):
        raise ValueError(
            f"the staging folder {staging_dir} and the target {target} overlap"
        )
    if target.exists():
        require_columns(target.read().schema, SERVED_TRANSFERS, str(target))
    # The job generates this folder name, so any existing contents are from an earlier load.
    staging_dir.set_aside()
    return export_csv(enrich_by_block(tables, days), staging_dir)


def _import(export: Export, target: Table) -> ImportResult:
    shards = Shards(export.folder, SHARD_PREFIX)
    return import_trusted_shards(shards, ShardFormat(SERVED_TRANSFERS), target)
