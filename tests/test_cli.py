"""End-to-end CLI tests, from argument parsing to output tables."""

import pytest
from ledgermill.cli import main

DAYS = {"from_date": "2023-12-14", "to_date": "2023-12-23"}


@pytest.fixture
def data(spark, datasets):
    return datasets["sf0.001"]


@pytest.fixture
def run(capsys):
    def run_command(command, **options):
        main(
            [
                command,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ]
        )
        return capsys.readouterr().out.strip()

    return run_command


def count_rows(path):
    return path.spark.read.parquet(str(path)).count()


def test_serving_table_lifecycle(run, data, folder):
    target = folder / "served"
    staging = folder / "staging"
    backfill_count = int(
        run(
            "backfill",
            data=data,
            from_date="2023-12-14",
            staging=staging,
            target=target,
        )
    )
    run("load", data=data, **DAYS, staging=staging, target=target)
    assert count_rows(target) == 2 * backfill_count > 0
    run("remove-repeats", target=target)
    assert 0 < count_rows(target) <= backfill_count
    assert int(run("refresh-served", data=data, **DAYS, target=target)) == count_rows(
        target
    )
    run("delete-days", **DAYS, target=target)
    assert "replaced=0" in run("merge-served", data=data, **DAYS, target=target)


def test_loads_directory_and_compacts_daily_partitions(run, data, folder):
    assert "replaced=0" in run("load-directory", data=data, **DAYS, target=folder)
    assert "ds=2023-12-14" in run(
        "compact", target=folder / "activity", time_column="ds"
    )


def test_roll_balances_is_idempotent_after_copy(run, data, folder):
    run("copy", data=data, **DAYS, sql="SELECT * FROM chain_balances", target=folder)
    rows_written = [
        int(run("roll-balances", data=data, **DAYS, target=folder)) for _ in range(2)
    ]
    assert rows_written == [count_rows(folder), 0]


def test_import_shards_is_idempotent(run, folder):
    (folder / "in/t_0.csv").create("0xa,,,,,,,,5,2023-12-04 11:01:23 UTC,,,11\n")
    options = {
        "folder": folder / "in",
        "state": folder / "state",
        "target": folder / "served",
    }
    assert [run("import-shards", **options) for _ in range(2)] == ["1", "0"]


def test_rejects_malformed_date(run, data, folder):
    with pytest.raises(SystemExit):
        run(
            "refresh-served",
            data=data,
            **DAYS | {"from_date": "17.12.2023"},
            target=folder,
        )
