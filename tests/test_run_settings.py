"""Tests for unpickling run settings and the queries that use them. Malicious pickles are synthetic."""

import json
import pickle
import pickletools
import sys
from collections import defaultdict
from pathlib import Path
from urllib.parse import quote_plus
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from ledgermill.functions.run_settings import compact_json, load_settings
from ledgermill.jobs.rehearsals.run_history import export_run_history
from ledgermill.plans.runs.health import root_job_rollup
from ledgermill.plans.runs.notifications import (
    NotificationSettings,
    MessageTemplate,
    notices,
    run_status_report,
)
from ledgermill.sources.tables import FolderTables
from tests.support import assert_rows, at, read_records

on_all_tables = pytest.mark.parametrize(
    "data_dir", ["sf0.01", "awkward", "empty"], indirect=True
)


class MaliciousPayload:
    def __init__(self, path):
        self.path = path

    def __reduce__(self):
        return Path.touch, (self.path,)


def test_pickle_globals_are_not_executed_or_imported(tmp_path):
    assert (
        load_settings(pickle.dumps({"x": MaliciousPayload(tmp_path / "ran")})) is None
    )
    assert load_settings(b"}Vx\ncthis\ns\ns.") is None
    assert not (tmp_path / "ran").exists() and "this" not in sys.modules


@pytest.mark.parametrize(
    "data",
    [
        pytest.param(b"\x80\x03}r\xff\xff\xff\x7f.", id="huge memo index"),
        pytest.param(
            b"\x80\x04\x8e" + (2**50).to_bytes(8, "little"), id="huge declared length"
        ),
        pytest.param(
            b"\x80\x03})" + b"\x85" * 1_000_000 + b"Ns.", id="deeply nested key"
        ),
        pytest.param(
            b"\x80\x03})" + b"2\x86" * 80 + b"Ns.", id="key that doubles 80 times"
        ),
    ],
)
def test_resource_exhaustion_pickles_are_rejected(data):
    loaded = load_settings(data)
    assert loaded is None or compact_json(loaded, len(data)) is None


def test_json_incompatible_values_are_rejected():
    circular_list, exponential_list = [], ["x"]
    circular_list.append(circular_list)
    for _ in range(60):
        exponential_list = [exponential_list, exponential_list]
    for value in (
        circular_list,
        exponential_list,
        float("nan"),
        "\ud800",
        b"bytes",
        {1: 2},
        (1,),
        {1},
    ):
        assert compact_json({"key": value}, 1000) is None


@settings(max_examples=300)
@given(st.integers(0, 60), st.binary(max_size=3))
def test_corrupt_pickle_does_not_raise(offset, replacement):
    data = pickle.dumps({"banner": "teal", "limits": [1, None, {"deep": True}]})
    compact_json(
        load_settings(data[:offset] + replacement + data[offset + 1 :]), len(data)
    )


def reference_unpickle(conf):
    """Decode settings with the standard unpickler, rejecting globals first to make it safe."""
    try:
        if any(
            "GLOBAL" in opcode.name for opcode, _, _ in pickletools.genops(conf or b"")
        ):
            return None
        value = pickle.loads(conf)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def as_json(value):
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return text if value is not None and json.loads(text) == value else None


def expected_run_descriptions(data_dir, project_id):
    tag_names_by_dag = defaultdict(list)
    for tag in read_records(data_dir, "dag_tag"):
        tag_names_by_dag[tag["dag_id"]].append(tag["name"])
    tags = {
        dag_id: ",".join(sorted(names)) for dag_id, names in tag_names_by_dag.items()
    }
    return [
        run
        | {"conf": as_json(reference_unpickle(run["conf"]))}
        | {"tags": tags.get(run["dag_id"]), "project_id": project_id}
        for run in read_records(data_dir, "dag_run")
        if run["end_date"]
    ]


@on_all_tables
def test_export_run_history(spark, data_dir):
    def truncate_to_millis(value):
        is_timestamp = hasattr(value, "microsecond")
        return (
            value.replace(microsecond=value.microsecond // 1000 * 1000)
            if is_timestamp
            else value
        )

    expected = [
        (*map(truncate_to_millis, run.values()), run["end_date"].date())
        for run in expected_run_descriptions(data_dir, "demo")
        if run["end_date"] >= at("2023-11-01")
    ]
    assert_rows(export_run_history(spark, data_dir), expected)


def test_settings_with_many_tuples_preserve_other_entries():
    conf = {"root_dag_id": "job", "pairs": [(n, n + 1) for n in range(20_000)]}
    assert load_settings(pickle.dumps(conf))["root_dag_id"] == "job"


@on_all_tables
def test_run_status_report(spark, data_dir):
    expected = []
    for run in read_records(data_dir, "dag_run"):
        if run["state"] not in ("success", "failed"):
            continue
        dag_id, succeeded, conf = (
            run["dag_id"],
            run["state"] == "success",
            reference_unpickle(run["conf"]) or {},
        )
        root_dag_id, region, banner = (
            value if isinstance(value, str) else as_json(value) or "None"
            for value in map(conf.get, ("root_dag_id", "country_region", "banner"))
        )
        execution_time = run["execution_date"].astimezone(
            ZoneInfo("Asia/Hong_Kong" if succeeded else "UTC")
        )
        expected.append(
            (
                *(run["id"], dag_id, run["run_id"], root_dag_id, f"{region}/{banner}"),
                f"http://localhost:8080/dags/{dag_id}/grid?dag_run_id={quote_plus(run['run_id'])}",
                f"{execution_time:%F %T}",
                "manual" if run["run_id"].startswith("manual__") else "scheduled",
                f"{dag_id} Monitoring - {'Succeeded' if succeeded else 'Failed'} ",
                f"{dag_id} {'successfully ran' if succeeded else 'failed'}",
            )
        )
    assert_rows(run_status_report(spark, data_dir), expected)


def test_notices_use_custom_settings(spark, datasets):
    template = MessageTemplate("[{priority}] {country_banner}", "{analyst}")
    constants = {"priority": "P1", "analyst": None}
    custom_settings = NotificationSettings(
        "https://jobs.example", "Graph", template, template, "n/b", constants
    )
    for notice in notices(
        FolderTables(spark, datasets["sf0.001"]).runs, custom_settings
    ).collect():
        assert (notice.subject, notice.message, notice.priority) == (
            "[P1] n/b",
            "None",
            "P1",
        )
        assert notice.run_url.startswith(
            f"https://jobs.example/dags/{notice.dag_id}/graph?"
        )


@on_all_tables
def test_root_job_rollup(spark, data_dir):
    runs = read_records(data_dir, "dag_run")
    runs_by_root = defaultdict(list)
    for run in runs:
        if isinstance(
            root_dag_id := (reference_unpickle(run["conf"]) or {}).get("root_dag_id"),
            str,
        ):
            runs_by_root[root_dag_id].append(run)
    expected = [
        (
            root_dag_id,
            len(child_runs),
            len({run["dag_id"] for run in child_runs}),
            sum(run["state"] == "failed" for run in child_runs),
            max(
                (run["end_date"] for run in child_runs if run["end_date"]), default=None
            ),
            any(run["dag_id"] == root_dag_id for run in runs),
        )
        for root_dag_id, child_runs in runs_by_root.items()
    ]
    assert_rows(root_job_rollup(spark, data_dir), expected)
