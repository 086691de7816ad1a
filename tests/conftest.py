from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from ledgermill.files import SharedPath
from ledgermill.session import create_session
from tests import awkward_tables
from tests.support import TINY_TASKS, session_settings, write_tables

# Each Hypothesis example runs Spark jobs, so use a few examples that each cover many cases.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = create_session(
        "ledgermill-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def datasets(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return the directories of the sample, generated edge-case and empty datasets, by name."""
    data_root = Path(os.environ["TEST_DATA_DIR"])
    return {
        **{name: str(data_root / name) for name in ("sf0.001", "sf0.01", "sf0.1")},
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **awkward_tables.build_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def data_dir(request: pytest.FixtureRequest, datasets: dict[str, str]) -> str:
    return datasets[request.param]


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> SharedPath:
    return SharedPath(spark, str(tmp_path))


@pytest.fixture
def tiny_tasks(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, TINY_TASKS):
        yield
