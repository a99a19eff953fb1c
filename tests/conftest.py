from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests import awkward
from tests.support import write_extracts
from tillstar.session import build_session
from tillstar.warehouse.store import Warehouse

# Tuned for thousands of tiny jobs and a local file system that spawns a process per file.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC "
    "-Djdk.lang.Process.launchMechanism=VFORK"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local session that retries tasks once to mimic a cluster.

    The session time zone has a DST gap at midnight in October.
    """
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_extracts(samples, tmp_path_factory) -> str:
    """Directory containing the sf0.001 sample tables with edge-case rows added to each."""
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), awkward.tables(), samples / "sf0.001"
    )


@pytest.fixture(scope="session")
def empty_extracts(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
