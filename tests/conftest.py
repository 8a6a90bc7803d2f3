"""Shared fixtures."""

import os
from pathlib import Path

import pytest

from tests.awkward_sources import generate_edge_case_tables
from tests.support import write_sources
from tiffin.cli import main
from tiffin.operators import pruning
from tiffin.queries.common import TODAY
from tiffin.session import build_session
from tiffin.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tiffin-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m -XX:ReservedCodeCacheSize=512m",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "4000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Use a time zone with daylight saving to expose any dependency on the session time zone.
            "spark.sql.session.timeZone": "Australia/Sydney",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def built(spark, awkward_folder, tmp_path_factory) -> str:
    """Build a warehouse from the edge-case source tables and return its root directory."""
    root = str(tmp_path_factory.mktemp("built"))
    main(
        [
            "refresh",
            root,
            "--sources",
            awkward_folder,
            "--now",
            str(TODAY),
            "--grain",
            "month",
        ]
    )
    return root


@pytest.fixture
def as_if_large(monkeypatch):
    """Force the large-table code path for every stored table, regardless of size."""
    monkeypatch.setattr(pruning, "LARGE_BYTES_PER_CORE", -1)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
