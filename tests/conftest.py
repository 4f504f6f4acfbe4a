"""Fixtures shared by all tests."""

from collections import Counter

import pytest

from ledgermart.session import build_session
from ledgermart.sources.table import Table
from ledgermart.sources.warehouse import Warehouse
from tests.awkward_data import write_edge_case_dataset
from tests.support import get_shared_dataset_dir, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def datasets(tmp_path_factory):
    """Return a function mapping a dataset name (``awkward``, ``empty``, or one under TEST_DATA_DIR) to its path."""
    generated_dirs = {
        "awkward": write_edge_case_dataset(tmp_path_factory.mktemp("awkward")),
        "empty": write_dataset(tmp_path_factory.mktemp("empty")),
    }
    return lambda name: generated_dirs.get(name) or get_shared_dataset_dir(name)


@pytest.fixture
def fail_writes(monkeypatch):
    """Return a function that makes a table's next commits fail after the data files are written, simulating a crash."""
    original_commit = Table._commit
    remaining_failures = Counter()

    def failing_commit(table, snapshot):
        for name in remaining_failures:
            if remaining_failures[name] and table.path.endswith(f"/warehouse/{name}"):
                remaining_failures[name] -= 1
                raise OSError(f"planted failure in {name}")
        original_commit(table, snapshot)

    monkeypatch.setattr(Table, "_commit", failing_commit)
    return lambda name, times=1: remaining_failures.update({name: times})
