"""Shared fixtures for the Spark session, raw data directories and lakehouses."""

from __future__ import annotations

import os
import shutil
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame

from banklake.jobs.refresh import refresh
from banklake.plans import tables
from banklake.session import settings, start_session
from banklake.sources.lakehouse import Lakehouse, Table
from banklake.sources.raw import RawData
from tests.hostile import write_empty_copy, write_corrupted_copy
from tests.support import failing_write, local_path

# Treat every input as large and every repeated key as hot, to exercise the salted code paths.
FORCED_SKEW_SETTINGS = {
    "spark.banklake.smallInputBytes": "0",
    "spark.banklake.broadcastBytes": "0",
    "spark.banklake.hotKeyRows": "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class InterruptedRefresh(NamedTuple):
    lake: Lakehouse
    versions_at_stop: dict[Table, int]
    quality: DataFrame


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # The tests plan many small queries, which is faster with only the C1 JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def hostile_dir(small_dir, tmp_path_factory) -> str:
    return write_corrupted_copy(small_dir, tmp_path_factory.mktemp("hostile"))


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory) -> str:
    return write_empty_copy(tiny_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def interrupted_refresh(spark, hostile_dir) -> InterruptedRefresh:
    """Run a full refresh on the corrupted data, injecting one failure in the card job and then restarting."""
    raw = RawData(spark, hostile_dir)
    lake = Lakehouse.scratch(spark)
    with failing_write(tables.STATEMENT_PAYMENTS), pytest.raises(
        OSError, match="storage is down"
    ):
        refresh(raw, lake)
    versions_at_failure = {
        table: lake.current(table).version for table in lake.tables()
    }
    restarted_lake = Lakehouse(spark, lake.root, lake.prefix)
    return InterruptedRefresh(
        restarted_lake, versions_at_failure, refresh(raw, restarted_lake)
    )


@pytest.fixture(scope="session")
def built_lake(interrupted_refresh) -> Lakehouse:
    """Return a lakehouse with all layers built from the corrupted data. Tests must not modify its contents."""
    return interrupted_refresh.lake


@pytest.fixture
def copied_lake(spark, built_lake, tmp_path) -> Lakehouse:
    """Return a copy of ``built_lake`` that a test may modify."""
    shutil.copytree(local_path(built_lake.root), tmp_path / "lake")
    return Lakehouse(spark, str(tmp_path / "lake"), prefix=f"{tmp_path.name}_")


@pytest.fixture
def lake(spark) -> Lakehouse:
    return Lakehouse.scratch(spark)


@pytest.fixture
def at_scale(spark):
    """Force the operators to use their code paths for large, skewed inputs."""
    with settings(spark, FORCED_SKEW_SETTINGS):
        yield
