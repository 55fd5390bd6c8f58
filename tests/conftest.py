from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from larder.session import build_session
from larder.warehouse import Warehouse
from tests.odd_snapshot import write_edge_case_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.log.level": "ERROR",
            "spark.driver.memory": "3g",
            # The tests run many tiny jobs, for which the C2 JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )


@pytest.fixture(scope="session")
def spread_spark(spark) -> SparkSession:
    """Return a session that plans small data as if it were large.

    Automatic broadcast joins and partition coalescing are disabled, and the time zone observes daylight saving.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.sandbox(spark)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    snapshot_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_snapshot(snapshot_dir)
    return str(snapshot_dir)
