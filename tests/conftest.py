"""Shared fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from panelwash.session import build_session
from panelwash.skew import joins
from panelwash.skew.cuts import GROUP_ROWS_SETTING
from tests import studies


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """A local session in a time zone with daylight saving time, to catch results that depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # Tests read input row counts from stage metrics, so all stages must be retained for the whole run.
            "spark.ui.retainedJobs": "1000000",
            "spark.ui.retainedStages": "1000000",
            "spark.sql.ui.retainedExecutions": "20",
            # On tables this small, the optimising JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cutting_spark(spark) -> SparkSession:
    """A session that treats any group of more than a few dozen rows as oversized."""
    session = spark.newSession()
    session.conf.set(GROUP_ROWS_SETTING, "48")
    return session


@pytest.fixture(params=["spark", "cutting_spark"], ids=["whole", "cut"])
def either_spark(request) -> SparkSession:
    """Run a test once with regular window functions and once with oversized groups split into chunks."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def without_broadcasts(monkeypatch) -> None:
    """Disable broadcast joins for materialized tables and salt any key with more than four rows."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 4)


@pytest.fixture
def set_conf(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def override_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The directory containing the generated study datasets at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the studies sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_study(data_root) -> str:
    """The smallest generated study."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_study(tmp_path_factory) -> str:
    """A small study with every kind of data quality issue, skewed so that one participant has most of the rows."""
    return studies.write_dirty_study(tmp_path_factory.mktemp("odd_study"))


@pytest.fixture(scope="session")
def empty_study(tmp_path_factory) -> str:
    """A study whose tables have no rows."""
    return studies.write_study(tmp_path_factory.mktemp("empty_study"))
