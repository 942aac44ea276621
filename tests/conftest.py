"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.made_up_tables import generate_edge_case_tables, write_tables
from vialmark import schemas
from vialmark.scratch import create_literal_df
from vialmark.settings import (
    BROADCAST_THRESHOLD_BYTES_KEY,
    SKEW_THRESHOLD_ROWS_KEY,
    build_session,
)
from vialmark.sources.inputs import DataFolder
from vialmark.sources.warehouse import Warehouse

# Config overrides that let small test inputs exercise the query plans used at scale.
PLAN_CONFIGS = {
    "small groups": {},
    "hot groups": {SKEW_THRESHOLD_ROWS_KEY: 3},
    "hot groups, nothing broadcast": {
        SKEW_THRESHOLD_ROWS_KEY: 3,
        BROADCAST_THRESHOLD_BYTES_KEY: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    },
}

# Generated code is short-lived and processes few rows, so JIT optimization isn't worth the time.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "vialmark tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Fail the test if a join degenerates into a Cartesian product.
            "spark.sql.crossJoin.enabled": "false",
            # Results must not depend on the time zone, so test in one with daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override the session config for one test and restore it afterward."""
    original_conf = {}

    def apply_overrides(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield apply_overrides
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=PLAN_CONFIGS)
def every_plan(
    request: pytest.FixtureRequest, configure: Callable[[dict], None]
) -> None:
    """Run the test once for each entry in `PLAN_CONFIGS`."""
    configure(PLAN_CONFIGS[request.param])


@pytest.fixture
def plans_for_scale(configure: Callable[[dict], None]) -> None:
    """Force large-table query plans: skew handling on, broadcasts and partition coalescing off."""
    configure(PLAN_CONFIGS["hot groups, nothing broadcast"])


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(spark: SparkSession, test_data: Path) -> DataFolder:
    return DataFolder(spark, str(test_data / "sf0.001"))


@pytest.fixture(scope="session")
def awkward(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> DataFolder:
    return DataFolder(
        spark,
        write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(1)
        ),
    )


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> DataFolder:
    return DataFolder(spark, write_tables(tmp_path_factory.mktemp("empty")))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def feed_of(spark: SparkSession) -> Callable[[list[dict]], DataFrame]:
    return lambda rows: create_literal_df(spark, rows, schemas.FEED)
