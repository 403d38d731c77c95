"""Shared fixtures: one Spark session for all tests, plus their input data and table stores."""

import os
import shutil
from collections.abc import Iterator
from datetime import datetime

import pytest
from pyspark.sql import SparkSession

from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import build_session
from tallyhouse.sources.store import TableStore
from tests.sample import FIRST_DELIVERY, make_folder_delivery


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[4]",
        {
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.sql.shuffle.partitions": "4",
            # Use a time zone with DST to verify that no result depends on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.sql.ui.retainedExecutions": "10",
            # Many short queries finish sooner without the JVM's optimising compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def store(spark: SparkSession) -> TableStore:
    return TableStore(spark)


@pytest.fixture(scope="session")
def sample(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Warehouse:
    """Build a shared warehouse from the sample delivery. Tests that write must use ``warehouse``."""
    sample_warehouse = Warehouse.open(spark, None, run_time=datetime(2026, 1, 5, 2))
    sample_warehouse.land(
        make_folder_delivery(
            tmp_path_factory.mktemp("inbound"), FIRST_DELIVERY, sample_warehouse
        )
    )
    sample_warehouse.build()
    return sample_warehouse


@pytest.fixture
def warehouse(sample: Warehouse, tmp_path_factory: pytest.TempPathFactory) -> Warehouse:
    """Return a writable copy of the sample warehouse, with a run time one day later."""
    folder = shutil.copytree(
        sample.store.root, tmp_path_factory.mktemp("copy") / "store"
    )
    return Warehouse.open(
        sample.spark, None, str(folder), run_time=datetime(2026, 1, 6, 2)
    )
