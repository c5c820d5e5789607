import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starhouse.plans.warehouse import Warehouse
from starhouse.sources.inputs import Inputs
from tests.awkward_inputs import EdgeCaseInputGenerator, write_inputs
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a time zone with DST to expose accidental timestamp conversions.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small(spark) -> Inputs:
    return Inputs(spark, str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"))


@pytest.fixture(scope="session")
def medium(spark) -> Inputs:
    return Inputs(spark, str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"))


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[tuple]]:
    return EdgeCaseInputGenerator(seed=1, size=3000).tables()


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory, awkward_tables) -> Inputs:
    return Inputs(
        spark, write_inputs(tmp_path_factory.mktemp("awkward"), awkward_tables)
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> Inputs:
    return Inputs(spark, write_inputs(tmp_path_factory.mktemp("empty"), {}))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def like_a_cluster(spark):
    """Simulate large tables by disabling automatic broadcast joins and AQE partition coalescing."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf_overrides):
        yield
