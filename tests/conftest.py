import os
from pathlib import Path

import pytest

from bronzegate.session import session_builder
from bronzegate.storage.tables import Lakehouse
from tests.odd_tables import write_edge_case_tables
from tests.plain.tables import Tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="compare the queries on this folder of tables instead of the generated ones",
    )
    parser.addoption("--seed", type=int, default=2, help="seed of the generated tables")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = (
        session_builder("bronzegate-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(scratch_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(scratch_dir / "warehouse"))
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={scratch_dir}")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def lake(spark):
    return Lakehouse.scratch(spark)


@pytest.fixture
def fixed_plans(spark, lake):
    """The test lakehouse in a session with adaptive query execution and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return Lakehouse(session, lake.database, lake.location)


@pytest.fixture(scope="session")
def odd(request, tmp_path_factory):
    """Small generated tables in which nearly every row is an edge case."""
    if tables_dir := request.config.getoption("--tables"):
        return Tables(tables_dir)
    tables_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(tables_dir, request.config.getoption("--seed"))
    return Tables(tables_dir)


@pytest.fixture(scope="session")
def sample(request):
    """The realistic sample tables."""
    if tables_dir := request.config.getoption("--tables"):
        return Tables(tables_dir)
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name the sample tables")
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
