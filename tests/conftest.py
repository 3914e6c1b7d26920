import os
from pathlib import Path

import pytest

from meterhouse.session import session_builder
from meterhouse.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.support", "tests.worked")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session in a time zone with DST, to expose any dependence on the session zone."""
    session = (
        session_builder("meterhouse-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the sample data root, which contains one data folder per scale."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample data")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def worked(spark, tmp_path):
    """Return a query harness, imported lazily so pytest rewrites its asserts to show row diffs."""
    from tests.worked import QueryTestHarness

    return QueryTestHarness(spark, tmp_path)
