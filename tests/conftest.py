import os
from pathlib import Path

import pytest

from loadwright.session import build_session
from loadwright.sources.tables import Warehouse
from tests.hostile_hub import generate_edge_case_tables
from tests.support import write_hub_tables


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Results must not depend on the session time zone, so test with one that observes daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_hub() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder with the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def hostile_hub(spark, tmp_path_factory) -> str:
    return write_hub_tables(
        tmp_path_factory.mktemp("hostile"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_hub(spark, tmp_path_factory) -> str:
    """Create a hub in which every table except ``master_codes`` is empty."""
    return write_hub_tables(
        tmp_path_factory.mktemp("empty"),
        master_codes=generate_edge_case_tables(seed=1)["master_codes"],
    )


@pytest.fixture(scope="session", params=["sample_hub", "hostile_hub", "empty_hub"])
def any_hub(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
