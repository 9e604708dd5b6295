from __future__ import annotations

import os

import pytest

from pollweave.session import build_session
from pollweave.sources import schemas
from tests.awkward import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    # The test tables are tiny, so large memory pages and the optimising JIT compiler would only add overhead.
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.buffer.pageSize": "1m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def generated_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return generated_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(schemas.TABLES, [])
    )


@pytest.fixture
def destination(tmp_path) -> str:
    return str(tmp_path / "destination")
