import os
from pathlib import Path

import pytest

from cotrend.session import create_local_session
from cotrend.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark():
    # A time zone far from UTC exposes any result that depends on the session time zone.
    session = create_local_session(8, {"spark.sql.session.timeZone": "Asia/Tokyo"})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(autouse=True)
def plan_awkward_tables_as_if_large(request):
    """Disable broadcasts so the edge-case tables use salted joins, which the sample is too small to trigger."""
    parameters = getattr(getattr(request.node, "callspec", None), "params", {})
    if parameters.get("data_dir") == "awkward":
        spark_conf = request.getfixturevalue("spark").conf
        spark_conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        request.addfinalizer(
            lambda: spark_conf.unset("spark.sql.autoBroadcastJoinThreshold")
        )
        request.getfixturevalue("monkeypatch").setattr(
            "cotrend.operators.skew.ROWS_PER_SLOT", 1
        )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
