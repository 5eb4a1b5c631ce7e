import pytest

from tests.llm.support import write_corpus


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Disable automatic broadcast joins and salt every repeated key to simulate production-scale tables."""
    monkeypatch.setattr("cotrend.operators.skew.ROWS_PER_SLOT", 1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
