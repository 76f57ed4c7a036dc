import os

import pytest

from foliomill.models import similarity
from foliomill.operators import documents, entities, joins
from foliomill.session import build_session
from foliomill.sources import keyed
from tests.support.awkward_tables import write_tables


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a fractional UTC offset to verify that no job depends on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Retry failed tasks once, to mimic a cluster.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Return the path of a dataset with enough labelled records to evaluate a model."""
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_tables(folder)
    return str(folder)


@pytest.fixture
def tight_limits(spark, monkeypatch):
    """Lower every size threshold so that small inputs exercise the large-scale code paths."""
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 2)
    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 600)
    monkeypatch.setattr(keyed, "FEW_KEYS", 1)
    monkeypatch.setattr(documents, "PAGES_PER_BLOCK", 4)
    monkeypatch.setattr(entities, "STRETCH_CHARS", 4)
    monkeypatch.setattr(entities, "NAMES_PER_SLICE", 2)
    monkeypatch.setattr(similarity, "CROWD", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Run a test on the sample tables, then on the edge-case tables with lowered thresholds."""
    if request.param == "awkward":
        request.getfixturevalue("tight_limits")
    return request.getfixturevalue(f"{request.param}_dir")
