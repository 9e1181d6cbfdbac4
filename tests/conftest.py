import os
from pathlib import Path

import pytest

from receiptflow.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.made_up import FileStreamInput


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Results must not depend on the time zone, so use a large, fractional UTC offset with DST.
            "spark.sql.session.timeZone": "Australia/Adelaide",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def sample_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def arrivals(spark, tmp_path):
    return FileStreamInput(tmp_path / "arrivals")
