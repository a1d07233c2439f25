"""Fixtures shared by all tests."""

import os

import hypothesis
import pytest

from ledgerhouse.operators.slicing import MIN_HOT_ROWS_SETTING
from ledgerhouse.session import build_session
from tests.awkward import write_edge_case_inputs, write_sparse_inputs
from tests.support import settings

# Every example runs Spark jobs, so limit the number of examples and disable shrinking.
hypothesis.settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    phases=[hypothesis.Phase.explicit, hypothesis.Phase.generate],
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    overrides = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # This zone has a half-hour offset and a DST change on 2024-03-10; neither may affect results.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", overrides)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples_dir():
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return data_dir


@pytest.fixture(scope="session")
def tiny_dir(samples_dir):
    return f"{samples_dir}/sf0.001"


@pytest.fixture(scope="session")
def small_dir(samples_dir):
    return f"{samples_dir}/sf0.01"


@pytest.fixture(scope="session")
def medium_dir(samples_dir):
    return f"{samples_dir}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_inputs(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def sparse_dir(tmp_path_factory):
    return write_sparse_inputs(tmp_path_factory.mktemp("sparse"))


@pytest.fixture
def slicing(spark):
    """Treat any key with more rows than an average task as a hot key, regardless of table size."""
    with settings(spark, {MIN_HOT_ROWS_SETTING: "1"}):
        yield
