"""Shared fixtures for the Spark session and the portal test datasets."""

import os

import pytest

from termlens.session import build_session
from termlens.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import get_physical_plan, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    # The tests run many plans over few rows, where the optimizing JIT compiler costs more than it saves.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{java_options} -Dderby.system.home={temp_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir),
            # Use a time zone with daylight saving to expose unintended shifts of wall-clock timestamps.
            "spark.sql.session.timeZone": "Europe/Berlin",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def spread_out(configure):
    """Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def computed(spark, monkeypatch):
    """Capture the physical plans of all DataFrames a test writes or checkpoints, which the result's plan omits."""
    dataframe_cls, plans = type(spark.range(0)), []
    original_write = dataframe_cls.write.fget
    original_checkpoint = dataframe_cls.checkpoint

    def capture_plan(action):
        def wrapper(df):
            plans.append(get_physical_plan(df))
            return action(df)

        return wrapper

    monkeypatch.setattr(dataframe_cls, "write", property(capture_plan(original_write)))
    monkeypatch.setattr(dataframe_cls, "checkpoint", capture_plan(original_checkpoint))
    return plans


def _get_test_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def term_dir():
    """Return the path to a one-term dataset with a few hundred students."""
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_term_dir():
    """Return the path to a one-term dataset with a few thousand students, enough to measure accuracy."""
    return _get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="awkward",
        help="sets of tables on which to compare every query with its SQL: any of awkward,term,large_term,empty",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir", metafunc.config.getoption("tables").split(","), indirect=True
        )


@pytest.fixture
def data_dir(request):
    """Return the path to each dataset selected with ``--tables``."""
    return request.getfixturevalue(f"{request.param}_dir")
