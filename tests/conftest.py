import os
from functools import partial

import pytest

from bellsift.runtime.session import build_session
from bellsift.runtime.sizing import SMALL_INPUT_SETTING
from tests.support import made_up, odd_market


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cluster_spark(spark):
    """Return a session that forces large-input query plans, in a time zone far from both UTC and the market's."""
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples):
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def large_sample_dir(samples):
    return f"{samples}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("odd"), **odd_market.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def land(tmp_path_factory):
    """Provide a function that writes synthetic source tables to a new directory and returns its path."""
    return lambda **tables: made_up.write_tables(
        tmp_path_factory.mktemp("landed"), **tables
    )


@pytest.fixture
def frame(spark, tmp_path):
    """Provide a function that builds a source table DataFrame from synthetic rows."""
    return partial(made_up.frame, spark, tmp_path)


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
