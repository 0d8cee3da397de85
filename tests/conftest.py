"""Shared fixtures: the Spark session and the datasets used to test reports."""

import os
from pathlib import Path

import pytest

from tests import awkward
from tests.support import write_tables
from wardlake.session import build_session

JVM_OPTIONS = "-Xms2g -XX:+UseParallelGC -XX:+UseTransparentHugePages"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"{JVM_OPTIONS} -Dderby.system.home={tmp_path_factory.mktemp('derby')}",
        # Avoid creating a checksum file for each of the many small writes.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with a half-hour offset and DST to expose results that depend on the time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.TABLES)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), {table: [] for table in awkward.TABLES}
    )


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data(request):
    """Return the dataset path, parametrized over a realistic sample, a small edge-case dataset and empty tables."""
    if request.param == "sample":
        return str(request.getfixturevalue("sample_data") / "sf0.01")
    return request.getfixturevalue(f"{request.param}_data")
