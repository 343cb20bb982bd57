"""Shared fixtures for Spark sessions and input tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from effectframe.settings import SMALL_TABLE_BYTES, create_session_builder
from effectframe.sources.store import TableStore
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        create_session_builder("tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Use a large UTC offset so that dates computed in the session time zone fail the tests.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def large_spark(spark):
    """Return a session with small-table optimizations disabled, forcing every operator's large-table code path."""
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_BYTES, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(params=["spark", "large_spark"])
def either_spark(request):
    """Run a test against both the small-table and large-table code paths."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def small_tables():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("odd"), made_up.odd_tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "output"))
