"""Shared Spark session and dataset fixtures."""

import os

import pytest

from tests.support import (
    LARGE_SCALE_SETTINGS,
    TEST_SETTINGS,
    make_edge_case_feed,
    make_edge_case_history,
    write_shop,
)
from tillroll.session import build_session, overridden


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local Spark session in a time zone far from UTC, to expose time zone dependencies."""
    settings = {
        **TEST_SETTINGS,
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # Allow one retry per task, since a cluster also retries failed tasks.
    with build_session("local[*, 2]", settings) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture
def as_if_large(spark):
    """Override the Spark config so that small inputs exercise the large-scale code paths."""
    with overridden(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def shop_dir():
    """The sample shop dataset, large enough to train the models on."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """A tiny shop dataset with nulls, ties, duplicates, gaps, hot keys and extreme amounts."""
    return write_shop(
        tmp_path_factory.mktemp("awkward"),
        make_edge_case_history(),
        make_edge_case_feed(),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A shop dataset with empty tables."""
    return write_shop(tmp_path_factory.mktemp("empty"))
