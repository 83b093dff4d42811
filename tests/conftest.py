"""Shared fixtures for the Spark session and the source datasets."""

from __future__ import annotations

import pytest

from reelrank.queries.inputs import Inputs
from reelrank.session import build_session
from reelrank.settings import Paths, Settings
from tests.odd_tables import make_edge_case_rows, write_tables
from tests.support import sample_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[8,2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms3g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large, fractional-hour UTC offset to expose any time zone dependence.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> Inputs:
    """Small edge-case tables with nulls, duplicates, extreme values and hot keys."""
    return Inputs(
        spark, write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_rows())
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> Inputs:
    """Empty source tables."""
    return Inputs(spark, write_tables(tmp_path_factory.mktemp("empty"), {}))


@pytest.fixture(scope="session")
def small(spark) -> Inputs:
    """The sample tables with about 5,000 ratings."""
    return Inputs(spark, sample_data_dir("sf0.001"))


@pytest.fixture(scope="session")
def medium(spark) -> Inputs:
    """The sample tables with about 50,000 ratings, enough to train models on."""
    return Inputs(spark, sample_data_dir("sf0.01"))


@pytest.fixture
def settings(tmp_path) -> Settings:
    return Settings(paths=Paths.under(str(tmp_path)))
