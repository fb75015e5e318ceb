"""Shared fixtures for the Spark session and source extracts."""

from collections.abc import Callable

import pytest
from pyspark.sql import SparkSession

from reelmart.session import build_session
from reelmart.sources.extracts import Source, read_extracts
from tests.builders import make_messy_tables, write_extracts
from tests.support import sample_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.warehouse.dir": str(spark_dir),
        "spark.checkpoint.dir": str(spark_dir / "shared"),
        # Use a time zone with daylight saving time to expose any dependence on the session zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session(SparkSession.builder.master("local[*]").config(map=conf))
    session.sparkContext.setLogLevel("ERROR")
    session._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(spark_dir / "derby.log")
    )
    return session


@pytest.fixture
def make_source(spark, tmp_path_factory) -> Callable[..., Source]:
    """Return a factory that builds a ``Source`` from the given records for each table."""

    def build_source(**tables: list[dict]) -> Source:
        return read_extracts(
            spark, write_extracts(tmp_path_factory.mktemp("extracts"), **tables)
        )

    return build_source


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("messy"), **make_messy_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["messy", "empty", "sample"])
def source_dir(request, messy_dir, empty_dir) -> str:
    """Return the extract directory, parametrized over the messy, empty and sample datasets."""
    return {"messy": messy_dir, "empty": empty_dir, "sample": sample_dir("sf0.01")}[
        request.param
    ]
