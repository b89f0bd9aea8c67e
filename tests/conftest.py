"""Shared pytest fixtures."""

import os
from itertools import count
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barrelmart.session import build_session
from barrelmart.sources.warehouse import Warehouse
from tests.support.awkward import write_edge_case_tables
from tests.support.builders import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # DST in this zone used to skip midnight, exposing any session time zone dependency.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            # These three settings reduce per-query overhead across hundreds of tiny queries.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _sample_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the samples")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir():
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return _sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path):
    """Return a factory that writes rows to a new data directory; unspecified tables are empty."""
    counter = count()
    return lambda **rows_by_table: write_tables(
        tmp_path / f"data-{next(counter)}", **rows_by_table
    )


@pytest.fixture
def frame(spark):
    """Return a factory that creates a DataFrame from a DDL schema and a list of tuples."""

    def create_df(ddl, rows):
        schema = StructType.fromDDL(ddl)
        records = [dict(zip(schema.names, row)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it on teardown."""
    original_conf = spark.conf.getAll
    overridden_keys = set()

    def set_conf(key, value):
        overridden_keys.add(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        if key in original_conf:
            spark.conf.set(key, original_conf[key])
        else:
            spark.conf.unset(key)
