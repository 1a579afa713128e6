"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from contextlib import ExitStack
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lexitally import build_session
from lexitally.session import scoped_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session with one retry per task and a temporary checkpoint directory."""
    session = build_session(
        "lexitally tests",
        master="local[*,2]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample datasets for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from tuples and a DDL schema."""

    def create_df(rows, schema):
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))

    return create_df


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark setting until the end of the test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            scoped_settings(spark, {name: value})
        )


@pytest.fixture
def as_if_large(configure):
    """Disable auto-broadcast joins and AQE coalescing so small inputs run like large ones."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
