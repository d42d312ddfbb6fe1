import os
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from loanflow.frames import create_small_df
from loanflow.session import JOB_SPARK_CONF
from loanflow.sources.storage import DataRoot
from tests.odd_book import write_edge_case_tables
from tests.settings import LARGE_DATA_CONF, changed


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=JOB_SPARK_CONF)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def table(spark):
    """Return a factory that creates a DataFrame from tuples and a schema."""

    def create_df(rows, schema):
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return create_small_df(
            spark, (dict(zip(schema.names, row)) for row in rows), schema
        )

    return create_df


@pytest.fixture
def root(spark, tmp_path):
    return DataRoot(spark, str(tmp_path))


@pytest.fixture
def configure(spark):
    """Return a function that overrides the Spark session config for the current test."""
    with ExitStack() as stack:
        yield lambda conf: stack.enter_context(changed(spark, conf))


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_DATA_CONF)


@pytest.fixture
def uncoalesced(configure):
    """Disable AQE partition coalescing so tests can check how rows are distributed."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test against both the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def sample_book():
    """Return the directory containing the sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_book(tmp_path_factory):
    """Write a small synthetic loan dataset of edge cases and return its directory."""
    folder = tmp_path_factory.mktemp("odd_book")
    write_edge_case_tables(folder)
    return str(folder)
