"""Shared fixtures for the Spark session and test datasets."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from gridtally import cli
from gridtally.schemas import SCHEMAS
from gridtally.session import build_session
from gridtally.sources.tables import Database
from tests.odd_tables import build_edge_case_tables
from tests.support import write_tables

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "3g",
        # Test inputs are tiny, so these settings favour fast startup over throughput.
        "spark.driver.extraJavaOptions": " ".join(FAST_STARTUP_JVM_OPTIONS),
        "spark.buffer.pageSize": "1m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.leafNodeDefaultParallelism": "3",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        # Use a zone with daylight saving time to expose results that depend on the session zone.
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    session = build_session("tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, spark):
    return write_tables(tmp_path_factory.mktemp("odd"), build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, spark):
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, []))


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def query_results(request, spark):
    """Run each selected test's query on its dataset and return the futures, keyed by test.

    Query planning dominates the runtime on small tables, so the queries run concurrently.
    """

    def run_query(query, input_dir):
        return query(spark, input_dir).checkpoint()

    with ThreadPoolExecutor(os.cpu_count()) as pool:
        return {
            item: pool.submit(
                run_query, *marker.args, request.getfixturevalue(fixture_name)
            )
            for item in request.session.items
            if (marker := item.get_closest_marker("query"))
            and (fixture_name := item.callspec.params["data_dir"])
        }


@pytest.fixture
def result(request, query_results, data_dir):
    """Return the result of running the test's `mark_query` query on `data_dir`."""
    return query_results[request.node].result()


@pytest.fixture
def database(spark):
    return Database.scratch(spark, "test")


@pytest.fixture
def command(spark, monkeypatch):
    """Return a function that runs a CLI command in the shared test session."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    return lambda command_line: cli.main(command_line.split())
