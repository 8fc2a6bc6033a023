"""Spark session and data directory fixtures shared by all tests."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from fieldtally.catalog import Query
from fieldtally.session import build_session
from tests.odd_tables import EdgeCaseTables
from tests.support import write_tables

# The tests compile thousands of small plans, so favor throughput over short GC pauses.
JVM_OPTIONS = "-XX:+IgnoreUnrecognizedVMOptions -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages"


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Run tests that block on a query result last, so the queries run concurrently with the other tests."""
    items.sort(key=lambda item: "answer" in item.fixturenames)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "fieldtally-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_dir} {JVM_OPTIONS}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            # Retain enough history for tests that count their jobs' input rows while other queries run concurrently.
            "spark.ui.retainedJobs": "5000",
            "spark.ui.retainedStages": "10000",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to verify that no result depends on the session time zone.
            "spark.sql.session.timeZone": "Europe/Paris",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cluster_like(spark: SparkSession) -> SparkSession:
    """Return a session that simulates large inputs by disabling automatic broadcast joins and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **EdgeCaseTables(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def data_dirs(sample_dir: str, odd_dir: str, empty_dir: str) -> dict[str, str]:
    return {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}


@pytest.fixture
def data_dir(data_dirs: dict[str, str], tables: str) -> str:
    """Return the input directory for the current test's query."""
    return data_dirs[tables]


@cache
def result_of(query: Query, session: SparkSession, data_dir: str) -> pa.Table:
    return query(session, data_dir).toArrow()


@pytest.fixture(scope="session", autouse=True)
def answers(
    request, spark, cluster_like, data_dirs
) -> Iterator[dict[tuple[Query, str], Future]]:
    """Run all queries required by the selected tests in the background and yield their futures."""

    def run_query(query: Query, tables: str) -> pa.Table:
        return result_of(
            query, cluster_like if tables == "odd" else spark, data_dirs[tables]
        )

    test_params = [
        item.callspec.params
        for item in request.session.items
        if "answer" in item.fixturenames
    ]
    query_keys = dict.fromkeys(
        (params["query"], params["tables"]) for params in test_params
    )
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {key: pool.submit(run_query, *key) for key in query_keys}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def answer(
    answers: dict[tuple[Query, str], Future], query: Query, tables: str
) -> pa.Table:
    """Return the result of the query specified by ``support.parametrize_query``."""
    return answers[query, tables].result()
