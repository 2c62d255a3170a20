import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from ordermill.catalog import discover_queries
from ordermill.session import build_session
from ordermill.storage.warehouse import Warehouse
from tests.support.datasets import generate_edge_case_tables, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a non-UTC session so that every test also checks time zone independence."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "3",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(request, dataset) -> str:
    """Return the data directory for the test's `dataset` parameter."""
    return request.getfixturevalue(dataset)


@pytest.fixture(scope="module")
def running(request, spark):
    """Yield futures for the queries the module's tests need, run concurrently to use all cores."""

    def run_query(query: str, data_dir: str):
        return discover_queries()[query](spark, data_dir).toArrow()

    query_dataset_pairs = dict.fromkeys(
        (test.callspec.params["query"], test.callspec.params["dataset"])
        for test in request.session.items
        if test.module is request.module and "result" in test.fixturenames
    )
    pool = ThreadPoolExecutor(4)
    yield {
        (query, dataset): pool.submit(
            run_query, query, request.getfixturevalue(dataset)
        )
        for query, dataset in query_dataset_pairs
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running, query, dataset):
    """Return the result of running the test's `query` on its `dataset`, as an Arrow table."""
    return running[query, dataset].result()


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.temporary(spark, buckets=2)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Disable automatic broadcast joins and partition coalescing to mimic large-data plans."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
