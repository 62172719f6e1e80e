import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.messy_market import write_market_data
from tickvol.session import get_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "2g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = get_session("tickvol tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root) -> str:
    """Path to a dataset with about 170 labelled buckets."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    """Path to a dataset with about 1,700 labelled buckets."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large(data_root) -> str:
    """Path to a dataset with about 17,000 labelled buckets."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """Path to synthetic market data with every kind of data quality issue and hot keys that hold a third of a table."""
    return write_market_data(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Path to a dataset in which every table is empty."""
    return write_market_data(tmp_path_factory.mktemp("empty"), with_rows=False)


@pytest.fixture(scope="module")
def run_ahead(request):
    """Run ``check(**parameters)`` concurrently for all selected cases of a test, since small Spark jobs mostly wait.

    Yields a function that returns the result of a single test case.
    """
    futures = {}

    def get_result(test, check):
        for item in request.session.items:
            if item.function is test.function and item.nodeid not in futures:
                futures[item.nodeid] = pool.submit(check, **item.callspec.params)
        return futures[test.nodeid].result()

    with ThreadPoolExecutor(4) as pool:
        yield get_result
        pool.shutdown(cancel_futures=True)
