import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from boxsift.operators import streaks
from boxsift.session import build_session
from tests.awkward_data import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            # The tests run many tiny jobs, for which the optimizing JIT compiler never pays off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.shuffle.partitions": "3",
            # A large, fractional-hour UTC offset exposes any dependency on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"


@pytest.fixture(scope="session")
def larger_sample_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> Path:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return data_dir


@pytest.fixture(scope="module")
def run_cases_together(
    request: pytest.FixtureRequest,
) -> Callable[..., dict[str, Future]]:
    """Run all selected cases of a parametrized test in a thread pool, since tiny Spark jobs mostly wait."""

    def run(
        test_func: Callable, param_name: str, run_case: Callable
    ) -> dict[str, Future]:
        cases = [
            item.callspec.params[param_name]
            for item in request.session.items
            if item.function is test_func
        ]
        with ThreadPoolExecutor(6) as pool:
            return {case: pool.submit(run_case, case) for case in cases}

    return run
