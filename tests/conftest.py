from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from rackpulse.session import get_or_create_session
from tests import awkward_fleet
from tests.builders import write_tables

_SETTINGS = {
    "spark.master": "local[4]",
    "spark.sql.shuffle.partitions": "3",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "ERROR",
    # This zone has a DST transition on the sample data's date. Results must not depend on the zone.
    "spark.sql.session.timeZone": "America/New_York",
    # On tiny tables, code generation and JIT optimisation cost more time than they save.
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    "spark.sql.ui.explainMode": "simple",
}
_JVM_OPTIONS = (
    "-Xmx4g -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    os.environ.setdefault("_JAVA_OPTIONS", _JVM_OPTIONS)
    session = get_or_create_session("tests", _SETTINGS)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def compiling(spark: SparkSession) -> SparkSession:
    """Return a session with code generation enabled, as in production."""
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.wholeStage", "true")
    session.conf.set("spark.sql.codegen.factoryMode", "FALLBACK")
    return session


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_fleet.build_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def run_ahead(
    request: pytest.FixtureRequest,
) -> Iterator[Callable[..., dict[tuple, Future]]]:
    """Precompute results for all selected cases of a parametrised test in a thread pool.

    Single-threaded query planning dominates on small tables, so this speeds up the suite considerably.
    """
    pool = ThreadPoolExecutor(4)

    def submit_cases(
        test_func: Callable, run_case: Callable, *param_names: str
    ) -> dict[tuple, Future]:
        selected_items = (
            item for item in request.session.items if item.function is test_func
        )
        cases = (
            tuple(item.callspec.params[name] for name in param_names)
            for item in selected_items
        )
        return {case: pool.submit(run_case, *case) for case in cases}

    yield submit_cases
    pool.shutdown(cancel_futures=True)
