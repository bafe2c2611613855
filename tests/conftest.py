"""Shared fixtures."""

import inspect
import os
import tempfile
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.awkward_tables import write_edge_case_tables
from tidegate.plans.skew import MIN_TASK_ROWS_SETTING, UNSAMPLED_ROWS_SETTING
from tidegate.session import get_local_session

_OUTCOME_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark():
    """Return a SparkSession that partitions and salts even tiny inputs like large tables.

    Failed tasks are retried once, as on a cluster. An unusual time zone exposes hidden assumptions.
    """
    fast_startup_jvm_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    settings = {
        MIN_TASK_ROWS_SETTING: "4",
        UNSAMPLED_ROWS_SETTING: "0",
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.driver.extraJavaOptions": fast_startup_jvm_options,
    }
    session = get_local_session("*,2", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest sample dataset."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of edge-case input tables."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def new_folder(tmp_path_factory):
    """Return a factory that creates empty temporary directories for concurrent tests."""
    root = tmp_path_factory.mktemp("jobs")
    return lambda: Path(tempfile.mkdtemp(dir=root))


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Run a module's tests marked ``concurrent`` in a thread pool, as they mostly wait for Spark.

    They may only use parameters and session-scoped fixtures, and must not modify the session.
    """
    if not pyfuncitem.get_closest_marker("concurrent"):
        return None
    if _OUTCOME_KEY not in pyfuncitem.stash:
        with ThreadPoolExecutor(os.cpu_count()) as pool:
            for item in pyfuncitem.session.items:
                if item.path == pyfuncitem.path and item.get_closest_marker(
                    "concurrent"
                ):
                    item.stash[_OUTCOME_KEY] = pool.submit(
                        item.obj, **_resolve_test_arguments(item, pyfuncitem)
                    )
    pyfuncitem.stash[_OUTCOME_KEY].result()
    return True


def _resolve_test_arguments(
    item: pytest.Function, current_item: pytest.Function
) -> dict:
    params = item.callspec.params if hasattr(item, "callspec") else {}
    get_fixture = current_item.funcargs["request"].getfixturevalue
    arg_names = inspect.signature(item.obj).parameters
    return {
        name: params[name] if name in params else get_fixture(name)
        for name in arg_names
    }


@pytest.fixture(autouse=True)
def _fixture_access(request):
    """Expose ``request`` on every test so that concurrent tests can resolve their fixtures."""
