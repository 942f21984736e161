import json
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from corretaje.registry import QUERIES
from corretaje.session import build_session
from corretaje.sources.files import Folder
from corretaje.sources.warehouse import Warehouse
from tests.building import write_tables
from tests.scrambling import write_fuzzed_tables


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="sf0.01,scrambled",
        help="what to compare the queries with their SQL on: folders of TEST_DATA_DIR, scrambled and empty",
    )


def pytest_generate_tests(metafunc):
    if "dataset" in metafunc.fixturenames:
        metafunc.parametrize(
            "dataset", metafunc.config.getoption("datasets").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    # Retry failed tasks once, to mimic task retries on a cluster.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def scrambled(sample, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("scrambled")
    write_fuzzed_tables(sample, data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def dataset(request, data_root) -> str:
    if request.param in ("scrambled", "empty"):
        return request.getfixturevalue(request.param)
    return str(data_root / request.param)


@pytest.fixture
def tables(spark, tmp_path_factory):
    """Return a function that writes a new data directory from lists of partial rows, keyed by table name."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)


@pytest.fixture
def run(spark, tables):
    """Return a function that runs a named query on a new data directory built from lists of partial rows."""
    return lambda query, **rows: QUERIES[query](spark, tables(**rows))


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def published(spark, out):
    """Return a function that reads the current version of a table in `out`."""
    return lambda table: Warehouse(spark, out).read(table)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def finished_sweeps() -> dict:
    return {}


@pytest.fixture
def for_each_name(request, finished_sweeps):
    """Return a function that runs a check concurrently for all selected values of a test's `name` parameter.

    Results are cached, and each test case reports only its own. A small query leaves most cores idle, so this is
    several times faster than running the cases sequentially.
    """

    def get_cache_key(item) -> tuple:
        return item.originalname, item.callspec.params.get("dataset")

    def run_check(check) -> None:
        cache_key = get_cache_key(request.node)
        if cache_key not in finished_sweeps:
            items = [
                item
                for item in request.session.items
                if hasattr(item, "callspec") and get_cache_key(item) == cache_key
            ]
            names = [item.callspec.params["name"] for item in items]
            with ThreadPoolExecutor(max_workers=6) as pool:
                finished_sweeps[cache_key] = {
                    name: pool.submit(check, name) for name in names
                }
        finished_sweeps[cache_key][request.node.callspec.params["name"]].result()

    return run_check


@pytest.fixture
def stop_once(monkeypatch):
    """Return a function that injects one failure per output directory, at the first manifest matching a condition.

    The failure is raised just after the manifest is written if `published` is true, and just before otherwise.
    """

    def inject_failure(condition, *, published: bool) -> None:
        original_create = Folder.create
        failed_paths = set()

        def create_or_fail(folder, file_name, text):
            should_fail = folder.path not in failed_paths and condition(
                json.loads(text)
            )
            if published or not should_fail:
                original_create(folder, file_name, text)
            if should_fail:
                failed_paths.add(folder.path)
                raise RuntimeError("stopped on purpose")

        monkeypatch.setattr(Folder, "create", create_or_fail)

    return inject_failure
