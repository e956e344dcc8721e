import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import chdir
from pathlib import Path

import pytest

from gigsheet.session import build_session
from tests.support.tables import connect, write_corrupted_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    test_settings = {
        "spark.master": "local[*]",
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    # Start in a temp directory so that, as on a cluster, Python workers cannot import the library.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("gigsheet tests", test_settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_values = {}

    def apply_overrides(overrides):
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_values.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="module")
def side_by_side(request):
    """Run ``check(name)`` concurrently for the module's selected tests parametrized by ``name``.

    Small Spark jobs spend most of their time waiting, so running several takes little longer
    than running one. Each test then reads its result from its own future.
    """

    def run_all(check):
        items = [
            item for item in request.session.items if item.module is request.module
        ]
        names = [
            item.callspec.params["name"]
            for item in items
            if "name" in item.fixturenames
        ]
        with ThreadPoolExecutor(4) as pool:
            return {name: pool.submit(check, name) for name in names}

    return run_all


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def rough_dir(sample_dir, tmp_path_factory):
    """Copy the sample tables, injecting hot keys, nulls, duplicates and clock skew."""
    return write_corrupted_copy(sample_dir, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def rough_db(rough_dir):
    return connect(rough_dir)


@pytest.fixture(scope="session")
def sample_db(sample_dir):
    return connect(sample_dir)
