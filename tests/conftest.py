import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path

import pytest

from tillroll.jobs.home import Home
from tillroll.runtime import session_builder
from tillroll.sources import tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("tillroll tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the sample data directory, which has three scale factors: sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def home(spark, tmp_path) -> Home:
    return Home(spark, str(tmp_path / "home"))


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark session config for the duration of the test."""
    original_values = {}

    def set_conf(key: str, value: str) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def quick_retries(monkeypatch):
    monkeypatch.setattr(tables, "FIRST_RETRY_SECONDS", 0)


@pytest.fixture
def shuffled(spark, setting) -> Callable[[Callable], int]:
    """Return a function that runs an action and reports its shuffle bytes. Disables automatic broadcast joins."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    local_dirs = list(
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        }

    def get_file_size(file: Path) -> int:
        try:
            return file.stat().st_size
        except FileNotFoundError:
            return 0

    def measure_shuffle_bytes(action: Callable) -> int:
        existing_files = list_shuffle_files()
        action()
        return sum(map(get_file_size, list_shuffle_files() - existing_files))

    return measure_shuffle_bytes


@pytest.fixture
def ever_shuffled(spark, setting) -> Callable[[Callable], int]:
    """Like ``shuffled``, but polls during multi-query actions, as Spark may clean up their shuffle files early."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    local_dirs = list(
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_file_sizes() -> dict[Path, int]:
        sizes = {}
        for file in (
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
        return sizes

    def measure_shuffle_bytes(action: Callable) -> int:
        initial_sizes, observed_sizes = get_file_sizes(), {}
        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(action)
            while wait([future], timeout=0.02).not_done:
                observed_sizes |= get_file_sizes()
        future.result()
        return sum(
            size
            for file, size in (observed_sizes | get_file_sizes()).items()
            if file not in initial_sizes
        )

    return measure_shuffle_bytes
