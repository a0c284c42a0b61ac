import os
from collections.abc import Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reelkin.session import build_session
from tests import odd_tables
from tests.support import large_data_paths, session_setting, write_tables

JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "reelkin-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "2",
            "spark.driver.memory": "6g",
            # The tests run thousands of tiny plans, so these settings favour start-up time over throughput.
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.codegen.cache.maxEntries": "10000",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.generate_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Yield a function that overrides a Spark session config for the duration of one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(session_setting(spark, key, value))


@pytest.fixture
def scratch_root(tmp_path: Path, monkeypatch: pytest.MonkeyPatch) -> Path:
    """Point the shared scratch directory at a per-test path so leftover files can be inspected."""
    monkeypatch.setattr(
        "reelkin.sources.scratch.shared_folder", lambda _: str(tmp_path / "shared")
    )
    return tmp_path / "shared"


@pytest.fixture
def many_buckets(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force small tables to use as many buckets as large ones."""
    monkeypatch.setattr("reelkin.sources.buckets.BYTES_PER_SQUARED_BUCKET", 2)


@pytest.fixture
def as_on_a_cluster(spark: SparkSession) -> Iterator[None]:
    with large_data_paths(spark):
        yield
