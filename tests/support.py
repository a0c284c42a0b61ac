"""Writing input tables, running SQL over them and comparing results."""

import math
import threading
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple
from unittest import mock
from urllib.parse import urlparse

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from reelkin.operators import joins
from reelkin.sources import warehouse
from reelkin.sources.schemas import INPUT_TABLES

# One unit in the last of the nine decimals that scores are rounded to, plus floating-point noise.
TOLERANCE = 1.1e-9

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}


def write_rows(path: Path, schema: str, rows) -> str:
    """Write tuples as one Parquet file."""
    fields = pa.schema(
        [
            (name, _ARROW_TYPES[kind])
            for name, kind in map(str.split, schema.split(", "))
        ]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(fields.names, row, strict=True)) for row in rows], fields
        ),
        path,
    )
    return str(path)


def write_tables(folder: Path, **tables) -> str:
    """Write every input table; those that are not given are empty."""
    for name, schema in INPUT_TABLES.items():
        write_rows(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def write_lines(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_rows(data_dir: str, name: str) -> list[tuple]:
    return list(
        zip(*pq.read_table(Path(data_dir, f"{name}.parquet")).to_pydict().values())
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """The result of a DuckDB statement, with each input table in `data_dir` as a view."""
    with duckdb.connect(config={"temp_directory": ""}) as database:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            database.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return database.sql(sql).to_arrow_table()


def is_close(actual, expected, tolerance: float = TOLERANCE) -> bool:
    """Equality of nested values, with a tolerance on floats."""
    if isinstance(actual, dict) and isinstance(expected, dict):
        return list(actual) == list(expected) and is_close(
            list(actual.values()), list(expected.values()), tolerance
        )
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-12, abs_tol=tolerance
        )
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact, [f"{value + 0:.5f}" for value in row if isinstance(value, float)]


def assert_same_rows(actual, expected, tolerance: float = TOLERANCE) -> None:
    """Both hold the same tuples equally often, in any order. `actual` may be a DataFrame."""
    actual = actual.collect() if hasattr(actual, "collect") else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert is_close(got, wanted, tolerance), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert_same_rows(
        *(list(zip(*table.to_pydict().values())) for table in (actual, expected))
    )


def get_executed_plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def assert_no_cross_join(plan: str) -> None:
    assert "Cartesian" not in plan and "NestedLoop" not in plan, plan


@contextmanager
def inspecting_writes(inspect: Callable[[str], None]) -> Iterator[None]:
    """Shows `inspect` the plan of every Parquet table that is written, scratch tables and other threads' included."""
    write = DataFrameWriter.parquet

    def inspected(writer, *args, **options):
        inspect(get_executed_plan(writer._df))
        return write(writer, *args, **options)

    with mock.patch.object(DataFrameWriter, "parquet", inspected):
        yield


class Write(NamedTuple):
    """A Parquet write, the folders of those that ran `beside` it, and those of earlier ones that were still `kept`."""

    folder: str
    columns: list[str]
    beside: list[str]
    kept: list["Write"]


@contextmanager
def recording_writes() -> Iterator[list[Write]]:
    """Collects every Parquet write as it begins, scratch tables and other threads' included."""
    write = DataFrameWriter.parquet
    writes = []
    running = {}
    lock = threading.Lock()

    def recorded(writer, folder, *args, **options):
        with lock:
            kept = [
                earlier._replace(kept=[])
                for earlier in writes
                if Path(urlparse(earlier.folder).path).exists()
            ]
            for other in running.values():
                other.beside.append(folder)
            running[folder] = Write(folder, writer._df.columns, list(running), kept)
            writes.append(running[folder])
        try:
            return write(writer, folder, *args, **options)
        finally:
            with lock:
                del running[folder]

    with mock.patch.object(DataFrameWriter, "parquet", recorded):
        yield writes


@contextmanager
def recording_opened_files() -> Iterator[dict[str, set[str]]]:
    """Collects, by table, the files behind every scan of a warehouse, whether or not it is ever run."""
    opened = defaultdict(set)
    scan = warehouse.scan_folder

    def recorded(spark, schema, folder, wanted):
        rows = scan(spark, schema, folder, wanted)
        path = Path(folder)
        opened[path.stem if path.suffix == ".parquet" else path.parent.name].update(
            rows.inputFiles()
        )
        return rows

    with mock.patch.object(warehouse, "scan_folder", recorded):
        yield opened


def buckets_of(files) -> set[int]:
    return {
        int(Path(file).parent.name.partition("=")[2])
        for file in files
        if "/key_bucket=" in file
    }


@contextmanager
def session_setting(spark, key: str, value: str) -> Iterator[None]:
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


@contextmanager
def large_data_paths(spark) -> Iterator[None]:
    """Makes small tables take the paths meant for large ones: no broadcasts, salted keys, many partitions."""
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
        mock.patch.multiple(joins, MIN_BYTES_TO_SALT=0, ROWS_PER_PART=10),
    ):
        yield


def repeat_until_stage_retry(spark, check: Callable[[], None]) -> None:
    """Run `check` while the executor's shuffle outputs vanish, until Spark has had to run some stage again."""
    environment = spark._jvm.org.apache.spark.SparkEnv.get()
    finished = threading.Event()
    tracker = spark.sparkContext.statusTracker()
    seen = set()
    retried = set()

    def lose_the_executor() -> None:
        while not retried and not finished.is_set():
            environment.mapOutputTracker().removeOutputsOnExecutor(
                environment.executorId()
            )
            for _ in range(50):
                seen.update(tracker.getActiveStageIds())
                finished.wait(0.02)
            retried.update(
                stage
                for stage in map(tracker.getStageInfo, seen)
                if stage and stage.currentAttemptId
            )

    losses = threading.Thread(target=lose_the_executor)
    losses.start()
    try:
        for _ in range(20):
            check()
            if retried:
                break
    finally:
        finished.set()
        losses.join()
    assert retried


def collect_vectors(frame) -> dict[int, np.ndarray]:
    return {
        row.id: np.array(row.features)
        for row in frame.select("id", "features").collect()
    }
