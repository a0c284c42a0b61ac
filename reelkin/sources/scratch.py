"""Materialize intermediate tables in the cluster's shared checkpoint folder, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from pathlib import Path
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from reelkin.errors import ConfigurationError
from reelkin.session import run_per_key
from reelkin.sources.filesystem import StoragePath, write_parquet

T = TypeVar("T")

_scoped_folders: ContextVar[list[StoragePath] | None] = ContextVar(
    "scoped_folders", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise ConfigurationError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_scratch_root(spark)


@cache
def _get_local_scratch_root(spark: SparkSession) -> str:
    """Return the fallback scratch root for a local session, which is deleted on application exit."""
    folder = StoragePath(
        spark,
        Path(tempfile.gettempdir()).resolve().as_uri(),
        f"reelkin-{uuid.uuid4().hex}",
    )
    folder.make_temporary_folder()
    return str(folder)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that is deleted when the enclosing `scratch_scope` or the application exits."""
    folder = StoragePath(spark, shared_folder(spark), f"reelkin-{uuid.uuid4().hex}")
    folder.make_temporary_folder()
    scope_folders = _scoped_folders.get()
    if scope_folders is not None:
        scope_folders.append(folder)
    return str(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block or decorated job on exit, so they do not accumulate."""
    folders: list[StoragePath] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.release_temporary_folder()


def make_lazy_job(job: Callable[[], T]) -> Callable[[], T]:
    """Return a memoized `job` whose scratch tables belong to the current scope, wherever it is first called."""
    context = copy_context()
    return cache(lambda: context.run(job))


def materialize(frame: DataFrame) -> DataFrame:
    """Compute `frame` once and return a scan of the result.

    This truncates the lineage and, unlike caching, gives the optimizer accurate size statistics for later joins.
    """
    return _stored(frame, create_scratch_folder(frame.sparkSession))


def materialize_job(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `job` and delete its intermediate scratch tables."""
    folder = create_scratch_folder(spark)
    with scratch_scope():
        return _stored(job(), folder)


def materialize_per_key(
    spark: SparkSession, keys: Iterable[T], job: Callable[[], Mapping[T, DataFrame]]
) -> dict[T, DataFrame]:
    """Like `materialize_job`, for a job that returns one DataFrame for each of a small set of keys."""
    folders = {key: create_scratch_folder(spark) for key in keys}
    with scratch_scope():
        frames = job()
        return run_per_key(
            spark, folders, lambda key: _stored(frames[key], folders[key])
        )


def materialize_steps(
    frame: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply `steps` in sequence, materializing the result of each.

    After each step, its scratch tables and the previous step's result are deleted to keep disk usage bounded.
    """
    spark, previous_folder = frame.sparkSession, None
    for step in steps:
        folder = create_scratch_folder(spark)
        with scratch_scope():
            frame = _stored(step(frame), folder)
        if previous_folder:
            StoragePath(spark, previous_folder).release_temporary_folder()
        previous_folder = folder
    return frame


def iter_step_results(
    frame: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> Iterator[DataFrame]:
    """Apply `steps` in sequence and yield each result. Each step must materialize its own output.

    After each step, the previous step's scratch tables are deleted, so only the latest result is readable.
    """
    previous_folders: list[StoragePath] = []
    for step in steps:
        outer_folders = _scoped_folders.get()
        step_folders = []
        token = _scoped_folders.set(step_folders)
        try:
            frame = step(frame)
        finally:
            _scoped_folders.reset(token)
            if outer_folders is not None:
                outer_folders.extend(step_folders)
        for folder in previous_folders:
            folder.release_temporary_folder()
        previous_folders = step_folders
        yield frame


def _stored(frame: DataFrame, folder: str) -> DataFrame:
    write_parquet(frame, f"{folder}/rows")
    return frame.sparkSession.read.schema(frame.schema).parquet(f"{folder}/rows")
