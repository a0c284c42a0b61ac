"""Helpers for SparkSession setup, parallelism and size estimates, and concurrent job submission."""

import contextvars
import math
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

K = TypeVar("K")
V = TypeVar("V")

_MAX_WAVES = 64
_SIZE_UNITS = "kmgtp"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_lock = threading.Lock()
_cleanup_ref_counts: Counter[SparkSession] = Counter()

# Performance tuning only; these settings never affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
}


def build_session(
    app_name: str = "reelkin",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session, using the recommended settings unless `settings` or the cluster overrides them."""
    # Capturing the Python call site of every column costs more than building the query plans.
    builder = SparkSession.builder.appName(app_name).config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    )
    builder = builder.config(map=dict(settings or {}))
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_defaults(spark, RECOMMENDED_SETTINGS)
    return spark


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting that is not already set in the session config."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def releasing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when each query ends instead of waiting for garbage collection.

    This limits a multi-step job's disk usage to that of its largest step. An explicit user setting takes precedence.
    """
    with _cleanup_lock:
        owns_setting = (
            spark in _cleanup_ref_counts
            or spark.conf.get(_SHUFFLE_CLEANUP, None) is None
        )
        if owns_setting:
            _cleanup_ref_counts[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            if owns_setting:
                _cleanup_ref_counts[spark] -= 1
                if not _cleanup_ref_counts[spark]:
                    del _cleanup_ref_counts[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP)


def get_core_count(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """The session's `spark.sql.shuffle.partitions`."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_task_count(spark: SparkSession, target_tasks: float) -> int:
    """Round `target_tasks` up to a multiple of the core count.

    The result is capped at `_MAX_WAVES` tasks per core or the shuffle partition count, whichever is larger.
    """
    cores = get_core_count(spark)
    return min(
        cores * max(1, math.ceil(target_tasks / cores)),
        max(cores * _MAX_WAVES, get_shuffle_partitions(spark)),
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes."""
    size = (
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
        .strip()
        .lower()
        .removesuffix("b")
    )
    return int(size.rstrip(_SIZE_UNITS)) * 1024 ** (_SIZE_UNITS.find(size[-1]) + 1)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate without running a job: file sizes for scans, a loose upper bound after joins."""
    return int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    The jobs inherit the caller's job group and scheduler pool. The first failure is raised after all jobs finish.
    """
    with ThreadPoolExecutor(max(1, len(jobs))) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(job)
            )
            for job in jobs
        ]
    return [future.result() for future in futures]


def run_per_key(
    spark: SparkSession, keys: Iterable[K], job: Callable[[K], V]
) -> dict[K, V]:
    """Run `job` concurrently for each key in a small set, such as the movie and user sides of the model."""
    keys = list(keys)
    return dict(
        zip(
            keys,
            run_concurrently(spark, *(partial(job, key) for key in keys)),
            strict=True,
        )
    )
