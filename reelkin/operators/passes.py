"""Run shuffle-heavy jobs in several passes, so that only one pass's shuffle data is on disk at a time."""

import math
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from reelkin.operators.frames import union_all
from reelkin.session import run_concurrently, get_core_count, estimate_size_bytes
from reelkin.sources.scratch import materialize_job

BYTES_PER_PASS = 2**31
# Every pass rescans the job's inputs. Beyond this many, the passes get larger instead, which keeps total work linear.
MAX_PASSES = 12
# Approximate ratio of the size of rows in a shuffle to their stored size.
_COMPRESSION_RATIO = 8
# With this many stored bytes per core, a single job saturates the cluster.
BYTES_PER_FILLED_CORE = 2**21


def clamp_pass_count(n_passes: float) -> int:
    """Round `n_passes` up and clamp it between 1 and `MAX_PASSES`."""
    return min(max(1, math.ceil(n_passes)), MAX_PASSES)


def estimate_shuffle_bytes(stored_bytes: float) -> float:
    """Estimate the shuffle size of a table from its stored size."""
    return stored_bytes * _COMPRESSION_RATIO


def pass_count_for_bytes(n_bytes: float) -> int:
    """Return the number of passes for a job that shuffles about `n_bytes`."""
    return clamp_pass_count(n_bytes / BYTES_PER_PASS)


def fits_one_pass(n_bytes: float) -> bool:
    return n_bytes <= BYTES_PER_PASS


def run_in_passes(
    job: Callable[..., DataFrame], inputs: Sequence[DataFrame], key: str, n_bytes: float
) -> DataFrame:
    """Run `job(*inputs)` on one hash bucket of `key` at a time and return the union of the materialized results.

    The job must process each `key` value independently. `n_bytes` is its estimated total shuffle size.
    """
    spark = inputs[0].sparkSession
    n_passes = pass_count_for_bytes(n_bytes)
    results = []
    for pass_index in range(n_passes):
        pass_inputs = (
            df.filter(
                f"pmod(xxhash64('pass', bigint({key})), {n_passes}) = {pass_index}"
            )
            for df in inputs
        )
        results.append(materialize_job(spark, partial(job, *pass_inputs)))
    return union_all(results)


def run_sequentially_if_large(table: DataFrame, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs whose cost scales with `table`, and return their results.

    Small jobs run concurrently. Large ones run sequentially, since concurrency would gain little and would put all
    their shuffle data on disk at once.
    """
    spark = table.sparkSession
    if estimate_size_bytes(table) < get_core_count(spark) * BYTES_PER_FILLED_CORE:
        return run_concurrently(spark, *jobs)
    return [job() for job in jobs]
