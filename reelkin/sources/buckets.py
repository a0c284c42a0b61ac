"""Hash-bucketed Parquet folders, so that looking up a few keys opens only a few files.

A folder's name ends with its bucket key and bucket count. The count grows with the square root of the data size, which
keeps both bucket size and listing cost manageable: 5 MB gives 32 buckets, and 100 TB gives 131,072 buckets of 760 MB.
Rows are sorted by key within each file, which lets Parquet skip all pages but one.
"""

import math
import re
from functools import cached_property
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelkin.operators.joins import lookup
from reelkin.operators.passes import pass_count_for_bytes, estimate_shuffle_bytes
from reelkin.session import estimate_size_bytes
from reelkin.sources.filesystem import StoragePath, write_parquet
from reelkin.sources.scratch import materialize, scratch_scope

BUCKET_COLUMN = "key_bucket"
# A folder of n * n times this many bytes gets n buckets.
BYTES_PER_SQUARED_BUCKET = 4096
# Maximum number of keys pushed down as a scan filter. Larger key sets use a semi join.
MAX_PUSHDOWN_KEYS = 256

# Parquet checks each value of an IN list up to this length. Longer lists are pushed down only as a range.
_KEYS_PER_IN_LIST = 10
_BUCKET_SUFFIX_PATTERN = re.compile(r"\.by-(\w+)-(\d+)$")


class Layout(NamedTuple):
    """Bucketing spec. `n_buckets` is a power of two, so a key's bucket determines its bucket in any smaller layout."""

    key: str
    n_buckets: int

    @classmethod
    def of(cls, folder: str) -> "Layout | None":
        match = _BUCKET_SUFFIX_PATTERN.search(folder)
        return cls(match[1], int(match[2])) if match else None

    def bucket(self) -> str:
        return f"int(pmod(xxhash64(bigint({self.key})), {self.n_buckets})) AS {BUCKET_COLUMN}"


def choose_bucket_count(n_bytes: float) -> int:
    """Return the bucket count for a folder of the given size."""
    return 2 ** int(math.log2(max(1, n_bytes / BYTES_PER_SQUARED_BUCKET)) / 2)


def get_max_bucket_count(folders: list[str]) -> int:
    """Return the largest bucket count among `folders`. An unbucketed folder counts as one bucket."""
    return max(
        (layout.n_buckets for layout in map(Layout.of, folders) if layout), default=1
    )


class KeyLookup:
    """Looks up the single column of `ids` as `key` in `folders`. Collects at most one row per bucket."""

    def __init__(self, ids: DataFrame, key: str, folders: list[str]):
        self._layout = Layout(key, get_max_bucket_count(folders))
        self._ids = ids.toDF(key).dropna().distinct()
        key_buckets = (
            self._ids.selectExpr(key, self._layout.bucket())
            .limit(MAX_PUSHDOWN_KEYS + 1)
            .collect()
        )
        self._named = (
            dict(key_buckets) if len(key_buckets) <= MAX_PUSHDOWN_KEYS else None
        )

    @cached_property
    def _buckets(self) -> set[int]:
        if self._named is not None:
            return set(self._named.values())
        return {
            bucket
            for (bucket,) in self._ids.selectExpr(self._layout.bucket())
            .distinct()
            .collect()
        }

    def buckets_of(self, layout: Layout) -> list[int]:
        return sorted({bucket % layout.n_buckets for bucket in self._buckets})

    def select(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the rows matching the lookup keys."""
        key = self._layout.key
        if self._named is None:
            return lookup(df, materialize(self._ids), key, "left_semi").select(
                *df.columns
            )
        in_lists = (
            ", ".join(f"{value}L" for value in values)
            for values in batched(sorted(self._named), _KEYS_PER_IN_LIST)
        )
        return df.filter(
            " OR ".join(f"{key} IN ({values})" for values in in_lists) or "false"
        )


def write_buckets(
    df: DataFrame,
    prefix: str,
    key: str,
    n_bytes: float | None = None,
    divisible: bool = False,
) -> str:
    """Write `df` to a new bucketed folder whose path starts with `prefix`, and return the suffix of that path.

    Unless `n_bytes` provides a size estimate, `df` is materialized to measure it. The bucket of a hot key is written by
    several tasks. Set `divisible` if computing a subset of the keys costs little more than its share of the work plus a
    scan; large outputs are then written in multiple passes, each covering a subset of the buckets.
    """
    with scratch_scope():
        if n_bytes is None:
            df, divisible = materialize(df), True
            n_bytes = estimate_size_bytes(df)
        layout = Layout(key, choose_bucket_count(n_bytes))
        suffix = f".by-{key}-{layout.n_buckets}"
        df = df.selectExpr("*", layout.bucket())
        n_passes = (
            min(pass_count_for_bytes(estimate_shuffle_bytes(n_bytes)), layout.n_buckets)
            if divisible
            else 1
        )
        for pass_index in range(n_passes):
            pass_df = (
                df.filter(f"{BUCKET_COLUMN} % {n_passes} = {pass_index}")
                if n_passes > 1
                else df
            )
            rebalanced_df = pass_df.hint(
                "rebalance", col(BUCKET_COLUMN)
            ).sortWithinPartitions(BUCKET_COLUMN, key)
            write_parquet(
                rebalanced_df,
                prefix + suffix,
                partition_by=BUCKET_COLUMN,
                append=pass_index > 0,
            )
    return suffix


def scan_folder(
    spark: SparkSession, schema: str, folder: str, wanted: KeyLookup | None = None
) -> DataFrame:
    """Read a Parquet folder, bucketed or not. Buckets with no `wanted` key are pruned without being listed or read."""
    layout = Layout.of(folder)
    if layout is None:
        return spark.read.schema(schema).parquet(folder)
    reader = spark.read.schema(f"{schema}, {BUCKET_COLUMN} int").option(
        "basePath", folder
    )
    if wanted is None or len(wanted.buckets_of(layout)) == layout.n_buckets:
        return reader.parquet(folder).drop(BUCKET_COLUMN)
    bucket_ids = ",".join(map(str, wanted.buckets_of(layout)))
    bucket_glob = StoragePath(spark, folder, f"{BUCKET_COLUMN}={{{bucket_ids}}}")
    if StoragePath(spark, folder).exists() and not bucket_glob.matches_anything():
        return spark.createDataFrame([], schema).limit(0)
    return (
        reader.parquet(str(bucket_glob))
        .filter(f"{BUCKET_COLUMN} IN ({bucket_ids})")
        .drop(BUCKET_COLUMN)
    )
