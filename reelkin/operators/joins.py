"""Skew-resistant joins, for data in which one join key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from reelkin.session import (
    get_broadcast_threshold,
    get_core_count,
    estimate_size_bytes,
    get_shuffle_partitions,
    choose_task_count,
)
from reelkin.settings import N_NEIGHBORS
from reelkin.sources.scratch import materialize

# A hot key is split into salt buckets of about this many rows, up to MAX_SALT_BUCKETS buckets.
ROWS_PER_PART = 5000
MAX_SALT_BUCKETS = 16_384
# Only this many of the most frequent keys are salted. Any other key holds less than 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 16_384
# Below this input size, skew is too small to matter.
MIN_BYTES_TO_SALT = 2**19

_BYTES_PER_BUSY_CORE = 8 * 2**20
_BLOOM_FILTER_WORDS = 16
_FOLDED_FILTER_WORDS = (1, 2, 4, 8)
_ELEMENTS_PER_WORD = 8


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is within the broadcast threshold. Guards every broadcast of data that can grow."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def with_join_hint(table: DataFrame) -> DataFrame:
    """Add a hint for the cheapest join strategy that the table's estimated size allows.

    Uses a broadcast join if the table is within the session's broadcast threshold, and a shuffle hash join if its size
    per shuffle partition is, which avoids sorting the other side. Larger tables use a sort-merge join, which can spill.
    """
    spark = table.sparkSession
    size = estimate_size_bytes(table)
    threshold = get_broadcast_threshold(spark)
    if size <= threshold:
        return broadcast(table)
    return (
        table.hint("shuffle_hash")
        if size <= threshold * get_shuffle_partitions(spark)
        else table
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all cores before a fan-out; large ones already have enough partitions."""
    n_cores = get_core_count(df.sparkSession)
    return (
        df.repartition(n_cores)
        if estimate_size_bytes(df) < n_cores * _BYTES_PER_BUSY_CORE
        else df
    )


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], n_bytes: float
) -> DataFrame:
    """Repartition by `keys` before a high-cardinality aggregation, scaling the partition count to `n_bytes` of input.

    This keeps each task's hash table the same size as the input grows, regardless of the shuffle partition setting.
    """
    return df.repartition(
        choose_task_count(df.sparkSession, n_bytes / _BYTES_PER_BUSY_CORE), *keys
    )


def lookup(
    facts: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
    counted_in: str | None = None,
) -> DataFrame:
    """Join `facts`, which may have hot keys, to a lookup `table` with few rows per key.

    The table is broadcast if it is small enough. Otherwise hot keys are salted in proportion to their frequency,
    which is counted in an extra pass over `facts`, or over `like` if that is a cheaper source of the same keys.
    The pass is skipped if `like` has one row per key, with the frequency in the column named by `counted_in`.
    `how` is inner, left, left_semi or left_anti.
    """
    keys = [on] if isinstance(on, str) else list(on)
    like = facts if like is None else like
    if fits_broadcast(table):
        return facts.join(broadcast(table), keys, how)
    if estimate_size_bytes(facts if counted_in else like) < MIN_BYTES_TO_SALT:
        return facts.join(table, keys, how)
    n_salts = _salt_bucket_count(counted_in or "count(*)", "_salts")
    hot_keys = _top_hot_keys(
        like.select(*keys, n_salts) if counted_in else like.groupBy(*keys).agg(n_salts),
        keys,
        "_salts",
    )
    facts = _assign_salt(_with_salt_counts(facts, hot_keys, keys), "_salts", keys)
    table = _explode_salts(table.join(hot_keys, keys, "left"), "_salts")
    return facts.join(table, [*keys, "_salts"], how).drop("_salts")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    left_like: DataFrame | None = None,
    right_like: DataFrame | None = None,
) -> DataFrame:
    """Inner join two DataFrames that may have hot keys on either or both sides.

    Unless `right` can be broadcast, each hot key's cross product is split over a 2D salt grid. Each cell yields about
    as many rows as one salt bucket of a `lookup` into neighbour lists. Key frequencies are counted in `left_like` and
    `right_like`, if given.
    """
    if fits_broadcast(right):
        return left.join(broadcast(right), on)
    key_counts = (
        (left if left_like is None else left_like)
        .selectExpr(on, "true AS is_left")
        .union((right if right_like is None else right_like).selectExpr(on, "false"))
        .groupBy(on)
        .agg(
            expr("count_if(is_left) AS n_left"),
            expr("count_if(NOT is_left) AS n_right"),
        )
    )
    fan_out = f"greatest(1, least(n_right, {ROWS_PER_PART}) / {N_NEIGHBORS})"
    salt_grid = key_counts.select(
        on,
        _salt_bucket_count(f"n_left * {fan_out}", "_rows"),
        _salt_bucket_count("n_right", "_columns"),
    )
    hot_keys = _top_hot_keys(salt_grid, [on], "_rows * _columns")
    left = _explode_salts(
        _assign_salt(_with_salt_counts(left, hot_keys, [on]), "_rows", [on]), "_columns"
    )
    right = _explode_salts(
        _assign_salt(_with_salt_counts(right, hot_keys, [on]), "_columns", [on]),
        "_rows",
    )
    return left.join(right, [on, "_rows", "_columns"]).drop("_rows", "_columns")


def _salt_bucket_count(n_rows: str, name: str) -> Column:
    return expr(
        f"int(greatest(1, least(ceil({n_rows} / {ROWS_PER_PART}), {MAX_SALT_BUCKETS}))) AS {name}"
    )


def _top_hot_keys(salt_counts: DataFrame, keys: list[str], n_buckets: str) -> DataFrame:
    """Return up to `MAX_HOT_KEYS` keys with the most salt buckets, marked for broadcast."""
    return broadcast(
        salt_counts.filter(f"{n_buckets} > 1")
        .orderBy(expr(f"-{n_buckets}"), *keys)
        .limit(MAX_HOT_KEYS)
    )


def _with_salt_counts(df: DataFrame, hot_keys: DataFrame, keys: list[str]) -> DataFrame:
    """Add the salt bucket counts of each row's key (null unless it is hot) and a `_draw` hash for choosing a bucket.

    The hash must be deterministic across task retries. It therefore excludes floats and arrays, which may depend on
    aggregation order, and distinguishes identical rows by their input partition.
    """
    hash_cols = ", ".join(
        name for name, dtype in df.dtypes if dtype in ("int", "bigint") or name in keys
    )
    return df.selectExpr(
        "*", f"xxhash64({hash_cols}, spark_partition_id()) AS _draw"
    ).join(hot_keys, keys, "left")


def _assign_salt(df: DataFrame, salt_col: str, keys: list[str]) -> DataFrame:
    """Replace the bucket count in `salt_col` with one salt value. Null keys never match, so they can take any salt."""
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    salt = f"int(pmod(_draw, IF({has_null_key}, {MAX_SALT_BUCKETS}, coalesce({salt_col}, 1))))"
    return df.selectExpr(f"* EXCEPT (_draw, {salt_col})", f"{salt} AS {salt_col}")


def _explode_salts(df: DataFrame, salt_col: str) -> DataFrame:
    """Replicate each row once per salt bucket, replacing the bucket count in `salt_col` with the salt value."""
    return df.selectExpr(
        f"* EXCEPT ({salt_col})",
        f"explode(sequence(0, coalesce({salt_col}, 1) - 1)) AS {salt_col}",
    )


def with_bloom_filter(
    df: DataFrame, sets: DataFrame, key: str, element_col: str
) -> DataFrame:
    """Attach to each row a Bloom filter of the elements that its key has in `sets`.

    If the rows then fan out to probe many elements, most of which have no match, `apply_bloom_filter` can prune them
    before the shuffle join with `sets`. If `sets` can be broadcast there is no shuffle, so no filter is attached.
    """
    if fits_broadcast(sets):
        return df
    return lookup(df, _build_bloom_filters(sets, key, element_col), key)


def apply_bloom_filter(df: DataFrame, element_col: str) -> DataFrame:
    """Drop the rows whose element is definitely absent from the filter attached by `with_bloom_filter`."""
    if "_sketch" not in df.columns:
        return df
    word_index, bit_mask = _bloom_filter_position(element_col, "size(_sketch)")
    return df.filter(f"(~_sketch[{word_index}] & {bit_mask}) = 0").drop("_sketch")


def _build_bloom_filters(sets: DataFrame, key: str, element_col: str) -> DataFrame:
    """Build each key's `_sketch`, a Bloom filter of bounded size that sets two bits per element.

    A filter is copied to every row that probes its set, so the filters of small sets are folded into fewer words.
    """
    word_index, bit_mask = _bloom_filter_position(element_col, _BLOOM_FILTER_WORDS)
    word_cols = [f"_word{i}" for i in range(_BLOOM_FILTER_WORDS)]
    word_aggs = (
        expr(f"bit_or(IF({word_index} = {i}, {bit_mask}, 0)) AS {name}")
        for i, name in enumerate(word_cols)
    )
    full_filters = sets.groupBy(key).agg(expr("count(*) AS _size"), *word_aggs)

    def fold_to(n_words: int) -> str:
        return f"array({', '.join(' | '.join(word_cols[i::n_words]) for i in range(n_words))})"

    fold_cases = " ".join(
        f"WHEN _size <= {n * _ELEMENTS_PER_WORD} THEN {fold_to(n)}"
        for n in _FOLDED_FILTER_WORDS
    )
    return full_filters.selectExpr(
        key, f"CASE {fold_cases} ELSE {fold_to(_BLOOM_FILTER_WORDS)} END AS _sketch"
    )


def _bloom_filter_position(element_col: str, n_words: int | str) -> tuple[str, str]:
    bit_mask = f"(shiftleft(1L, hash({element_col}) & 63) | shiftleft(1L, shiftright(hash({element_col}), 6) & 63))"
    return f"pmod(shiftright(hash({element_col}), 12), {n_words})", bit_mask


def common_elements(
    pairs: DataFrame, left: DataFrame, right: DataFrame, element_col: str
) -> DataFrame:
    """Return the intersection of each pair of sets, one row per common element.

    `pairs` has two columns, the keys of `left` and of `right`. Both have one row per key and element, and their
    other columns are passed through. Each pair scans its smaller set and probes the larger one, so a huge set
    stays cheap however many pairs reference it. The inputs are read several times.
    """
    left_key, right_key = pairs.columns
    sized = lookup(
        pairs, left.groupBy(left_key).agg(expr("count(*) AS n_left")), left_key
    )
    sized = lookup(
        sized,
        right.groupBy(right_key).agg(expr("count(*) AS n_right")),
        right_key,
        like=pairs,
    )
    sized = materialize(
        sized.selectExpr(left_key, right_key, "n_left <= n_right AS walks_left")
    )

    def intersect(
        subset: DataFrame,
        smaller: DataFrame,
        smaller_key: str,
        larger: DataFrame,
        larger_key: str,
    ) -> DataFrame:
        with_filters = with_bloom_filter(
            ensure_parallelism(subset.drop("walks_left")),
            larger,
            larger_key,
            element_col,
        )
        probes = apply_bloom_filter(
            salted_join(with_filters, smaller, smaller_key, left_like=subset),
            element_col,
        )
        return probes.join(with_join_hint(larger), [larger_key, element_col])

    return intersect(
        sized.filter("walks_left"), left, left_key, right, right_key
    ).unionByName(
        intersect(sized.filter("NOT walks_left"), right, right_key, left, left_key)
    )
