import pytest
from pyspark.sql.functions import expr, spark_partition_id

from reelkin.operators.joins import (
    common_elements,
    lookup,
    salted_join,
    apply_bloom_filter,
    with_bloom_filter,
)
from reelkin.operators.ranking import rank_within_groups, top_k
from reelkin.session import get_broadcast_threshold
from reelkin.sources.scratch import materialize
from tests.support import assert_same_rows, get_executed_plan


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows are duplicates with key 0; some keys are null or unmatched."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 != 1 THEN id % 200 END AS key"
    return spark.range(0, 3000, 1, 12).selectExpr(
        key_expr, "IF(id % 3 = 0, 0, id) AS value"
    )


def get_max_partition_fraction(df) -> float:
    partition_sizes = [
        row[1] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, facts, as_on_a_cluster, how):
    lookup_df = spark.range(300).selectExpr("id % 150 AS key", "id AS label")
    assert_same_rows(
        lookup(facts, lookup_df, "key", how),
        facts.join(lookup_df, "key", how).collect(),
    )


def test_salted_lookup_spreads_hot_key_with_duplicate_rows(
    spark, facts, as_on_a_cluster, configure
):
    configure("spark.sql.shuffle.partitions", "24")
    lookup_df = spark.range(200).selectExpr("id AS key", "id AS label")
    assert get_max_partition_fraction(facts.join(lookup_df, "key")) > 1 / 3
    assert get_max_partition_fraction(lookup(facts, lookup_df, "key")) < 1 / 6


def test_lookup_salts_using_precomputed_key_counts(
    spark, facts, as_on_a_cluster, configure
):
    configure("spark.sql.shuffle.partitions", "24")
    key_counts_df = materialize(facts.groupBy("key").count())
    joined_df = lookup(
        facts, key_counts_df, "key", like=key_counts_df, counted_in="count"
    )
    assert_same_rows(joined_df, facts.join(key_counts_df, "key").collect())
    assert get_max_partition_fraction(
        joined_df
    ) < 1 / 6 and "Aggregate" not in get_executed_plan(joined_df)


def test_lookup_broadcasts_only_small_tables(spark, facts):
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup(facts, spark.range(10).toDF("key"), "key", "left")
    )
    assert "BroadcastHashJoin" not in get_executed_plan(
        lookup(facts, spark.range(10**9).toDF("key"), "key", "left")
    )


def test_salted_join_handles_many_to_many_skew_on_both_sides(
    spark, facts, as_on_a_cluster
):
    right_df = spark.range(120).selectExpr("IF(id < 40, 0, id) AS key", "id AS label")
    joined_df = salted_join(facts, right_df, "key")
    assert_same_rows(joined_df, facts.join(right_df, "key").collect())
    assert get_max_partition_fraction(joined_df) < 1 / 3


def test_common_elements_intersects_sets_when_either_side_is_smaller(
    spark, as_on_a_cluster
):
    items_by_key = {1: range(200), 2: range(0, 300, 50), 3: [500], 4: range(0, 300, 50)}
    items_df = spark.createDataFrame(
        [(key, item) for key, items in items_by_key.items() for item in items],
        "key int, item int",
    )
    pairs = [(a, b) for a in range(1, 6) for b in range(1, 6)]
    result_df = common_elements(
        spark.createDataFrame(pairs, "a int, b int"),
        items_df.toDF("a", "item"),
        items_df.toDF("b", "item"),
        "item",
    )
    expected = [
        (a, b, item)
        for a, b in pairs
        for item in set(items_by_key.get(a, ())) & set(items_by_key.get(b, ()))
    ]
    assert_same_rows(result_df.select("a", "b", "item"), expected)


def test_bloom_filters_are_compact_for_small_sets_and_have_no_false_negatives(
    spark, as_on_a_cluster
):
    keys_df = spark.createDataFrame(
        [(size,) for size in (1, 8, 9, 30, 60, 100, 2000)], "key long"
    )
    bloom_df = with_bloom_filter(
        keys_df,
        keys_df.selectExpr("key", "explode(sequence(1L, key)) AS item"),
        "key",
        "item",
    )
    assert [
        row[1] for row in sorted(bloom_df.selectExpr("key", "size(_sketch)").collect())
    ] == [1, 1, 2, 4, 8, 16, 16]

    positives_by_key = apply_bloom_filter(
        bloom_df.selectExpr("*", "explode(sequence(1L, 5000L)) AS item"), "item"
    ).groupBy("key")
    for size, n_true_positives, n_false_positives in positives_by_key.agg(
        expr("count_if(item <= key)"), expr("count_if(item > key)")
    ).collect():
        assert n_true_positives == size and (size > 100 or n_false_positives < 350)


def test_top_k_applies_partial_group_limit_before_shuffle(facts):
    assert "row_number(), 5, Partial" in get_executed_plan(
        top_k(facts, ["key"], "value DESC", 5)
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_rank_within_groups_matches_window_when_groups_span_partitions(
    spark, as_on_a_cluster, keys
):
    df = spark.range(2000).selectExpr(
        "IF(id % 2 = 0, 7, id % 40) AS key", "id * 37 % 11 AS value", "id"
    )
    partition_clause = "PARTITION BY key" if keys else ""
    expected_df = df.selectExpr(
        "*",
        f"row_number() OVER ({partition_clause} ORDER BY value DESC, id)",
        f"count(*) OVER ({partition_clause})",
    )
    assert_same_rows(
        rank_within_groups(df, keys, ["-value", "id"]), expected_df.collect()
    )


@pytest.mark.parametrize(
    ("setting", "n_bytes"),
    [
        ("-1", -1),
        ("0", 0),
        ("4096b", 4096),
        ("2k", 2048),
        (" 10MB", 10 * 2**20),
        ("1g", 2**30),
    ],
)
def test_get_broadcast_threshold_parses_size_units(spark, configure, setting, n_bytes):
    configure("spark.sql.autoBroadcastJoinThreshold", setting)
    assert get_broadcast_threshold(spark) == n_bytes
