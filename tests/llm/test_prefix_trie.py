"""Tests for the conversation prefix trie. All conversations are synthetic."""

import hashlib

import pytest

from reelkin.llm import prefix_trie as trie_module
from reelkin.llm.ordered_digests import sha256_concat_by_key
from reelkin.llm.prefix_trie import build_prefix_trie
from reelkin.operators.frames import create_literal_df
from tests.llm.dialogues import (
    generate_edge_case_turns,
    build_reference_trie,
    create_turns_df,
)
from tests.support import assert_same_rows, repeat_until_stage_retry


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_small_trie_matches_hand_computed_result(spark):
    rows = [(conv_id, 0, "user", "Größe?") for conv_id in (10, 9, 4, 7)]
    rows += [(4, 1, "assistant", "Big."), (7, 5, "assistant", None)]
    conv_ids_df = create_literal_df(spark, [(2,), (2,), (4,), (None,)], "conv_id int")
    expected = [
        (2, 0, None, 5, 1, 2, 24, digest("2")),
        (4, 1, 2, 4, 2, 2, 24, digest("9,10")),
        (4, 2, 4, 1, 0, 1, 0, digest("4")),
        (7, 2, 4, 1, 0, 1, 0, digest("7")),
    ]
    assert_same_rows(
        build_prefix_trie(create_turns_df(spark, rows), conv_ids_df), expected
    )


def test_edge_cases_match_reference_under_stage_retry(spark):
    rows = generate_edge_case_turns()
    expected = build_reference_trie(rows)
    repeat_until_stage_retry(
        spark,
        lambda: assert_same_rows(
            build_prefix_trie(create_turns_df(spark, rows)), expected
        ),
    )


def test_small_stride_and_run_size_do_not_change_result(spark, as_on_a_cluster):
    rows = [row for row in generate_edge_case_turns(seed=5) if row[0] != 200]
    trie_df = build_prefix_trie(
        create_turns_df(spark, rows),
        n_tokens="length(text)",
        stride=6,
        turns_per_run=100,
    )
    assert_same_rows(trie_df, build_reference_trie(rows, size=len))


def test_skewed_prefixes_and_duplicate_conversations_are_split_across_runs(
    spark, monkeypatch
):
    rows = [(conv_id, 0, "system", "Be brief.") for conv_id in range(0, 9000, 3)]
    rows += [
        (conv_id, 1, "user", f"Question {conv_id}?") for conv_id in range(0, 9000, 6)
    ]
    group_sizes = []
    original_map_groups = trie_module.map_groups

    def map_groups_spy(nodes_df, key, *args):
        group_sizes.extend(
            row["count"] for row in nodes_df.groupBy(key).count().collect()
        )
        return original_map_groups(nodes_df, key, *args)

    monkeypatch.setattr(trie_module, "map_groups", map_groups_spy)
    assert_same_rows(
        build_prefix_trie(create_turns_df(spark, rows), turns_per_run=60),
        build_reference_trie(rows),
    )
    assert len(group_sizes) > 2 and max(group_sizes) <= 60


def test_empty_input_has_no_root_and_empty_conversations_have_only_root(spark):
    assert build_prefix_trie(create_turns_df(spark, [])).collect() == []
    trie_df = build_prefix_trie(
        create_turns_df(spark, []), spark.range(8, 11).toDF("conv_id")
    )
    assert_same_rows(trie_df, [(8, 0, None, 3, 0, 1, 0, digest("8,9,10"))])
    with pytest.raises(ValueError):
        build_prefix_trie(create_turns_df(spark, []), stride=0)


def test_parts_are_hashed_in_order_across_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    rows = [(1, part, str(part)) for part in (4, 0, 10, 2, 3)] + [
        (2, 0, "é"),
        (3, 0, ""),
        (3, 1, ""),
    ]
    digests_df = sha256_concat_by_key(
        create_literal_df(spark, rows, "key long, part int, text string"),
        "key",
        ";",
        "key = 2",
    )
    assert_same_rows(
        digests_df, [(1, digest("0;2;3;4;10")), (2, digest("é")), (3, digest(";"))]
    )
