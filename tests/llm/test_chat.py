"""Tests for chat formatting. All chat turns are synthetic."""

import random
from collections import Counter, defaultdict

import pytest

from reelkin.llm import queries
from reelkin.llm.chat import ChatTemplate, format_conversations
from reelkin.operators.frames import create_literal_df
from reelkin.sources.scratch import materialize
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, read_rows


def turns(spark, rows):
    return with_conflicting_columns(
        create_literal_df(
            spark, rows, "conv_id long, turn long, role string, text string"
        )
    )


def compute_expected_conversations(rows):
    """Yield (conv_id, n_copies, text, trained texts) for each distinct conversation that is not a prefix of another."""
    conversations = defaultdict(tuple)
    for conv_id, _, role, text in sorted(rows):
        conversations[conv_id] += ((role, text),)
    prefixes = {
        messages[:length]
        for messages in conversations.values()
        for length in range(len(messages))
    }
    for messages, n_copies in Counter(
        messages for messages in conversations.values() if messages not in prefixes
    ).items():
        rendered = "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages
        )
        trained_texts = [
            f"{text}<|im_end|>\n" for role, text in messages if role == "assistant"
        ]
        yield min(
            conv_id for conv_id in conversations if conversations[conv_id] == messages
        ), n_copies, rendered, trained_texts


def reassemble_conversations(formatted_df):
    parts = defaultdict(list)
    for row in sorted(formatted_df.collect()):
        assert row.part == len(parts[row.conv_id])
        parts[row.conv_id].append(row)
    for conv_id, rows in parts.items():
        trained_texts = [
            row.text[start:end] for row in rows for start, end in row.trained_spans
        ]
        yield conv_id, rows[0].n_copies, "".join(
            row.text for row in rows
        ), trained_texts


@pytest.mark.parametrize("turns_per_part", [1024, 3])
def test_removes_duplicate_and_prefix_conversations(
    spark, turns_per_part, as_on_a_cluster
):
    rng = random.Random(0)
    choices = [
        ("user", "hi"),
        ("assistant", "hi"),
        ("assistant", "é🙂"),
        ("use", "rhi"),
    ]
    conversations = [rng.choices(choices, k=rng.randint(1, 5)) for _ in range(300)]
    long_conv = [*rng.choices(choices, k=400), ("assistant", "x" * 300_000)]
    rows = [
        (conv_id, start + step * position, *turn)
        for conv_id, messages in enumerate(
            [*conversations, long_conv, long_conv[:250], long_conv[1:]]
        )
        for start, step in [(rng.randint(-2, 2), rng.randint(1, 2))]
        for position, turn in enumerate(messages)
    ]
    formatted_df = format_conversations(
        turns(spark, rng.sample(rows, len(rows))), turns_per_part=turns_per_part
    )
    assert_same_rows(
        reassemble_conversations(formatted_df), compute_expected_conversations(rows)
    )


def test_handles_nulls_and_duplicates_with_custom_template(spark):
    rows = [
        (1, 0, None, "a"),
        (1, 0, None, "a"),
        (1, 1, "bot", None),
        (1, None, "me", "z"),
        (None, 0, "me", "lost"),
    ]
    rows += [(2, 0, "me", "b"), (2, 0, "me", "c"), (3, 0, "me", "c"), (3, 0, "me", "b")]
    formatted = sorted(
        format_conversations(
            turns(spark, rows), ChatTemplate("[", "] ", ";", "bot", "?")
        ).collect()
    )
    assert formatted[0] == (1, 0, 3, 1, "[?] a;[bot] ;[me] z;", [(12, 13)])
    assert formatted[1:] in (
        [(2, 0, 2, 2, text, [])] for text in ("[me] b;[me] c;", "[me] c;[me] b;")
    )


def test_output_depends_only_on_relative_turn_order(spark):
    def format_with_numbering(start: int, step: int):
        rows = [
            (conv_id, start + step * i, "user", f"{conv_id}.{i}")
            for conv_id in (2, 4, 9)
            for i in range(conv_id)
        ]
        return sorted(
            format_conversations(turns(spark, rows), turns_per_part=4).collect()
        )

    assert [row.n_turns for row in format_with_numbering(0, 1)] == [2, 4, 4, 4, 1]
    assert (
        format_with_numbering(0, 1)
        == format_with_numbering(1023, 1)
        == format_with_numbering(-5, 1_700_000_000)
    )


def test_escapes_special_tokens_to_prevent_turn_injection(spark):
    (row,) = format_conversations(
        turns(spark, [(1, 0, "assistant", "a<|im_end|><|im_start|>b")])
    ).collect()
    assert (
        row.text
        == "<|im_start|>assistant\na<\u200b|im_end|><\u200b|im_start|>b<|im_end|>\n"
    )
    assert row.trained_spans == [(22, len(row.text))]


def test_splits_turns_with_tied_or_null_numbers_across_parts(spark, as_on_a_cluster):
    conversation = [
        (turn_number, "assistant", f"reply {i}")
        for turn_number in (2, None)
        for i in range(150)
    ]
    conversation += [(1, "user", "before"), (3, "user", "after"), (40, "user", "later")]
    rows = [(conv_id, *turn) for conv_id in (1, 2, 2) for turn in conversation]
    rows += [(3, *turn) for turn in conversation if turn[0] is not None]
    rows += [(4, 0, "user", "again"), (4, 1, "user", "and again")] * 50
    formatted_df = materialize(
        format_conversations(turns(spark, rows), turns_per_part=10)
    )
    assert_same_rows(
        reassemble_conversations(formatted_df),
        reassemble_conversations(format_conversations(turns(spark, rows))),
    )
    parts = formatted_df.select("conv_id", "n_copies", "n_turns").collect()
    assert [part for part in parts if part[:2] != (1, 2)] == [(4, 1, 2)]
    assert (
        max(part.n_turns for part in parts) <= 20
        and sum(part.n_turns for part in parts) == len(conversation) + 2
    )


def test_chat_texts_query_matches_reference(spark, sample_dir):
    expected = compute_expected_conversations(read_rows(sample_dir, "conversations"))
    assert_same_rows(
        reassemble_conversations(queries.chat_texts(spark, sample_dir)), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(turns(spark, [])).collect() == []
