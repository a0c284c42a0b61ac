"""Tests for conversation structure repair. All conversations and their defects are synthetic."""

import random
import re
from collections import defaultdict
from itertools import product

import pytest

from reelkin.llm.repair_grammar import (
    BINARY_RULES,
    NONTERMINALS,
    Chart,
    EditCosts,
    get_min_cost_repair,
)
from reelkin.llm.structure_repair import repair_conversations
from tests.llm.dialogues import (
    group_sorted_turns,
    generate_edge_case_turns,
    compute_reference_repair,
    create_turns_df,
)
from tests.support import assert_same_rows, repeat_until_stage_retry

SYMBOLS = "suaoSUAOx"


def enumerate_valid_repairs(symbols: str, costs: EditCosts):
    """Yield (cost, audit) for each edit script that gives a well-formed dialogue with at most two consecutive inserts."""
    insertions = [
        (len(roles) * costs.insert, "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua", "au")
    ]
    choices = [insertions]
    for symbol in symbols:
        penalty = costs.truncation * symbol.isupper()
        keep_edits = [
            (penalty, "K", symbol.lower()),
            *((costs.rerole + penalty, "R", role) for role in "ua"),
        ]
        choices += [
            [(costs.delete, "D", ""), *(keep_edits if symbol != "x" else [])],
            insertions,
        ]
    for script in product(*choices):
        step_costs, audit, roles = zip(*script)
        if re.fullmatch("(s?(ua)+)?", "".join(roles)):
            yield sum(step_costs), "".join(audit)


def assert_repairs_match(repairs, rows) -> None:
    expected = {
        conv_id: compute_reference_repair(conv_turns)
        for conv_id, conv_turns in group_sorted_turns(rows).items()
    }
    assert_same_rows(
        repairs.report,
        [(conv_id, *report) for conv_id, (*report, _) in expected.items()],
    )
    parts_by_conv = defaultdict(list)
    for part in sorted(repairs.conversations.collect()):
        parts_by_conv[part.conv_id].append(part)
    assert all(
        [part[1:3] for part in parts] == [(i, len(parts)) for i in range(len(parts))]
        for parts in parts_by_conv.values()
    )
    repaired = {
        conv_id: [tuple(turn) for part in parts for turn in part.turns]
        for conv_id, parts in parts_by_conv.items()
    }
    assert repaired == {
        conv_id: turns for conv_id, (*_, turns) in expected.items() if turns
    }


def test_binary_rules_use_exactly_the_declared_nonterminals():
    assert {name for rule in BINARY_RULES for name in rule} == set(NONTERMINALS)


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=0, delete=9, insert=1, truncation=0)]
)
def test_chart_parser_finds_min_cost_edit_script(costs):
    chart, rng = Chart(costs), random.Random(1)
    spans = [
        *SYMBOLS,
        *product(SYMBOLS, repeat=2),
        *(rng.choices(SYMBOLS, k=3) for _ in range(9)),
    ]
    for span in map("".join, spans):
        assert get_min_cost_repair(chart.parse(span)) == min(
            enumerate_valid_repairs(span, costs)
        ), span


def test_single_split_of_long_spans_matches_exhaustive_parse():
    rng = random.Random(2)
    for length in range(4, 45, 2):
        span = "".join(rng.choices("uuuaaa" + SYMBOLS, k=length))
        full_parse = Chart(EditCosts(), window=length).parse(span)
        assert (
            Chart(EditCosts()).parse(span)
            == Chart(EditCosts(), window=1).parse(span)
            == full_parse
        )


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError):
        EditCosts(insert=0)


def test_small_repairs_match_hand_computed_result(spark):
    rows = [
        (1, 0, "system", "Be kind."),
        (1, 1, "user", "Hi!"),
        (1, 1, "user", "Hi!"),
        (1, 4, "user", "Well"),
    ]
    rows += [
        (2, None, "assistant", "Sure."),
        (3, 0, "user", None),
        (4, -(2**63), "", ""),
        (4, 2**63 - 1, "", ""),
    ]
    report_df, conversations_df = repair_conversations(
        create_turns_df(spark, rows), spark.range(4, 6).toDF("conv_id")
    )
    assert_same_rows(
        report_df,
        [
            (1, 2, 0, 1, 1, 2, 10, "KKDR"),
            (2, 0, 0, 0, 0, 0, 3, "IK"),
            (3, 0, 1, 0, 0, 0, 4, "D"),
            (4, None, 2, 0, 0, 1, 8, "DD"),
            (5, 0, 0, 0, 0, 0, 0, ""),
        ],
    )
    first_conv_turns = [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Well")]
    assert_same_rows(
        conversations_df,
        [
            (1, 0, 1, first_conv_turns),
            (2, 0, 1, [("user", ""), ("assistant", "Sure.")]),
        ],
    )


def test_edge_cases_match_reference_under_stage_retry(spark):
    rows = generate_edge_case_turns()
    turns_df = create_turns_df(spark, rows)
    repeat_until_stage_retry(
        spark, lambda: assert_repairs_match(repair_conversations(turns_df), rows)
    )


@pytest.mark.parametrize("rows_per_part", [1, 3])
def test_small_part_size_does_not_change_result(spark, as_on_a_cluster, rows_per_part):
    rows = generate_edge_case_turns(seed=rows_per_part)
    assert_repairs_match(
        repair_conversations(create_turns_df(spark, rows), rows_per_part=rows_per_part),
        rows,
    )


def test_large_conversation_is_split_into_bounded_parts(spark):
    rng = random.Random(4)
    rows = [
        (1, turn // 3 * 4, rng.choice(["user", "assistant"]), f"Say {turn % 2200}.")
        for turn in range(2500)
    ]
    repairs = repair_conversations(create_turns_df(spark, rows), rows_per_part=100)
    assert_repairs_match(repairs, rows)
    assert repairs.conversations.filter("size(turns) > 201").isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert [
        df.collect() for df in repair_conversations(create_turns_df(spark, []))
    ] == [[], []]
