"""Synthetic test conversations and naive reference implementations of the conversation operators."""

import hashlib
import random
from collections import defaultdict
from itertools import pairwise

from reelkin.operators.frames import create_literal_df
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"

_ROLES = (
    ["user"] * 4 + ["assistant"] * 4 + ["system", "agent", "tool", "User", "", None]
)
_TEXTS = [
    "Hello.",
    "Größe?",
    "日本語! \t\n",
    "Yes.",
    "cut off",
    "no. really ",
    "",
    " \x0b",
    None,
]
# State machine for a well-formed dialogue: state -> {first letter of an accepted role: next state}.
_STATE_TRANSITIONS = {
    "start": {"s": "prompted", "u": "asked"},
    "prompted": {"u": "asked"},
    "asked": {"a": "answered"},
}
_STATE_TRANSITIONS["answered"] = _STATE_TRANSITIONS["prompted"]
_INSERTED_ROLES = {"u": "user", "a": "assistant"}


def generate_edge_case_turns(seed: int = 3) -> list[tuple]:
    """Generate turn rows that cover edge cases.

    Includes shared prefixes, duplicate conversations, null and tied turn numbers, duplicate rows,
    a very long text and a long conversation.
    """
    rng = random.Random(seed)
    rows = []
    conversations = [[]]
    for conv_id in [-(2**63), -3, *range(1, 120), 5_000_000_000, 2**63 - 1]:
        messages = rng.choice(conversations)[: rng.randint(0, 9)]
        messages += [
            (rng.choice(_ROLES), rng.choice(_TEXTS))
            for _ in range(rng.choice([0, 0, 1, 2, 5]))
        ]
        conversations.append(messages)
        turn_numbers = [3 * position - 4 for position in range(len(messages))]
        if conv_id % 4 == 0:
            turn_numbers = [rng.choice([None, 1, 2, 7]) for _ in messages]
        rows += [
            (conv_id, turn, *message) for turn, message in zip(turn_numbers, messages)
        ]
    rows += [
        (200, turn // 2, rng.choice(_ROLES), f"Line {turn % 61}{rng.choice('..!x')}")
        for turn in range(70)
    ]
    rows += [
        (conv_id, 0, "user", "long " * 100_000 + suffix)
        for conv_id, suffix in ((300, "."), (301, "."), (302, "!"))
    ]
    rows += [(303, 0, "ab", "c"), (304, 0, "a", "bc"), (None, 0, "user", "Nobody's.")]
    return rng.sample(rows + rows[5:40:7], len(rows) + 5)


def create_turns_df(spark, rows):
    extra_columns = {
        name: "turn"
        for name in "place path sizes stage slot count size ending fault cell parts edits".split()
    }
    df = with_conflicting_columns(create_literal_df(spark, list(rows), SCHEMA))
    return df.withColumns({name: df[source] for name, source in extra_columns.items()})


def group_sorted_turns(rows) -> dict[int, list[tuple]]:
    """Return the sorted (turn, role, text) rows of each conversation, keyed by conv_id."""
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_conv[conv_id].append((turn, role or "", text or ""))
    return {
        key: sorted(turns, key=lambda row: (row[0] is not None, row[0] or 0, row[1:]))
        for key, turns in turns_by_conv.items()
    }


def build_reference_trie(
    rows, conv_ids=(), size=lambda text: len(text.encode())
) -> list[tuple]:
    paths = dict.fromkeys(conv_ids, ()) | {
        key: tuple(row[1:] for row in turns)
        for key, turns in group_sorted_turns(rows).items()
    }
    ids_by_prefix = defaultdict(list)
    subtrees = defaultdict(set)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            ids_by_prefix[path[:depth]].append(conv_id)
            subtrees[path[:depth]] |= {
                path[:end] for end in range(depth, len(path) + 1)
            }
    return [
        (
            ids[0],
            len(node),
            ids_by_prefix[node[:-1]][0] if node else None,
            len(ids),
            sum(len(descendant) == len(node) + 1 for descendant in subtrees[node]),
            sum(len(subtrees[descendant]) == 1 for descendant in subtrees[node]),
            sum(
                (len(ids_by_prefix[descendant]) - 1) * size(descendant[-1][1])
                for descendant in subtrees[node]
                if descendant
            ),
            hashlib.sha256(
                ",".join(str(key) for key in ids if paths[key] == node).encode()
            ).hexdigest(),
        )
        for node, ids in ids_by_prefix.items()
    ]


def compute_reference_repair(rows) -> tuple:
    """Return the report and repaired turns of one conversation, using dynamic programming over dialogue states."""
    messages, defects = [row[1:] for row in rows], []
    for i, (role, text) in enumerate(messages):
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        defects.append(
            "b"
            if not last_char
            else (
                "d"
                if (role, text) in messages[:i]
                else "" if last_char in ".!?" else "t"
            )
        )

    def select_best_per_state(candidates):
        return {
            state: candidate
            for state, *candidate in sorted(
                candidates, key=lambda candidate: candidate[1:], reverse=True
            )
        }

    def apply_insertions(best):
        for _ in range(len(_STATE_TRANSITIONS)):
            candidates = [(state, *candidate) for state, candidate in best.items()]
            for state, (cost, edits, turns) in best.items():
                for role_code in _STATE_TRANSITIONS[state].keys() & _INSERTED_ROLES:
                    candidates.append(
                        (
                            _STATE_TRANSITIONS[state][role_code],
                            cost + 3,
                            edits + "I",
                            [*turns, (_INSERTED_ROLES[role_code], "")],
                        )
                    )
            best = select_best_per_state(candidates)
        return best

    best = apply_insertions({"start": (0, "", [])})
    for (role, text), defect in zip(messages, defects):
        candidates = [
            (state, cost + 4, edits + "D", turns)
            for state, (cost, edits, turns) in best.items()
        ]
        for state, (cost, edits, turns) in best.items() if defect in ("", "t") else ():
            for role_code, next_state in _STATE_TRANSITIONS[state].items():
                if role[:1] == role_code:
                    candidates.append(
                        (
                            next_state,
                            cost + 3 * len(defect),
                            edits + "K",
                            [*turns, (role, text)],
                        )
                    )
                if role_code in _INSERTED_ROLES:
                    candidates.append(
                        (
                            next_state,
                            cost + 3 + 3 * len(defect),
                            edits + "R",
                            [*turns, (_INSERTED_ROLES[role_code], text)],
                        )
                    )
        best = apply_insertions(select_best_per_state(candidates))
    turn_numbers = {row[0] for row in rows} - {None}
    n_missing_turns = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_invalid_transitions = sum(
        (prev[0][:1], curr[0][:1]) not in map(tuple, ("su", "ua", "au"))
        for prev, curr in pairwise(messages)
    )
    return (
        n_missing_turns,
        *map(defects.count, "bdt"),
        n_invalid_transitions,
        *min(best["start"], best["answered"]),
    )
