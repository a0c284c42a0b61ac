"""Detect structural faults in logged conversations and repair them with minimum-cost edits.

A range sort splits the rows into *parts* of bounded size, so a very large conversation is distributed over many tasks.
Each part is parsed with weighted CYK (`repair_grammar`), the chart cells are merged per conversation, and the edits are
joined back to the parts. Only the few bytes per row needed to build the audit are ever gathered in a single task.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    expr,
    lit,
    monotonically_increasing_id,
    right,
    rtrim,
)

from reelkin.llm.arrays import WHITE_SPACE
from reelkin.llm.batches import Columns, map_batches
from reelkin.llm.repair_grammar import (
    INVALID_SYMBOL,
    VALID_TRANSITIONS,
    Chart,
    EditCosts,
    get_min_cost_repair,
    merge_cells,
)
from reelkin.llm.turns import normalize_turns, turn_digest, find_empty_conversations
from reelkin.operators.joins import lookup
from reelkin.sources.scratch import materialize

ROWS_PER_PART = 1024
DEFAULT_COSTS = EditCosts()

_PART_KEY = ["conv_id", "part"]
_FAULT_TYPES = ["blank", "duplicate", "truncated"]
_COUNT_COLUMNS = ["gaps", *_FAULT_TYPES, "illegal"]
_CELL_SCHEMA = "array<struct<name: string, cost: long, audit: string>>"


class RepairResult(NamedTuple):
    """The per-conversation `report` and the repaired `conversations`."""

    report: DataFrame
    conversations: DataFrame


def repair_conversations(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    costs: EditCosts = DEFAULT_COSTS,
    rows_per_part: int = ROWS_PER_PART,
) -> RepairResult:
    """Repair the conversations in `turns` (`conv_id`, `turn`, `role`, `text`) so their role initials match (s?(ua)+)?.

    The report has these columns:

    - `conv_id`.
    - `gaps`: the count of missing turn numbers between the minimum and maximum (null if it overflows 64 bits).
    - `blank`, `duplicate`, `truncated`: row counts by first matching fault. A blank row is empty or only ASCII
      whitespace, a duplicate repeats an earlier role and text, and a truncated row does not end in . ! or ?.
    - `illegal`: the count of invalid transitions between adjacent roles.
    - `cost`, `audit`: the minimum-cost repair. The audit has one letter per edit: K (keep), R (change the role to user
      or assistant), D (delete, required for blank and duplicate rows) or I (insert an empty turn). Ties are broken by
      the lexicographically smallest audit.

    The repaired conversations have `conv_id`, a zero-based `part`, `n_parts` and the `turns` (`role`, `text`) derived
    from at most `rows_per_part` input rows. Concatenate the parts in order to rebuild a conversation; part boundaries
    depend on the partitioning. Conversations with no remaining turns are omitted.

    Rows are ordered by turn number (nulls first), role and text, so a repeated row counts as a duplicate. A null role
    or text is treated as empty, and texts are compared in full regardless of length. Rows with a null `conv_id` and
    any extra columns are dropped. IDs in `conv_ids` that have no rows are reported with zeros and an empty audit;
    apart from those, empty input produces empty output.
    """
    if rows_per_part < 1:
        raise ValueError("a part must hold at least one row")
    rows = _add_row_positions(normalize_turns(turns), rows_per_part)
    count_fields = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    schema = f"conv_id long, {count_fields}, cost long, audit string, parts array<struct<part: long, edits: string>>"
    summaries = _aggregate_conversations(_parse_parts(_detect_faults(rows), costs))
    repairs = materialize(map_batches(summaries, _select_repairs, schema))
    report = repairs.drop("parts")
    if conv_ids is not None:
        zeros = [f"0L AS {name}" for name in (*_COUNT_COLUMNS, "cost")]
        report = report.union(
            find_empty_conversations(conv_ids, report).selectExpr(
                "conv_id", *zeros, "'' AS audit"
            )
        )
    return RepairResult(report, _apply_edits(rows, repairs))


def _add_row_positions(turns: DataFrame, rows_per_part: int) -> DataFrame:
    """Add the global sort position (`place`), `part`, `digest` and last non-whitespace character, then materialize."""
    ordered = turns.orderBy("conv_id", "turn", "role", "text").withColumn(
        "place", monotonically_increasing_id()
    )
    last_char = right(rtrim("text", lit(WHITE_SPACE.decode())), lit(1)).alias("ending")
    return materialize(
        ordered.select(
            "*", expr(f"place DIV {rows_per_part} AS part"), turn_digest(), last_char
        )
    )


def _detect_faults(rows: DataFrame) -> DataFrame:
    """Replace `role` and `text` with the role's `initial`, the first matching `fault` and the grammar `symbol`."""
    dedup_key = ["conv_id", "digest"]
    occurrences = rows.groupBy(*dedup_key).agg(
        expr("min(place) AS first_place"), expr("count(*) AS n_rows")
    )
    metadata = rows.selectExpr(
        "* EXCEPT (role, text)",
        "IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o') initial",
    )
    fault_expr = """CASE WHEN ending = '' THEN 'blank'
                    WHEN place > first_place THEN 'duplicate'
                    WHEN ending NOT IN ('.', '!', '?') THEN 'truncated' END"""
    symbol_expr = f"CASE WHEN fault IS NULL THEN initial WHEN fault = 'truncated' THEN upper(initial) ELSE '{INVALID_SYMBOL}' END"
    joined = lookup(
        metadata, materialize(occurrences.filter("n_rows > 1")), dedup_key, "left"
    )
    return joined.withColumn("fault", expr(fault_expr)).withColumn(
        "symbol", expr(symbol_expr)
    )


def _parse_parts(rows: DataFrame, costs: EditCosts) -> DataFrame:
    """Return one row per part with its counts, role `initials` and CYK chart `cell`."""

    @arrow_udf(_CELL_SCHEMA)
    def parse_symbols(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chart = Chart(costs)
        entry_type = pa.struct(
            {"name": pa.string(), "cost": pa.int64(), "audit": pa.string()}
        )
        for batch in batches:
            cells = map(chart.parse, batch.to_pylist())
            yield pa.array(
                [[(name, *best) for name, best in cell.items()] for cell in cells],
                pa.list_(entry_type),
            )

    parts = rows.groupBy(*_PART_KEY).agg(
        expr("sort_array(collect_list(struct(place, initial, symbol))) AS in_order"),
        expr("min(turn) AS first_turn"),
        expr("max(turn) AS last_turn"),
        expr("size(collect_set(turn)) AS n_numbers"),
        *(expr(f"count_if(fault = '{fault}') AS {fault}") for fault in _FAULT_TYPES),
    )
    initials, symbols = (
        array_join(f"in_order.{name}", "") for name in ("initial", "symbol")
    )
    return parts.withColumns({"initials": initials, "cell": parse_symbols(symbols)})


def _aggregate_conversations(parts: DataFrame) -> DataFrame:
    """Return one row per conversation with its counts and its ordered `parts`, each with a row count and chart cell."""
    aggregated = parts.groupBy("conv_id").agg(
        expr(
            "sort_array(collect_list(struct(part, first_turn, last_turn, initials, cell))) AS parts"
        ),
        expr(
            "coalesce(max(last_turn)::decimal(20) - min(first_turn) + 1 - sum(n_numbers), 0) AS unnumbered"
        ),
        *(F.sum(fault).alias(fault) for fault in _FAULT_TYPES),
    )
    double_counted_expr = "size(filter(parts, (part, at) -> part.first_turn = get(parts, at - 1).last_turn))"
    valid_transition_regex = "|".join(
        f"{source}(?={target})" for source, target in VALID_TRANSITIONS
    )
    return aggregated.withColumn(
        "initials", array_join("parts.initials", "")
    ).selectExpr(
        "conv_id",
        f"try_cast(unnumbered + {double_counted_expr} AS bigint) AS gaps",
        *_FAULT_TYPES,
        f"length(initials) - 1L - regexp_count(initials, '{valid_transition_regex}') AS illegal",
        "transform(parts, part -> struct(part.part, length(part.initials) AS n_rows, part.cell)) AS parts",
    )


def _select_repairs(conversations: pa.RecordBatch) -> Iterator[Columns]:
    repairs = []
    for parts in conversations["parts"].to_pylist():
        cells = [
            {entry["name"]: (entry["cost"], entry["audit"]) for entry in part["cell"]}
            for part in parts
        ]
        cost, audit = get_min_cost_repair(merge_cells(cells))
        repairs.append((cost, audit, list(_split_edits_by_part(audit, parts))))
    yield [
        *conversations.select(["conv_id", *_COUNT_COLUMNS]).columns,
        *map(list, zip(*repairs)),
    ]


def _split_edits_by_part(audit: str, parts: list[dict]) -> Iterator[tuple[int, str]]:
    """Yield the edits of each part that retains a turn, encoding role changes as u or a and insertions as U or A."""
    edit_codes = []
    n_remaining = len(audit) - audit.count("D")
    for edit in audit:
        # A repaired conversation ends with an assistant turn, so the parity of the remaining turns determines the role.
        role = "ua"[n_remaining % 2]
        edit_codes.append({"R": role, "I": role.upper()}.get(edit, edit))
        n_remaining -= edit != "D"
    row_edits = re.findall("[UA]*.(?:[UA]+$)?", "".join(edit_codes))
    start = 0
    for part in parts:
        edits = "".join(row_edits[start : start + part["n_rows"]])
        start = start + part["n_rows"]
        if edits.strip("D"):
            yield part["part"], edits


def _apply_edits(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    edits = repairs.selectExpr(
        "conv_id", "size(parts) AS n_parts", "posexplode(parts) AS (number, edited)"
    )
    originals = rows.groupBy(*_PART_KEY).agg(
        expr("sort_array(collect_list(struct(place, role, text))) AS originals")
    )
    turn_expr = """struct(CASE lower(edit) WHEN 'k' THEN original.role WHEN 'u' THEN 'user' ELSE 'assistant' END AS role,
                     IF(edit IN ('U', 'A'), '', original.text) AS text)"""
    row_turns_expr = (
        f"transform(regexp_extract_all(of_row, '[^D]', 0), edit -> {turn_expr})"
    )
    part_turns_expr = f"zip_with(regexp_extract_all(edits, '[UA]*.', 0), originals, (of_row, original) -> {row_turns_expr})"
    return originals.join(
        edits.select("conv_id", "n_parts", "number", "edited.*"), _PART_KEY
    ).selectExpr(
        "conv_id", "number AS part", "n_parts", f"flatten({part_turns_expr}) AS turns"
    )
