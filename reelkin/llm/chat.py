"""Chat formatting for logs that store a new snapshot of a conversation each time it grows.

Each turn adds a hash of its position, role and text to a running sum. If a conversation's final sum equals a proper
prefix sum of another conversation, it is an earlier snapshot and is removed by an anti-join before rendering.
Deduplication shuffles only digests; the text is shuffled once, for rendering.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    count,
    expr,
    length,
    lit,
    replace,
    size,
    struct,
    transform,
    when,
)

from reelkin.operators.joins import lookup
from reelkin.operators.ranking import rank_within_groups
from reelkin.sources.scratch import materialize

TURNS_PER_PART = 1024

_PART_KEY = ["conv_id", "part"]
# Two independent 64-bit hashes, summed as decimals to avoid overflow.
_HASH_COLUMNS = ("first_lane", "second_lane")
_PREFIX_KEY = ["n_turns", *_HASH_COLUMNS]
_MAX_TURN = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as opening + role + separator + text + closing. Defaults to ChatML.

    To prevent turn injection, a `reserved` marker inside a role or text is escaped by inserting a zero-width space
    after its first character.
    """

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"
    reserved: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")


CHAT_ML = ChatTemplate()


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = CHAT_ML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the conversations in `turns` (`conv_id`, `turn`, `role`, `text`) that are not a prefix of a longer one.

    Returns `conv_id`, `part`, `n_turns`, `n_copies`, `text` and `trained_spans`. The spans are zero-based,
    end-exclusive code point ranges covering each text of the trained role and its closing marker. A conversation
    produces one row regardless of text length, unless it has more than `turns_per_part` turns. It is then split into
    parts of up to that many turns, numbered from 0, which concatenate to the full conversation.

    Identical conversations are deduplicated to the smallest `conv_id` and counted in `n_copies`. Turn numbers are used
    only for ordering. Duplicate rows count once, distinct rows with the same turn number are ordered by digest, and
    null turn numbers sort last. A null role becomes `missing_role`, a null text becomes empty, and rows with a null
    `conv_id` are ignored. Extra columns are dropped, and empty input returns no rows.
    """
    turns = turns.filter("conv_id IS NOT NULL").select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(_MAX_TURN)).alias("turn"),
        coalesce(col("role").cast("string"), lit(template.missing_role)).alias("role"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    digest_expr = "left(sha2(concat(length(role), ' ', role, text), 256), 32) AS digest"
    turns = _assign_parts(turns.selectExpr("*", digest_expr), turns_per_part)
    by_part = turns.withColumns(
        {name: _escape_reserved_markers(name, template) for name in ("role", "text")}
    ).groupBy(*_PART_KEY)
    parts = materialize(
        by_part.agg(
            expr("sort_array(collect_set(struct(turn, digest))).digest AS digests")
        )
    )
    numbered = parts.select(
        *_PART_KEY,
        expr("row_number() OVER (PARTITION BY conv_id ORDER BY part) - 1 AS number"),
    )
    deduplicated = numbered.join(_find_maximal_conversations(parts), "conv_id")
    texts = by_part.agg(
        expr("sort_array(collect_set(struct(turn, digest, role, text))) AS turns")
    )
    return texts.join(deduplicated, _PART_KEY).select(
        "conv_id",
        col("number").alias("part"),
        size("turns").alias("n_turns"),
        "n_copies",
        array_join(
            transform("turns", lambda turn: _render_turn(turn, template)), ""
        ).alias("text"),
        _compute_loss_spans(template).alias("trained_spans"),
    )


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add a `part` column. Only conversations with more than `turns_per_part` rows need their turns ranked."""
    long_convs = materialize(
        turns.groupBy("conv_id").count().filter(f"count > {turns_per_part}")
    )
    if long_convs.isEmpty():
        # A literal would be constant-folded out of the join keys, causing a second shuffle of the grouped texts.
        return turns.withColumn("part", expr("turn % 1"))
    turn_key = ["conv_id", "turn", "digest"]
    distinct_turns = materialize(
        lookup(turns.select(*turn_key), long_convs, "conv_id", "left_semi").distinct()
    )
    ranked = rank_within_groups(distinct_turns, turn_key[:1], turn_key[1:])
    later_parts = ranked.selectExpr(
        *turn_key, f"(rank - 1) DIV {turns_per_part} AS part"
    ).filter("part > 0")
    return lookup(turns, materialize(later_parts), turn_key, "left").fillna({"part": 0})


def _escape_reserved_markers(column: str, template: ChatTemplate) -> Column:
    value = col(column)
    for marker in template.reserved:
        value = replace(value, lit(marker), lit(f"{marker[0]}\u200b{marker[1:]}"))
    return value


def _find_maximal_conversations(parts: DataFrame) -> DataFrame:
    """Return `conv_id` and `n_copies` for each distinct conversation that is not a prefix of a longer one.

    Both sides of the anti-join are aggregated first, so a common prefix contributes only one row.
    """
    with_offsets = _add_preceding_part_sums(
        parts.selectExpr("*", "size(digests) AS n_turns"), "n_turns"
    )
    hash_exprs = (
        f"CAST(xxhash64('{name}', earlier_n_turns + place, digest) AS decimal(20)) AS {name}"
        for name in _HASH_COLUMNS
    )
    turn_hashes = materialize(
        with_offsets.selectExpr(
            *_PART_KEY, "earlier_n_turns", "posexplode(digests) AS (place, digest)"
        ).selectExpr(*_PART_KEY, "place", "1L AS n_turns", *hash_exprs)
    )
    window = (
        Window.partitionBy(*_PART_KEY)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = _add_preceding_part_sums(turn_hashes, *_PREFIX_KEY).select(
        [
            (col(f"earlier_{name}") + _sum_over(name, window))
            .cast("decimal(38)")
            .alias(name)
            for name in _PREFIX_KEY
        ]
    )
    totals = turn_hashes.groupBy("conv_id").agg(
        *(F.sum(name).cast("decimal(38)").alias(name) for name in _PREFIX_KEY)
    )
    distinct_convs = totals.groupBy(*_PREFIX_KEY).agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    return distinct_convs.join(prefix_sums.distinct(), _PREFIX_KEY, "left_anti").select(
        "conv_id", "n_copies"
    )


def _add_preceding_part_sums(df: DataFrame, *columns: str) -> DataFrame:
    """Add `earlier_<name>`, each column's sum over the conversation's preceding parts.

    Rows are pre-aggregated, so the window processes only one row per part.
    """
    window = (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = df.groupBy(*_PART_KEY).agg(*(F.sum(name).alias(name) for name in columns))
    preceding_sums = [
        _sum_over(name, window).alias(f"earlier_{name}") for name in columns
    ]
    return df.join(totals.select(*_PART_KEY, *preceding_sums), _PART_KEY)


def _sum_over(column: str, window: Window) -> Column:
    return coalesce(F.sum(column).over(window), lit(0))


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    return concat(
        lit(template.opening),
        turn.role,
        lit(template.separator),
        turn.text,
        lit(template.closing),
    )


def _compute_loss_spans(template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.end + len(template.opening + template.separator) + length(turn.role)
        end = (start + length(turn.text) + len(template.closing)).alias("end")
        appended = array_append(acc.spans, struct(start.alias("start"), end))
        return struct(
            end,
            when(turn.role == template.trained_role, appended)
            .otherwise(acc.spans)
            .alias("spans"),
        )

    initial = expr(
        "struct(0 AS end, CAST(array() AS array<struct<start: int, end: int>>) AS spans)"
    )
    return aggregate("turns", initial, accumulate_spans).spans
