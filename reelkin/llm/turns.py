"""Helpers for tables of conversation turns with columns `conv_id`, `turn`, `role` and `text`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def normalize_turns(turns: DataFrame) -> DataFrame:
    """Select and cast the four turn columns, dropping rows with a null `conv_id`. A null role or text becomes empty."""
    return turns.filter("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "bigint(turn) AS turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    )


def turn_digest(n_bytes: int = 16) -> Column:
    """Return a hexadecimal SHA-256 `digest` of a turn's `role` and `text`, truncated to `n_bytes`."""
    return expr(
        f"left(sha2(concat(length(role), ' ', role, text), 256), {2 * n_bytes}) AS digest"
    )


def find_empty_conversations(conv_ids: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the distinct non-null `conv_id` values in `conv_ids` that have no match in `rows`."""
    distinct_ids = (
        conv_ids.filter("conv_id IS NOT NULL")
        .selectExpr("bigint(conv_id) AS conv_id")
        .distinct()
    )
    return distinct_ids.join(rows.select("conv_id"), "conv_id", "left_anti")
