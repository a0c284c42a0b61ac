"""Apply deduplication decisions to the input rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, struct

from reelkin.sources.scratch import materialize

# Maximum number of 16-byte keys of dropped or duplicated rows to broadcast. Above this, the rows are shuffled once.
MAX_BROADCAST_ROWS = 2**21

_ROW_KEY = ["known_id", "row_hash"]


def row_hash() -> Column:
    """Return a hash of `doc_id` and `text` that distinguishes rows with the same or a null `doc_id`."""
    return expr("xxhash64(bigint(doc_id), coalesce(string(text), '')) AS row_hash")


def select_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one full row of `docs` for each `doc_id` and `row_hash` marked as `kept` in `decisions`.

    `decisions` must have a row for every row of `docs`. Most rows are kept and unique, so the join uses only the keys
    of dropped or duplicated rows. When those are broadcast, the other rows are not shuffled.
    """
    known_id = expr("coalesce(bigint(doc_id), 0) AS known_id")
    decisions_by_key = decisions.groupBy(known_id, "row_hash").agg(
        expr("any(kept) AS kept"), expr("count(*) AS n_rows")
    )
    flagged_keys = materialize(decisions_by_key.filter("NOT kept OR n_rows > 1"))
    n_flagged, n_duplicated = flagged_keys.selectExpr(
        "count(*)", "count_if(kept)"
    ).first()
    rows = docs.select(known_id, row_hash(), struct("*").alias("whole"))
    if n_flagged > MAX_BROADCAST_ROWS:
        return (
            _deduplicate_rows(rows)
            .join(flagged_keys.filter("NOT kept"), _ROW_KEY, "left_anti")
            .select("whole.*")
        )
    kept_rows = rows.join(broadcast(flagged_keys), _ROW_KEY, "left_anti")
    if n_duplicated:
        duplicates = rows.join(
            broadcast(flagged_keys.filter("kept")), _ROW_KEY, "left_semi"
        )
        kept_rows = kept_rows.union(_deduplicate_rows(duplicates))
    return kept_rows.select("whole.*")


def _deduplicate_rows(rows: DataFrame) -> DataFrame:
    """Keep one row per key. Each input partition is deduplicated locally before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*_ROW_KEY).orderBy(col("whole.text").isNull())
    )
    return rows.withColumn("repeat", row_number).filter("repeat = 1").drop("repeat")
