"""Per-group ranking operators that are robust to data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelkin.sources.scratch import materialize


def top_k(df: DataFrame, keys: Sequence[str], order_by: str, k: int) -> DataFrame:
    """Return the top `k` rows of each group by the SQL ordering `order_by`, with a 1-based `rank`.

    Spark limits every group to `k` rows per input partition before the shuffle, so no task receives all the
    rows of a hot key.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS rank"
    return df.selectExpr("*", rank_expr).filter(f"rank <= {k}")


def rank_within_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based `rank` within its group and the `group_size`, for groups of any size.

    `order_by` lists SQL expressions, sorted ascending, that must leave no ties. A global sort range-partitions
    large groups; a window over one row per group and partition then computes each partition's rank offset.
    """
    sorted_rows = df.orderBy(*keys, *map(expr, order_by))
    indexed_rows = materialize(
        sorted_rows.selectExpr(
            "*",
            "spark_partition_id() AS _run",
            "monotonically_increasing_id() AS _place",
        )
    )
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    offsets = (
        indexed_rows.groupBy(*keys, "_run")
        .agg(expr("count(*) AS n_rows"), expr("max(_place) AS last_place"))
        .selectExpr(
            *keys,
            "_run",
            f"sum(n_rows) OVER ({partition_clause} ORDER BY _run) - last_place AS _shift",
            f"sum(n_rows) OVER ({partition_clause}) AS group_size",
        )
    )
    return indexed_rows.join(offsets, [*keys, "_run"]).selectExpr(
        *df.columns, "_place + _shift AS rank", "group_size"
    )
