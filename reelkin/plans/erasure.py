"""Erase user data, for example after account closure, without retraining the model.

A warehouse retains its earlier versions, and this package never deletes its inputs. An erasure therefore writes a new
warehouse in which no version contains the users. Point the other jobs at it and decommission the old directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from reelkin.operators.frames import union_with_label, create_literal_df
from reelkin.operators.joins import lookup
from reelkin.operators.neighbors import remove_erased_neighbors, filter_valid_vectors
from reelkin.operators.parsing import parse_rating_lines
from reelkin.operators.ratings import serving_mean, user_means
from reelkin.plans.prepared import (
    read_current_ratings,
    read_table_facts,
    write_prepared_tables,
)
from reelkin.session import run_concurrently, run_per_key
from reelkin.settings import N_FACTORS
from reelkin.sources.filesystem import StoragePath
from reelkin.sources.scratch import materialize, scratch_scope
from reelkin.sources.warehouse import Snapshot, Warehouse

_ERASURE_ORIGIN_KEY = "erasure.origin"
_REPORT_SCHEMA = "table_name string, n_before bigint, n_removed bigint, n_added bigint, n_after bigint"

_ALWAYS_WRITTEN_TABLES = (
    "ratings",
    "holdout_ratings",
    "user_vectors",
    "user_neighbors",
)
_TABLES_WITH_USER_DATA = ("recommendations", "refused_ratings", "quarantine")
_TABLES_WITHOUT_USER_DATA = (
    "movies",
    "genres",
    "movie_vectors",
    "movie_neighbors",
    "ingest_log",
)


@scratch_scope()
def erase_users(
    spark: SparkSession,
    warehouse_path: str,
    users: DataFrame,
    output_path: str,
    n_factors: int = N_FACTORS,
) -> DataFrame:
    """Copy the warehouse to `output_path` without the `user_id` values in `users`, and return a per-table report.

    Removes all of their rows, valid or not, and every neighbor row that references them; `remove_erased_neighbors`
    backfills the affected lists. Other rows are unchanged. Deliveries, requests and answered panels are not copied.
    The output also contains the returned `erasure_report`, and `lost_neighbors` with the number of rows each list lost.

    The output must have no prior commits, unless they came from this same erasure, in which case the rerun is a no-op.
    """
    source = Warehouse(spark, warehouse_path)
    output = Warehouse(spark, output_path)
    erased_ids = materialize(
        users.selectExpr("bigint(user_id) AS user_id").dropna().distinct()
    )
    digest = erased_ids.selectExpr(
        "concat(count(*), '-', hex(coalesce(bit_xor(xxhash64(user_id)), 0)))"
    ).first()[0]
    idempotency_key = [str(StoragePath(spark, warehouse_path)), source.version, digest]
    if output.mark(_ERASURE_ORIGIN_KEY) == idempotency_key:
        return output.read("erasure_report")
    if output.version or output.names():
        raise ValueError(
            f"{output_path} has tables whose earlier versions might keep the users; give a new folder"
        )

    tables = {name: source.read_or_empty(name) for name in _ALWAYS_WRITTEN_TABLES}
    tables |= {
        name: source.read(name)
        for name in (*_TABLES_WITH_USER_DATA, *_TABLES_WITHOUT_USER_DATA)
        if source.has(name)
    }
    current_df = read_current_ratings(source)
    current_df = (
        current_df if source.is_plain("current_ratings") else materialize(current_df)
    )
    tables |= {"current_ratings": current_df, "user_means": user_means(current_df)}

    with output.transaction() as changes:

        def write_table(name: str) -> tuple:
            df = tables[name]
            if name == "user_neighbors":
                vectors_df = filter_valid_vectors(
                    _remove_erased_users(
                        erased_ids, "user_vectors", tables["user_vectors"]
                    ),
                    n_factors,
                )
                remaining_df, lost_df = remove_erased_neighbors(
                    df, erased_ids, vectors_df
                )
                n_lost = (
                    changes.replace("lost_neighbors", lost_df)
                    .selectExpr("coalesce(sum(n_lost), 0)")
                    .first()[0]
                )
                n_retained = (
                    lookup(df, erased_ids.toDF("id"), "id", "left_anti").count()
                    - n_lost
                )
            else:
                remaining_df, n_retained = (
                    _remove_erased_users(erased_ids, name, df),
                    None,
                )
            n_before, n_after = run_concurrently(
                spark, df.count, lambda: changes.replace(name, remaining_df).count()
            )
            n_retained = n_after if n_retained is None else n_retained
            return name, n_before, n_before - n_retained, n_after - n_retained, n_after

        report_df = create_literal_df(
            spark,
            sorted(run_per_key(spark, tables, write_table).values()),
            _REPORT_SCHEMA,
        )
        # Copy the merge and stream metadata so that replaying a delivery does not restore the erased users.
        for name, value in (
            source.marks() | {_ERASURE_ORIGIN_KEY: idempotency_key}
        ).items():
            changes.set_mark(name, value)
        if read_table_facts(source):
            write_prepared_tables(changes)
        return changes.replace("erasure_report", report_df)


def describe_remaining_users(snapshot: Snapshot) -> DataFrame:
    """Summarize each user after an erasure: row counts, `has_vector`, `neighbors`, `n_lost` and the `global_mean`."""
    user_dfs = {
        "rating": snapshot.read("ratings").select("user_id"),
        "test": snapshot.read("holdout_ratings").select("user_id"),
        "vector": snapshot.read("user_vectors").selectExpr("id AS user_id"),
        "loss": snapshot.read("lost_neighbors").selectExpr("id AS user_id", "n_lost"),
        "link": snapshot.read("user_neighbors").selectExpr(
            "id AS user_id", "struct(neighbor_id, similarity) AS link"
        ),
    }
    return (
        union_with_label(user_dfs, "kind")
        .filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            expr("count_if(kind = 'rating') AS n_rows"),
            expr("count_if(kind = 'test') AS n_test_rows"),
            expr("any(kind = 'vector') AS has_vector"),
            expr("coalesce(max(n_lost), 0) AS n_lost"),
            expr("sort_array(collect_list(link)) AS neighbors"),
        )
        .withColumn(
            "global_mean",
            serving_mean(snapshot.read("current_ratings"))
            .select("global_mean")
            .scalar(),
        )
    )


def _remove_erased_users(
    erased_ids: DataFrame, table_name: str, df: DataFrame
) -> DataFrame:
    """Filter out the rows of a table that belong to erased users."""
    if table_name in _TABLES_WITHOUT_USER_DATA:
        return df
    if table_name == "quarantine":
        parsed_df = parse_rating_lines(
            df.select("raw_line", "source", struct("*").alias("line"))
        )
        keyed_df = parsed_df.selectExpr(
            "IF(source = 'ratings', user_id, NULL) AS user_id", "line"
        )
        return lookup(keyed_df, erased_ids, "user_id", "left_anti").select("line.*")
    join_key = "id" if table_name == "user_vectors" else "user_id"
    return lookup(df, erased_ids.toDF(join_key), join_key, "left_anti").select(
        *df.columns
    )
