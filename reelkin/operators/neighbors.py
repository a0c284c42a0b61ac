"""Rank and refresh stored neighbour tables, and measure their recall against the ground truth."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelkin.functions.stars import is_finite
from reelkin.functions.vectors import is_valid_vector
from reelkin.operators.joins import lookup
from reelkin.operators.pair_cosines import compute_pair_cosines
from reelkin.operators.ranking import top_k
from reelkin.operators.search import find_additional_neighbors, find_nearest_neighbors
from reelkin.settings import EXACT_SEARCH, N_FACTORS, N_NEIGHBORS, SearchSettings
from reelkin.sources.scratch import materialize

NEIGHBOR_KEY = ["id", "neighbor_id"]
NEIGHBOR_COLUMNS = [*NEIGHBOR_KEY, "similarity"]


def filter_valid_vectors(vectors: DataFrame, n_factors: int = N_FACTORS) -> DataFrame:
    """Return the rows whose `features` are exactly `n_factors` finite values."""
    return vectors.filter(is_valid_vector("features", n_factors)).select(
        "id", "features"
    )


def filter_valid_links(neighbors: DataFrame) -> DataFrame:
    """Return the rows of a neighbour table that have both ids and a finite similarity."""
    with_ids = neighbors.filter("id IS NOT NULL AND neighbor_id IS NOT NULL")
    return with_ids.filter(is_finite("similarity")).select(*NEIGHBOR_COLUMNS)


def rank_neighbors(neighbors: DataFrame, k: int = N_NEIGHBORS) -> DataFrame:
    """Return each id's top `k` neighbours with their `rank`, in the order in which predictions use them.

    Neighbours are found by signed similarity but ranked by absolute similarity, because a strong negative similarity
    is as informative as a strong positive one. So -0.9 comes before 0.3, and 0.3 before -0.3.
    """
    return top_k(
        filter_valid_links(neighbors),
        ["id"],
        "abs(similarity) DESC, similarity DESC, neighbor_id",
        k,
    )


def nest_neighbor_lists(neighbors: DataFrame) -> DataFrame:
    """Collect a newly built table into one row per id, with a `neighbors` array sorted by descending similarity."""
    entries_expr = "sort_array(collect_list(struct(-similarity AS negated, neighbor_id, similarity))) AS entries"
    return (
        neighbors.groupBy("id")
        .agg(expr(entries_expr))
        .selectExpr(
            "id",
            "entries.neighbor_id AS neighbor_id",
            "entries.similarity AS similarity",
        )
        .selectExpr("id", "arrays_zip(neighbor_id, similarity) AS neighbors")
    )


def compute_neighbor_changes(
    stored: DataFrame, vectors: DataFrame, search: SearchSettings = EXACT_SEARCH
) -> DataFrame:
    """Return the upserts that bring a stored table up to date with valid `vectors`, each with its `action`.

    A stored pair whose ids both have vectors is `updated` with their cosine similarity. An id with a vector but no
    stored rows has a new neighbour list `inserted`.
    """
    updated = compute_pair_cosines(stored, vectors).selectExpr(
        *NEIGHBOR_COLUMNS, "'updated' AS action"
    )

    new_vectors = vectors.join(stored.select("id").distinct(), "id", "left_anti")
    inserted = find_nearest_neighbors(vectors, search, owners=new_vectors)
    return updated.unionByName(
        inserted.selectExpr(*NEIGHBOR_COLUMNS, "'inserted' AS action")
    )


def remove_erased_neighbors(
    stored: DataFrame, erased_ids: DataFrame, vectors: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the neighbour table without `erased_ids`, and the `n_lost` count of each remaining `id` that lost rows.

    Each list is backfilled with as many rows as it lost, from the remaining valid `vectors`. Other rows are unchanged.
    """
    remaining = lookup(
        stored.select(*NEIGHBOR_COLUMNS), erased_ids.toDF("id"), "id", "left_anti"
    )
    flagged = lookup(
        remaining,
        erased_ids.toDF("neighbor_id").selectExpr("*", "true AS is_lost"),
        "neighbor_id",
        "left",
        stored,
    )
    flagged = materialize(flagged)
    retained = flagged.filter("is_lost IS NULL").select(*NEIGHBOR_COLUMNS)
    lost_counts = materialize(
        flagged.filter("is_lost").groupBy("id").agg(expr("count(*) AS n_lost"))
    )
    return (
        retained.union(
            find_additional_neighbors(
                vectors, retained, lost_counts.toDF("id", "n_wanted")
            )
        ),
        lost_counts,
    )


def compute_neighbor_recall(
    ids: DataFrame, true_lists: DataFrame, stored_lists: DataFrame
) -> DataFrame:
    """Return the recall for each of the `ids`: the fraction of its true neighbours found in its ranked, stored list."""

    def collect_neighbor_ids(neighbor_lists: DataFrame, alias: str) -> DataFrame:
        return neighbor_lists.groupBy("id").agg(
            expr(f"collect_list(neighbor_id) AS {alias}")
        )

    return (
        ids.select("id")
        .join(collect_neighbor_ids(true_lists, "truth"), "id", "left")
        .join(collect_neighbor_ids(stored_lists, "stored"), "id", "left")
        .selectExpr(
            "id",
            "coalesce(array_size(truth), 0) AS n_true",
            "coalesce(array_size(stored), 0) AS n_stored",
            "coalesce(array_size(array_intersect(truth, stored)), 0) AS n_common",
        )
        .withColumn("recall", expr("try_divide(n_common, n_true)"))
    )
