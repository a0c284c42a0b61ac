"""Data quality checks on the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators import quality
from reelkin.operators.catalog import explode_genres
from reelkin.operators.frames import union_with_label
from reelkin.operators.ratings import RATING_KEY
from reelkin.plans import audit
from reelkin.queries.inputs import InputTables
from reelkin.settings import SIDES


def orphan_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rated movies missing from the catalog, which would be recommended without a title."""
    inputs = InputTables(spark, data_dir)
    return quality.find_orphan_movies(inputs["ratings"], inputs["movies"])


def invalid_rating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored ratings with a missing field or a value that is not on the half-star scale."""
    return quality.find_invalid_ratings(InputTables(spark, data_dir)["ratings"])


def unknown_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find genre values that are not in the documented set."""
    return quality.find_unknown_genres(InputTables(spark, data_dir)["movies"])


def audit_neighbor_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts that check each neighbor table against the build invariants; fails on duplicate pairs."""
    return audit.audit_neighbors(spark, data_dir)


def profile_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the count, dimensions and norms of the stored movie and user vectors."""
    inputs = InputTables(spark, data_dir)
    return union_with_label(
        {side: quality.summarize_vectors(inputs[f"{side}_vectors"]) for side in SIDES},
        "side",
    )


def audit_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count holdout rows by category: unusable, leaked from training, cold-start or warm."""
    inputs = InputTables(spark, data_dir)
    return quality.count_holdout_categories(
        inputs["holdout_ratings"], inputs["ratings"]
    )


def model_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and movies present in only some of ratings, vectors and neighbor lists, a sign to rebuild."""
    inputs = InputTables(spark, data_dir)
    gaps = {
        side: quality.find_coverage_gaps(
            side,
            inputs["ratings"],
            inputs[f"{side}_vectors"],
            inputs[f"{side}_neighbors"],
        )
        for side in SIDES
    }
    return union_with_label(gaps, "side")


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, distinct users and distinct movies in each rating, catalog, vector and neighbor table."""
    inputs = InputTables(spark, data_dir)
    ids_by_table = {
        name: inputs[name].select(*RATING_KEY)
        for name in ("ratings", "holdout_ratings")
    }
    ids_by_table["movies"] = inputs["movies"].select("movie_id")
    for side in SIDES:
        for name in (f"{side}_vectors", f"{side}_neighbors"):
            ids_by_table[name] = inputs[name].selectExpr(f"id AS {side}_id")
    return quality.compute_table_sizes(ids_by_table)


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each uniqueness, foreign key and domain constraint, for use as a release gate."""
    inputs = InputTables(spark, data_dir)
    genres = (
        inputs["genres"]
        if inputs.tables.has("genres")
        else explode_genres(inputs["movies"])
    )
    neighbors = {side: inputs[f"{side}_neighbors"] for side in SIDES}
    return quality.count_rule_violations(
        inputs["movies"], genres, inputs["ratings"], neighbors
    )
