"""Load CSV deliveries into the `movies`, `genres` and `ratings` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from reelkin.operators import parsing
from reelkin.operators.catalog import explode_genres
from reelkin.operators.frames import cross_join_constants, union_with_label, union_all
from reelkin.plans.prepared import drop_prepared_tables
from reelkin.session import run_concurrently, run_per_key
from reelkin.sources.deliveries import read_lines, read_unnumbered_lines
from reelkin.sources.scratch import scratch_scope
from reelkin.sources.warehouse import Snapshot, Transaction, Warehouse

# Metadata key for the last `row_no` in the rating history before any streamed rows were appended.
STREAM_OFFSET_KEY = "ratings.stream_offset"
# Metadata key for the mapping from each merged delivery's digest to its first and last `row_no` in the history.
MERGED_DELIVERIES_KEY = "ratings.merged_deliveries"

_LINE_PARSERS = {
    "movies": parsing.parse_movie_lines,
    "ratings": parsing.parse_rating_lines,
}
_LINE_CHECKS = {
    "movies": parsing.check_movie_lines,
    "ratings": parsing.check_rating_lines,
}
_SOURCE_OF_TABLE = {"movies": "movies", "genres": "movies", "ratings": "ratings"}


@scratch_scope()
def load_database(
    spark: SparkSession,
    warehouse_path: str,
    movie_files: str | None = None,
    rating_files: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Atomically overwrite the tables for the given deliveries and return a summary of the stored data.

    Invalid lines are written to the `quarantine` table. With `strict`, any invalid line fails the job and
    leaves the existing tables unchanged.
    """
    warehouse = Warehouse(spark, warehouse_path)
    with warehouse.transaction() as changes:
        write_database(changes, movie_files, rating_files, strict)
    return describe_database(warehouse)


@scratch_scope()
def check_deliveries(
    spark: SparkSession,
    warehouse_path: str,
    movie_files: str | None = None,
    rating_files: str | None = None,
) -> DataFrame:
    """Dry-run `load_database`, writing and returning only the `quarantine` table."""
    with Warehouse(spark, warehouse_path).transaction() as changes:
        return _write_quarantine(
            changes, _parse_and_check_lines(spark, movie_files, rating_files)
        )


def read_rating_files(spark: SparkSession, rating_files: str) -> DataFrame:
    """Read ratings from CSV files, with or without headers, in a single pass. Unparseable lines are skipped."""
    return parsing.extract_readable_ratings(
        parsing.parse_rating_lines(read_unnumbered_lines(spark, rating_files))
    )


def read_rating_lines(spark: SparkSession, rating_files: str) -> DataFrame:
    """Read, parse and number all lines of a rating delivery."""
    return read_lines(spark, rating_files, parsing.parse_rating_lines)


def write_database(
    changes: Transaction,
    movie_files: str | None,
    rating_files: str | None,
    strict: bool,
) -> None:
    """Perform the writes of `load_database` within an existing transaction."""
    validated_dfs = _parse_and_check_lines(changes.spark, movie_files, rating_files)

    def write_quarantine() -> None:
        quarantine_df = _write_quarantine(changes, validated_dfs)
        if strict:
            parsing.require_no_rejects(
                quarantine_df.filter(col("source").isin(*validated_dfs))
            )

    def write_catalog() -> None:
        movies_df = changes.replace(
            "movies", parsing.select_valid_movies(validated_dfs["movies"])
        )
        changes.replace("genres", explode_genres(movies_df))
        drop_prepared_tables(changes)

    def write_ratings() -> None:
        changes.replace(
            "ratings", parsing.select_valid_ratings(validated_dfs["ratings"])
        )
        drop_prepared_tables(changes, "current_ratings", "user_means")
        changes.set_mark(STREAM_OFFSET_KEY, None)
        changes.set_mark(MERGED_DELIVERIES_KEY, {})

    writers = {"movies": write_catalog, "ratings": write_ratings}
    run_concurrently(
        changes.spark, write_quarantine, *(writers[source] for source in validated_dfs)
    )


def describe_database(snapshot: Snapshot) -> DataFrame:
    """Return each loaded table's row count, distinct movie count and number of rejected source lines."""
    quarantine_df = snapshot.read("quarantine").select("source", "reason")
    table_dfs = {
        name: union_all(
            [
                snapshot.read(name).select("movie_id"),
                quarantine_df.filter(f"source = '{source}'"),
            ]
        )
        for name, source in _SOURCE_OF_TABLE.items()
        if snapshot.has(name)
    }
    return (
        union_all(
            [
                union_with_label(table_dfs, "table_name"),
                cross_join_constants(snapshot.spark, table_name=list(table_dfs)),
            ]
        )
        .groupBy("table_name")
        .agg(
            expr("count(movie_id) AS n_rows"),
            expr("count(DISTINCT movie_id) AS n_movies"),
            expr("count(reason) AS n_rejected"),
        )
    )


def _parse_and_check_lines(
    spark: SparkSession, movie_files: str | None, rating_files: str | None
) -> dict[str, DataFrame]:
    paths = {
        source: path
        for source, path in (("movies", movie_files), ("ratings", rating_files))
        if path
    }
    if not paths:
        raise ValueError("give movie files, rating files or both")
    parsed_dfs = run_per_key(
        spark,
        paths,
        lambda source: read_lines(spark, paths[source], _LINE_PARSERS[source]),
    )
    return {
        source: _LINE_CHECKS[source](lines_df)
        for source, lines_df in parsed_dfs.items()
    }


def _write_quarantine(
    changes: Transaction, validated_dfs: dict[str, DataFrame]
) -> DataFrame:
    """Overwrite the quarantined lines of the validated sources, preserving those of any other source."""
    rejected_dfs = [
        parsing.select_rejected_lines(lines_df, source)
        for source, lines_df in validated_dfs.items()
    ]
    if changes.has("quarantine"):
        rejected_dfs.append(
            changes.read("quarantine").filter(~col("source").isin(*validated_dfs))
        )
    return changes.replace("quarantine", union_all(rejected_dfs))
