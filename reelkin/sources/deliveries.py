"""Read CSV deliveries as DataFrames of raw lines.

A delivery is a CSV file, a folder or glob of CSV files, or a Parquet table (a path ending in `.parquet`) that
already contains one numbered row per line.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id

from reelkin.session import releasing_shuffle_files
from reelkin.sources import schemas
from reelkin.sources.scratch import materialize

# Adds typed columns to a DataFrame with a `raw_line` column.
LineParser = Callable[[DataFrame], DataFrame]


def is_line_table(path: str) -> bool:
    """Return whether `path` is a Parquet table of numbered lines rather than CSV files."""
    return path.rstrip("/").endswith(".parquet")


def read_unnumbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a delivery's `raw_line` column in a single pass, for callers that do not depend on line order."""
    if is_line_table(path):
        return spark.read.schema(schemas.LINES).parquet(path).select("raw_line")
    return spark.read.schema(schemas.TEXT).text(path)


def read_lines(
    spark: SparkSession, path: str, parse: LineParser = lambda df: df
) -> DataFrame:
    """Read all lines of a delivery, including blank ones, as `line_id`, `file_name`, `line_no` and `raw_line`.

    Numbering CSV lines requires materializing them. `parse` is applied before that, so it runs only once.
    """
    if is_line_table(path):
        return parse(spark.read.schema(schemas.LINES).parquet(path))
    return number_lines(with_file_splits(read_unnumbered_lines(spark, path)), parse)


def with_file_splits(text_df: DataFrame) -> DataFrame:
    """Add each line's source file and split offset to a text file scan."""
    return text_df.selectExpr(
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_block_start AS split_start",
        "raw_line",
    )


def number_lines(text_df: DataFrame, parse: LineParser) -> DataFrame:
    """Parse and number the output of `with_file_splits`: `line_no` per file, `line_id` across files in path order.

    Large files are still read in parallel. Only one row per file split is sorted to compute that split's
    line offset; the lines themselves are never repartitioned by file.
    """
    split_keys = ["file_path", "split_start"]
    lines = materialize(
        parse(text_df.withColumn("place", monotonically_increasing_id()))
    )
    offsets = (
        lines.groupBy(*split_keys)
        .agg(expr("count(*) AS n_lines"), expr("max(place) AS last_place"))
        .selectExpr(
            *split_keys,
            "sum(n_lines) OVER (ORDER BY file_path, split_start) - last_place AS id_shift",
            "sum(n_lines) OVER (PARTITION BY file_path ORDER BY split_start) - last_place AS no_shift",
        )
    )
    return lines.join(materialize(offsets), split_keys).selectExpr(
        "place + id_shift AS line_id",
        "file_name",
        "place + no_shift AS line_no",
        *(
            column
            for column in lines.columns
            if column not in (*split_keys, "file_name", "place")
        ),
    )


def write_rating_files(ratings: DataFrame, folder: str) -> None:
    """Write ratings to a new folder of CSV files, each with a header.

    File names and the lines within each file are ordered by `row_no`, which preserves last-write-wins semantics when
    the files are read back.
    """
    with releasing_shuffle_files(ratings.sparkSession):
        (
            ratings.repartitionByRange("row_no")
            .sortWithinPartitions("row_no")
            .selectExpr(
                *(
                    f"{column} AS {name}"
                    for column, name in schemas.RATING_FILE_HEADER.items()
                )
            )
            .write.csv(folder, header=True)
        )


def compute_fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of a delivery's files without reading their contents."""
    files = spark.read.format("binaryFile").load(path)
    return files.selectExpr(
        "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    ).first()[0]
