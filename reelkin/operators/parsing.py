"""Parse raw CSV lines into typed rows, and validate them against the rules for each kind of load.

The `parse_*` functions add typed columns to lines. The `check_*` functions take parsed, numbered lines and add
a rejection `reason`, which is null for valid lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from reelkin.errors import EmptyInputError, RejectedLinesError
from reelkin.functions.cells import (
    parse_integer,
    parse_number,
    get_cell_text,
    split_csv_line,
)

_RATING_IS_READABLE = (
    "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL"
)


def _with_typed_cells(
    lines: DataFrame, cell_names: list[str], typed_cols: dict[str, Column]
) -> DataFrame:
    with_cells = lines.withColumn(
        "_cells", split_csv_line("raw_line", len(cell_names))
    ).withColumns(
        {name: get_cell_text("_cells", index) for index, name in enumerate(cell_names)}
    )
    # A single-row generator blocks predicate pushdown, which would otherwise repeat the parsing in later filters.
    fields = struct(*(column.alias(name) for name, column in typed_cols.items()))
    return with_cells.select(*lines.columns, inline(array(fields)))


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Add `user_id`, `movie_id`, `rating` and `rated_at`, each null where its cell is missing or unparseable.

    No load rejects a line that has all four, so its `raw_line` is set to null to save storage.
    """
    typed_cols = {
        "user_id": parse_integer("user_cell"),
        "movie_id": parse_integer("movie_cell"),
        "rating": parse_number("rating_cell"),
        "rated_at": parse_integer("time_cell"),
        "n_cells": expr("size(_cells)"),
        "has_time": expr("coalesce(time_cell != '', false)"),
    }
    parsed = _with_typed_cells(
        lines, ["user_cell", "movie_cell", "rating_cell", "time_cell"], typed_cols
    )
    return parsed.withColumn(
        "raw_line",
        expr(f"IF({_RATING_IS_READABLE} AND rated_at IS NOT NULL, NULL, raw_line)"),
    )


def _with_rating_reject_reason(
    parsed: DataFrame, min_cells: int, bad_timestamp_condition: str
) -> DataFrame:
    reason = f"""CASE WHEN raw_line = '' THEN 'blank'
                      WHEN n_cells < {min_cells} THEN 'too_few_cells'
                      WHEN user_id IS NULL OR movie_id IS NULL THEN 'bad_id'
                      WHEN rating IS NULL THEN 'bad_rating'
                      WHEN {bad_timestamp_condition} THEN 'bad_timestamp' END"""
    return parsed.withColumn("reason", expr(reason))


def check_rating_lines(parsed: DataFrame) -> DataFrame:
    """Validate lines for the database load: skip each file's header line and require all four cells to parse."""
    return _with_rating_reject_reason(
        parsed.filter("line_no != 1"), 4, "rated_at IS NULL"
    )


def check_rating_lines_for_split(parsed: DataFrame) -> DataFrame:
    """Validate lines for the holdout split: skip headers and blank lines, and allow an empty or missing timestamp."""
    data_lines = parsed.filter("line_no != 1 AND raw_line IS DISTINCT FROM ''")
    return _with_rating_reject_reason(data_lines, 3, "has_time AND rated_at IS NULL")


def check_rating_lines_leniently(parsed: DataFrame) -> DataFrame:
    """Validate lines for continuous loading: any line may hold a rating, and an unparseable timestamp is left null.

    `skipped` flags the unparseable lines that are safe to ignore: blank lines and the first line of a file.
    """
    return _with_rating_reject_reason(parsed, 3, "false").withColumn(
        "skipped", expr("reason IS NOT NULL AND (line_no = 1 OR reason = 'blank')")
    )


def extract_readable_ratings(parsed: DataFrame) -> DataFrame:
    """Return the ratings from all lines with a user, a movie and a rating, silently dropping headers and other lines.

    If the lines are numbered, `line_id` becomes `row_no`.
    """
    row_no_cols = ["line_id AS row_no"] if "line_id" in parsed.columns else []
    return parsed.filter(_RATING_IS_READABLE).selectExpr(
        *row_no_cols, "user_id", "movie_id", "rating", "rated_at"
    )


def select_valid_ratings(checked: DataFrame) -> DataFrame:
    """Return the valid rating lines in the schema of the ratings table."""
    valid_lines = checked.filter("reason IS NULL")
    return valid_lines.selectExpr(
        "line_id AS row_no", "user_id", "movie_id", "rating", "rated_at"
    )


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Add `movie_id`, `title` and `genres`, each null where its cell is missing or unparseable."""
    typed_cols = {
        "movie_id": parse_integer("id_cell"),
        "title": col("title"),
        "genres": col("genres"),
    }
    return _with_typed_cells(lines, ["id_cell", "title", "genres"], typed_cols)


def check_movie_format(parsed: DataFrame) -> DataFrame:
    """Validate each movie line on its own: skip each file's header line and require three cells and a valid id."""
    reason = """CASE WHEN raw_line = '' THEN 'blank'
                     WHEN genres IS NULL THEN 'too_few_cells'
                     WHEN movie_id IS NULL THEN 'bad_id' END"""
    return parsed.filter("line_no != 1").withColumn("reason", expr(reason))


def check_movie_lines(parsed: DataFrame) -> DataFrame:
    """Validate lines for the catalogue load: accept only the first well-formed line for each movie id."""
    checked = check_movie_format(parsed)
    first_lines = (
        checked.filter("reason IS NULL")
        .groupBy("movie_id")
        .agg(expr("min(line_id) AS line_id"))
    )
    # Join on line_id rather than movie_id, so that a heavily duplicated id does not become a hot key.
    flagged = checked.join(
        first_lines.selectExpr("line_id", "true AS is_first"), "line_id", "left"
    )
    reason = "coalesce(reason, IF(is_first, NULL, 'duplicate_id'))"
    return flagged.withColumn("reason", expr(reason)).drop("is_first")


def select_valid_movies(checked: DataFrame) -> DataFrame:
    """Return the valid movie lines in the schema of the movies table."""
    return checked.filter("reason IS NULL").select("movie_id", "title", "genres")


def select_rejected_lines(checked: DataFrame, source: str) -> DataFrame:
    """Return the rejected lines in the schema of the quarantine table."""
    rejected = checked.filter("reason IS NOT NULL")
    return rejected.select(
        lit(source).alias("source"),
        "line_id",
        "file_name",
        "line_no",
        "raw_line",
        "reason",
    )


def require_no_rejects(quarantine: DataFrame) -> None:
    """Raise `RejectedLinesError`, reporting the first rejected line, unless the quarantine is empty."""
    first_reject = quarantine.orderBy("source", "line_id").first()
    if first_reject is not None:
        raise RejectedLinesError(
            f"{quarantine.count()} lines were rejected, "
            f"first line {first_reject.line_no} of {first_reject.file_name} ({first_reject.reason})"
        )


def require_nonempty_lines(lines: DataFrame) -> DataFrame:
    """Return `lines` unchanged, or raise `EmptyInputError` if the input has no lines, not even a header."""
    if lines.isEmpty():
        raise EmptyInputError("the delivery has no lines")
    return lines
