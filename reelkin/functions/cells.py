"""Column expressions for splitting CSV lines into cells and parsing numeric values.

Spark's CSV source drops blank lines and has its own handling of unescaped quotes. A load must account for every
line, so lines are read as text and parsed here using expressions that support whole-stage codegen.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# A quoted cell extends to its closing quote (or the end of the line), plus any text before the next comma.
# Possessive quantifiers prevent backtracking and regex stack overflows on very long lines.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CELL_AFTER_COMMA = rf',("{_QUOTED_TEXT}"?+[^,]*+|[^,]*+)'
_QUOTED_CELL = rf'(?s)\A"({_QUOTED_TEXT})"?+(.*)'

_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def split_csv_line(line_col: str, n_cells: int) -> Column:
    """Split `line_col` into an array of cells, preserving quotes. Only the first `n_cells` elements are valid."""
    return expr(f"""IF(contains({line_col}, '"'),
               regexp_extract_all(',' || {line_col}, r'{_CELL_AFTER_COMMA}', 1),
               split({line_col}, ',', {n_cells + 1}))""")


def get_cell_text(cells_col: str, index: int) -> Column:
    """Return the unquoted cell at `index` of a `split_csv_line` array, or null if the line has too few cells."""
    cell = f"get({cells_col}, {index})"
    quoted, suffix = (
        f"regexp_extract({cell}, r'{_QUOTED_CELL}', {group})" for group in (1, 2)
    )
    return expr(
        f"""IF(startswith({cell}, '"'), replace({quoted}, '""', '"') || {suffix}, {cell})"""
    )


def parse_integer(text_col: str) -> Column:
    """Parse optionally signed ASCII digits as a bigint, ignoring surrounding spaces. Null if invalid or too large."""
    return expr(
        f"IF({text_col} RLIKE r'{_INTEGER}', try_cast({text_col} AS BIGINT), NULL)"
    )


def parse_number(text_col: str) -> Column:
    """Parse a finite number such as `4`, `.5` or `4.5e0` as a double, ignoring surrounding spaces. Null if invalid."""
    value = f"try_cast({text_col} AS DOUBLE)"
    return expr(
        f"IF({text_col} RLIKE r'{_NUMBER}' AND abs({value}) < double('inf'), {value}, NULL)"
    )


def split_genres(genres_col: str) -> Column:
    """Split a genre string on `|` without trimming. Null or empty input yields a single empty string."""
    return expr(rf"split(coalesce({genres_col}, ''), r'\|')")
