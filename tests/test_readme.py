import re
from pathlib import Path

from reelkin.cli import QUERIES, build_parser

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_readme_example_runs_with_narrower_column_types(spark):
    history_df = spark.range(300).selectExpr(
        "id AS row_no",
        "int(id % 30) AS user_id",
        "int(id % 41) AS movie_id",
        "float(1 + id % 7 / 2) AS rating",
    )
    namespace = {
        "history": history_df,
        "movies": spark.range(41).selectExpr("int(id) AS movie_id", "'Movie' AS title"),
    }
    exec(re.search(r"```python\n(.*?)```", README, re.DOTALL)[1], namespace)
    assert namespace["top_ten"].filter("title = 'Movie'").count() == 30 * 10


def test_readme_commands_parse_and_all_queries_are_documented():
    for command in re.findall(r"^python -m reelkin (.*)", README, re.MULTILINE):
        build_parser().parse_args(command.split())
    assert [name for name in QUERIES if f"`{name}`" not in README] == []
