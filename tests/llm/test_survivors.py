import pytest

from reelkin.llm import survivors
from reelkin.llm.survivors import row_hash, select_kept_rows
from reelkin.operators.frames import create_literal_df
from tests.support import assert_same_rows, get_executed_plan

# The trailing column names deliberately collide with those that `select_kept_rows` uses to apply the keep flags.
SCHEMA = "doc_id long, text string, kept boolean, known_id long, whole string"
RETAINED_ROWS = [(1, "a"), (1, "b"), (None, "a"), (0, "c"), (4, ""), (5, None)]
DROPPED_ROWS = [(2, "a"), (1, "c"), (None, "c"), (0, "a"), (6, None)]


def table(spark, retained_rows, dropped_rows):
    rows = [(*row, True, 9, "x") for row in retained_rows] + [
        (*row, False, 9, "x") for row in dropped_rows
    ]
    return create_literal_df(spark, rows, SCHEMA)


def apply_keep_flags(docs_df):
    return select_kept_rows(docs_df, docs_df.select("doc_id", row_hash(), "kept"))


@pytest.mark.parametrize(
    "limit", [survivors.MAX_BROADCAST_ROWS, 0], ids=["broadcast", "shuffled"]
)
def test_retained_rows_are_deduplicated(spark, monkeypatch, as_on_a_cluster, limit):
    monkeypatch.setattr(survivors, "MAX_BROADCAST_ROWS", limit)
    docs_df = table(
        spark,
        RETAINED_ROWS + RETAINED_ROWS[1:3] * 40 + [(4, None)],
        DROPPED_ROWS * 2 + RETAINED_ROWS[:1],
    )
    assert apply_keep_flags(docs_df).dtypes == docs_df.dtypes
    assert_same_rows(
        apply_keep_flags(docs_df), table(spark, RETAINED_ROWS, []).collect()
    )


def test_rows_without_duplicates_are_not_shuffled(spark, as_on_a_cluster):
    retained_df = apply_keep_flags(table(spark, RETAINED_ROWS, DROPPED_ROWS))
    assert "hashpartitioning" not in get_executed_plan(retained_df)
    assert_same_rows(retained_df, table(spark, RETAINED_ROWS, []).collect())


def test_empty_input_returns_no_rows(spark):
    assert apply_keep_flags(table(spark, [], [])).collect() == []
