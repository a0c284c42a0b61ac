import pyarrow.parquet as pq
import pytest

from reelkin.operators import search
from reelkin.operators.frames import create_literal_df
from reelkin.plans.erasure import erase_users
from reelkin.sources.filesystem import StoragePath
from reelkin.sources.warehouse import Warehouse
from tests.support import assert_same_rows, write_tables

ERASED_USER_ID = 7777
TABLES = {
    "ratings": [
        (1, ERASED_USER_ID, 1, 5.0, 0),
        (2, ERASED_USER_ID, None, None, 0),
        (3, 1, 1, 2.0, 0),
        (4, None, 1, 1.0, 0),
    ],
    "holdout_ratings": [(ERASED_USER_ID, 1, 1.0, 0), (2, 1, None, 0), (2, 1, None, 0)],
    "movies": [(1, "One", "")],
    "user_vectors": [
        (ERASED_USER_ID, [1, 0]),
        (1, [1, 0]),
        (2, [2, 0]),
        (3, [0, 1]),
        (4, [0, 2]),
        (5, [1]),
    ],
    "user_neighbors": [
        (ERASED_USER_ID, 1, 1.0),
        (1, ERASED_USER_ID, 1.0),
        (1, 2, None),
        (5, ERASED_USER_ID, 0.5),
        (3, 3, 0.1),
    ],
}


def create_erased_ids_df(spark, *user_ids):
    return create_literal_df(spark, list(zip(user_ids)), "user_id int")


def test_interrupted_erasure_can_be_retried_but_used_output_dir_is_rejected(
    spark, tmp_path, monkeypatch
):
    source_dir = write_tables(tmp_path / "old", **TABLES)
    output_dir = str(tmp_path / "new")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(StoragePath, "rename_if_free", None)
        erase_users(
            spark, source_dir, create_erased_ids_df(spark, ERASED_USER_ID), output_dir
        )
    assert Warehouse(spark, output_dir).names() == []
    assert_same_rows(Warehouse(spark, source_dir).read("ratings"), TABLES["ratings"])

    for _ in range(2):
        erase_users(
            spark, source_dir, create_erased_ids_df(spark, ERASED_USER_ID), output_dir
        )
    assert Warehouse(spark, output_dir).version == 1
    assert_same_rows(
        Warehouse(spark, output_dir).read("ratings"), TABLES["ratings"][2:]
    )
    for used_dir in (source_dir, output_dir):
        with pytest.raises(ValueError, match="new folder"):
            erase_users(spark, source_dir, create_erased_ids_df(spark, 1), used_dir)
