import gzip
import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from reelkin.errors import ConcurrentWriteError, ConfigurationError, MissingTableError
from reelkin.operators.frames import create_literal_df
from reelkin.session import run_concurrently
from reelkin.sources import schemas
from reelkin.sources.deliveries import compute_fingerprint, read_lines
from reelkin.sources.filesystem import StoragePath
from reelkin.sources.scratch import (
    materialize,
    materialize_steps,
    create_scratch_folder,
    scratch_scope,
    shared_folder,
)
from reelkin.sources.warehouse import MAX_LAYERS, Warehouse, create_shallow_clone
from tests.support import assert_same_rows, write_lines, write_rows


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "a warehouse"))


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, values, "key int, value int")


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.root)


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path, configure):
    files = {
        "a.csv": ["x"] * 3,
        "b.csv": [f"line {n}" if n % 7 else "" for n in range(400)],
        "c.csv": ["", "みみ"],
    }
    for name, lines in files.items():
        write_lines(tmp_path / name, *lines)
    (tmp_path / "d.csv.gz").write_bytes(gzip.compress(b"one\r\ntwo"))
    files["d.csv.gz"] = ["one", "two"]
    configure("spark.sql.files.maxPartitionBytes", "500")
    configure("spark.sql.files.openCostInBytes", "1")
    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    assert_same_rows(
        read_lines(spark, str(tmp_path)),
        [(n, *row) for n, row in enumerate(expected, 1)],
    )


def test_fingerprint_is_stable_until_files_change(spark, tmp_path):
    write_lines(tmp_path / "a.csv", "1")
    initial_fingerprint = compute_fingerprint(spark, str(tmp_path))
    assert compute_fingerprint(spark, str(tmp_path)) == initial_fingerprint
    write_lines(tmp_path / "b.csv", "2")
    assert compute_fingerprint(spark, str(tmp_path)) != initial_fingerprint


def test_failed_transaction_rolls_back(warehouse, rows):
    warehouse.publish("first", rows((1, 1)))
    with pytest.raises(RuntimeError), warehouse.transaction() as txn:
        txn.replace("first", rows((2, 2)))
        txn.replace("second", rows((3, 3)))
        assert_same_rows(txn.read("first"), [(2, 2)])
        raise RuntimeError("stopped")
    for reader in (warehouse, reopen_warehouse(warehouse)):
        assert_same_rows(reader.read("first"), [(1, 1)])
        with pytest.raises(MissingTableError):
            reader.read("second")


def test_reads_are_snapshot_isolated_and_stale_writes_fail(warehouse, rows):
    warehouse.publish("table", rows((1, 1)))
    stale_warehouse = reopen_warehouse(warehouse)
    warehouse.publish("table", rows((2, 2)))
    assert_same_rows(stale_warehouse.read("table"), [(1, 1)])
    with pytest.raises(ConcurrentWriteError):
        stale_warehouse.publish("table", rows((3, 3)))
    assert_same_rows(reopen_warehouse(warehouse).read("table"), [(2, 2)])


def test_unused_folders_lists_superseded_versions(warehouse, rows):
    (old_folder,) = {
        Path(file).parent.name
        for file in warehouse.publish("table", rows((1, 1))).inputFiles()
    }
    reader = reopen_warehouse(warehouse)
    assert reader.unused_folders() == []
    warehouse.publish("table", rows((2, 2)))
    assert reader.unused_folders() == [f"table/{old_folder}"]


def test_upsert_replaces_all_rows_with_matching_key(warehouse, rows):
    with warehouse.transaction() as txn:
        txn.append("table", rows((1, 1), (1, 2), (2, 1)))
        txn.append("table", rows((2, 2)))
        txn.upsert("table", rows((1, 7), (1, 7), (3, 7)), ["key"])
    assert_same_rows(
        reopen_warehouse(warehouse).read("table"),
        [(1, 7), (1, 7), (2, 1), (2, 2), (3, 7)],
    )
    assert_same_rows(
        warehouse.read("table", lambda df: df.filter("key = 1")), [(1, 7), (1, 7)]
    )


def test_layer_compaction_keeps_latest_value_per_key(warehouse, rows):
    batches = [(n % 3, n * 7 % 11) for n in range(MAX_LAYERS + 3)]
    with warehouse.transaction() as txn:
        for batch in batches:
            txn.upsert("table", rows(batch), ["key"], newest_by="value")
    result_df = reopen_warehouse(warehouse).read("table")
    assert_same_rows(result_df, dict(sorted(batches)).items())
    assert len({Path(file).parent for file in result_df.inputFiles()}) <= MAX_LAYERS


def test_missing_and_corrupt_tables_are_read_as_empty(spark, tmp_path):
    write_rows(
        tmp_path / "movie_neighbors.parquet" / "good.parquet",
        schemas.NEIGHBORS,
        [(1, 2, 0.5)],
    )
    reader = Warehouse(spark, str(tmp_path))
    assert reader.read_if_intact("movie_neighbors").count() == 1
    # Simulate corruption by adding an invalid Parquet file.
    write_lines(
        tmp_path / "movie_neighbors.parquet" / "bad.parquet", "this is not Parquet"
    )
    assert reader.read_if_intact("movie_neighbors").count() == 0
    assert reader.read_if_intact("user_neighbors").columns == [
        "id",
        "neighbor_id",
        "similarity",
    ]


def test_writing_to_shallow_clone_does_not_modify_source(spark, warehouse, rows):
    warehouse.publish("table", rows((1, 1), (2, 2)))
    source_files = sorted(Path(warehouse.root).rglob("*"))
    clone = Warehouse(spark, create_shallow_clone(spark, warehouse.root))
    with clone.transaction() as txn:
        txn.upsert("table", rows((1, 9)), ["key"])
    assert_same_rows(clone.read("table"), [(1, 9), (2, 2)])
    assert sorted(Path(warehouse.root).rglob("*")) == source_files


def test_scratch_folder_is_created_in_shared_folder_and_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        (scoped_folder,) = run_concurrently(spark, lambda: create_scratch_folder(spark))
        assert urlparse(scoped_folder).path.startswith(
            urlparse(shared_folder(spark)).path
        )
        assert StoragePath(spark, scoped_folder).exists()
    assert not StoragePath(spark, scoped_folder).exists()
    assert outer_df.count() == 3


def test_materialize_steps_deletes_intermediate_results(spark, scratch_root):
    result_df = materialize_steps(
        spark.range(2), [lambda df: materialize(df).selectExpr("id + 1 AS id")] * 3
    )
    assert len(list(scratch_root.iterdir())) == 1
    assert_same_rows(result_df, [(3,), (4,)])


def test_materialize_cleans_up_shuffle_files_and_preserves_spark_conf(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for folder in disk_manager.localDirsString()
            for file in Path(folder).glob("*/shuffle_*")
        }

    initial_files = list_shuffle_files()
    initial_conf = spark.conf.getAll
    materialize(spark.range(100).repartition(3))
    deadline = time.monotonic() + 30
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files() <= initial_files and spark.conf.getAll == initial_conf


def test_existing_folder_cannot_be_made_temporary_or_released(spark, tmp_path):
    folder = StoragePath(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        folder.make_temporary_folder()
    folder.release_temporary_folder()
    assert tmp_path.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    yarn_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        shared_folder(
            SimpleNamespace(
                sparkContext=yarn_context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )
    with pytest.raises(ConfigurationError):
        shared_folder(SimpleNamespace(sparkContext=yarn_context, conf={}))
