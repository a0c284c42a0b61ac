"""A folder of Parquet tables with atomic multi-table commits.

Every write goes to a new folder. A versioned manifest lists the folders that make up each table, and a
transaction commits when its manifest is renamed into place. An interrupted job therefore leaves the previous
version readable, and nothing is ever overwritten or deleted. Only one writer at a time is supported.

Tables in `LOOKUP_KEYS` are hash-bucketed on their key (see `buckets`) to support `read_keys`.

Plain `<name>.parquet` tables in the same folder are also readable, so a folder of exported input tables can be
opened as a warehouse.
"""

import copy
import dataclasses
import json
import logging
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelkin.errors import ConcurrentWriteError, MissingTableError
from reelkin.sources.buckets import (
    KeyLookup,
    get_max_bucket_count,
    scan_folder,
    write_buckets,
)
from reelkin.sources.filesystem import StoragePath, write_parquet
from reelkin.sources.schemas import INPUT_TABLES, LOOKUP_KEYS
from reelkin.sources.scratch import create_scratch_folder

logger = logging.getLogger(__name__)

# Each append or upsert adds a layer (one folder). Above this limit, the small layers are compacted.
MAX_LAYERS = 8
# Suffixes of the progress markers that record a stream's last batch and checkpoint id.
STREAM_MARKER_SUFFIXES = (".last_batch", ".stream_id")

_MANIFEST_DIR = "_manifests"
_DATA_FOLDER_PATTERN = re.compile(r"\w+/[0-9a-f]{32}(\.by-[\w-]+)?")

Step = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class _Table:
    """Table metadata, with layers ordered oldest first. If `keys` is set, later layers replace rows by key."""

    schema: str
    layers: list[str]
    keys: list[str] = field(default_factory=list)
    newest_by: str | None = None

    @property
    def is_plain(self) -> bool:
        return len(self.layers) == 1 or not self.keys


@dataclass
class _Manifest:
    version: int = 0
    tables: dict[str, _Table] = field(default_factory=dict)
    folders: dict[str, str] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)


class Snapshot:
    """A view of the warehouse tables at one manifest version."""

    def __init__(self, spark: SparkSession, root: str, manifest: _Manifest):
        self.spark = spark
        self.root = root
        self._manifest = manifest

    @property
    def version(self) -> int:
        """The number of transactions committed so far."""
        return self._manifest.version

    def names(self) -> list[str]:
        return sorted(filter(self.has, {*self._manifest.tables, *INPUT_TABLES}))

    def has(self, name: str) -> bool:
        return self._find(name) is not None

    def is_plain(self, name: str) -> bool:
        """Return whether the table exists and can be scanned directly, with no upserts to merge on read."""
        table = self._find(name)
        return table is not None and table.is_plain

    def read(self, name: str, key_filter: Step = _identity) -> DataFrame:
        """Read a table, raising `MissingTableError` if it does not exist.

        `key_filter` may filter rows on their key columns. It runs before upserts are merged, so that only the
        matching rows are shuffled.
        """
        return self._scan(self._require(name), key_filter)

    def read_keys(self, name: str, ids: DataFrame) -> DataFrame:
        """Read the rows whose lookup key is in the single column of `ids`, scanning only the matching buckets."""
        table = self._require(name)
        if name not in LOOKUP_KEYS:
            raise ValueError(f"table {name} is not stored by a key")
        key_lookup = KeyLookup(ids, LOOKUP_KEYS[name], table.layers)
        return self._scan(table, key_lookup.select, key_lookup)

    def n_buckets(self, name: str) -> int:
        return get_max_bucket_count(self._require(name).layers)

    def read_or_empty(self, name: str) -> DataFrame:
        """Read an input table, or return an empty DataFrame if it is missing."""
        return self.read(name) if self.has(name) else self._empty(name)

    def read_if_intact(self, name: str, store: Step = _identity) -> DataFrame:
        """Apply `store` to an input table, or to an empty DataFrame if the table is missing or has a corrupt file.

        The check reads only the Parquet footers. Corrupt data in a file with a valid footer surfaces when the rows are
        read, and also triggers the fallback if that read happens inside `store`.
        """
        try:
            if self.has(name):
                # A count projects no columns, so it reads every footer but no data pages.
                reduce(DataFrame.union, self._layers(self._require(name))).count()
            return store(self.read_or_empty(name))
        except (PySparkException, Py4JJavaError) as error:
            if not any(
                error_class in str(error)
                for error_class in ("FAILED_READ_FILE", "PATH_NOT_FOUND")
            ):
                raise
            logger.warning(
                "table %s in %s is unreadable and counts as empty", name, self.root
            )
            return store(self._empty(name))

    def folder(self, name: str) -> str:
        """Return the path of the files published as `name`."""
        if name not in self._manifest.folders:
            raise MissingTableError(f"{self.root} has no files called {name}")
        return str(self._path(self._manifest.folders[name]))

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a progress marker that a job committed together with its tables."""
        return self._manifest.marks.get(name, default)

    def marks(self) -> dict[str, Any]:
        return dict(self._manifest.marks)

    def _path(self, folder: str) -> StoragePath:
        return StoragePath(self.spark, self.root, folder)

    def _find(self, name: str) -> _Table | None:
        if name in self._manifest.tables:
            return self._manifest.tables[name]
        if name in INPUT_TABLES and self._path(f"{name}.parquet").exists():
            return _Table(INPUT_TABLES[name], [f"{name}.parquet"])
        return None

    def _require(self, name: str) -> _Table:
        table = self._find(name)
        if table is None:
            raise MissingTableError(f"{self.root} has no table {name}")
        return table

    def _empty(self, name: str) -> DataFrame:
        return self.spark.createDataFrame([], INPUT_TABLES[name]).limit(0)

    def _layers(
        self, table: _Table, key_lookup: KeyLookup | None = None
    ) -> list[DataFrame]:
        return [
            scan_folder(self.spark, table.schema, str(self._path(layer)), key_lookup)
            for layer in table.layers
        ]

    def _scan(
        self,
        table: _Table,
        key_filter: Step = _identity,
        key_lookup: KeyLookup | None = None,
    ) -> DataFrame:
        if table.is_plain:
            return key_filter(reduce(DataFrame.union, self._layers(table, key_lookup)))
        layers = (
            df.withColumn("_layer", lit(index))
            for index, df in enumerate(self._layers(table, key_lookup))
        )
        newest_first = ", ".join(
            f"{column} DESC" for column in (table.newest_by, "_layer") if column
        )
        rank_expr = f"rank() OVER (PARTITION BY {', '.join(table.keys)} ORDER BY {newest_first}) AS _age"
        row_versions = key_filter(reduce(DataFrame.union, layers))
        return (
            row_versions.selectExpr("*", rank_expr)
            .filter("_age = 1")
            .drop("_layer", "_age")
        )


class Transaction(Snapshot):
    """Changes that are written immediately but committed only when the block exits. Reads see its own writes."""

    def replace(
        self,
        name: str,
        rows: DataFrame,
        n_bytes: float | None = None,
        divisible: bool = False,
    ) -> DataFrame:
        """Overwrite the table with `rows` and return a scan of the result. See `write_buckets` for the options."""
        self._manifest.tables[name] = _Table(
            _get_schema_ddl(rows), [self._write(name, rows, n_bytes, divisible)]
        )
        return self.read(name)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append `rows` to a table, creating it if needed, and return a scan of only the appended rows."""
        return self.upsert(name, rows, keys=[])

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        newest_by: str | None = None,
    ) -> DataFrame:
        """Upsert `rows`, replacing all existing rows with matching keys, and return a scan of only the new rows.

        Only `rows` are written, and the table adopts their schema. With `newest_by`, an existing row is kept if its
        value in that column is greater than the new row's.
        """
        existing = self._find(name)
        if (
            existing
            and len(existing.layers) > 1
            and (existing.keys, existing.newest_by) != (list(keys), newest_by)
        ):
            existing = self._fold(name, existing, start=0)
        delta = _Table(
            _get_schema_ddl(rows), [self._write(name, rows)], list(keys), newest_by
        )
        table = (
            dataclasses.replace(delta, layers=existing.layers + delta.layers)
            if existing
            else delta
        )
        if len(table.layers) > MAX_LAYERS:
            table = self._fold(name, table, self._first_outgrown_layer(table))
        self._manifest.tables[name] = table
        return self._scan(delta)

    def link(self, name: str, source: Snapshot) -> None:
        """Shallow-clone a table from another warehouse without copying data. Later writes do not affect the source."""
        table = source._require(name)
        locations = [str(source._path(layer)) for layer in table.layers]
        self._manifest.tables[name] = dataclasses.replace(table, layers=locations)

    def forget(self, *names: str) -> None:
        """Drop tables from the manifest without deleting their files."""
        for name in names:
            self._manifest.tables.pop(name, None)

    def new_folder(self, name: str) -> str:
        """Allocate a path for files of any format, replacing those published as `name`."""
        self._manifest.folders[name] = _generate_folder_name(name)
        return self.folder(name)

    def set_mark(self, name: str, value: Any) -> None:
        self._manifest.marks[name] = value

    def _write(
        self,
        name: str,
        rows: DataFrame,
        n_bytes: float | None = None,
        divisible: bool = False,
    ) -> str:
        folder = _generate_folder_name(name)
        if name in LOOKUP_KEYS:
            return folder + write_buckets(
                rows, str(self._path(folder)), LOOKUP_KEYS[name], n_bytes, divisible
            )
        write_parquet(rows, str(self._path(folder)))
        return folder

    def _first_outgrown_layer(self, table: _Table) -> int:
        """Return the first layer to compact. A large layer is rewritten only once the newer ones add up to its size."""
        sizes = [self._path(layer).size_in_bytes() for layer in table.layers]
        return next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )

    def _fold(self, name: str, table: _Table, start: int) -> _Table:
        compacted_layer = self._write(
            name, self._scan(dataclasses.replace(table, layers=table.layers[start:]))
        )
        return dataclasses.replace(
            table, layers=[*table.layers[:start], compacted_layer]
        )


class Warehouse(Snapshot):
    """The warehouse at `root`, as of when this instance was opened, refreshed or last committed to."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, str(root), _Manifest())
        manifest_files = [
            name
            for name in self._path(_MANIFEST_DIR).child_names()
            if name.endswith(".json")
        ]
        if manifest_files:
            self._load(int(max(manifest_files).removesuffix(".json")))

    def refresh(self) -> None:
        """Load the latest version, picking up commits from other jobs."""
        while self._manifest_path(self.version + 1).exists():
            self._load(self.version + 1)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all writes in the block atomically, or none of them if it raises."""
        manifest = copy.deepcopy(self._manifest)
        manifest.version += 1
        yield Transaction(self.spark, self.root, manifest)
        draft_path = self._path(f"{_MANIFEST_DIR}/{uuid.uuid4().hex}.draft")
        draft_path.write_text(json.dumps(asdict(manifest), indent=1))
        if not draft_path.rename_if_free(self._manifest_path(manifest.version)):
            raise ConcurrentWriteError(
                f"another job published version {manifest.version} of {self.root}"
            )
        self._manifest = manifest

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite one table in its own transaction and return a scan of it."""
        with self.transaction() as txn:
            return txn.replace(name, rows)

    def unused_folders(self) -> list[str]:
        """List folders left by old versions and aborted runs. They can be deleted once no job or reader uses them."""
        self.refresh()
        manifest = self._manifest
        in_use = {
            *manifest.folders.values(),
            *(layer for table in manifest.tables.values() for layer in table.layers),
        }
        names = StoragePath(self.spark, self.root).child_names()
        folders = (
            f"{name}/{child}"
            for name in names
            for child in self._path(name).child_names()
        )
        return sorted(
            folder
            for folder in folders
            if _DATA_FOLDER_PATTERN.fullmatch(folder) and folder not in in_use
        )

    def _manifest_path(self, version: int) -> StoragePath:
        return self._path(f"{_MANIFEST_DIR}/{version:012d}.json")

    def _load(self, version: int) -> None:
        manifest_data = json.loads(self._manifest_path(version).read_text())
        tables = {
            name: _Table(**table) for name, table in manifest_data.pop("tables").items()
        }
        self._manifest = _Manifest(tables=tables, **manifest_data)


def create_shallow_clone(spark: SparkSession, source_path: str) -> str:
    """Create a scratch warehouse that references all source tables without copying data, and return its path."""
    path = create_scratch_folder(spark)
    with Warehouse(spark, path).transaction() as txn:
        _copy_metadata(txn, Warehouse(spark, source_path))
    return path


def create_private_clone(spark: SparkSession, source_path: str) -> Transaction:
    """Like `create_shallow_clone`, but return an uncommitted transaction whose writes only the caller can see."""
    txn = Transaction(spark, create_scratch_folder(spark), _Manifest())
    _copy_metadata(txn, Warehouse(spark, source_path))
    return txn


def _copy_metadata(txn: Transaction, source: Snapshot) -> None:
    for name in source.names():
        txn.link(name, source)
    # Skip stream progress markers: they are tied to a checkpoint, which is not cloned.
    for name, value in source.marks().items():
        if not name.endswith(STREAM_MARKER_SUFFIXES):
            txn.set_mark(name, value)


def _get_schema_ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in rows.dtypes)


def _generate_folder_name(name: str) -> str:
    return f"{name}/{uuid.uuid4().hex}"
