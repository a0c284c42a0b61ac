"""File system utilities for any storage that Spark can access."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.session import releasing_shuffle_files


def write_parquet(
    df: DataFrame, folder: str, partition_by: str | None = None, append: bool = False
) -> None:
    """Write a new Parquet folder or `append` to one, then clean up the write's shuffle files on the executors."""
    # Vector elements never repeat, which makes Parquet's dictionary encoding extremely slow on them.
    has_vectors = any(
        dtype in ("array<float>", "array<double>") for _, dtype in df.dtypes
    )
    with releasing_shuffle_files(df.sparkSession):
        writer = df.write.mode("append" if append else "error").option(
            "parquet.enable.dictionary", not has_vectors
        )
        writer.parquet(folder, partitionBy=partition_by)


class StoragePath:
    """A file or folder accessed through the Hadoop FileSystem API. An absolute `child` overrides `location`."""

    def __init__(self, spark: SparkSession, location: str, child: str | None = None):
        self._jvm = spark._jvm
        path_class = self._java("org.apache.hadoop.fs.Path")
        path = path_class(location, child) if child else path_class(location)
        self._store = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._store.makeQualified(path)

    def __str__(self) -> str:
        return self._path.toString()

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)

    def exists(self) -> bool:
        return self._store.exists(self._path)

    def matches_anything(self) -> bool:
        """Return whether any file or folder matches this path as a glob pattern."""
        return bool(self._store.globStatus(self._path))

    def is_file(self) -> bool:
        return self.exists() and self._store.getFileStatus(self._path).isFile()

    def size_in_bytes(self) -> int:
        return self._store.getContentSummary(self._path).getLength()

    def child_names(self) -> list[str]:
        """Return the entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._store.listStatus(self._path)
        ]

    def read_text(self) -> str:
        stream = self._store.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write `text` to a new file. Fails if the file already exists."""
        stream = self._store.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_if_free(self, target: "StoragePath") -> bool:
        """Rename this file to `target` unless `target` exists, and return whether it was renamed."""
        return not target.exists() and self._store.rename(self._path, target._path)

    def make_temporary_folder(self) -> None:
        """Create this folder, which must not exist yet, and register it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(str(self))
        self._store.mkdirs(self._path)
        self._store.deleteOnExit(self._path)

    def release_temporary_folder(self) -> None:
        """Delete the folder before exit. No-op unless `make_temporary_folder` created it in this run."""
        if self._store.cancelDeleteOnExit(self._path):
            self._store.delete(self._path, True)
