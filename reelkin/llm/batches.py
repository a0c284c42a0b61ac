"""Helpers for applying numpy kernels to DataFrames in size-bounded Arrow batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelkin.llm.arrays import as_bytes, mark_run_starts

SLICE_BYTES = 2 * 2**20

Columns = Sequence[pa.Array | np.ndarray | list]


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a fixed-size model along with its code. Each Python worker loads it once and reuses it across tasks."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def map_batches(
    rows: DataFrame, step: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `step` to each Arrow batch of `rows`. It yields output batches as sequences of columns."""
    return _map_in_arrow(
        rows,
        lambda batches: (columns for batch in batches for columns in step(batch)),
        schema,
    )


def map_groups(
    rows: DataFrame,
    key: str,
    step: Callable[[pa.RecordBatch], Columns],
    schema: str,
    n_tasks: int | None = None,
) -> DataFrame:
    """Group `rows` by the integer column `key` and apply `step` to each group. Groups must be bounded in size.

    Unlike `applyInArrow`, this sends many small groups to Python in one batch. For consecutive keys, set `n_tasks` to
    assign them to partitions round-robin, which causes less skew than hash partitioning.
    """

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, end in pairwise(
                [*np.flatnonzero(mark_run_starts(keys)), len(keys)]
            ):
                yield keys[start], batch.slice(start, end - start)

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, group in groupby(
            split_by_key(batches), lambda keyed_slice: keyed_slice[0]
        ):
            yield step(pa.concat_batches([batch_slice for _, batch_slice in group]))

    partitioned = (
        rows.repartitionById(n_tasks, expr(f"int({key} % {n_tasks})"))
        if n_tasks
        else rows.repartition(key)
    )
    return _map_in_arrow(partitioned.sortWithinPartitions(key), process_groups, schema)


def map_texts(
    rows: DataFrame,
    column: str,
    kernel: Callable[[pa.Array], Columns],
    added_schema: str,
) -> DataFrame:
    """Apply `kernel` to the bytes of a string or binary `column`, replacing it with the columns in `added_schema`."""
    passthrough_df = rows.drop(column)
    passthrough_cols = passthrough_df.columns

    def step(batch: pa.RecordBatch) -> Iterator[Columns]:
        for row_slice, texts in iter_text_slices(batch[column]):
            yield [*batch.select(passthrough_cols)[row_slice].columns, *kernel(texts)]

    return map_batches(
        rows,
        step,
        StructType([*passthrough_df.schema, *StructType.fromDDL(added_schema)]).toDDL(),
    )


def filter_texts(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Keep the rows whose `text` satisfies the vectorized `predicate`, preserving all columns."""
    return docs.where(apply_text_kernel(predicate, "boolean"))


def apply_text_kernel(kernel: Callable[[pa.Array], np.ndarray], kind: str) -> Column:
    """Apply `kernel` to the `text` column as an Arrow UDF with return type `kind` (`boolean` or `double`)."""

    @arrow_udf(kind)
    def kernel_udf(column: pa.Array) -> pa.Array:
        return pa.chunked_array(
            [kernel(texts) for _, texts in iter_text_slices(column)], kind
        ).combine_chunks()

    return kernel_udf(col("text").cast("string"))


def iter_text_slices(
    column: pa.Array, row_bytes: int = 64
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield consecutive `(row slice, texts)` pairs of about `SLICE_BYTES` each, without splitting any text.

    Each row counts as at least `row_bytes` bytes.
    """
    texts = as_bytes(column)
    row_sizes = np.maximum(pc.binary_length(texts).to_numpy(), row_bytes)
    n_slices = -(-row_sizes.sum() // SLICE_BYTES)
    slice_ids = (np.cumsum(row_sizes) - row_sizes) * n_slices // max(1, row_sizes.sum())
    for start, end in pairwise(
        [*np.flatnonzero(mark_run_starts(slice_ids)), len(texts)]
    ):
        yield slice(start, end), texts[start:end]


def _map_in_arrow(
    rows: DataFrame, run: Callable[[Iterator], Iterable[Columns]], schema: str
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def cast_column(
        column: pa.Array | np.ndarray | list, kind: pa.DataType
    ) -> pa.Array:
        return (
            column.cast(kind)
            if isinstance(column, pa.Array)
            else pa.array(column, kind)
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in run(batches):
            if len(columns[0]):
                yield pa.record_batch(
                    list(map(cast_column, columns, arrow_schema.types)),
                    schema=arrow_schema,
                )
        # Python workers outlive the task and may sit idle, so return Arrow's unused pool memory to the OS.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, spark_schema)
