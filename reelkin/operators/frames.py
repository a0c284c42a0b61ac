"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, explode, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, prepending a `label_col` column that holds each one's key."""
    return union_all(
        df.select(lit(key).alias(label_col), "*") for key, df in dfs.items()
    )


def sum_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Group by `keys` and sum all other columns."""
    return df.groupBy(*keys).agg(
        *(expr(f"sum({name}) AS {name}") for name in df.columns if name not in keys)
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so that reading it starts no Python task."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    )


def join_literal_lookup(df: DataFrame, key: str, lookup_table: pa.Table) -> DataFrame:
    """Inner join `df` with a small in-memory lookup table on `key`."""
    if len(lookup_table) > 1:
        return df.join(broadcast(df.sparkSession.createDataFrame(lookup_table)), key)
    # With a single lookup row the join key is often a constant, which would turn the join into a cross join.
    (record,) = lookup_table.to_pylist()
    return df.where(col(key) == record.pop(key)).withColumns(
        {name: lit(value) for name, value in record.items()}
    )


def cross_join_constants(
    spark: SparkSession, **columns: Sequence[str | int]
) -> DataFrame:
    """Return the Cartesian product of the given column values, so that reports can include empty groups."""
    df = spark.sql("SELECT 1").select()
    for name, values in columns.items():
        df = df.withColumn(name, explode(lit(list(values))))
    return df
