"""Streaming SHA-256 of a text that is stored in parts, without materializing the concatenation."""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

_ROWS_PER_BATCH = 4096


def sha256_concat_by_key(
    parts: DataFrame, key: str, separator: str, is_single_part: str = "false"
) -> DataFrame:
    """Return each `key` with the `sha256` of its texts, joined by `separator` in `part` order. Texts must not be null.

    Hashing is sequential, so all parts of a key are streamed through one task. Where the SQL condition `is_single_part`
    marks a part as its key's only one, the part is hashed map-side and only the digest is shuffled.
    """

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for key_value, group in groupby(rows, itemgetter(0)):
            _, precomputed_digest, text = next(group)
            hasher = hashlib.sha256(text)
            for _, _, text in group:
                hasher.update(separator.encode() + text)
            yield key_value, precomputed_digest or hasher.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_digests(batches), _ROWS_PER_BATCH):
            yield pa.record_batch(list(map(pa.array, zip(*rows))), [key, "sha256"])

    prehashed = parts.selectExpr(
        key,
        "part",
        f"IF({is_single_part}, sha2(text, 256), NULL) AS sha256",
        f"binary(IF({is_single_part}, '', text)) AS text",
    )
    sorted_parts = (
        prehashed.repartition(key).sortWithinPartitions(key, "part").drop("part")
    )
    return sorted_parts.mapInArrow(
        hash_partition, prehashed.select(key, "sha256").schema.toNullable()
    )
