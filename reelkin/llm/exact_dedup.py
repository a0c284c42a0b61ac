"""Exact deduplication with an extendible hash index, using only built-in DataFrame functions.

The leading bits of a text's hash key select a directory slot, which points to a bucket covering a range of keys. An
overfull bucket is split on one more bit, doubling the directory. The task that owns a bucket sorts it, resolves hash
collisions by chaining on the text bytes, and writes its partition of the index to shared storage. Splitting cannot
separate duplicates, so a bucket skewed by them is spread across overflow pages, each assigned to an owner task. Only
one text per page and collision chain link is then compared across pages.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    dense_rank,
    expr,
    first,
    length,
    lit,
    pmod,
    replace,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from reelkin.llm.arrays import WHITE_SPACE
from reelkin.llm.batches import select_id_and_text
from reelkin.llm.survivors import row_hash, select_kept_rows
from reelkin.session import get_shuffle_partitions
from reelkin.sources.scratch import materialize

KEY_BITS = 48
# Limits the size of the broadcast directory. Buckets still overfull at this depth use overflow pages.
MAX_DEPTH = 20
MIN_PAGE_BYTES = 64 * 2**10
MAX_PAGE_BYTES = 256 * 2**20

_PAGES_PER_OWNER = 4
_ENTRY_BYTES = 64
_PAGE_KEY = ("owner", "bucket", "page")
_CHAIN_KEY = (*_PAGE_KEY, "key", "link")


class HashDirectory(NamedTuple):
    """Hash directory. `slots` has 2 ** `depth` rows with `slot`, `local_depth`, `bucket` and the bucket's `n_pages`."""

    depth: int
    slots: DataFrame
    n_owners: int


def mark_exact_duplicates(
    docs: DataFrame, page_bytes: int | None = None, key_bits: int = KEY_BITS
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `row_hash` for every row.

    Texts are duplicates if they are identical after removing ASCII whitespace, so null, empty and blank texts form one
    group. Each group keeps the row with the most code points, breaking ties by smallest `doc_id` (nulls last).
    Identical rows all count toward `group_size`, but only one is kept. `page_bytes` (by default sized to give each
    task a few pages) and `key_bits` affect the index layout but never the result.
    """
    entries = _entries(docs, key_bits)
    directory = build_directory(entries, page_bytes)
    index = materialize(_build_collision_chains(_routed(entries, directory)))
    merged = index.filter("n_pages = 1").unionByName(
        _merge_overflow_pages(index.filter("n_pages > 1"))
    )
    kept_expr = "is_head AND best.page = page AS kept"
    return merged.selectExpr(
        "doc_id",
        "best.doc_id AS keep_id",
        "group_size",
        kept_expr,
        "text_sha256",
        "row_hash",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by `mark_exact_duplicates`, with all their original columns."""
    return select_kept_rows(docs, mark_exact_duplicates(docs))


def build_directory(entries: DataFrame, page_bytes: int | None = None) -> HashDirectory:
    """Build the directory, doubling it until each bucket's distinct keys fill at most half a page.

    `entries` must have `key` and `content` columns. A bucket's longest text is excluded from its size because it
    cannot be split.
    """
    size_stats = materialize(
        entries.selectExpr(
            "key", f"bigint(octet_length(content)) + {_ENTRY_BYTES} AS size"
        )
        .groupBy("key")
        .agg(F.max("size").alias("size"), F.sum("size").alias("with_copies"))
        .groupBy(_slot_start_key(MAX_DEPTH).alias("key"))
        .agg(
            F.sum("size").alias("size"),
            F.max("size").alias("longest"),
            F.sum("with_copies").alias("with_copies"),
        )
    )
    unique_bytes, total_bytes = size_stats.selectExpr(
        "coalesce(sum(size), 0)", "coalesce(sum(with_copies), 0)"
    ).first()
    n_owners = min(
        get_shuffle_partitions(entries.sparkSession),
        total_bytes // (page_bytes or MIN_PAGE_BYTES) + 1,
    )
    page_bytes = page_bytes or min(
        max(unique_bytes // (_PAGES_PER_OWNER * n_owners), MIN_PAGE_BYTES),
        MAX_PAGE_BYTES,
    )
    # At any smaller depth even the average bucket is overfull, so start here without checking bucket sizes.
    depth = min(math.ceil(math.log2(max(1, 2 * unique_bytes / page_bytes))), MAX_DEPTH)
    slots = entries.sparkSession.range(2**depth).selectExpr(
        "id AS slot", f"{depth} AS local_depth"
    )
    while depth < MAX_DEPTH:
        split_flags = size_stats.groupBy(_directory_slot(depth)).agg(
            expr(f"sum(size) - max(longest) > {page_bytes // 2} AS splits")
        )
        overfull = split_flags.filter("splits")
        if overfull.isEmpty():
            break
        slots = slots.join(broadcast(overfull), "slot", "left").selectExpr(
            "explode(array(2 * slot, 2 * slot + 1)) AS slot",
            "local_depth + int(splits IS TRUE) AS local_depth",
        )
        depth += 1
    unused_bits = f"{depth} - local_depth"
    slot_sizes = size_stats.groupBy(_directory_slot(depth)).agg(
        F.sum("with_copies").alias("with_copies")
    )
    slots = (
        slots.join(broadcast(slot_sizes), "slot", "left")
        .selectExpr(
            "*", f"shiftleft(shiftright(slot, {unused_bits}), {unused_bits}) AS bucket"
        )
        .selectExpr(
            "*",
            f"ceil(sum(with_copies) OVER (PARTITION BY bucket) / {page_bytes}) AS n_pages",
        )
    )
    return HashDirectory(
        depth, materialize(slots.drop("with_copies").fillna({"n_pages": 1})), n_owners
    )


def _entries(docs: DataFrame, key_bits: int) -> DataFrame:
    # Literal replacement operates on bytes and is several times faster than a regular expression.
    content = col("text")
    for character in WHITE_SPACE.decode():
        content = replace(content, lit(character))
    entries = select_id_and_text(docs).select(
        "doc_id",
        row_hash(),
        length("text").alias("n_code_points"),
        content.cast("binary").alias("content"),
    )
    key = shiftleft(
        shiftrightunsigned(xxhash64("content"), 64 - key_bits), KEY_BITS - key_bits
    )
    return entries.withColumn("key", key)


def _directory_slot(depth: int) -> Column:
    return shiftright("key", KEY_BITS - depth).alias("slot")


def _slot_start_key(depth: int) -> Column:
    return shiftleft(_directory_slot(depth), KEY_BITS - depth)


def _routed(entries: DataFrame, directory: HashDirectory) -> DataFrame:
    """Repartition the entries by owner task. This is the only shuffle that moves all texts.

    Each owner covers an equal key range, and overflow pages are assigned round-robin to the following owners.
    """
    bucketed = entries.select("*", _directory_slot(directory.depth)).join(
        broadcast(directory.slots), "slot", "left"
    )
    # Salt with the input partition id, which spreads identical rows across pages and is stable across task retries.
    page = pmod(xxhash64("row_hash", spark_partition_id()), "n_pages")
    depth, _, n_owners = directory
    owner_expr = (
        f"int((shiftright(bucket * {n_owners}, {depth}) + page) % {n_owners}) AS owner"
    )
    paged = bucketed.withColumn("page", page).selectExpr(
        "* EXCEPT (slot, local_depth)", owner_expr
    )
    return paged.repartitionById(n_owners, "owner")


def _build_collision_chains(entries: DataFrame) -> DataFrame:
    """Add each entry's position in its key's collision chain (`link`), plus that link's `group_size` and `best` row."""
    chain_window = Window.partitionBy(*_PAGE_KEY, "key").orderBy("content")
    chained = entries.withColumn("link", dense_rank().over(chain_window)).selectExpr(
        "* EXCEPT (content, n_code_points)",
        "struct(-n_code_points AS shortness, doc_id IS NULL AS unnamed, doc_id, row_hash, page) AS claim",
        "sha2(content, 256) AS text_sha256",
        "IF(n_pages > 1, content, NULL) AS content",
    )
    priority_window = Window.partitionBy(*_CHAIN_KEY).orderBy("claim")
    group_window = priority_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return chained.select(
        "*",
        (row_number().over(priority_window) == 1).alias("is_head"),
        first("claim").over(group_window).alias("best"),
        count("*").over(group_window).alias("group_size"),
    ).selectExpr("* EXCEPT (claim, content)", "IF(is_head, content, NULL) AS content")


def _merge_overflow_pages(overflow_entries: DataFrame) -> DataFrame:
    """Recompute each entry's `best` and `group_size` across all pages that contain the same content."""
    heads = overflow_entries.filter("is_head")
    totals = heads.groupBy("text_sha256", "content").agg(
        expr("min(best) best"), expr("sum(group_size) group_size")
    )
    link_totals = (
        heads.select(*_CHAIN_KEY, "text_sha256")
        .join(totals, "text_sha256")
        .drop("text_sha256", "content")
    )
    return overflow_entries.drop("best", "group_size").join(
        link_totals, list(_CHAIN_KEY)
    )
