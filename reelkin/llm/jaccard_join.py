"""Exact n-gram Jaccard self-join over size-banded tiles of bitmap signatures, yielding similar pairs or components.

1. Documents with too many unique shingles to reach the threshold are pruned, and identical sets are deduplicated.
2. Length and prefix filtering: similar sets have similar sizes, and their rarest shared shingle is among the rarest
   few of each. Sets are therefore compared only within cells, keyed by prefix shingle and size band.
3. Each cell is split into tiles of bounded size, in which a popcount bound prunes most pairs (`bitmap_tiles`). The
   remaining candidates are verified by intersecting their sorted shingles.
4. For connected components, edges between already connected documents are redundant. The first round therefore looks
   for one edge per set, which connects a large cluster of near-duplicates in linear time. Later rounds process the
   remaining pairs across components, with a growing quota, until no pair is deferred.
5. Pages generated from the same template share many cells without being similar. Where it is cheaper, the remaining
   cells of a size band are merged, so that such pairs are compared once rather than once per shared shingle.

Shingles are compared by their 64-bit hashes. Every join on a shingle, a cell or a candidate set salts its hot keys.
"""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, monotonically_increasing_id

from reelkin.functions.matrices import to_list_array
from reelkin.llm.batches import (
    Columns,
    select_id_and_text,
    map_batches,
    map_groups,
    map_texts,
)
from reelkin.llm.bitmap_tiles import (
    EDGE_SCHEMA,
    MAX_BITS,
    CANDIDATE_SCHEMA,
    confirmed_pairs,
    propose_pairs,
    compute_signatures,
)
from reelkin.llm.components import connected_components
from reelkin.llm.shingle_census import shingle_census
from reelkin.llm.shingles import build_shingle_sets
from reelkin.llm.survivors import row_hash, select_kept_rows
from reelkin.operators.joins import lookup
from reelkin.operators.ranking import top_k
from reelkin.sources.scratch import materialize

# Maximum number of 8-byte row hashes to broadcast when selecting their texts. Above this, a shuffle join is used.
MAX_BROADCAST_ROWS = 2**21

_BAND_RATIO = 1.25
_QUOTA_GROWTH = 16
_NO_QUOTA = 2**31
# Assumed cost of replicating a set to one more tile, measured in bitmap comparisons.
_PAIRS_PER_TILE_ROW = 128


@dataclass(frozen=True)
class JoinSettings:
    """Join parameters. Documents match if their `width`-word shingle sets have at least `percent` Jaccard similarity.

    The tile sizes, for the first round and for later rounds, affect the execution plan but never the result.
    """

    width: int = 5
    percent: int = 80
    first_tile_size: int = 64
    tile_size: int = 1024

    def __post_init__(self) -> None:
        if (
            min(self.width, self.first_tile_size, self.tile_size) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                f"need positive sizes and a percentage from 1 to 100: {self}"
            )


DEFAULT_JOIN_SETTINGS = JoinSettings()


def jaccard_components(
    docs: DataFrame, settings: JoinSettings = DEFAULT_JOIN_SETTINGS
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and `row_hash` for every row.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle width forms a single
    shingle. A null, empty or blank text has no shingles and matches nothing. Rows that share a `doc_id` form one node
    with the edges of all their texts. A row with a null id is excluded from matching and gets a null component. Texts
    are never truncated, other columns are dropped, and empty input returns no rows.
    """
    doc_stats, members, sets = _deduplicate_sets(docs, settings)
    components = _find_components(sets, members.filter("doc_id != first_id"), settings)
    return lookup(
        doc_stats, components.toDF("doc_id", "component"), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "row_hash",
    )


def drop_jaccard_duplicates(
    docs: DataFrame, settings: JoinSettings = DEFAULT_JOIN_SETTINGS
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each component, with all its columns. Duplicate rows are kept once."""
    return select_kept_rows(
        docs,
        jaccard_components(docs, settings).selectExpr(
            "*", "doc_id <=> component_id AS kept"
        ),
    )


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = DEFAULT_JOIN_SETTINGS
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from duplicates to their representatives.

    Pairs have `left_id`, a larger `right_id` and `similarity`. Each set is represented by its smallest `doc_id`, and
    the second DataFrame maps every other `doc_id` with the same set to that `first_id`. Edge cases are handled as in
    `jaccard_components`, which is far cheaper when n near-duplicates would produce n * (n - 1) / 2 pairs.
    """
    _, members, sets = _deduplicate_sets(docs, settings)
    singletons = _cells(sets, settings.percent).selectExpr(
        "cell",
        "set_id",
        "set_id AS component",
        "set_id AS party",
        "NULL AS major",
        "0 AS n_major",
        "n_sets AS n_minor",
    )
    candidates = _generate_candidates(
        _build_remaining_tiles(singletons, sets, settings.tile_size),
        settings.percent,
        _NO_QUOTA,
    )
    edges = _verify_candidates(materialize(candidates), sets, settings.percent).filter(
        "left_doc != right_doc"
    )
    id_exprs = [
        "least(left_doc, right_doc) AS left_id",
        "greatest(left_doc, right_doc) AS right_id",
    ]
    return edges.selectExpr(*id_exprs, "similarity"), members.filter(
        "doc_id != first_id"
    )


def _deduplicate_sets(
    docs: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Prune documents that cannot match, and deduplicate the rest by shingle set.

    Returns the shingle statistics of all rows, the representative `first_id` of each remaining document, and the
    distinct sets.
    """
    texts = select_id_and_text(docs).select("*", row_hash())
    doc_stats = materialize(shingle_census(texts, settings.width))
    eligible = doc_stats.filter(
        f"doc_id IS NOT NULL AND n_shingles > 0 AND 100 * (n_shingles - n_private) >= {settings.percent} * n_shingles"
    )
    first_row_aggs = [
        expr("min(doc_id) AS first_id"),
        expr("min_by(row_hash, doc_id) AS row_hash"),
    ]
    representatives = materialize(eligible.groupBy("digest").agg(*first_row_aggs))
    members = lookup(
        eligible.select("digest", "doc_id"),
        representatives.select("digest", "first_id"),
        "digest",
    )
    return (
        doc_stats,
        members.drop("digest"),
        _materialize_sets(texts, representatives, settings.width),
    )


def _materialize_sets(
    texts: DataFrame, representatives: DataFrame, width: int
) -> DataFrame:
    """Materialize `set_id`, `doc_id`, `size`, sorted `shingles` and `bitmap` for each representative row."""
    row_hashes = representatives.select("row_hash")
    if row_hashes.count() <= MAX_BROADCAST_ROWS:
        row_hashes = broadcast(row_hashes)
    selected = texts.join(row_hashes, "row_hash", "left_semi")
    deduplicated = top_k(selected, ["doc_id", "row_hash"], "length(text)", 1).select(
        "doc_id", "text"
    )

    def build_set_columns(text_column: pa.Array) -> Columns:
        sets = build_shingle_sets(text_column, width)
        return [
            sets.sizes(),
            to_list_array(sets.hashes, sets.sizes()),
            compute_signatures(sets),
        ]

    shingled = map_texts(
        deduplicated,
        "text",
        build_set_columns,
        "size long, shingles array<long>, bitmap binary",
    )
    return materialize(shingled.withColumn("set_id", monotonically_increasing_id()))


def _cells(sets: DataFrame, percent: int) -> DataFrame:
    """Assign sets to cells so that every similar pair shares one. Returns `cell`, `set_id`, `band` and `n_sets`."""
    postings = sets.selectExpr("set_id", "size", "explode(shingles) AS shingle")
    doc_freqs = materialize(postings.groupBy("shingle").count().filter("count > 1"))
    # `reach` bounds the overlap of two sets whose rarest shared shingle is this one: itself plus all more common ones.
    ranked = lookup(
        postings, doc_freqs, "shingle", like=doc_freqs, counted_in="count"
    ).selectExpr(
        "*",
        "bigint(row_number() OVER (PARTITION BY set_id ORDER BY count DESC, shingle)) AS reach",
    )
    prefixes = ranked.filter(f"100 * reach >= {percent} * size").selectExpr(
        "*",
        f"({percent} * size + 99) DIV 100 AS smallest_partner",
        f"reach * {100 + percent} DIV {percent} - size AS largest_partner",
    )
    # Each pair is compared in the size band of its smaller set.
    bands_expr = f"sequence({_size_band_expr('smallest_partner')}, {_size_band_expr('least(size, largest_partner)')})"
    members = materialize(
        prefixes.selectExpr("*", f"explode({bands_expr}) AS band").selectExpr(
            *("xxhash64(shingle, band) AS cell", "set_id", "tinyint(band) AS band"),
            f"largest_partner >= size AND band = {_size_band_expr('size')} AS hosts",
        )
    )
    cells = members.groupBy("cell", "band").agg(
        expr("count(*) AS n_sets"),
        expr("any(hosts) AS has_host"),
        expr("struct(min(set_id), bit_xor(xxhash64(set_id))) AS membership"),
    )
    cells = materialize(cells.filter("n_sets > 1"))
    # Near-duplicates share most of their rare shingles, so deduplicate cells with identical members within each band.
    distinct = (
        cells.filter("has_host")
        .groupBy("band", "membership", "n_sets")
        .agg(F.min("cell").alias("cell"))
    )
    selected = lookup(
        members,
        materialize(distinct.select("cell", "n_sets")),
        "cell",
        like=cells,
        counted_in="n_sets",
    )
    return materialize(selected.drop("hosts"))


def _size_band_expr(size: str) -> str:
    return f"floor(log({_BAND_RATIO}D, {size}))"


def _find_components(
    sets: DataFrame, duplicate_edges: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return the `connected_components` of `duplicate_edges` and all similarity edges between the sets."""
    cells = _cells(sets, settings.percent)
    tiles = _build_initial_tiles(cells, sets, settings.first_tile_size)
    quota = 1
    components = duplicate_edges
    pending_cells = cells.filter(f"n_sets > {settings.first_tile_size}").select("cell")
    while True:
        candidates = materialize(_generate_candidates(tiles, settings.percent, quota))
        edges = _verify_candidates(candidates, sets, settings.percent).drop(
            "similarity"
        )
        components = connected_components(components.union(edges))
        pending_cells = pending_cells.union(
            candidates.filter("has_more").select("cell")
        )
        if pending_cells.isEmpty():
            return components
        pending_members = lookup(
            cells, materialize(pending_cells.distinct()), "cell", "left_semi"
        )
        members, cell_stats = _find_unresolved_cells(pending_members, sets, components)
        if cell_stats.isEmpty():
            return components
        cells = _merge_cells_by_band(members, cell_stats, settings.tile_size)
        tiles = _build_remaining_tiles(cells, sets, settings.tile_size)
        quota = quota * _QUOTA_GROWTH
        pending_cells = pending_cells.limit(0)


def _build_initial_tiles(
    cells: DataFrame, sets: DataFrame, tile_size: int
) -> DataFrame:
    """Build the first-round tiles. A small cell is a single tile.

    A large cell is hash-partitioned twice, so that edges from one partitioning connect the tiles of the other.
    """
    with_bitmaps = cells.join(
        sets.selectExpr("set_id", "doc_id AS component", "size", "bitmap"), "set_id"
    )
    return with_bitmaps.selectExpr(
        "*", f"explode(sequence(0, int(n_sets > {tile_size}))) AS deal"
    ).selectExpr(
        "* EXCEPT (band, n_sets, deal)",
        f"xxhash64(cell, deal, pmod(xxhash64(cell, deal, set_id), ceil(n_sets / {tile_size}))) AS tile",
        "true AS is_left",
        "true AS is_right",
    )


def _find_unresolved_cells(
    cells: DataFrame, sets: DataFrame, components: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return cell members with their `component` (also used as `party`), and stats for cells that span components."""
    labels = sets.join(components, sets.doc_id == components.node, "left").selectExpr(
        "set_id",
        "coalesce(component, doc_id) AS component",
        f"tinyint({_size_band_expr('size')}) AS own_band",
    )
    members = cells.select("cell", "band", "set_id").join(labels, "set_id")
    members = materialize(members).withColumn("party", col("component"))
    return members, materialize(_compute_cell_stats(members))


def _compute_cell_stats(members: DataFrame) -> DataFrame:
    """For each cell with several `party` groups, return the largest (`major`) and the set counts in and outside it.

    Sets in the same group do not need to be compared with each other.
    """
    cell_stats = (
        members.groupBy("cell", "band", "party")
        .count()
        .groupBy("cell", "band")
        .agg(
            expr("max_by(party, struct(count, party)) AS major"),
            expr("max(count) AS n_major"),
            expr("sum(count) - max(count) AS n_minor"),
        )
    )
    return cell_stats.filter("n_minor > 0")


def _merge_cells_by_band(
    members: DataFrame, cell_stats: DataFrame, tile_size: int
) -> DataFrame:
    """Return the members of unresolved cells with their cell stats, merging a band into one cell where that is cheaper.

    In a merged cell, sets from higher bands share one `party`, since they are compared with each other in those bands.
    Sets that saturate their bitmaps are never merged, because the bound would not prune the additional pairs. The
    broadcast tables have one row per band, and there are fewer than a hundred bands below 2**31 shingles.
    """
    unresolved = materialize(lookup(members, cell_stats.drop("band"), "cell"))
    eligible = unresolved.filter(f"band < {_size_band_expr(str(MAX_BITS))}").select(
        "band", "set_id", "component", "own_band"
    )
    by_band = eligible.distinct().selectExpr(
        "*", "xxhash64(band) AS cell", "IF(band = own_band, component, NULL) party"
    )
    cost = _tiling_cost_expr(tile_size)
    unmerged_costs = cell_stats.groupBy("band").agg(expr(f"sum({cost}) AS cost_apart"))
    to_merge = materialize(
        _compute_cell_stats(by_band)
        .join(broadcast(unmerged_costs), "band")
        .filter(f"{cost} < cost_apart")
    )
    if to_merge.isEmpty():
        return unresolved
    merged = by_band.join(broadcast(to_merge.drop("band", "cost_apart")), "cell")
    return materialize(
        unresolved.join(
            broadcast(to_merge.select("band")), "band", "left_anti"
        ).unionByName(merged)
    )


def _chunk_size_expr(tile_size: int) -> str:
    """Return SQL for the chunk size. It scales with sqrt(cell size), so medium cells are also spread across tasks."""
    return f"least({tile_size}, 4 * sqrt(n_minor + n_major))"


def _tiling_cost_expr(tile_size: int) -> str:
    """Return SQL for the estimated cost of a cell's tiles from `_build_remaining_tiles`, in bitmap comparisons."""
    minor_chunks, major_chunks = (
        f"ceil({n_sets} / {_chunk_size_expr(tile_size)})"
        for n_sets in ("n_minor", "n_major")
    )
    n_rows = f"double(n_minor) * ({minor_chunks} + {major_chunks}) + double(n_major) * {minor_chunks}"
    return f"{_PAIRS_PER_TILE_ROW} * ({n_rows}) + n_minor * (n_minor / 2 + n_major)"


def _build_remaining_tiles(
    members: DataFrame, sets: DataFrame, tile_size: int
) -> DataFrame:
    """Build a tile for each pair of chunks in a cell, unless both are in the `major` group, which is numbered last."""
    chunk_size = _chunk_size_expr(tile_size)
    with_chunk_counts = members.join(
        sets.select("set_id", "size", "bitmap"), "set_id"
    ).selectExpr(
        "*",
        f"ceil(n_minor / {chunk_size}) minors",
        f"ceil(n_major / {chunk_size}) majors",
        "xxhash64(set_id) draw",
    )
    replicated = with_chunk_counts.selectExpr(
        "*",
        "IF(party <=> major, minors + pmod(draw, majors), pmod(draw, minors)) AS chunk",
        "explode(sequence(0, minors + IF(party <=> major, 0, majors) - 1)) AS other",
    )
    return replicated.selectExpr(
        *("cell", "set_id", "component", "size", "bitmap"),
        "xxhash64(cell, least(chunk, other), greatest(chunk, other)) AS tile",
        "chunk <= other AS is_left",
        "chunk >= other AS is_right",
    )


def _generate_candidates(tiles: DataFrame, percent: int, quota: int) -> DataFrame:
    return map_groups(
        tiles,
        "tile",
        partial(propose_pairs, percent=percent, quota=quota),
        CANDIDATE_SCHEMA,
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    ordered = candidates.selectExpr(
        "greatest(left_id, right_id) left_id", "least(left_id, right_id) right_id"
    )
    pairs = ordered.distinct()
    for side in ("right", "left"):
        side_sets = sets.selectExpr(
            f"set_id AS {side}_id",
            f"doc_id AS {side}_doc",
            f"shingles AS {side}_shingles",
        )
        pairs = lookup(pairs, side_sets, f"{side}_id", like=ordered)
    return map_batches(pairs, partial(confirmed_pairs, percent=percent), EDGE_SCHEMA)
