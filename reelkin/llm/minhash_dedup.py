"""Near-duplicate detection with HyperMinHash LSH, with every edge verified against the full shingle sets.

1. Sketch each text in one pass into 512 bytes of registers, and deduplicate identical shingle sets.
2. Assign sets that agree on a band of registers to the same LSH bucket (`cell`). Only the texts of sets that share a
   bucket are processed further.
3. Compare each set with a few others from its two largest buckets. This connects large clusters in linear time.
4. Exhaustively compare the buckets that still contain several components, skipping pairs within the same component.
   Pages that only share a template are pruned first by counting their unique shingles.

Comparisons run in tiles of bounded size. Sets are shuffled to their tiles as texts, which are half as large. Within a
tile, the sketches filter out most pairs, the rest are intersected exactly, and only edges that merge two components
are emitted.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr

from reelkin.functions.matrices import from_matrix, to_list_array
from reelkin.llm.arrays import (
    as_bytes,
    unflatten_bytes,
    flatten_bytes,
    expand_group_indices,
)
from reelkin.llm.batches import Columns, select_id_and_text, map_groups, map_texts
from reelkin.llm.components import connected_components
from reelkin.llm.hyperminhash import (
    N_BUCKETS,
    compute_band_keys,
    estimate_similarity,
    may_reach_threshold,
    compute_registers,
)
from reelkin.llm.shingles import build_shingle_sets
from reelkin.llm.survivors import row_hash, select_kept_rows
from reelkin.operators.joins import MAX_HOT_KEYS, lookup
from reelkin.operators.ranking import top_k
from reelkin.sources.scratch import materialize

# Maximum number of 8-byte row hashes to broadcast when selecting texts. Above this, the join shuffles the texts.
MAX_BROADCAST_ROWS = 2**21

_SKETCH_BYTES = 2 * N_BUCKETS
_INITIAL_TILE_DIVISOR = 8
# A bucket is hot if it has at least _HOT_SAMPLE_SIZE members in a 1-in-_SAMPLE_SPACING sample of the sets.
_HOT_SAMPLE_SIZE, _SAMPLE_SPACING = 8, 32


@dataclass(frozen=True)
class MinHashSettings:
    """Parameters for near-duplicate detection.

    Two documents match if their sets of `width`-word shingles have a Jaccard similarity of at least `percent` percent.
    The bands determine the false negative rate (see `miss_chance`); lower thresholds need smaller bands. `tile_bytes`
    is the size of the texts and sketches on one side of a tile.
    """

    width: int = 5
    percent: int = 80
    n_bands: int = 40
    band_size: int = 5
    tile_bytes: int = 2**20

    def __post_init__(self) -> None:
        if (
            min(self.width, self.n_bands, self.band_size, self.tile_bytes) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                f"need positive sizes and a percentage from 1 to 100: {self}"
            )
        if self.n_bands * self.band_size > N_BUCKETS:
            raise ValueError(
                f"the bands need more than the {N_BUCKETS} registers of a sketch: {self}"
            )

    def miss_chance(self) -> float:
        """Return the probability that a pair at the threshold shares no band (about 1 in 8 million by default)."""
        return (1 - (self.percent / 100) ** self.band_size) ** self.n_bands


DEFAULT_MINHASH_SETTINGS = MinHashSettings()


def sketch_documents(
    docs: DataFrame, width: int = DEFAULT_MINHASH_SETTINGS.width
) -> DataFrame:
    """Return `doc_id`, `row_hash`, `n_shingles`, a 128-bit shingle set `digest` and `registers` for each row."""

    def compute_sketches(texts: pa.Array) -> Columns:
        shingle_sets = build_shingle_sets(texts, width)
        digests = list(
            map(xxhash.xxh3_128_digest, unflatten_bytes(*shingle_sets).to_pylist())
        )
        return [
            shingle_sets.sizes(),
            digests,
            unflatten_bytes(
                compute_registers(shingle_sets).ravel(),
                N_BUCKETS * np.arange(len(texts) + 1),
            ),
        ]

    return map_texts(
        _select_texts_with_hash(docs),
        "text",
        compute_sketches,
        "n_shingles long, digest binary, registers binary",
    )


def mark_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = DEFAULT_MINHASH_SETTINGS
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the component's smallest id), `kept` and `row_hash` for each row.

    Words are split on ASCII whitespace, A-Z is lowercased, and shingles are compared by 64-bit hash. Texts are never
    truncated, and a text with fewer words than the shingle width is a single shingle. A null, empty or blank text has
    no shingles and matches nothing. Rows that share a `doc_id` form one node with the edges of all their texts, and
    each still gets an output row. A row with a null id has a null component and is kept. Extra columns are dropped,
    and empty input produces no rows.
    """
    sketches = materialize(sketch_documents(docs, settings.width))
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    distinct_sketches = materialize(
        _add_lsh_cells(
            top_k(valid_sketches, ["digest"], "doc_id, row_hash", 1).drop("rank"),
            settings,
        )
    )
    first_ids = distinct_sketches.selectExpr("digest", "doc_id AS first_id")
    exact_edges = (
        lookup(valid_sketches.select("digest", "doc_id"), first_ids, "digest")
        .filter("doc_id != first_id")
        .drop("digest")
    )

    members = _find_shared_cells(distinct_sketches)
    member_texts = _join_member_texts(members, docs)
    components = connected_components(
        exact_edges.union(
            _links(_build_initial_tiles(members, member_texts, settings), settings)
        )
    )
    components = connected_components(
        components.union(
            _links(
                _build_remaining_tiles(members, member_texts, components, settings),
                settings,
            )
        )
    )
    labeled = lookup(
        sketches.drop("digest", "registers"),
        components.toDF("doc_id", "component"),
        "doc_id",
        "left",
    )
    return labeled.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "component IS NULL AS kept",
        "row_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = DEFAULT_MINHASH_SETTINGS
) -> DataFrame:
    """Return the rows that `mark_near_duplicates` keeps, with all their columns. Repeated rows are deduplicated."""
    return select_kept_rows(docs, mark_near_duplicates(docs, settings))


def _select_texts_with_hash(docs: DataFrame) -> DataFrame:
    return select_id_and_text(docs).select("*", row_hash())


def _decode_registers(encoded: pa.Array) -> np.ndarray:
    return flatten_bytes(as_bytes(encoded))[0].view("<u2").reshape(-1, N_BUCKETS)


def _add_lsh_cells(sketches: DataFrame, settings: MinHashSettings) -> DataFrame:
    def compute_cells(encoded: pa.Array) -> Columns:
        return [
            from_matrix(
                compute_band_keys(
                    _decode_registers(encoded), settings.n_bands, settings.band_size
                )
            )
        ]

    return map_texts(sketches, "registers", compute_cells, "cells array<long>")


def _find_shared_cells(distinct_sketches: DataFrame) -> DataFrame:
    """Return `cell`, `row_hash` and the bucket size `n_sets` for each member of a bucket with more than one set.

    Hot buckets are detected and their sizes estimated from a sample, so counting their members needs no skewed shuffle.
    """
    memberships = distinct_sketches.selectExpr("explode(cells) AS cell", "row_hash")
    sample_counts = (
        memberships.filter(f"row_hash % {_SAMPLE_SPACING} = 0").groupBy("cell").count()
    )
    top_counts = (
        sample_counts.filter(f"count >= {_HOT_SAMPLE_SIZE}")
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    hot_cells = broadcast(
        materialize(
            top_counts.selectExpr("cell", f"count * {_SAMPLE_SPACING} AS n_sets")
        )
    )
    cold_members = memberships.join(hot_cells, "cell", "left_anti").selectExpr(
        "*", "count(*) OVER (PARTITION BY cell) AS n_sets"
    )
    return materialize(
        cold_members.filter("n_sets > 1").union(memberships.join(hot_cells, "cell"))
    )


def _join_member_texts(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Return `row_hash`, `doc_id`, `text` and `weight` (bytes occupied in a tile) for each bucket member."""
    member_hashes = materialize(members.select("row_hash").distinct())
    if member_hashes.count() <= MAX_BROADCAST_ROWS:
        matched = _select_texts_with_hash(docs).join(
            broadcast(member_hashes), "row_hash", "left_semi"
        )
    else:
        matched = lookup(
            _select_texts_with_hash(docs), member_hashes, "row_hash", "left_semi"
        )
    deduplicated = top_k(matched, ["row_hash", "doc_id"], "length(text)", 1)
    return materialize(
        deduplicated.selectExpr(
            "* EXCEPT (rank)", f"octet_length(text) + {_SKETCH_BYTES}L AS weight"
        )
    )


def _build_initial_tiles(
    members: DataFrame, member_texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Assign each set to a small tile in its two largest buckets. Edges from the second connect the first's tiles."""
    candidates = top_k(members, ["row_hash"], "n_sets DESC, cell", 2).filter(
        "rank = 1 OR n_sets > 2"
    )
    candidates = materialize(
        candidates.join(member_texts.select("row_hash", "weight"), "row_hash")
    )
    n_tiles = _n_chunks_expr(
        "weight", max(1, settings.tile_bytes // _INITIAL_TILE_DIVISOR)
    )
    assignments = lookup(
        candidates,
        candidates.groupBy("cell").agg(expr(f"{n_tiles} AS n_tiles")),
        "cell",
    ).selectExpr(
        "row_hash", "xxhash64(cell, pmod(xxhash64(cell, row_hash), n_tiles)) AS tile"
    )
    return assignments.join(member_texts, "row_hash").selectExpr(
        "*", "doc_id AS component", "true AS is_left", "true AS is_right"
    )


def _build_remaining_tiles(
    members: DataFrame,
    member_texts: DataFrame,
    components: DataFrame,
    settings: MinHashSettings,
) -> DataFrame:
    """Build a tile for each pair of chunks in a candidate block (`arena`).

    Pairs of chunks that both belong to the block's largest component are skipped; those chunks are numbered last.
    """
    labels = lookup(
        member_texts.select("row_hash", "doc_id", "weight"),
        components.toDF("doc_id", "component"),
        "doc_id",
        "left",
    )
    labels = labels.selectExpr(
        "row_hash", "weight", "coalesce(component, doc_id) AS component"
    )
    candidates = materialize(
        _merge_unresolved_cells(
            materialize(members.join(labels, "row_hash")), settings.tile_bytes
        )
    )
    large_blocks = materialize(
        _count_chunks(candidates, settings.tile_bytes, "arena")
        .filter("n_minor > 1")
        .select("arena")
    )
    if not large_blocks.isEmpty():
        viable_candidates = _prune_candidates(
            materialize(lookup(candidates, large_blocks, "arena")),
            member_texts,
            settings,
        )
        candidates = materialize(
            lookup(candidates, large_blocks, "arena", "left_anti").unionByName(
                viable_candidates
            )
        )
    chunk_counts = _count_chunks(candidates, settings.tile_bytes, "arena").filter(
        "n_minor > 0"
    )
    assignments = (
        lookup(candidates.drop("weight"), chunk_counts, "arena")
        .join(member_texts, "row_hash")
        .selectExpr(
            "*",
            "IF(is_major, n_minor + pmod(row_hash, n_major), pmod(row_hash, n_minor)) AS chunk",
            "explode(sequence(0, n_minor + IF(is_major, 0, n_major) - 1)) AS other",
        )
    )
    tile_expr = "xxhash64(arena, least(chunk, other), greatest(chunk, other)) AS tile"
    return assignments.selectExpr(
        "*", tile_expr, "chunk <= other AS is_left", "chunk >= other AS is_right"
    )


def _merge_unresolved_cells(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Assign the members of buckets with several components to candidate blocks (`arena`).

    `is_major` flags the members of a block's largest component. Buckets with the same largest component mostly contain
    the same sets, so they are merged into one block if that shuffles fewer bytes.
    """
    component_weights = members.groupBy("cell", "component").agg(
        expr("sum(weight) AS weight")
    )
    largest_component = expr("max(struct(weight, component)).component AS major")
    cell_stats = component_weights.groupBy("cell").agg(
        largest_component, expr("count(*) AS n")
    )
    unresolved = lookup(
        members, materialize(cell_stats.filter("n > 1").drop("n")), "cell"
    )
    unresolved = materialize(
        unresolved.selectExpr("* EXCEPT (n_sets)", "component = major AS is_major")
    )
    merged_cost = _count_chunks(unresolved.drop("cell").distinct(), tile_bytes, "major")
    separate_cost = (
        _count_chunks(unresolved, tile_bytes, "major", "cell")
        .groupBy("major")
        .agg(F.sum("shipped").alias("if_apart"))
    )
    merge_decisions = merged_cost.join(separate_cost, "major").selectExpr(
        "major", "shipped <= if_apart AS is_merged"
    )
    block_expr = "xxhash64(major, IF(is_merged, NULL, cell)) AS arena"
    return (
        lookup(unresolved, merge_decisions, "major")
        .selectExpr(block_expr, "row_hash", "weight", "component", "is_major")
        .distinct()
    )


def _prune_candidates(
    candidates: DataFrame, member_texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Drop the candidates that cannot reach the similarity threshold.

    A shingle that is unique within its block adds to unions but never to an intersection, which bounds the similarity.
    """

    def hash_shingles(texts: pa.Array) -> Columns:
        shingle_sets = build_shingle_sets(texts, settings.width)
        return [
            shingle_sets.sizes(),
            to_list_array(shingle_sets.hashes, shingle_sets.sizes()),
        ]

    candidate_texts = candidates.join(
        member_texts.select("row_hash", "text"), "row_hash"
    )
    shingled = materialize(
        map_texts(
            candidate_texts, "text", hash_shingles, "size long, shingles array<long>"
        )
    )
    by_shingle = shingled.selectExpr(
        "arena", "row_hash", "explode(shingles) AS shingle"
    ).groupBy("arena", "shingle")
    unique_shingles = by_shingle.agg(
        expr("min(row_hash) AS row_hash"), expr("count(*) AS n")
    ).filter("n = 1")
    unique_counts = shingled.drop("shingles").join(
        unique_shingles.groupBy("arena", "row_hash").count(),
        ["arena", "row_hash"],
        "left",
    )
    unique_counts = materialize(
        unique_counts.selectExpr("*", "coalesce(count, 0) AS n_unique")
    )
    min_unique_counts = unique_counts.groupBy("arena").agg(
        expr("min(n_unique) AS least_unique")
    )
    can_match = f"100 * (size - n_unique) >= {settings.percent} * (size + least_unique)"
    return (
        lookup(unique_counts, min_unique_counts, "arena")
        .filter(can_match)
        .select(*candidates.columns)
    )


def _count_chunks(candidates: DataFrame, tile_bytes: int, *keys: str) -> DataFrame:
    """Count each key's chunks outside and inside its largest component, and estimate its shuffle bytes (`shipped`)."""
    return candidates.groupBy(*keys).agg(
        expr(f"{_n_chunks_expr('IF(is_major, NULL, weight)', tile_bytes)} AS n_minor"),
        expr(f"{_n_chunks_expr('IF(is_major, weight, NULL)', tile_bytes)} AS n_major"),
        expr("n_minor * double(sum(weight)) AS shipped"),
    )


def _n_chunks_expr(weight: str, chunk_bytes: int) -> str:
    """Return SQL for the number of chunks that rows with a non-null `weight` fill, at most one per two rows."""
    return f"least(ceil(count({weight}) / 2), ceil(sum({weight}) / {chunk_bytes}))"


def _links(tiles: DataFrame, settings: MinHashSettings) -> DataFrame:
    tiles = tiles.select("tile", "doc_id", "component", "is_left", "is_right", "text")
    return map_groups(
        tiles,
        "tile",
        partial(_find_spanning_edges, settings=settings),
        "left_id long, right_id long",
    )


def _find_spanning_edges(tile: pa.RecordBatch, settings: MinHashSettings) -> Columns:
    """Return verified edges between the tile's left and right sets, one for each merge of two components."""
    is_left, is_pending = (
        tile[name].to_numpy(zero_copy_only=False) for name in ("is_left", "is_right")
    )
    shingle_sets = build_shingle_sets(as_bytes(tile["text"]), settings.width)
    components = tile["component"].to_numpy().copy()
    registers = compute_registers(shingle_sets)
    sizes = shingle_sets.sizes()
    offsets = shingle_sets.offsets
    percent = settings.percent
    encoded = pa.array(shingle_sets.hashes).dictionary_encode()
    codes = encoded.indices.to_numpy()
    in_row = np.zeros(len(encoded.dictionary), bool)
    edges = []
    for row in np.flatnonzero(is_left):
        is_pending[row] = False
        has_similar_size = 100 * np.minimum(sizes, sizes[row]) >= percent * np.maximum(
            sizes, sizes[row]
        )
        candidates = np.flatnonzero(
            is_pending & has_similar_size & (components != components[row])
        )
        if len(candidates):
            estimates = estimate_similarity(
                registers[row], sizes[row], registers[candidates], sizes[candidates]
            )
            candidates = candidates[may_reach_threshold(percent / 100, *estimates)]
        if not len(candidates):
            continue
        row_codes, (candidate_idx, position) = codes[
            offsets[row] : offsets[row + 1]
        ], expand_group_indices(sizes[candidates])
        in_row[row_codes] = True
        n_shared = np.bincount(
            candidate_idx[in_row[codes[offsets[candidates][candidate_idx] + position]]],
            minlength=len(candidates),
        )
        in_row[row_codes] = False
        matches = candidates[
            100 * n_shared >= percent * (sizes[row] + sizes[candidates] - n_shared)
        ]
        merged_components, first_idx = np.unique(components[matches], return_index=True)
        edges += [(row, neighbor) for neighbor in matches[first_idx]]
        components[np.isin(components, merged_components)] = components[row]
    return list(tile["doc_id"].to_numpy()[np.array(edges, np.int64).reshape(-1, 2).T])
