"""Aggregate candidate bundles per user and shelf within each partition, keeping only the top-N movies."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelkin.functions.matrices import flatten_lists, list_sizes
from reelkin.functions.stars import scaled_ranking_scores
from reelkin.settings import ITEM_BASED

# Values of a bundle's `kind`. When a movie appears in several bundles, the highest kind takes precedence.
EVIDENCE, FILLER, RATED = range(3)

GROUP_KEY = ["user_id", "shelf"]

# Small enough for the aggregation to stay in the CPU cache.
_TERMS_PER_CHUNK = 2**16


def rank_candidates(method: str, bundles: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` unrated movies per user and shelf, with their `rank`, `kind`, `estimate` and `fallback`.

    `bundles` must be partitioned by `GROUP_KEY`. Movies without evidence get a null estimate and rank by the fallback.
    """

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_group_chunks(batches):
            yield from _rank_chunk_candidates(method, chunk, top_n).to_batches()

    source_cols = (
        ["rating"] if method == ITEM_BASED else ["similarity", "center", "mean_rating"]
    )
    cast_exprs = (f"double({name}) AS {name}" for name in ["fallback", *source_cols])
    df = bundles.selectExpr(
        *GROUP_KEY,
        "kind",
        "movie_ids::array<bigint>",
        "amounts::array<double>",
        *cast_exprs,
    )
    key_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in df.dtypes if name in GROUP_KEY
    )
    schema = f"{key_schema}, fallback double, movie_id bigint, rank int, kind int, estimate double"
    return df.sortWithinPartitions(*GROUP_KEY).mapInArrow(rank_partition, schema)


def _group_end_offsets(table: pa.Table) -> np.ndarray:
    return np.union1d(
        *(
            pc.run_end_encode(table[name].combine_chunks()).run_ends
            for name in GROUP_KEY
        )
    )


def _iter_group_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield the sorted bundles in chunks of about `_TERMS_PER_CHUNK` terms, never splitting a group."""
    pending = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        start = 0
        group_ends = _group_end_offsets(table)
        chunk_ids = (
            np.cumsum(list_sizes(table["movie_ids"]))[group_ends - 1]
            // _TERMS_PER_CHUNK
        )
        for end in group_ends[np.flatnonzero(np.diff(chunk_ids))]:
            yield table[start:end]
            start = end
        pending = table[start:].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _rank_chunk_candidates(method: str, chunk: pa.Table, top_n: int) -> pa.Table:
    group_ends = _group_end_offsets(chunk)
    groups = chunk.drop_columns(["movie_ids", "amounts"]).take(group_ends - 1)
    with np.errstate(all="ignore"):
        sums = _explode_terms(method, chunk, group_ends).group_by(
            ["group", "movie_id"], use_threads=False
        )
        sums = sums.aggregate([("kind", "max"), ("value", "sum"), ("weight", "sum")])
        is_unrated = sums["kind_max"].to_numpy() != RATED
        group, movie_id, kind, value, weight = (
            sums[name].to_numpy()[is_unrated]
            for name in ("group", "movie_id", "kind_max", "value_sum", "weight_sum")
        )
        estimate = value / weight
        if method != ITEM_BASED:
            estimate += groups["mean_rating"].fill_null(0).to_numpy()[group]
    scores = scaled_ranking_scores(
        np.where(weight == 0, groups["fallback"].to_numpy()[group], estimate)
    )
    top_indices, ranks = _top_n_indices_per_group(group, scores, movie_id, top_n)
    return (
        groups.select([*GROUP_KEY, "fallback"])
        .take(group[top_indices])
        .append_column("movie_id", pa.array(movie_id[top_indices]))
        .append_column("rank", pa.array(ranks, pa.int32()))
        .append_column("kind", pa.array(kind[top_indices]))
        .append_column(
            "estimate", pa.array(estimate[top_indices], mask=weight[top_indices] == 0)
        )
    )


def _explode_terms(method: str, chunk: pa.Table, group_ends: np.ndarray) -> pa.Table:
    """Explode each bundle into one row per movie. `value` and `weight` are 0 except in `EVIDENCE` rows."""
    sizes = list_sizes(chunk["movie_ids"])
    kinds = chunk["kind"].to_numpy()
    kind = np.repeat(kinds, sizes)
    amount = flatten_lists(chunk["amounts"])
    is_evidence, (value, weight) = kind == EVIDENCE, np.zeros((2, len(kind)))

    def repeat_column(name: str) -> np.ndarray:
        return np.repeat(chunk[name].to_numpy(), sizes * (kinds == EVIDENCE))

    if method == ITEM_BASED:
        value[is_evidence], weight[is_evidence] = amount * repeat_column(
            "rating"
        ), np.abs(amount)
    else:
        similarity = repeat_column("similarity")
        value[is_evidence], weight[is_evidence] = similarity * (
            amount - repeat_column("center")
        ), np.abs(similarity)
    group = np.repeat(
        np.arange(len(group_ends)), np.diff(np.cumsum(sizes)[group_ends - 1], prepend=0)
    )
    movie_id = flatten_lists(chunk["movie_ids"])
    return pa.table(
        {
            "group": group,
            "movie_id": movie_id,
            "kind": kind,
            "value": value,
            "weight": weight,
        }
    )


def _top_n_indices_per_group(
    group: np.ndarray, scores: np.ndarray, movie_id: np.ndarray, top_n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and 1-based ranks of each group's `top_n` highest scores, breaking ties by smaller id."""
    max_score = scores.max(initial=0)
    sort_key = group * (max_score + 1) + max_score - scores
    sizes = np.bincount(group)
    # A plain numeric sort finds each group's cutoff quickly, so only the few rows within it need the tie-break by id.
    cutoffs = np.sort(sort_key)[np.cumsum(sizes) - sizes + np.minimum(sizes, top_n) - 1]
    candidates = np.flatnonzero(sort_key <= cutoffs[group])
    order = candidates[np.lexsort((movie_id[candidates], sort_key[candidates]))]
    sizes = np.bincount(group[order])
    ranks = np.arange(1, len(order) + 1) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return order[ranks <= top_n], ranks[ranks <= top_n]
