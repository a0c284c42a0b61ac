import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reelkin.llm import jaccard_join, queries
from reelkin.llm.arrays import as_bytes
from reelkin.llm.batches import select_id_and_text, map_groups
from reelkin.llm.bitmap_tiles import propose_pairs, compute_signatures
from reelkin.llm.components import connected_components
from reelkin.llm.jaccard_join import (
    JoinSettings,
    drop_jaccard_duplicates,
    jaccard_components,
    find_similar_pairs,
)
from reelkin.llm.queries_sql import JACCARD_GROUPS_SQL
from reelkin.llm.shingle_census import shingle_census
from reelkin.llm.shingles import build_shingle_sets
from reelkin.llm.survivors import row_hash
from reelkin.llm.tables import read_table
from reelkin.operators.frames import create_literal_df
from reelkin.sources.scratch import materialize
from tests.llm.corpus import create_documents_df, run_sql, words
from tests.support import assert_same_rows, assert_same_table, repeat_until_stage_retry


def build_shingle_set(text, width):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return {node: min(members) for node, members in components.items()}


def all_links(shingle_sets, percent):
    for (left, a), (right, b) in combinations(shingle_sets.items(), 2):
        if a and 100 * len(a & b) >= percent * (len(a) + len(b) - len(a & b)):
            yield left, right


def compute_expected_groups(rows, settings):
    shingle_sets = {
        doc_id: build_shingle_set(text, settings.width) for doc_id, text in rows
    }
    component_ids = find_connected_components(
        shingle_sets, all_links(shingle_sets, settings.percent)
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    ]


def apply_random_edits(rng, tokens, n_edits):
    tokens = list(tokens)
    for _ in range(n_edits):
        position = rng.randrange(len(tokens) + 1)
        tokens[position : position + rng.randint(0, 2)] = words(rng, rng.randint(0, 2))
    return tokens


@pytest.fixture(scope="module")
def rows():
    """Generate (doc_id, text) rows for the similarity join.

    Includes clusters near the threshold, a transitive chain, a large near-duplicate cluster,
    exact duplicates, a shared passage and edge-case texts.
    """
    rng, texts = random.Random(1), []
    for size in [3, 6, 12, 25, 50, 100, 200, 400] * 3:
        base = words(rng, size)
        texts += [
            apply_random_edits(rng, base, rng.randint(0, 1 + size // 25))
            for _ in range(6)
        ]
        texts += [base[: size * percent // 100] for percent in (80, 86)]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 5))
    cluster_base = words(rng, 80)
    passage = words(rng, 60)
    long_doc = words(rng, 30_000)
    texts += [
        apply_random_edits(rng, cluster_base, rng.randint(1, 3)) for _ in range(130)
    ] + [passage] * 30
    texts += [passage + words(rng, rng.randint(1, 40)) for _ in range(40)] + [
        long_doc,
        apply_random_edits(rng, long_doc, 300),
    ]
    texts = [" ".join(tokens) for tokens in texts]
    texts += [None, "", " \n", " \n", "Ab  C", "ab\tc", "Éa", "éa", "x " * 50, "x"]
    return list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


@pytest.mark.parametrize(
    "settings",
    [
        JoinSettings(),
        JoinSettings(4, 85, first_tile_size=2, tile_size=9),
        JoinSettings(1, 50, tile_size=40),
    ],
    ids=["default", "tiny tiles", "loose"],
)
def test_components_match_brute_force(
    spark, rows, settings, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "MAX_BROADCAST_ROWS", 0)
    assert_same_rows(
        jaccard_components(create_documents_df(spark, rows), settings).drop("row_hash"),
        compute_expected_groups(rows, settings),
    )


def generate_templated_pages(n_pages):
    """Generate pages with ten slots, each filled from six passages, so many shingles are shared but few pages are similar."""
    rng = random.Random(4)
    slots = [[" ".join(words(rng, 15)) for _ in range(6)] for _ in range(10)]
    return [(doc_id, " ".join(map(rng.choice, slots))) for doc_id in range(n_pages)]


@pytest.fixture
def tile_rows(monkeypatch):
    """Capture the rows assigned to tiles in each round."""
    rounds = []

    def spy_map_groups(tiles_df, *args):
        materialized_df = materialize(tiles_df)
        rounds.append(materialized_df.drop("bitmap").toArrow().to_pandas())
        return map_groups(materialized_df, *args)

    monkeypatch.setattr(jaccard_join, "map_groups", spy_map_groups)
    return rounds


def count_max_tiles_per_pair(tiles_pdf):
    pairs = (
        tiles_pdf[tiles_pdf.is_left]
        .merge(tiles_pdf[tiles_pdf.is_right], on="tile")
        .query("set_id_x != set_id_y")
    )
    pair_ids = pairs[["set_id_x", "set_id_y"]]
    return (
        pairs.groupby([pair_ids.min(axis=1), pair_ids.max(axis=1)]).tile.nunique().max()
    )


def test_templated_pages_are_compared_once_without_missing_matches(
    spark, tile_rows, monkeypatch
):
    pages, settings = generate_templated_pages(600), JoinSettings(
        4, 70, first_tile_size=4
    )
    pages += [
        (-1 - doc_id, text[: len(text) * (60 + doc_id) // 100])
        for doc_id, text in pages[:30]
    ]
    expected = compute_expected_groups(pages, settings)
    assert any(doc_id != component_id for doc_id, _, component_id in expected)
    assert_same_rows(
        jaccard_components(create_documents_df(spark, pages), settings).drop(
            "row_hash"
        ),
        expected,
    )
    merged_tiles_pdf = tile_rows[1]
    tile_rows.clear()
    monkeypatch.setattr(jaccard_join, "MAX_BITS", 1)
    assert_same_rows(
        jaccard_components(create_documents_df(spark, pages), settings).drop(
            "row_hash"
        ),
        expected,
    )
    assert (
        count_max_tiles_per_pair(merged_tiles_pdf)
        == 1
        < count_max_tiles_per_pair(tile_rows[1])
    )
    assert 3 * len(merged_tiles_pdf) < len(tile_rows[1])


def test_merges_only_bands_with_overlapping_cells(spark):
    disjoint = [(cell, 1, 50 * cell + i) for cell in range(40) for i in range(50)]
    overlapping = [
        (cell, 2, 5000 + cell + i) for cell in range(100, 140) for i in range(50)
    ]
    oversized = [(cell + 100, 50, set_id + 1000) for cell, _, set_id in overlapping]
    members_df = create_literal_df(
        spark,
        disjoint + overlapping + oversized,
        "cell long, band tinyint, set_id long",
    )
    members_df = materialize(
        members_df.selectExpr(
            "*", "set_id AS component", "set_id AS party", "band AS own_band"
        )
    )
    cells_df = jaccard_join._merge_cells_by_band(
        members_df, materialize(jaccard_join._compute_cell_stats(members_df)), 1024
    )
    cell_sizes_df = (
        cells_df.groupBy("band", "cell").count().toDF("band", "cell", "n_sets")
    )
    assert_same_rows(
        cell_sizes_df.groupBy("band", "n_sets").count(),
        [(1, 50, 40), (2, 89, 1), (50, 50, 40)],
    )


def test_finds_all_similar_pairs_and_exact_duplicates(spark, rows):
    sets = {
        doc_id: frozenset(build_shingle_set(text, 5)) for doc_id, text in sorted(rows)
    }
    first_id_by_set = {}
    duplicates = [
        (doc_id, first_id)
        for doc_id in sets
        if sets[doc_id]
        and (first_id := first_id_by_set.setdefault(sets[doc_id], doc_id)) != doc_id
    ]
    expected_pairs = all_links(
        {doc_id: shingles for shingles, doc_id in first_id_by_set.items()}, 80
    )
    pairs_df, duplicates_df = find_similar_pairs(
        create_documents_df(spark, rows), JoinSettings(tile_size=50)
    )
    assert_same_rows(
        pairs_df,
        [
            (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
            for a, b in expected_pairs
        ],
    )
    assert_same_rows(duplicates_df, duplicates)


def test_query_matches_sql_after_shuffle_file_loss(spark, sample_dir):
    expected = run_sql(
        JACCARD_GROUPS_SQL, documents=read_table(spark, sample_dir, "documents")
    )
    repeat_until_stage_retry(
        spark,
        lambda: assert_same_table(
            queries.jaccard_join(spark, sample_dir).toArrow(), expected
        ),
    )


def test_threshold_is_inclusive_and_handles_null_and_duplicate_ids(spark):
    def make_number_text(start, n_words):
        return " ".join(map(str, range(start, start + n_words)))

    # Sharing 8 of 10 shingles is exactly the 80% threshold; 7 of 9 is below it.
    retained_rows = [
        (1, make_number_text(0, 12)),
        (3, make_number_text(50, 11)),
        (4, make_number_text(50, 13)),
        (5, "a"),
        (5, "b"),
        (None, "a"),
    ]
    docs_df = create_documents_df(
        spark,
        [*retained_rows, (2, make_number_text(0, 14)), (5, "a"), (6, "b"), (7, None)],
    )
    assert_same_table(
        drop_jaccard_duplicates(docs_df).toArrow(),
        create_documents_df(spark, [*retained_rows, (7, None)]).toArrow(),
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(create_documents_df(spark, [])).collect() == []


def assert_shingle_counts_match(spark, rows):
    shingle_sets = [(doc_id, build_shingle_set(text, 3)) for doc_id, text in rows]
    doc_freq = Counter(shingle for _, shingles in shingle_sets for shingle in shingles)
    counts_df = shingle_census(
        select_id_and_text(create_documents_df(spark, rows)).select("*", row_hash()), 3
    )
    expected = [
        (doc_id, len(shingles), sum(doc_freq[s] == 1 for s in shingles))
        for doc_id, shingles in shingle_sets
    ]
    assert_same_rows(counts_df.select("doc_id", "n_shingles", "n_private"), expected)


@pytest.fixture
def relays(monkeypatch, configure):
    """Force a relayed (two-stage) shuffle on a small corpus: many blocks, and more shards than the per-block fan-out limit."""
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    monkeypatch.setattr("reelkin.llm.shingle_census.TEXT_BYTES_PER_SHARD", 20_000)
    monkeypatch.setattr("reelkin.llm.shingle_census.MAX_PARCELS", 8)


def test_counts_shingles_unique_to_each_row(spark, rows, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    assert_shingle_counts_match(spark, rows)


def test_shingle_counts_match_with_relayed_shuffle(spark, rows, relays):
    assert_shingle_counts_match(
        spark, [*rows, *[(1, "one row many times over")] * 90, *[(2, None)] * 90]
    )


def test_block_and_relay_fan_out_does_not_grow_with_shard_count(
    spark, relays, monkeypatch
):
    rng, shuffles = random.Random(3), []

    def spy_map_groups(df, *args):
        materialized_df = materialize(df)
        shuffles.append(materialized_df.toArrow())
        return map_groups(materialized_df, *args)

    monkeypatch.setattr("reelkin.llm.shingle_census.map_groups", spy_map_groups)
    assert_shingle_counts_match(
        spark, [(doc_id, " ".join(words(rng, 400))[:1000]) for doc_id in range(1100)]
    )
    to_relays, to_shards, _, to_blocks = shuffles
    assert (
        len(to_relays["address"].unique()) == len(to_shards["address"].unique()) == 64
    )
    assert (
        max(
            max(Counter(shuffle["sender"].to_pylist()).values()) for shuffle in shuffles
        )
        == 8 + 1
    )
    assert all(
        response["owners"] or response["roster"] for response in to_blocks.to_pylist()
    )


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(rows):
    texts = [text for _, text in rows if 50 < len(build_shingle_set(text, 4)) < 110]
    sets = build_shingle_sets(as_bytes(pa.array(texts)), 4)
    ids = np.arange(len(texts))
    all_true = [True] * len(texts)
    columns = {
        "cell": 0 * ids,
        "set_id": ids,
        "component": ids,
        "is_left": all_true,
        "is_right": all_true,
    }
    tile = pa.record_batch(
        columns | {"size": sets.sizes(), "bitmap": compute_signatures(sets)}
    )
    _, left, right, has_more = propose_pairs(tile, 85, quota=len(texts))
    similar_pairs = set(
        all_links(
            {doc_id: build_shingle_set(text, 4) for doc_id, text in enumerate(texts)},
            85,
        )
    )
    assert (
        similar_pairs <= set(zip(right, left))
        and len(left) < 1.5 * len(similar_pairs)
        and not has_more.any()
    )
    _, left, _, has_more = propose_pairs(tile, 85, quota=1)
    assert len(set(left)) == len(left) and has_more.any()


def test_connected_components_with_edges_split_across_tasks(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(-1000, 1000), 400)
    edges = [
        *zip(nodes[:120], nodes[1:120]),
        *((nodes[150], node) for node in nodes[150:300]),
    ]
    edges += [tuple(rng.sample(nodes[300:], 2)) for _ in range(50)] + [
        (nodes[130], nodes[130])
    ]
    components_df = connected_components(
        create_literal_df(spark, edges, "a long, b long").repartition(7),
        links_per_task=60,
    )
    assert_same_rows(
        components_df,
        [
            pair
            for pair in find_connected_components(nodes, edges).items()
            if pair[0] != pair[1]
        ],
    )
