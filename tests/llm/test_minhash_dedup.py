import random

import numpy as np
import pytest

from reelkin.llm import hyperminhash, minhash_dedup, queries
from reelkin.llm.arrays import sizes_to_offsets
from reelkin.llm.hyperminhash import (
    compute_band_keys,
    estimate_similarity,
    expected_collisions,
    may_reach_threshold,
    compute_registers,
)
from reelkin.llm.minhash_dedup import (
    MinHashSettings,
    drop_near_duplicates,
    mark_near_duplicates,
)
from reelkin.llm.queries_sql import NEAR_DUPLICATE_GROUPS_SQL
from reelkin.llm.shingles import ShingleSets
from reelkin.llm.tables import read_table
from tests.llm.corpus import create_documents_df, run_sql, words
from tests.llm.test_jaccard_join import compute_expected_groups, apply_random_edits
from tests.support import assert_same_rows, assert_same_table, repeat_until_stage_retry


def generate_signature_pairs(
    n_pairs: int, n_shared: int, n_unique: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return HyperMinHash registers for random set pairs with `n_shared` common elements and `n_unique` more per side."""
    hashes = np.random.default_rng(n_shared).integers(
        -(2**63), 2**63, (n_pairs, n_shared + 2 * n_unique)
    )
    sides = hashes[:, : n_shared + n_unique], hashes[:, n_unique:]
    offsets = sizes_to_offsets(np.full(n_pairs, n_shared + n_unique))
    return tuple(
        compute_registers(ShingleSets(np.sort(side).ravel(), offsets)) for side in sides
    )


def assert_groups_match(spark, rows, settings: MinHashSettings) -> None:
    expected = [
        (*row, row[0] == row[2]) for row in compute_expected_groups(rows, settings)
    ]
    assert_same_rows(
        mark_near_duplicates(create_documents_df(spark, rows), settings).drop(
            "row_hash"
        ),
        expected,
    )


@pytest.fixture(scope="module")
def rows():
    """Generate (doc_id, text) rows for near-duplicate detection.

    Includes clusters near the threshold, a transitive chain, a large near-duplicate cluster,
    exact duplicates, a shared passage, and edge-case and very long texts.
    """
    rng, texts = random.Random(8), []
    for length in [3, 8, 9, 13, 30, 60, 60, 200, 500]:
        original = words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 1 + length // 25))
            for _ in range(8)
        ] + [original + ["x"]]
    chain, cluster_base, passage, long_doc = (
        words(rng, length) for length in (160, 150, 70, 60_000)
    )
    texts += [chain[start : start + 60] for start in range(0, 100, 5)]
    texts += [
        apply_random_edits(rng, cluster_base, rng.choice([1, 1, 2, 6]))
        for _ in range(120)
    ] + [cluster_base] * 30
    texts += [passage + words(rng, rng.randint(4, 25)) for _ in range(60)] + [
        long_doc,
        long_doc[:50_000],
        long_doc[:30_000],
    ]
    texts = [" ".join(tokens) for tokens in texts] + [
        None,
        "",
        " \n",
        "",
        "One",
        "oNE\t",
        "É",
        "é",
        "a b",
        "a b",
    ]
    return list(zip(rng.sample(range(-50, 10_000), len(texts)), texts))


def test_register_encodes_leading_zeros_and_mantissa_of_min_hash():
    min_hash = (3 << 56) | (0b0001_1010101010_11 << 40)
    larger_hash = (3 << 56) | (1 << 55)
    registers, empty_set_registers = compute_registers(
        ShingleSets(np.array([min_hash, larger_hash]), np.array([0, 2, 2]))
    )
    assert registers[3] == (3 + 1) << 10 | 0b1010101010
    assert np.count_nonzero(registers) == 1 and not empty_set_registers.any()


@pytest.mark.parametrize("size", [100, 3000])
def test_similarity_estimate_corrects_for_random_collisions(monkeypatch, size):
    monkeypatch.setattr(hyperminhash, "MANTISSA_BITS", 3)
    left, right = generate_signature_pairs(500, 0, size)
    collisions = ((left == right) & (left > 0)).sum(axis=1).mean()
    assert collisions == pytest.approx(expected_collisions(size, size), rel=0.15)
    estimates, n_used = estimate_similarity(left, size, right, size)
    assert abs(estimates.mean()) < collisions / n_used.mean() / 6


@pytest.mark.parametrize("n_own", [1, 4, 20, 150])
def test_pairs_at_threshold_share_lsh_bands_and_pass_prefilter(n_own):
    settings, size = MinHashSettings(), 9 * n_own
    left, right = generate_signature_pairs(3000, 8 * n_own, n_own)
    band_matches = np.equal(
        *(
            compute_band_keys(side, settings.n_bands, settings.band_size)
            for side in (left, right)
        )
    )
    assert band_matches.any(axis=1).all() and band_matches.mean() == pytest.approx(
        0.8**settings.band_size, abs=0.015
    )
    estimates, n_used = estimate_similarity(left, size, right, size)
    assert may_reach_threshold(
        0.8, estimates, n_used
    ).all() and estimates.mean() == pytest.approx(0.8, abs=0.005)
    assert settings.miss_chance() < 2e-7


def test_prefilter_rejects_dissimilar_pairs():
    left, right = generate_signature_pairs(1000, 200, 100)
    assert not may_reach_threshold(
        0.8, *estimate_similarity(left, 300, right, 300)
    ).any()


def test_groups_match_brute_force_after_shuffle_file_loss(spark, rows):
    repeat_until_stage_retry(
        spark, lambda: assert_groups_match(spark, rows, MinHashSettings(width=4))
    )


def test_groups_match_with_small_tiles_and_salted_joins(
    spark, rows, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(minhash_dedup, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(minhash_dedup, "_SAMPLE_SPACING", 3)
    assert_groups_match(spark, rows, MinHashSettings(tile_bytes=6000))


def test_groups_match_with_custom_threshold_and_bands(spark, rows):
    assert_groups_match(
        spark, rows, MinHashSettings(width=2, percent=55, n_bands=85, band_size=3)
    )


@pytest.fixture
def tile_sizes(monkeypatch) -> list[int]:
    sizes, original_links = [], minhash_dedup._links

    def spy_links(tiles_df, settings):
        sizes.extend(row["count"] for row in tiles_df.groupBy("tile").count().collect())
        return original_links(tiles_df, settings)

    monkeypatch.setattr(minhash_dedup, "_links", spy_links)
    return sizes


def test_large_near_duplicate_cluster_scales_linearly_with_bounded_tiles(
    spark, tile_sizes
):
    base = words(random.Random(1), 120)
    rows = [
        (
            doc_id,
            " ".join([*base[: doc_id % 120], f"edit{doc_id}", *base[doc_id % 120 :]]),
        )
        for doc_id in range(3000)
    ]
    marked_df = mark_near_duplicates(create_documents_df(spark, rows))
    assert_same_rows(
        marked_df.groupBy("component_id", "kept").count(),
        [(0, True, 1), (0, False, 2999)],
    )
    assert sum(tile_sizes) <= 3 * len(rows) and max(tile_sizes) < len(rows) / 2


def test_templated_pages_below_threshold_scale_linearly(spark, tile_sizes):
    template = words(random.Random(2), 100)
    rows = [
        (doc_id, " ".join([*template, *(f"own{doc_id}-{i}" for i in range(18))]))
        for doc_id in range(3000)
    ]
    assert mark_near_duplicates(create_documents_df(spark, rows)).filter(
        "kept"
    ).count() == len(rows)
    assert sum(tile_sizes) <= 4 * len(rows)


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (5, "c d"),
        (7, "C  D"),
        (2, "A b"),
        (None, "a b"),
        (9, None),
        (10, None),
    ]
    docs_df = create_documents_df(spark, rows)
    expected = [
        *[(5, 1, 2, False)] * 3,
        (7, 1, 2, False),
        (2, 1, 2, True),
        (None, 1, None, True),
    ]
    assert_same_rows(
        mark_near_duplicates(docs_df).drop("row_hash"),
        [*expected, (9, 0, 9, True), (10, 0, 10, True)],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), rows[4:])


def test_empty_input_returns_no_rows_and_invalid_settings_raise(spark):
    assert mark_near_duplicates(create_documents_df(spark, [])).collect() == []
    for invalid_kwargs in ({"percent": 0}, {"n_bands": 60}):
        with pytest.raises(ValueError):
            MinHashSettings(**invalid_kwargs)


def test_query_matches_sql(spark, sample_dir):
    expected = run_sql(
        NEAR_DUPLICATE_GROUPS_SQL, documents=read_table(spark, sample_dir, "documents")
    )
    assert_same_table(queries.minhash_dedup(spark, sample_dir).toArrow(), expected)
