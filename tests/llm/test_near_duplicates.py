"""Test near-duplicate grouping against an all-pairs comparison, and check sketch correctness."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from spokeline.llm import near_duplicates, sketching
from spokeline.llm.components import connected_components
from spokeline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.corpus import (
    row_multiset,
    lower,
    with_ids,
    edge_case_documents,
    generate_text,
    split_on_whitespace,
    create_df,
)


def brute_force_duplicate_groups(documents: list[tuple], threshold_pct: int) -> Counter:
    shingle_sets = []
    for row in documents:
        words = split_on_whitespace(lower(row[1]))
        shingle_sets.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            }
        )
    groups = list(range(len(shingle_sets)))
    for i, j in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    rows = Counter()
    for row, shingles, row_group in zip(documents, shingle_sets, groups):
        ids = [
            doc[0]
            for doc, group in zip(documents, groups)
            if group == row_group and doc[0] is not None
        ]
        rows[
            row[0],
            len(shingles),
            min(ids, default=None),
            row[0] == min(ids, default=None),
        ] += 1
    return rows


def near_duplicate_documents() -> list[tuple]:
    """Build a large cluster with outliers, a chain, a shared passage and pairs at the threshold."""
    rng = random.Random(1)
    base_words = generate_text(10, 200).split()
    chain_words = generate_text(11, 600).split()
    distinct_words = [f"n{i}" for i in range(24)]
    texts = [
        *(
            " ".join(f"x{n}" if rng.random() < 0.012 else w for w in base_words)
            for n in range(150)
        ),
        *(" ".join(chain_words[start : start + 150]) for start in range(0, 450, 9)),
        *(
            f"{generate_text(12, 100)} {generate_text(100 + n, 4 + n % 30)}"
            for n in range(90)
        ),
        *(" ".join(distinct_words[:length]) for length in (24, 21, 17)),
        *["Short  TEXT", "short\ntext", "short text too", "École", "école"],
    ]
    rng.shuffle(texts)
    return with_ids(texts) + edge_case_documents()


@pytest.mark.parametrize(
    ("percent", "likeness"),
    [
        (85, SimilarityConfig(0.85)),
        (80, SimilarityConfig(block_sets=16, block_shingles=2000)),
    ],
    ids=["one tile", "many tiles"],
)
def test_groups_match_brute_force(spark, percent, likeness):
    documents = near_duplicate_documents()
    grouped_df = group_near_duplicates(create_df(spark, documents), likeness)
    assert row_multiset(grouped_df) == brute_force_duplicate_groups(documents, percent)


def test_tiled_comparison_finds_all_groups_without_centre_edges(spark, monkeypatch):
    empty_edges_df = spark.createDataFrame([], "node long, centre long")
    monkeypatch.setattr(near_duplicates, "_link_to_centres", lambda *_: empty_edges_df)
    documents = near_duplicate_documents()
    grouped_df = group_near_duplicates(
        create_df(spark, documents), SimilarityConfig(0.85, block_sets=32)
    )
    assert row_multiset(grouped_df) == brute_force_duplicate_groups(documents, 85)


def test_avoids_all_pairs_comparison_for_documents_sharing_only_a_template(
    spark, monkeypatch
):
    assign_to_tiles = near_duplicates._deal_to_tiles
    tile_assignments = []

    def record_assignments(*args):
        tile_assignments.append(assign_to_tiles(*args))
        return tile_assignments[0]

    monkeypatch.setattr(near_duplicates, "_deal_to_tiles", record_assignments)
    suffixes = (
        " ".join(f"own{doc_id}-{i}" for i in range(10)) for doc_id in range(2000)
    )
    documents_df = create_df(
        spark, with_ids(f"{generate_text(1, 104)} {suffix}" for suffix in suffixes)
    )
    grouped_df = group_near_duplicates(
        documents_df, SimilarityConfig(0.85, block_sets=4)
    )
    assert grouped_df.filter("NOT kept").isEmpty()
    assert (
        0
        < tile_assignments[0].count()
        < 2 * tile_assignments[0].select("host", "node").distinct().count()
    )


def test_keeps_exactly_one_row_per_group(spark):
    first_text = generate_text(1, 100)
    second_text = generate_text(2, 100)
    expected_rows = [
        (2, first_text, "a"),
        (5, second_text, "a"),
        (7, None, "a"),
        (8, "", "a"),
        (None, "alone", "a"),
    ]
    duplicate_rows = [
        (3, f"{first_text} more", "b"),
        (None, first_text, "b"),
        (5, second_text, "a"),
        (5, second_text, "b"),
    ]
    deduplicated_df = drop_near_duplicates(
        create_df(spark, duplicate_rows + expected_rows)
    )
    assert row_multiset(deduplicated_df) == row_multiset(
        create_df(spark, expected_rows)
    )


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    hashes = np.random.default_rng(1).integers(0, 1 << 63, (40, size), dtype=np.uint64)
    left_sketches = sketching.fast_sketches(
        [row[: 2 * size // 3] for row in hashes], 256
    )
    right_sketches = sketching.fast_sketches([row[size // 3 :] for row in hashes], 256)
    assert (left_sketches != sketching.EMPTY_BIN).all()
    jaccard_estimates = (left_sketches == right_sketches).mean(axis=1)
    assert jaccard_estimates.mean() == pytest.approx(1 / 3, abs=0.02)
    assert jaccard_estimates.std() < 1.3 * (2 / 9 / 256) ** 0.5


def test_sketches_are_batch_independent_and_use_fallback_for_empty_bins():
    sets = [
        np.arange(start, start + 1 + start % 7, dtype=np.uint64) for start in range(200)
    ]
    batched = sketching.fast_sketches(sets, 16)
    assert (
        batched == np.vstack([sketching.fast_sketches([hashes], 16) for hashes in sets])
    ).all()
    assert 16 <= (batched >> 40).max() < 32


@pytest.mark.parametrize("similarity", [0.1, 0.5, 0.8, 0.85, 1.0])
def test_lsh_banding_meets_target_false_negative_rate(similarity):
    bands, rows = sketching.choose_banding(similarity, 1e-6)
    assert (1 - similarity**rows) ** bands <= 1e-6


def test_connected_components_of_long_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7000, 7000),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    expected = dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )
    assert row_multiset(components_df) == Counter(expected.items())
