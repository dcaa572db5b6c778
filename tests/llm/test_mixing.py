"""Test that targets respect weights and caps, and systematic sampling is accurate to one document."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import col, when

from spokeline.llm import mixing, queries
from spokeline.llm.frames import with_prefix_sums
from spokeline.session import using_settings
from tests.llm.corpus import (
    row_multiset,
    edge_case_documents,
    generate_text,
    split_on_whitespace,
    create_df,
    write_corpus,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def reference_capped_targets(sizes: dict, weights: dict, budget: float) -> dict:
    capped = {}
    while True:
        uncapped = sizes.keys() - capped.keys()
        scale = (budget - sum(capped.values())) / sum(
            weights[name] for name in uncapped
        )
        newly_capped = {
            name: 2 * sizes[name]
            for name in uncapped
            if scale * weights[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: scale * weights[name] for name in uncapped}
        capped |= newly_capped


def skewed_documents() -> list[tuple]:
    sources = ["hot"] * 6 + ["Z", "é", "b", "b", None, "c", "c", "c"]
    rows = [
        (n, generate_text(n, 5 + n * 37 % 400), name)
        for n, name in zip(range(700), cycle(sources))
    ]
    return (
        rows + edge_case_documents() + [(-5, "", "wordless"), (-6, "two words", "tiny")]
    )


def test_sampled_sizes_are_within_one_document_of_capped_targets(spark, tmp_path):
    documents = skewed_documents()
    plan = queries.source_mixture(
        spark, write_corpus(tmp_path, documents=documents)
    ).collect()
    expected = Counter(
        (doc_id, len(split_on_whitespace(text)), source)
        for doc_id, text, source in documents
    )
    assert Counter((row.doc_id, row.size, row.source) for row in plan) == expected

    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    sizes = {
        name: sum(row.size for row in rows) for name, rows in rows_by_source.items()
    }
    names = sorted(sizes, key=lambda name: (name is None, name))
    targets = reference_capped_targets(
        sizes, dict(zip(names, cycle([3, 1, 2]))), 1.5 * sum(sizes.values())
    )
    for name, rows in rows_by_source.items():
        assert {row.source_size for row in rows} == {sizes[name]}
        assert all(
            row.target == pytest.approx(targets[name], rel=1e-12) for row in rows
        )
        assert abs(sum(row.taken for row in rows) - targets[name]) <= max(
            row.size for row in rows
        )
        assert all(
            abs(row.copies - targets[name] / sizes[name]) < 1
            for row in rows
            if row.size
        )


def test_output_matches_plan_regardless_of_partitioning(spark):
    documents_df = create_df(spark, skewed_documents())
    planned_copies = Counter()
    for row in mixing.plan_mixture(documents_df, queries.MIXTURE).collect():
        planned_copies[row.doc_id, row.source] += row.copies
    with using_settings(spark, NO_COALESCE_CONF):
        mixed_df = mixing.mix_sources(documents_df.repartition(5), queries.MIXTURE)
    assert mixed_df.columns == documents_df.columns
    assert row_multiset(mixed_df, "doc_id", "source") == +planned_copies


def test_excludes_unlisted_sources_and_enforces_caps_when_budget_is_unreachable(spark):
    documents_df = create_df(
        spark, [(1, "a b", "web"), (2, "c d", None), (3, "e f", "spam")]
    )
    mixture = mixing.Mixture(
        mixing.named_weights({"web": 1, None: 0.5}), budget=10, max_epochs=3
    )
    assert row_multiset(mixing.mix_sources(documents_df, mixture), "doc_id") == {
        (1,): 3,
        (2,): 3,
    }


def test_prefix_sums_accumulate_across_range_partitions(spark):
    numbers_df = spark.range(1000).withColumn("kind", when(col("id") >= 10, "hot"))
    with using_settings(spark, NO_COALESCE_CONF):
        prefix_sums = row_multiset(
            with_prefix_sums(numbers_df, ["id"], ["id"], by=["kind"]), "id", "id_before"
        )
    assert prefix_sums == Counter(
        (n, sum(range(10 * (n >= 10), n))) for n in range(1000)
    )
