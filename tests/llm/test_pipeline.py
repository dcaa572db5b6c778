"""Tests that each pipeline stage is applied and that every query handles empty tables."""

from __future__ import annotations

import re

import duckdb
import pytest

import corpus_pipeline
from spokeline.llm import queries
from spokeline.llm.token_shards import read_token_shards
from tests.comparison import assert_tables_equal, get_physical_plan
from tests.llm.corpus import (
    row_multiset,
    edge_case_documents,
    generate_text,
    create_df,
    write_corpus,
)

NATIVE_QUERIES = [
    queries.benchmark_overlap,
    queries.license_scan,
    queries.quality_verdicts,
    queries.secret_scan,
    queries.source_mixture,
]
NON_NATIVE_QUERIES = [
    queries.language_model_scores,
    queries.near_duplicate_groups,
    queries.page_main_text,
    queries.token_checksums,
]


def test_each_stage_removes_its_injected_bad_documents(spark, tmp_path):
    clean_documents = [
        (doc_id, generate_text(doc_id, 1500), "web") for doc_id in range(100)
    ]
    benchmark_text = generate_text(500, 30)
    bad_texts = {
        200: "too short",
        201: None,
        202: clean_documents[1][1],
        203: f"{clean_documents[2][1]} and more",
        204: f"{generate_text(204, 100)} {benchmark_text}",
        **{
            300 + n: generate_text(300 + n, 1000).replace(" ", "$$ | ")
            for n in range(10)
        },
    }
    data_dir = write_corpus(
        tmp_path,
        documents=clean_documents
        + [(doc_id, text, "web") for doc_id, text in bad_texts.items()],
        benchmark=[(1, benchmark_text)],
        labels=[(doc_id, 1, 0) for doc_id in range(50)]
        + [(300, 0, 0), (301, None, None)],
    )
    doc_counts = row_multiset(
        corpus_pipeline.run(spark, data_dir, output=f"{data_dir}/run"), "doc_id"
    )
    assert doc_counts == row_multiset(
        read_token_shards(spark, f"{data_dir}/run/tokens"), "doc_id"
    )
    assert doc_counts.keys() == {(doc_id,) for doc_id in range(100)}
    assert sorted(doc_counts.values()) == [1] * 50 + [2] * 50


@pytest.mark.parametrize("rows", [edge_case_documents(), []], ids=["odd", "empty"])
def test_every_stage_handles_edge_cases_and_empty_input(spark, tmp_path, rows):
    data_dir = write_corpus(
        tmp_path, benchmark=[(1, generate_text(4, 40))], labels=[(9005, 1, None)]
    )
    documents = create_df(spark, rows)
    *filters, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filters:
        filtered = stage(spark, documents, data_dir)
        assert filtered.dtypes == documents.dtypes
        assert row_multiset(filtered).keys() <= row_multiset(
            documents
        ).keys() and filtered.isEmpty() == (not rows)
    assert row_multiset(encode(spark, documents, data_dir), "doc_id") == row_multiset(
        documents, "doc_id"
    )


@pytest.mark.parametrize("query", NATIVE_QUERIES + NON_NATIVE_QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_plan_has_no_python_udfs_or_non_equi_joins(spark, sample_data, query):
    plan = get_physical_plan(query(spark, sample_data))
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "query", [queries.benchmark_overlap, queries.near_duplicate_groups]
)
def test_query_matches_reference_sql(spark, sample_data, query):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{sample_data}/{name}.parquet'")
    expected = connection.sql(
        getattr(queries, f"{query.__name__.upper()}_SQL")
    ).to_arrow_table()
    assert_tables_equal(query(spark, sample_data), expected)
