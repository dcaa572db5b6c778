"""Tests for quality metrics against a Python reference, and for verdicts on held-out documents."""

from __future__ import annotations

import math
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, concat, pmod, transform

from spokeline.llm import quality, queries
from spokeline.llm.text import gram_hashes, word_hashes
from tests.comparison import get_physical_plan
from tests.llm.corpus import (
    row_multiset,
    with_ids,
    edge_case_documents,
    generate_text,
    split_on_whitespace,
    create_df,
    write_corpus,
)


def reference_quality_metrics(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_metrics_match_reference_and_determine_verdicts_without_labels(spark, tmp_path):
    repeated_text = generate_text(9, 15)
    texts = [
        generate_text(1, 19),
        generate_text(1, 20),
        f"{repeated_text} {generate_text(8, 70)} {repeated_text}",
        f"{repeated_text} {generate_text(8, 69)} {repeated_text}",
        "a <b>\n\n \na <b>\n \na <b>\r\n#*$%&|\na <b>",
        *(generate_text(seed, 120, vocabulary=3) for seed in range(10)),
    ]
    documents = with_ids(texts) + edge_case_documents()
    verdicts = queries.quality_verdicts(
        spark, write_corpus(tmp_path, documents=documents)
    )
    expected = (
        (
            row[0],
            *reference_quality_metrics(row[1]),
            not reference_quality_metrics(row[1])[-1],
            0.0,
        )
        for row in documents
    )
    assert row_multiset(verdicts) == Counter(expected)


def test_score_is_the_mean_log_ratio(spark):
    trusted = create_df(spark, with_ids(["good"] * 3000 + ["bad"] * 1000))
    raw = create_df(spark, with_ids(["good"] * 4000 + ["bad"] * 4000))
    model = quality.fit_quality_model(trusted, raw, buckets=17, prior=1e-6)
    texts = create_df(spark, with_ids(["good", "bad"]))
    scores = dict(texts.select("text", model.score("text")).collect())
    assert scores == pytest.approx(
        {"good": math.log(1.5), "bad": math.log(0.5)}, abs=0.003
    )


def test_fitting_and_scoring_count_each_unigram_and_bigram_once(spark):
    texts = ["a".join(string.printable), string.printable, "a b a b", "b,a"]
    texts += [row[1] for row in edge_case_documents()]
    punctuation = re.escape(string.punctuation)
    tokens = [
        re.findall(rf"[^{punctuation}\s]+|[{punctuation}]+", text or "", re.A)
        for text in texts
    ]
    unigrams = word_hashes("tokens")
    buckets = transform(
        concat(unigrams, gram_hashes(unigrams, 2)), lambda x: pmod(x, 9973)
    )
    tokens_df = spark.createDataFrame(
        with_ids(tokens), "doc_id long, tokens array<string>"
    )
    buckets_by_doc = dict(tokens_df.select("doc_id", buckets).collect())
    trusted_counts = Counter(buckets_by_doc[0] + buckets_by_doc[1] + buckets_by_doc[2])
    raw_counts = Counter(sum(buckets_by_doc.values(), []))
    weights = [0] * 9973
    for bucket, count in raw_counts.items():
        raw_prob = (count + 1) / (raw_counts.total() + 9973)
        trusted_prob = (trusted_counts[bucket] + 9973 * raw_prob) / (
            trusted_counts.total() + 9973
        )
        weights[bucket] = round(math.log(trusted_prob / raw_prob) / 1e-4)

    documents = create_df(spark, with_ids(texts))
    model = quality.fit_quality_model(
        documents.filter("doc_id < 3"), documents, 9973, prior=1
    )
    assert model.weights == tuple(weights)
    expected = {
        doc_id: sum(weights[b] * 1e-4 / len(doc_buckets) for b in doc_buckets)
        for doc_id, doc_buckets in buckets_by_doc.items()
    }
    assert dict(
        documents.select("doc_id", model.score("text")).collect()
    ) == pytest.approx(expected)


def test_fitting_tokenizes_each_input_once_without_higher_order_functions(
    spark, tmp_path, monkeypatch
):
    data_dir = write_corpus(tmp_path, documents=with_ids([generate_text(1, 30)]))
    documents = queries.read_corpus_table(spark, data_dir, "documents")
    original_collect = type(documents).collect
    plans = []

    def record_plan_and_collect(df):
        plans.append(get_physical_plan(df))
        return original_collect(df)

    monkeypatch.setattr(type(documents), "collect", record_plan_and_collect)
    quality.fit_quality_model(documents, documents)
    (plan,) = plans
    assert "lambdafunction" not in plan
    assert plan.count("regexp_extract_all") == 2


def test_verdicts_agree_with_held_out_labels_and_need_no_shuffle(spark, sample_data):
    documents = queries.read_corpus_table(spark, sample_data, "documents")
    labels = queries.read_corpus_table(spark, sample_data, "labels")
    trusted = quality.trusted_documents(documents, labels.filter("doc_id % 3 > 0"))
    model = quality.fit_quality_model(trusted, documents)
    verdicts = quality.evaluate_quality(documents, model)
    held_out = verdicts.filter("NOT base_failed").join(
        labels.filter("doc_id % 3 = 0"), "doc_id"
    )
    pass_rates = dict(
        held_out.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1

    filtered = quality.drop_low_quality(documents, model)
    assert row_multiset(filtered) == row_multiset(
        documents.join(verdicts.filter("kept"), "doc_id", "left_semi")
    )
    assert "Exchange" not in get_physical_plan(filtered)
