"""Test that diagonal voting detects all exact license phrases as well as edited notices."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from spokeline.llm import queries
from spokeline.llm.license_templates import NOTICES, Template
from spokeline.llm.licenses import find_licenses
from tests.llm.corpus import (
    row_multiset,
    with_ids,
    edge_case_documents,
    extract_normalized_words,
    create_df,
    write_corpus,
)

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def reference_license_findings(text: str | None) -> tuple:
    words = extract_normalized_words(text)
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_finds_all_occurrences_of_core_phrases(spark, tmp_path):
    fragments = [
        "Under the",
        "the",
        "MIT",
        "mit License",
        "Apache License,",
        "version",
        "2.0",
        "é",
    ]
    fragments += ["CC", "CC-BY", "BY-NC", "nc", "version 2"]
    rng = random.Random(1)
    texts = [" ".join(rng.choices(fragments, k=60)) for _ in range(150)] + [
        "cc by nc " * 2000
    ]
    documents = (
        with_ids(texts)
        + with_ids(texts[:5])
        + [(None, texts[0])]
        + edge_case_documents()
    )
    scan_df = queries.license_scan(spark, write_corpus(tmp_path, documents=documents))
    expected = Counter(
        (row[0], *reference_license_findings(row[1])) for row in documents
    )
    assert row_multiset(scan_df.drop("labels", "score")) == expected
    assert scan_df.filter("labels != base_labels OR score != sign(n_base)").isEmpty()


def test_matches_edited_notice_once_and_ignores_reordered_or_truncated_notices(spark):
    words = extract_normalized_words(
        next(notice.text for notice in NOTICES if notice.label == "mit")
    )
    edited = [
        *words[:10],
        "very",
        "kindly",
        *words[10:25],
        *words[28:40],
        "alter",
        *words[41:],
    ]
    reordered = [
        word for i in reversed(range(0, len(words), 5)) for word in words[i : i + 5]
    ]
    texts = [["see", "this", *edited, "end"], words + words, reordered, words[:20]]
    licenses_df = find_licenses(create_df(spark, with_ids(map(" ".join, texts))))
    rows = licenses_df.orderBy("doc_id").collect()
    matches = [
        [(m.label, m.start, m.end, m.similarity) for m in r.matches] for r in rows
    ]
    n = len(words)
    assert matches == [
        [("mit", 2, 2 + len(edited), (n - 4) / n)],
        [("mit", 0, n, 1.0), ("mit", n, 2 * n, 1.0)],
        [],
        [],
    ]


def best_similarity(words: list[str], template: list[str]) -> float:
    """Return the highest similarity over all chains of shared trigrams ordered in both texts."""
    votes = [
        (doc_pos, template_pos)
        for doc_pos in range(len(words) - 2)
        for template_pos in range(len(template) - 2)
        if words[doc_pos : doc_pos + 3] == template[template_pos : template_pos + 3]
    ]
    best = 0.0
    for first, (start, _) in enumerate(votes):
        chain_scores = {votes[first]: 3}
        for doc_pos, template_pos in votes[first + 1 :]:
            gains = [
                (total, min(doc_pos - d, template_pos - t, 3))
                for (d, t), total in chain_scores.items()
            ]
            if totals := [total + gain for total, gain in gains if gain > 0]:
                chain_scores[doc_pos, template_pos] = max(totals)
        for (doc_pos, _), total in chain_scores.items():
            best = max(best, total / max(doc_pos + 3 - start, len(template)))
    return best


def test_finds_full_notices_surrounded_by_partial_quotes(spark):
    texts, expected = [], []
    for notice in NOTICES:
        words = extract_normalized_words(notice.text)
        quotes = [
            word for i in range(len(words) - 3, 0, -2) for word in words[i : i + 3]
        ]
        texts.append(" ".join([*quotes, "x", *words, "x"] * 2 + quotes))
        starts = len(quotes) + 1, 2 * len(quotes) + len(words) + 3
        expected.append(
            [(notice.label, start, start + len(words), 1.0) for start in starts]
        )
    rows = (
        find_licenses(create_df(spark, with_ids(texts)), NOTICES)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        [(m.label, m.start, m.end, m.similarity) for m in r.matches] for r in rows
    ] == expected


def test_best_similarity_matches_brute_force(spark):
    rng = random.Random(2)
    template = rng.choices("abcde", k=20)

    def sample_template_fragments() -> list[str]:
        starts = [rng.randrange(len(template)) for _ in range(rng.randint(1, 10))]
        return [
            word
            for start in starts
            for word in template[start : start + rng.randint(1, 9)]
        ]

    texts = [sample_template_fragments() for _ in range(300)]
    documents_df = create_df(spark, with_ids(map(" ".join, texts)))
    licenses_df = find_licenses(
        documents_df, [Template("letters", " ".join(template), 0.6)]
    )
    actual = {
        r.doc_id: max(m.similarity for m in r.matches)
        for r in licenses_df.collect()
        if r.matches
    }
    expected = {n: best_similarity(words, template) for n, words in enumerate(texts)}
    assert actual == {
        n: similarity for n, similarity in expected.items() if similarity >= 0.6
    }
    assert 30 < len(actual) < 270


def test_rejects_template_with_zero_similarity_threshold(spark):
    with pytest.raises(ValueError, match="above 0"):
        find_licenses(
            create_df(spark, []), [Template("mit", "under the MIT license", 0)]
        )


def test_rejects_template_shorter_than_a_trigram(spark):
    with pytest.raises(ValueError, match="fewer than 3 words"):
        find_licenses(create_df(spark, []), [Template("mit", "MIT license")])
