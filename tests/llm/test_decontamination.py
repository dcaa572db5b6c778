"""Test winnowing-based decontamination against a brute-force n-gram search."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest

from spokeline.llm import frames, queries
from spokeline.llm.decontamination import drop_contaminated, find_contamination, winnow
from tests.llm.corpus import (
    row_multiset,
    with_ids,
    edge_case_documents,
    extract_normalized_words,
    generate_text,
    create_df,
    write_corpus,
)


def brute_force_overlap(documents: list[tuple], benchmark: list[tuple]) -> Counter:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        words = extract_normalized_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item_id)
    rows = Counter()
    for doc_id, text, *_ in documents:
        words = extract_normalized_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        rows[
            doc_id,
            len(words),
            len(matched_positions),
            len(matched_ids),
            digest,
            bool(matched_positions),
        ] += 1
    return rows


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, -1])
def test_overlap_matches_brute_force_for_all_ngram_lengths(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    item_words = generate_text(50, 30).split()
    benchmark = [
        (10, " ".join(item_words)),
        (10, generate_text(2, 40)),
        (9, " ".join(item_words[5:20]).upper()),
        (None, generate_text(4, 40)),
        (11, None),
        (12, "?!"),
        (13, "again " * 12),
        (14, "ÉCOLE"),
        *(
            (20 + length, generate_text(length, length, vocabulary=4))
            for length in range(2, 14)
        ),
    ]
    texts = [
        *(
            f"{generate_text(n, n)} {', '.join(item_words[n : n + 10])}. {generate_text(n, 3)}"
            for n in range(21)
        ),
        *(f"zero {' '.join(item_words[n : n + 9])} zero" for n in range(21)),
        *(generate_text(100 + n, 300, vocabulary=4) for n in range(20)),
        "école",
    ]
    documents = with_ids(texts) + edge_case_documents()
    data_dir = write_corpus(tmp_path, documents=documents, benchmark=benchmark)
    assert row_multiset(
        queries.benchmark_overlap(spark, data_dir)
    ) == brute_force_overlap(documents, benchmark)


def test_extends_matches_to_full_spans_and_drops_contaminated_documents(spark):
    item_text = generate_text(1, 25)
    documents_df = create_df(
        spark, with_ids([f"a b {item_text} c {item_text}", "clean", None])
    )
    benchmark_df = create_df(spark, [(7, item_text)], "benchmark")
    row = find_contamination(documents_df, benchmark_df).filter("doc_id = 0").first()
    assert (row.spans, row.item_ids) == ([(2, 27), (28, 53)], [7])
    assert row_multiset(drop_contaminated(documents_df, benchmark_df)) == row_multiset(
        documents_df.filter("doc_id > 0")
    )


def test_winnowing_keeps_two_sevenths_of_hashes(spark):
    texts_df = frames.keyed_texts(create_df(spark, [(1, generate_text(1, 7000))]))
    assert winnow(texts_df, 10).count() == pytest.approx(2000, rel=0.05)


def test_empty_benchmark_flags_no_documents(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=edge_case_documents())
    assert row_multiset(
        queries.benchmark_overlap(spark, data_dir)
    ) == brute_force_overlap(edge_case_documents(), [])
