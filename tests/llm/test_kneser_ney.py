"""Test that Kneser-Ney matches a reference, sums to one and beats unigrams on held-out text."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from spokeline.llm import queries
from spokeline.llm.hash_arrays import ShardedHashTable
from spokeline.llm.kneser_ney import (
    load_language_model,
    score_documents,
    train_language_model,
)
from tests.comparison import get_physical_plan
from tests.llm.corpus import (
    lower,
    with_ids,
    edge_case_documents,
    generate_text,
    read_rows,
    split_on_whitespace,
    create_df,
)

BEGIN, END = " begin", " end"


def tokenize(text: str | None) -> list[str]:
    return [*split_on_whitespace(lower(text)), END]


class ReferenceKneserNeyModel:
    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2])
            self.discounts[length] = [
                0,
                *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)),
            ]
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text: str | None) -> list[tuple]:
        tokens = [BEGIN] * (self.order - 1) + tokenize(text)
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        follower_counts = self.followers.get(ngram[:-1])
        lower_order_prob = self.probability(ngram[1:])
        if not follower_counts:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = follower_counts.get(ngram[-1], 0)
        discounted_mass = sum(discounts[min(c, 3)] for c in follower_counts.values())
        return (
            count - discounts[min(count, 3)] + discounted_mass * lower_order_prob
        ) / sum(follower_counts.values())

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, tmp_path, order):
    training_rows = (
        with_ids(generate_text(seed, 80, vocabulary=40) for seed in range(200))
        + edge_case_documents()
    )
    model_dir = tmp_path / "model"
    train_language_model(
        create_df(spark, training_rows), str(model_dir), order, shard_bytes=20_000
    )
    model = load_language_model(spark, str(model_dir.rename(tmp_path / "moved")))
    texts = [
        generate_text(3, 80, 40),
        generate_text(900, 60),
        "W1 unheard w2",
        "",
        None,
    ]
    texts += ["x" * 50_000, "x" * 50_001]
    scored_df = score_documents(create_df(spark, with_ids(texts)), model)
    reference = ReferenceKneserNeyModel([row[1] for row in training_rows], order)
    scores = [row.score for row in scored_df.orderBy("doc_id").collect()]
    assert scores == pytest.approx(list(map(reference.score, texts)), rel=1e-9)
    assert "Exchange" not in get_physical_plan(scored_df)

    vocabulary = [*reference.followers[()], "unheard"]
    context = ("w1",) * (order - 1)
    assert sum(
        reference.probability((*context, word)) for word in vocabulary
    ) == pytest.approx(1)


def test_model_learns_word_order(spark, tmp_path):
    rng = random.Random(1)
    phrases = [generate_text(seed, 6) for seed in range(40)]
    documents_df = create_df(
        spark, with_ids(" ".join(rng.choices(phrases, k=8)) for _ in range(300))
    )
    model = train_language_model(
        documents_df.filter("doc_id >= 20"), str(tmp_path / "model")
    )
    held_out = score_documents(documents_df.filter("doc_id < 20"), model).collect()
    assert all(
        row.score > row.unigram_score / 3 and row.perplexity < 4 for row in held_out
    )
    with pytest.raises(FileExistsError):
        train_language_model(documents_df, str(tmp_path / "model"))


def test_unigram_counts_cover_all_training_documents(spark, sample_data):
    tokens = {row[0]: tokenize(row[1]) for row in read_rows(sample_data, "documents")}
    scored_rows = queries.language_model_scores(spark, sample_data).collect()
    counts = Counter(
        token for row in scored_rows if not row.held_out for token in tokens[row.doc_id]
    )
    total = counts.total()
    assert (
        len(scored_rows) == len(tokens)
        and 0.1 < np.mean([row.held_out for row in scored_rows]) < 0.2
    )
    for row in scored_rows:
        token_counts = [counts[token] for token in tokens[row.doc_id]]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        unigram_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        assert (row.train_tokens, row.base_score) == (
            total,
            pytest.approx(unigram_score, rel=1e-9),
        )


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark, tmp_path):
    model = train_language_model(create_df(spark, []), str(tmp_path / "model"))
    (row,) = score_documents(create_df(spark, [(None, "two words")]), model).collect()
    assert tuple(row) == (None, 3, 0, 0.0, 0.0, 1.0)


def test_hash_table_round_trips_common_and_rare_values(tmp_path):
    rng = np.random.default_rng(1)
    keys = np.unique(rng.integers(0, 1 << 64, 5000, dtype=np.uint64))
    values = rng.zipf(1.2, (2, len(keys))).view(np.uint64)
    table = ShardedHashTable(str(tmp_path), shards=1, width=2)
    table.write(0, keys[::2], values[:, ::2])
    values[:, 1::2] = 0
    assert table.lookup(keys).tolist() == values.tolist()


def test_fetches_model_from_unmounted_storage(spark, tmp_path, monkeypatch):
    documents_df = create_df(
        spark, with_ids(generate_text(seed, 50) for seed in range(20))
    )
    mounted_model = train_language_model(documents_df, str(tmp_path / "mounted"))
    expected = score_documents(documents_df, mounted_model).collect()
    monkeypatch.setattr(
        ShardedHashTable, "_is_mounted", lambda table: "/store/" not in table.folder
    )
    remote_model = train_language_model(documents_df, str(tmp_path / "store"))
    assert score_documents(documents_df, remote_model).collect() == expected
