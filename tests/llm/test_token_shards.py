"""Tests that token shards round-trip the tokenizer's IDs for full scans and random access."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from spokeline.llm import queries, tokenizing
from spokeline.llm.grammar import compress
from spokeline.llm.token_shards import read_token_shards, write_token_shards
from spokeline.session import using_settings
from tests.llm.corpus import (
    with_ids,
    edge_case_documents,
    generate_text,
    read_rows,
    create_df,
)

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\x1c",
    "\u00a0",
    "\u0301",
    "J\u030c",
    "=\u0338",
    "'s",
    "'S",
    "Σ",
    "It",
]
TEXT_FRAGMENTS += ["7", "^", ".", ",", "a", "<|endoftext|>", "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(queries.tokenizer_file())


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both_encoders(request) -> tuple[tokenizing.Encoder, Tokenizer]:
    tokenizer_json = Path(queries.tokenizer_file(request.param)).read_text()
    return tokenizing.Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def encode_token_bytes(tokenizer: Tokenizer, text: str | None) -> bytes:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 1], "<u4").tobytes()


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.text() | st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.none()
    )
)
def test_encoder_matches_reference_tokenizer(both_encoders, texts):
    encoder, tokenizer = both_encoders
    ids, lengths = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_encoder_output_is_unaffected_by_cache_eviction(both_encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 1000)
    encoder, tokenizer = both_encoders
    for text in (generate_text(seed, 100) for seed in range(5)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
        )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), min_size=1), st.integers(1, 40)),
        min_size=1,
    ),
    st.sampled_from([4, 61_440, 100_000]),
    st.data(),
)
def test_grammar_round_trips_any_slice(runs, num_terminals, data):
    ids = [
        num_terminals - 1 - symbol for run, repeats in runs for symbol in run * repeats
    ]
    grammar = compress(np.array(ids), num_terminals)
    assert grammar.expand().tolist() == ids
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert grammar.extract(start, stop).tolist() == ids[start:stop]


def test_repeated_sequences_compress_to_nested_rules():
    passage = np.random.default_rng(1).integers(0, 1000, 200)
    grammar = compress(
        np.concatenate([np.tile(passage, 100), np.zeros(20_000, int)]), 1000
    )
    assert len(grammar.sequence) + 2 * len(grammar.rules) < 1000
    assert grammar.lengths.max() >= 200


def test_documents_round_trip_in_order_across_shards(spark, tmp_path, tokenizer):
    documents = edge_case_documents() + with_ids(
        generate_text(seed, 50) for seed in range(300)
    )
    shard_dir = str(tmp_path / "tokens [new]")
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_shards(
            create_df(spark, documents), shard_dir, queries.tokenizer_file(), 1, 3000
        )
    stored = read_token_shards(spark, shard_dir).orderBy("start").collect()
    expected = Counter(
        (row[0], encode_token_bytes(tokenizer, row[1])) for row in documents
    )
    assert Counter((row.doc_id, bytes(row.ids)) for row in stored) == expected
    doc_ids = [row.doc_id for row in stored]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0))
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored),
    ][:-1]

    requested_ids = [7, 8999, 9000, 9007, 123_456]
    subset = (
        read_token_shards(spark, shard_dir, requested_ids).orderBy("start").collect()
    )
    assert subset == [row for row in stored if row.doc_id in requested_ids]
    assert read_token_shards(spark, shard_dir, []).isEmpty()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_shards(
            create_df(spark, documents), shard_dir, queries.tokenizer_file(), 1
        )


def test_sample_corpus_checksums_match_reference(spark, sample_data, tokenizer):
    expected, offset = [], 0
    for doc_id, text, _ in sorted(read_rows(sample_data, "documents")):
        token_bytes = encode_token_bytes(tokenizer, text)
        expected.append(
            (doc_id, offset, len(token_bytes) // 4, zlib.crc32(token_bytes))
        )
        offset += len(token_bytes) // 4
    assert sorted(queries.token_checksums(spark, sample_data).collect()) == expected
