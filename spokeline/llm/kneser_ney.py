"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) for perplexity.

Training counts words and then each n-gram order, from highest to lowest, with one shuffle each.
Shuffles partition by the hash of the full n-gram, so frequent words or contexts do not cause skew.
No n-grams are pruned. Scoring needs no shuffle because workers memory-map the model files.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. A null or
empty text yields only the end token. Every row is counted and scored on its full text, including
duplicates and rows without an id; other columns are never read. A model trained on an empty corpus
contains only the unknown token and assigns probability 1 to every token.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, octet_length

from spokeline.llm.arrays import (
    bounded_batches,
    hash_words,
    offsets,
    ranges,
    split_words,
)
from spokeline.llm.hash_arrays import (
    PACKED_BATCH_SCHEMA,
    Counts,
    ShardedHashTable,
    aggregate_counts,
    extend_keys,
)
from spokeline.operators.frames import get_shuffle_partitions
from spokeline.session import register_module_by_value, using_settings
from spokeline.sources.files import FileSystem

register_module_by_value(__name__)

_UNKNOWN, _BEGIN, _END, _FIRST_WORD = range(4)
_BATCH_BYTES = 4 << 20
# Without this, Spark keeps a finished job's shuffle files until the next garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or atypical to estimate them.
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]


@dataclass(frozen=True)
class CountTables:
    """Location of a model's count tables. ``model_id`` avoids collisions among executor copies."""

    folder: str
    order: int
    shards: int
    model_id: str

    def words(self) -> ShardedHashTable:
        """Return the vocabulary table, which maps each word to its count and token id."""
        return ShardedHashTable(
            f"{self.folder}/words-{self.model_id}", self.shards, width=2
        )

    def grams(self, order: int) -> ShardedHashTable:
        """Return the table that maps each n-gram of the given order to its count.

        Lower orders store the continuation count (number of distinct predecessors), then successor
        statistics: the sum of their counts and the number with a count of 1, 2 and 3+.
        """
        width = 1 if order == self.order else 5
        return ShardedHashTable(
            f"{self.folder}/{order}-grams-{self.model_id}", self.shards, width
        )

    def all_grams(self) -> list[ShardedHashTable]:
        """Return the n-gram tables for all orders, starting with unigrams."""
        return [self.grams(order) for order in range(1, self.order + 1)]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: count tables, corpus totals and three discounts per order."""

    tables: CountTables
    texts: int
    tokens: int
    distinct_tokens: int
    first_followers: list[int]
    discounts: list[list[float]]


def train_language_model(
    documents: DataFrame, folder: str, order: int = 3, shard_bytes: int = 6 << 20
) -> LanguageModel:
    """Train a model on the ``text`` column and save it to ``folder``.

    The folder must not exist yet and must be accessible to all executors. Each task holds the
    n-grams of about ``shard_bytes`` of text and needs roughly 30 times that much memory.
    """
    spark = documents.sparkSession
    if order < 1:
        raise ValueError("The order must be at least 1.")
    if FileSystem(spark).exists(folder):
        raise FileExistsError(f"{folder} exists; a model needs a new folder")
    texts = documents.select("text")
    num_texts, total_bytes = texts.agg(
        F.count("*"), F.sum(octet_length("text"))
    ).first()
    num_shards = max(
        get_shuffle_partitions(texts), (total_bytes or 0) // shard_bytes + 1
    )
    tables = CountTables(
        _qualify_path(spark, folder), order, num_shards, uuid.uuid4().hex
    )
    with using_settings(spark, _SHUFFLE_CLEANUP_CONF):
        _count_words(texts, tables)
        _count_ngrams(texts, tables)

    totals = _counts_of_counts(spark, tables)
    n1, n2, n3, n4, n5_plus = totals[1][1:]
    model = LanguageModel(
        tables,
        texts=num_texts,
        tokens=totals[order][0],
        distinct_tokens=n1 + n2 + n3 + n4 + n5_plus,
        first_followers=[totals[1][0], n1, n2, n3 + n4 + n5_plus],
        discounts=[_estimate_discounts(totals[n][1:5]) for n in range(1, order + 1)],
    )
    FileSystem(spark).write_text(f"{folder}/model.json", json.dumps(asdict(model)))
    return model


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a model from ``folder``, which may have been moved. Fails if training did not finish."""
    metadata = json.loads(FileSystem(spark).read_text(f"{folder}/model.json"))
    tables = CountTables(
        **metadata.pop("tables") | {"folder": _qualify_path(spark, folder)}
    )
    for table in (tables.words(), *tables.all_grams()):
        table.share(spark)
    return LanguageModel(tables, **metadata)


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, two scores and ``perplexity`` for each row.

    ``score`` is the log10 probability of the text. ``unigram_score`` is a baseline: the log10
    probability under a unigram model with add-one smoothing.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = model.tables.words()
        ngram_tables = model.tables.all_grams()
        for batch in bounded_batches(batches, _BATCH_BYTES):
            tokens, counts, lengths = _token_stream(
                batch["text"], vocab, len(ngram_tables)
            )
            is_scored = tokens != _BEGIN
            counts = np.where(tokens == _END, model.texts, counts)[is_scored]
            unigram_probs = (counts + 1) / (model.tokens + model.distinct_tokens + 1)
            smoothed_probs = _interpolate_probabilities(tokens, ngram_tables, model)[
                is_scored
            ]
            doc_starts = offsets(lengths)[:-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": lengths,
                    "n_known": np.add.reduceat(counts > 0, doc_starts, dtype=np.int64),
                    "unigram_score": np.add.reduceat(
                        np.log10(unigram_probs), doc_starts
                    ),
                    "score": np.add.reduceat(np.log10(smoothed_probs), doc_starts),
                }
            )

    texts = documents.select("doc_id", "text")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens long, n_known long, unigram_score double, score double"
    perplexity = F.pow(10, -col("score") / col("n_tokens"))
    return texts.mapInArrow(score_batches, schema).withColumn("perplexity", perplexity)


def _qualify_path(spark: SparkSession, folder: str) -> str:
    fs, path = FileSystem(spark).locate(folder)
    return fs.makeQualified(path).toString()


def _token_stream(
    texts: pa.Array, vocab: ShardedHashTable, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated token ids, their corpus counts and the number of tokens per text.

    Each text is padded with ``order - 1`` begin tokens and one end token.
    """
    words, lengths = split_words(pc.ascii_lower(texts))
    bounds = offsets(lengths + order)
    positions = ranges(bounds[:-1] + order - 1, lengths)
    tokens = np.full(bounds[-1], _BEGIN, np.uint64)
    counts = np.zeros(bounds[-1], np.int64)
    counts[positions], tokens[positions] = vocab.lookup(
        extend_keys(0, hash_words(words))
    )
    tokens[bounds[1:] - 1] = _END
    return tokens, counts, lengths + 1


def _count_words(texts: DataFrame, tables: CountTables) -> None:
    """Build the vocabulary. Frequent words get small ids to reduce the n-gram shuffle size."""
    vocab = tables.words()

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, _BATCH_BYTES):
            hashes = hash_words(split_words(pc.ascii_lower(batch["text"]))[0])[None]
            yield vocab.parcels(aggregate_counts(hashes, np.ones_like(hashes)))

    def assign_token_ids(shard_id: int, word_counts: Counts) -> None:
        counts = word_counts.values[0]
        ranks = np.argsort(np.argsort(~counts, kind="stable")).view(np.uint64)
        token_ids = _FIRST_WORD + ranks * tables.shards + shard_id
        vocab.write(shard_id, word_counts.keys, np.stack([counts, token_ids]))

    vocab.gather(
        texts.mapInArrow(count_batches, PACKED_BATCH_SCHEMA), 1, assign_token_ids
    ).count()
    vocab.share(texts.sparkSession)


def _count_ngrams(texts: DataFrame, tables: CountTables) -> None:
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = tables.words()
        for batch in bounded_batches(batches, _BATCH_BYTES):
            tokens, _, _ = _token_stream(batch["text"], vocab, tables.order)
            ends = np.flatnonzero(tokens != _BEGIN)
            ngrams = np.stack(
                [tokens[ends - lag] for lag in reversed(range(tables.order))]
            )
            yield tables.grams(tables.order).parcels(
                aggregate_counts(ngrams, np.ones_like(ngrams[:1]))
            )

    def write_shard(
        order: int, shard_id: int, ngram_counts: Counts
    ) -> pa.RecordBatch | None:
        tables.grams(order).write(shard_id, ngram_counts.keys, ngram_counts.values)
        return (
            tables.grams(order - 1).parcels(_lower_order_counts(ngram_counts))
            if order > 1
            else None
        )

    packed_df = texts.mapInArrow(count_batches, PACKED_BATCH_SCHEMA)
    for order in range(tables.order, 0, -1):
        packed_df = tables.grams(order).gather(
            packed_df, order, partial(write_shard, order)
        )
    packed_df.count()
    for table in tables.all_grams():
        table.share(texts.sparkSession)


def _lower_order_counts(ngram_counts: Counts) -> Counts:
    """Derive (n-1)-gram continuation counts and successor statistics from n-gram counts.

    Each n-gram contributes one predecessor to its suffix and one successor to its prefix.
    """
    is_observed = ngram_counts.values[0] > 0
    ngrams = ngram_counts.fields.compress(is_observed, axis=1)
    counts = ngram_counts.values[0][is_observed]
    values = np.zeros(
        (5, 2 * len(counts)), np.min_scalar_type(int(counts.max(initial=0)))
    )
    values[0, : len(counts)] = 1
    values[1:, len(counts) :] = counts, counts == 1, counts == 2, counts > 2
    return aggregate_counts(np.concatenate([ngrams[1:], ngrams[:-1]], axis=1), values)


def _counts_of_counts(spark: SparkSession, tables: CountTables) -> dict[int, list[int]]:
    """Return each order's total count and its number of n-grams with count 1, 2, 3, 4 and 5+."""

    def summarize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            for order in range(1, tables.order + 1):
                shard = tables.grams(order).read(shard_id)
                counts = shard.values_of(np.arange(len(shard.codes)))[0].astype(
                    np.int64
                )
                totals = [
                    counts.sum(),
                    *np.bincount(np.minimum(counts, 5), minlength=6)[1:],
                ]
                yield pa.record_batch({"length": [order], "totals": [totals]})

    shard_totals = spark.range(tables.shards).mapInArrow(
        summarize_shards, "length long, totals array<long>"
    )
    sums = array(*(F.sum(col("totals")[i]) for i in range(6)))
    return dict(shard_totals.groupBy("length").agg(sums).collect())


def _estimate_discounts(count_freqs: list[int]) -> list[float]:
    """Estimate the discounts from the number of n-grams with each count from 1 to 4."""
    if not all(count_freqs):
        return _FALLBACK_DISCOUNTS
    scale = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
    discounts = [
        count - (count + 1) * scale * count_freqs[count] / count_freqs[count - 1]
        for count in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _interpolate_probabilities(
    tokens: np.ndarray, ngram_tables: list[ShardedHashTable], model: LanguageModel
) -> np.ndarray:
    """Return each token's conditional probability, interpolating up from a uniform distribution."""
    probabilities = np.full(len(tokens), 1 / (model.distinct_tokens + 1))
    successor_stats = np.array(model.first_followers)[:, None]
    keys = np.zeros_like(tokens)
    for table, discounts in zip(ngram_tables, model.discounts):
        keys = extend_keys(np.roll(keys, 1), tokens)
        entries = table.lookup(keys)
        discounted_counts = (
            entries[0] - np.array([0, *discounts])[np.minimum(entries[0], 3)]
        )
        backoff_mass = sum(
            discount * count for discount, count in zip(discounts, successor_stats[1:])
        )
        total = successor_stats[0]
        np.divide(
            discounted_counts + backoff_mass * probabilities,
            total,
            out=probabilities,
            where=total > 0,
        )
        successor_stats = np.roll(entries[1:], 1, axis=1)
    return probabilities
