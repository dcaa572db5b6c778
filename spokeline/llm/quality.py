"""Quality scoring by similarity to trusted documents, using only built-in DataFrame functions.

Unigrams and bigrams of words and punctuation are hashed into a fixed number of buckets and counted
over all trusted and all raw documents (as in Xie et al., 2023). A document's score is the mean,
over its n-grams, of the log ratio of the two multinomials. Two heuristic rules apply first: a
document fails if it is too short or too repetitive.

The model has one weight per bucket regardless of corpus size, so evaluation is a projection with
no shuffle. Each row is evaluated on its full text only: ids and other columns have no effect, and
identical texts get identical results. Null or empty text has no words, scores 0 and fails as too
short. Without trusted text every score is 0, and only the heuristic rules apply.
"""

from __future__ import annotations

import json
import math
import re
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    concat_ws,
    explode,
    expr,
    from_json,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from spokeline.llm import text
from spokeline.llm.frames import broadcast_if_small
from spokeline.llm.text import let

# Java regex uses one lookup table for listed characters, but tests ranges and named classes in turn.
_SPACE = re.escape(string.whitespace)
_PUNCTUATION = re.escape(string.punctuation)
_WORD = f"[^{_SPACE}]+"
_TOKEN = f"[^{_PUNCTUATION}{_SPACE}]+|[{_PUNCTUATION}]+"
_NON_SYMBOLS = r"[^#*$%&|<>]+"
_REPEAT_WINDOW = 8
# Weights are quantized to integer multiples of this unit (in nats) so that their sums are exact.
_WEIGHT_UNIT = 1e-4


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. All are inclusive: a document exactly at a threshold passes.

    ``min_score`` is negative because scores in a fully clean corpus are distributed around 0.
    """

    min_words: int = 20
    max_repeated_percent: int = 30
    min_score: float = -0.1

    def fails(self, n_words: Column, n_repeat_words: Column) -> Column:
        """Return whether a document is too short or too repetitive."""
        too_repetitive = 100 * n_repeat_words > self.max_repeated_percent * n_words
        return (n_words < self.min_words) | too_repetitive


@dataclass(frozen=True)
class QualityModel:
    """Log ratios of trusted to raw probability, one per hash bucket."""

    weights: tuple[int, ...]

    def score(self, content: Column | str) -> Column:
        """Return the mean n-gram log ratio in nats; positive if the text resembles trusted text."""
        # Catalyst folds this into one constant, whereas lit() would create an expression per weight.
        weight_table = from_json(lit(json.dumps(self.weights)), "array<long>")

        def mean_log_ratio(weights: Column, hashes: Column) -> Column:
            def get_weight(ngram: Column) -> Column:
                return weights[_bucket(ngram, len(self.weights))]

            def score_position(unigram: Column, i: Column) -> Column:
                bigram = xxhash64(hashes[i - 1], unigram)
                return when(i > 0, get_weight(unigram) + get_weight(bigram)).otherwise(
                    get_weight(unigram)
                )

            total = text.array_sum(transform(hashes, score_position))
            return total * _WEIGHT_UNIT / greatest(2 * size(hashes) - 1, lit(1))

        unigrams = text.word_hashes(text.matches(content, _TOKEN))
        return let(
            weight_table,
            lambda weights: let(
                unigrams, lambda hashes: mean_log_ratio(weights, hashes)
            ),
        )


def trusted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return documents labelled high quality and not labelled toxic. Null labels count as unset."""
    trusted_ids = labels.filter(
        (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    ).select("doc_id")
    ids = broadcast_if_small(trusted_ids, "trusted-ids", row_bytes=16)
    return documents.select("doc_id", "text").join(ids, "doc_id", "left_semi")


def fit_quality_model(
    trusted: DataFrame, raw: DataFrame, buckets: int = 1 << 15, prior: float = 10.0
) -> QualityModel:
    """Fit the model on n-gram counts from ``text`` in both DataFrames, including duplicate rows.

    The trusted multinomial is smoothed towards the raw one with ``prior`` pseudocounts per bucket,
    so a small trusted set does not over-penalize unseen n-grams.
    """
    counts = (
        trusted.select("text", lit(True).alias("is_trusted"))
        .union(raw.select("text", lit(False)))
        .transform(_explode_ngrams, "is_trusted")
        .groupBy(_bucket(col("gram"), buckets).alias("bucket"))
        .agg(
            expr("count_if(is_trusted) AS trusted"),
            expr("count_if(NOT is_trusted) AS raw"),
        )
        .collect()
    )
    trusted_total = sum(row.trusted for row in counts) + prior * buckets
    raw_total = sum(row.raw for row in counts) + buckets
    weights = [0] * buckets
    for row in counts:
        raw_prob = (row.raw + 1) / raw_total
        trusted_prob = (row.trusted + prior * buckets * raw_prob) / trusted_total
        weights[row.bucket] = round(math.log(trusted_prob / raw_prob) / _WEIGHT_UNIT)
    return QualityModel(tuple(weights))


def evaluate_quality(
    documents: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, quality metrics, ``base_failed``, ``kept`` and ``score`` for each row.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    covered by an 8-gram that occurs more than once).
    """

    def compute_metrics(words: Column) -> Column:
        return struct(
            size(words).cast("long").alias("n_words"),
            length(concat_ws("", words)).cast("long").alias("word_chars"),
            _count_symbols("text").alias("n_symbols"),
            _count_duplicate_lines("text").alias("n_dup_lines"),
            _count_repeated_words(words).alias("n_repeat_words"),
            model.score("text").alias("score"),
        )

    words = text.matches("text", _WORD)
    metrics = documents.select("doc_id", inline(array(let(words, compute_metrics))))
    failed = rules.fails(col("n_words"), col("n_repeat_words"))
    return metrics.select(
        *metrics.drop("score").columns,
        failed.alias("base_failed"),
        (~failed & (col("score") >= rules.min_score)).alias("kept"),
        "score",
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` marks as ``kept``, unchanged."""
    failed = let(
        text.matches("text", _WORD),
        lambda words: rules.fails(
            size(words).cast("long"), _count_repeated_words(words)
        ),
    )
    return documents.filter(~failed & (model.score("text") >= rules.min_score))


def _explode_ngrams(texts: DataFrame, *also: str) -> DataFrame:
    """Explode ``text`` into unigram and bigram hashes (``gram``), keeping the ``also`` columns.

    Spark compiles generators and the downstream aggregate into one loop, but interprets lambdas.
    """
    pairs = arrays_zip("tokens", F.slice("tokens", 2, size("tokens")))
    bigram = when(col("next").isNotNull(), xxhash64("unigram", xxhash64("next")))
    return (
        texts.select(*also, text.matches("text", _TOKEN).alias("tokens"))
        .select(*also, inline(pairs).alias("token", "next"))
        .withColumn("unigram", xxhash64("token"))
        .select(*also, explode(array("unigram", bigram)).alias("gram"))
        .filter(col("gram").isNotNull())
    )


def _bucket(ngram: Column, buckets: int) -> Column:
    return pmod(ngram, lit(buckets))


def _count_symbols(content: Column | str) -> Column:
    return length(regexp_replace(text.null_to_empty(content), _NON_SYMBOLS, "")).cast(
        "long"
    )


def _count_duplicate_lines(content: Column | str) -> Column:
    lines = split(text.null_to_empty(content), "\n")
    non_blank = F.filter(lines, lambda line: line.rlike(_WORD))
    return let(non_blank, lambda arr: size(arr) - size(array_distinct(arr))).cast(
        "long"
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated window.

    Sorting makes duplicate windows adjacent. Most texts have no duplicates and skip the sort.
    """

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                *(get(sorted_windows, i + step)["hash"] for step in (-1, 1))
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def non_overlapping_length(start: Column, i: Column) -> Column:
            return least(get(starts, i + 1) - start, lit(_REPEAT_WINDOW))

        return text.array_sum(transform(starts, non_overlapping_length))

    def count_from_hashes(hashes: Column) -> Column:
        windows = transform(
            hashes, lambda x, i: struct(x.alias("hash"), i.alias("start"))
        )
        n_repeated = let(
            let(sort_array(windows), find_duplicate_starts), count_covered_words
        )
        return when(size(array_distinct(hashes)) < size(hashes), n_repeated).otherwise(
            0
        )

    return let(
        text.gram_hashes(text.word_hashes(words), _REPEAT_WINDOW), count_from_hashes
    )
