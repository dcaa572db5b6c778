"""Benchmark contamination detection in training documents, using only DataFrame functions.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum k-gram hash of each sliding
window as its fingerprint. Two texts that share a full window select the same fingerprint, so a join
on fingerprints finds every shared span of that length. Each match is then expanded to the
surrounding windows and verified word for word, so hash collisions cause no false positives.

Word comparison ignores ASCII case and punctuation. An item shorter than a window must match in
full. Null or empty text has no words and matches nothing. Each document row is evaluated on its own
text, even if its id is null or duplicated. Items that share an id count as one, and an item with a
null id contributes spans but is not listed. Other columns are never read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    get,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from spokeline.llm import text
from spokeline.llm.frames import broadcast_if_small, keyed_texts, exclude_keys
from spokeline.operators.frames import with_columns_once
from spokeline.scratch import materialize

WINDOW_WORDS = 10


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``spans`` and ``item_ids`` for each document row.

    ``spans`` are the maximal word ranges (zero-based, end exclusive) covered by benchmark item
    windows, and ``item_ids`` are those items. Both are sorted, and empty for a clean document.
    """
    windows = _item_windows(benchmark, window_words)
    matches = materialize(
        _find_shared_windows(documents, windows, window_words).distinct(), "shared"
    )
    matched_items = (
        matches.select("key", "phrase")
        .distinct()
        .join(windows.select("phrase", "item_id"), "phrase")
        .groupBy("key")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    n_words = text.count_matches("text", text.PLAIN_WORD)
    return (
        keyed_texts(documents)
        .select("key", n_words.alias("n_words"))
        .join(_merge_windows(matches).join(matched_items, "key"), "key", "left")
        .select(
            "key.doc_id",
            "n_words",
            *(coalesce(name, array()).alias(name) for name in ("spans", "item_ids")),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that contain a benchmark item window, leaving the other rows unchanged."""
    windows = _item_windows(benchmark, window_words)
    return exclude_keys(
        documents, _find_shared_windows(documents, windows, window_words)
    )


def winnow(texts: DataFrame, threshold: int) -> DataFrame:
    """Select fingerprints that are guaranteed to detect any shared span of ``threshold`` words.

    Ties within a window go to the rightmost hash. Each row has the text's ``key``, the
    ``fingerprint`` and the ``start`` of the first window that selected it.
    """
    gram_size, grams_per_window = _winnowing_params(threshold)
    grams = text.gram_hashes(text.word_hashes(text.plain_words("text")), gram_size)
    start = col("start")
    min_hash = _min_gram(grams_per_window)
    new_min_entered = get("grams", start + (grams_per_window - 1)) == min_hash
    old_min_exited = get("grams", start - 1) < min_hash
    return (
        with_columns_once(texts, {"grams": grams})
        .select(
            "key",
            "grams",
            explode(text.window_starts("grams", grams_per_window)).alias("start"),
        )
        .filter((start == 0) | new_min_entered | old_min_exited)
        .select("key", "start", min_hash.alias("fingerprint"))
    )


def _winnowing_params(threshold: int) -> tuple[int, int]:
    """Return the k-gram size and k-grams per window that together span ``threshold`` words."""
    gram_size = min(threshold, max(threshold // 2, 3))
    return gram_size, threshold - gram_size + 1


def _guarantee_thresholds(window_words: int) -> list[int]:
    """Return the window size and its halvings down to 1. Short items use the largest that fits."""
    return [window_words >> shift for shift in range(window_words.bit_length())]


def _min_gram(grams_per_window: int) -> Column:
    grams = [get("grams", col("start") + offset) for offset in range(grams_per_window)]
    return least(*grams) if grams_per_window > 1 else grams[0]


def _phrase() -> Column:
    return array_join(F.slice("words", col("start") + 1, col("length")), " ").alias(
        "phrase"
    )


def _item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct windows, with the fingerprint of each window's leading words."""
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    items = with_columns_once(
        benchmark.select("item_id", "text"), {"words": text.plain_words("text")}
    ).withColumn("length", least(F.size("words"), lit(window_words)))
    thresholds = _guarantee_thresholds(window_words)
    item_threshold = coalesce(
        *(when(col("length") >= size, size) for size in thresholds)
    )
    items = items.withColumn("guarantee", item_threshold)

    def build_windows(threshold: int) -> DataFrame:
        gram_size, grams_per_window = _winnowing_params(threshold)
        grams = text.gram_hashes(text.word_hashes("words"), gram_size)
        return (
            with_columns_once(
                items.filter(col("guarantee") == threshold), {"grams": grams}
            )
            .withColumn("start", explode(text.window_starts("words", col("length"))))
            .withColumn("fingerprint", _min_gram(grams_per_window))
            .select("item_id", "guarantee", "length", "fingerprint", _phrase())
        )

    return materialize(
        reduce(DataFrame.union, map(build_windows, thresholds)).distinct(),
        "item-windows",
    )


def _find_shared_windows(
    documents: DataFrame, windows: DataFrame, window_words: int
) -> DataFrame:
    """Return ``key``, ``start``, ``end`` and ``phrase`` for each occurrence of an item window."""
    texts = keyed_texts(documents)
    thresholds = [
        row.guarantee for row in windows.select("guarantee").distinct().collect()
    ]
    hits = [
        _find_candidate_windows(texts, windows, threshold)
        for threshold in thresholds or [window_words]
    ]
    candidates = (
        reduce(DataFrame.union, hits)
        .groupBy("key")
        .agg(collect_set(struct("start", "length")).alias("places"))
    )
    candidates = broadcast_if_small(candidates, "suspects", 64 + 32 * F.size("places"))
    end = col("start") + col("length")
    return (
        with_columns_once(
            texts.join(candidates, "key"), {"words": text.plain_words("text")}
        )
        .select("key", "words", inline("places"))
        .filter(end <= F.size("words"))
        .select("key", "start", end.alias("end"), _phrase())
        .join(windows.select("phrase"), "phrase", "left_semi")
    )


def _find_candidate_windows(
    texts: DataFrame, windows: DataFrame, threshold: int
) -> DataFrame:
    """Return the document windows that may share a fingerprint with a benchmark item."""
    _, grams_per_window = _winnowing_params(threshold)
    fingerprints = windows.filter(col("guarantee") == threshold).select(
        "fingerprint", "length"
    )
    fingerprints = broadcast_if_small(
        fingerprints.distinct(), "fingerprints", row_bytes=24
    )
    starts = sequence("start", col("start") + (grams_per_window - 1))
    hits = winnow(texts, threshold).join(fingerprints, "fingerprint")
    return hits.select("key", explode(starts).alias("start"), "length")


def _merge_windows(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping and adjacent windows into ``spans``."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("opens", col("start") > prev_max_end)
        .withColumn("span", count_if("opens").over(window_spec))
        .groupBy("key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )
