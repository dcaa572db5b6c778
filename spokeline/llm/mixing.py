"""Mix sources to target weights by systematic sampling, using only DataFrame functions.

Every document in a source has the same expected copy count: the source's target word count divided
by its actual word count. A seeded offset is added to the cumulative sum of these values per source,
and a document is emitted once for each integer its interval crosses. Its copy count is therefore
the expected value rounded up or down. Summing in order of size keeps each source's word count
within one document of its target.

Null is treated as a separate source. Documents with no words, including null texts, are never
emitted. Rows with the same id, source and text are sampled as one unit: each counts towards the
source size and gets the same number of copies. Size ties are broken by a seeded hash and the sums
are exact, so results do not depend on row order or partitioning. Other columns pass through without
affecting the sample.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from spokeline.llm import text
from spokeline.llm.frames import broadcast_if_small, document_key, with_prefix_sums
from spokeline.operators.frames import explode_range
from spokeline.scratch import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

_COPIES_SCALE = 10
_COPIES_TYPE = f"decimal(16, {_COPIES_SCALE})"


@dataclass(frozen=True)
class Mixture:
    """Settings for allocating ``budget`` times the corpus word count across sources by weight.

    Each target is capped at ``max_epochs`` times the source size, and any excess is redistributed
    to the other sources.
    """

    weigher: WeightFunction
    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that weights sources by name, using ``default`` for unlisted sources."""
    cases = [
        when(col("source").eqNullSafe(name), value) for name, value in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(default)))


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns weights round-robin to sources by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked_df = with_prefix_sums(
            sources.withColumn("one", lit(1)), ["one"], ["source"]
        )
        weight = lit([float(value) for value in weights])[
            col("one_before") % len(weights)
        ]
        return ranked_df.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def plan_mixture(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the sampling plan, with one row per input row.

    The columns are ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.
    """
    plan_df = explode_range(
        _sample_copy_counts(documents, mixture), lit(1), col("rows"), "row"
    )
    return plan_df.select(
        "key.doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_sources(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Replicate each row, unchanged, according to its copy count in :func:`plan_mixture`."""
    copy_counts = (
        _sample_copy_counts(documents, mixture)
        .filter("copies > 0")
        .select("key", "copies")
    )
    return (
        documents.select(_key(documents), struct("*").alias("row"))
        .join(broadcast_if_small(copy_counts, "drawn"), "key")
        .select("row", explode(sequence(lit(1), "copies")))
        .select("row.*")
    )


def source_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Add a ``target`` word count to a DataFrame of ``source`` and ``source_size``.

    Every source gets the same number of words per unit of weight, up to its cap. To find this rate,
    sort the sources by cap per unit of weight, assume the first n are capped, and divide the
    remaining budget by the remaining weight. The actual rate is the maximum over all n. Null and
    negative weights are treated as 0.
    """
    weighted_df = mixture.weigher(sources).select(
        "source",
        "source_size",
        greatest(col("weight").cast("decimal(18, 9)"), lit(0)).alias("weight"),
    )
    weighted_df = materialize(weighted_df, "source-weights")
    has_weight = col("weight") > 0
    total_words, total_weight = weighted_df.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    ranked_df = with_prefix_sums(
        weighted_df.filter(has_weight).withColumn(
            "fills_at", col("source_size") / col("weight")
        ),
        values=["source_size", "weight"],
        order=["fills_at", "source"],
    )
    remaining_budget = mixture.budget * (total_words or 0) - mixture.max_epochs * col(
        "source_size_before"
    )
    rate = ranked_df.agg(
        F.max(remaining_budget / (lit(total_weight or 0) - col("weight_before")))
    ).first()[0]
    target = least(
        col("weight") * (rate or 0.0), mixture.max_epochs * col("source_size")
    )
    return weighted_df.select(
        "source", "source_size", target.cast("double").alias("target")
    )


def _key(documents: DataFrame) -> Column:
    return document_key(documents, "source").alias("key")


def _sample_copy_counts(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Sample the number of ``copies`` per ``key``. ``rows`` counts the input rows with that key."""
    word_count = text.count_matches("text", text.WHITESPACE_DELIMITED_WORD).alias(
        "size"
    )
    doc_sizes = documents.select(_key(documents), "source", word_count)
    sampling_units = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("rows")), "sizes"
    )
    sampling_units = sampling_units.withColumn("words", col("size") * col("rows"))
    sources = sampling_units.groupBy("source").agg(F.sum("words").alias("source_size"))
    sources = materialize(sources, "sources")
    targets = source_targets(sources, mixture).withColumnRenamed(
        "source", "target_source"
    )

    expected_copies = when(
        col("size") > 0, col("target") / col("source_size")
    ).otherwise(0)
    expected_df = sampling_units.join(
        targets, col("source").eqNullSafe(col("target_source"))
    ).withColumns(
        {
            "expected": expected_copies.cast(_COPIES_TYPE),
            "lot": xxhash64("key", lit(mixture.seed)),
        }
    )
    cumulative_df = with_prefix_sums(
        expected_df, ["expected"], ["words", "lot", "key"], by=["source"]
    )

    scale_factor = 10**_COPIES_SCALE
    offset = (
        pmod(xxhash64("source", lit(mixture.seed)), lit(scale_factor)) / scale_factor
    ).cast(_COPIES_TYPE)
    interval_start = col("expected_before") % 1 + offset
    num_copies = floor(interval_start + col("expected")) - floor(interval_start)
    return cumulative_df.withColumn("copies", num_copies.cast("int"))
