"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    least,
    percentile_approx,
    when,
)

from spokeline.scratch import materialize

# The sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
    also: Sequence[Column] = (),
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute the named quantiles of ``value_column`` and the aggregates in ``also`` per group.

    Quantile p is interpolated at position p * (n - 1) of the group's n sorted non-null values.
    The grouping keys must not be null.

    Spark's ``percentile`` holds all the values of a group in one task. To avoid that, a first pass
    uses a sketch to find a narrow interval guaranteed to contain each quantile. A second pass
    clamps values outside the intervals to an interval bound, preserving the order statistics
    inside them. Only a few ten-thousandths of a large group remain to be counted and sorted.
    """
    probabilities = sorted(set(quantiles.values()))
    margin = 3 / accuracy
    bound_probabilities = [
        min(max(p + offset, 0.0), 1.0)
        for p in probabilities
        for offset in (-margin, margin)
    ]
    group_stats = materialize(
        df.groupBy(*keys).agg(
            *also,
            count(value_column).alias("_size"),
            percentile_approx(value_column, bound_probabilities, accuracy).alias(
                "_edges"
            ),
        ),
        "quantile-brackets",
    )

    value = col(value_column)
    group_size = col("_size")
    bounds = col("_edges")
    # Skip clamping for small groups, where the margin can be less than one row.
    clamped = when(group_size <= accuracy, value)
    for i in reversed(range(len(probabilities))):
        clamped = clamped.when(value >= bounds[2 * i], least(value, bounds[2 * i + 1]))
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("_value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    value_counts = (
        df.filter(value.isNotNull())
        .join(group_stats.select(*keys, "_size", "_edges"), list(keys))
        .groupBy(*keys, "_size", clamped.otherwise(bounds[0]).alias("_value"))
        .count()
        .withColumn("_through", F.sum("count").over(cumulative_window))
    )

    def value_at(position: Column) -> Column:
        return F.min(when(col("_through") > position, col("_value")))

    def interpolate_quantile(probability: float) -> Column:
        position = (group_size - 1) * probability
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    group_quantiles = value_counts.groupBy(*keys).agg(
        *(interpolate_quantile(p).alias(name) for name, p in quantiles.items())
    )
    return group_stats.drop("_size", "_edges").join(group_quantiles, list(keys), "left")
