"""Scalable, skew-tolerant joins and prefix sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from spokeline.operators.frames import WriteMetrics, ascending, with_columns_once
from spokeline.scratch import materialize

BROADCAST_BYTES = 32 << 20


def document_key(documents: DataFrame, *also: str) -> Column:
    """Build a join key from the document id and a hash of the text and the ``also`` columns.

    The key is never null, and distinguishes different texts with a null or duplicate id.
    """
    content_hash = xxhash64(*(documents[name] for name in ("text", *also)))
    return struct(documents["doc_id"].alias("doc_id"), content_hash.alias("content"))


def keyed_texts(documents: DataFrame) -> DataFrame:
    """Select only ``key`` and ``text``, to avoid name collisions with other input columns."""
    return documents.select(document_key(documents).alias("key"), "text")


def broadcast_if_small(
    df: DataFrame, label: str, row_bytes: Column | int = 64
) -> DataFrame:
    """Materialize one side of a join and broadcast it if its estimated size is small enough.

    Above ``BROADCAST_BYTES`` the join shuffles, and adaptive query execution splits skewed keys.
    """
    metrics = WriteMetrics(bytes=F.sum(lit(row_bytes)))
    materialized = materialize(metrics.watch(df), label)
    return (
        broadcast(materialized)
        if (metrics["bytes"] or 0) <= BROADCAST_BYTES
        else materialized
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join an aggregate back to rows whose join keys may be heavily skewed.

    Adaptive query execution splits a skewed key only if both sides come directly from a shuffle.
    An aggregate would reuse its partitioning and skip the shuffle, so its keys are re-projected as
    new columns.
    """
    rekeyed = with_columns_once(summary, {key: col(key) for key in keys})
    return rows.join(rekeyed, list(keys), how)


def exclude_keys(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join the documents against the ``key`` column of ``rejected``, keeping all columns."""
    keys = broadcast_if_small(rejected.select("key").distinct(), "rejected")
    return documents.join(keys, document_key(documents) == keys["key"], "left_anti")


def with_prefix_sums(
    df: DataFrame, values: Sequence[str], order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``<value>_before``, the exclusive prefix sum within each group, with nulls ordered last.

    Rows are range-partitioned and summed per partition. Only the totals are accumulated across
    partitions, so groups can be any size. ``df`` is read twice and should be cheap to read.
    """
    partitioned = df.repartitionByRange(*ascending(*by, *order))
    partitioned = materialize(
        partitioned.withColumn("_range", spark_partition_id()), "ranges"
    )
    range_key = struct(*by, "_range").alias("_place")

    def prefix_sum(value: str, window) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(value).over(preceding_rows), lit(0))

    totals = partitioned.groupBy(*by, "_range").agg(
        *(F.sum(value).alias(value) for value in values)
    )
    group_window = Window.partitionBy(*by).orderBy("_range")
    offsets = totals.select(
        range_key, *(prefix_sum(v, group_window).alias(f"{v}_before") for v in values)
    )
    range_window = Window.partitionBy("_place").orderBy(*ascending(*order))
    return (
        partitioned.select(*df.columns, range_key)
        .join(offsets, "_place")
        .withColumns(
            {
                f"{v}_before": col(f"{v}_before") + prefix_sum(v, range_window)
                for v in values
            }
        )
        .drop("_place")
    )
