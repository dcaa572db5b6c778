"""Running balances that scale to any number of events per day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct

from spokeline.functions.times import MICROS_PER_MINUTE


def balance_extremes(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarise each group's running balance of ``change``, ordered by ``at`` and starting at 0.

    Events with the same timestamp are applied together. Returns, per group, the sum of positive
    changes (``added``), the closing balance (``net``), the ``lowest`` and ``highest`` balance after
    any timestamp, and ``highest_at``, the earliest timestamp with the highest balance.

    Aggregation runs in two stages to avoid sorting a whole group in one task: each minute is
    summarised separately, and only those summaries are ordered across the group.
    """

    def cumulative_window(order_col: str, *group_cols: str) -> WindowSpec:
        return (
            Window.partitionBy(*group_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    def merge_summaries(
        summaries: DataFrame, order_col: str, *group_cols: str
    ) -> DataFrame:
        """Merge consecutive summaries, each relative to its own opening balance."""
        opening_balance = F.sum("net").over(
            cumulative_window(order_col, *group_cols)
        ) - col("net")
        peak = struct(
            (-col("opening") - col("highest")).alias("depth"),
            col("highest_at").alias("at"),
        )
        return (
            summaries.withColumn("opening", opening_balance)
            .groupBy(*group_cols)
            .agg(
                F.sum("added").alias("added"),
                F.sum("net").alias("net"),
                F.min(col("opening") + col("lowest")).alias("lowest"),
                (-F.min(peak)["depth"]).alias("highest"),
                F.min(peak)["at"].alias("highest_at"),
            )
        )

    per_timestamp = (
        events.groupBy(*keys, "at")
        .agg(
            F.sum(greatest("change", lit(0))).alias("added"),
            F.sum("change").alias("net"),
        )
        .selectExpr(
            "*",
            "net AS lowest",
            "net AS highest",
            "at AS highest_at",
            f"unix_micros(at) DIV {MICROS_PER_MINUTE} AS minute",
        )
    )
    return merge_summaries(
        merge_summaries(per_timestamp, "at", *keys, "minute"), "minute", *keys
    )
