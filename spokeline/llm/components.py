"""Connected components using the alternating large-star/small-star method (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    when,
)

from spokeline.llm.frames import join_summary
from spokeline.operators.frames import WriteMetrics
from spokeline.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    The input is a two-column undirected edge list. Roots get no row of their own. The edge count
    never grows, no task collects a node's neighbours in memory, and each iteration is materialized
    to shared storage. A path of n nodes converges in about log n iterations.
    """
    edges = edges_df.select(
        greatest(*edges_df.columns).alias("node"),
        least(*edges_df.columns).alias("root"),
    ).filter("node != root")
    while True:
        metrics = WriteMetrics(moved=count_if("moved"))
        edges = materialize(
            metrics.watch(_large_star(_small_star(edges))), "stars"
        ).drop("moved")
        if not metrics["moved"]:
            return edges


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    is_moved = col("root") != col("smallest")
    return join_summary(edges, min_neighbours, "node").select(
        when(is_moved, col("root")).otherwise(col("node")).alias("node"),
        col("smallest").alias("root"),
        is_moved.alias("moved"),
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("above")
    )
    return (
        join_summary(edges, min_neighbours, "root", how="left")
        .groupBy("node", coalesce("above", "root").alias("root"))
        .agg(bool_or(col("moved") | col("above").isNotNull()).alias("moved"))
    )
