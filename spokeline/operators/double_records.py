"""Detection of duplicate trips recorded under different ride ids.

A self-join takes quadratic time when a faulty dock reports one trip a million times. Instead, a
count per time bucket first filters out the many trips that cannot have a match. The remaining
candidates are range-partitioned into evenly sized blocks, and each block counts its trips' matches
with range queries, without enumerating pairs.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    pmod,
    spark_partition_id,
    struct,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from spokeline.functions.measures import row_count
from spokeline.operators.frames import WriteMetrics
from spokeline.scratch import materialize
from spokeline.session import register_module_by_value

register_module_by_value(__name__)

TRIPS_PER_BLOCK = 500_000

_MATCH_KEYS = ["start_station_id", "end_station_id", "rideable_type"]
_MATCH_SCHEMA = (
    "ride_id string, start_station_id string, start long,"
    " matches long, first_start long, first_ride string"
)


def double_recorded_trips(
    trips: DataFrame,
    tolerance_seconds: float = 5,
    trips_per_block: int = TRIPS_PER_BLOCK,
) -> DataFrame:
    """Return each trip that matches an earlier one, with its earliest match and match count.

    Two trips match if they share a route and bike type, and both their start and end times are
    within the tolerance. Trips are ordered by start time and then by their unique ``ride_id``.
    """
    tolerance = round(tolerance_seconds * 1_000_000)
    complete = trips.dropna(subset=[*_MATCH_KEYS, "started_at", "ended_at"]).select(
        *_MATCH_KEYS,
        "ride_id",
        unix_micros("started_at").alias("start"),
        unix_micros("ended_at").alias("end"),
    )
    metrics = WriteMetrics()
    candidates = materialize(
        metrics.watch(_find_duplicate_candidates(complete, tolerance)), "suspects"
    )
    parallelism = trips.sparkSession.sparkContext.defaultParallelism
    block_count = max(math.ceil(metrics.rows / trips_per_block), parallelism)
    partitioned = candidates.repartitionByRange(
        block_count, *_MATCH_KEYS, "start", "ride_id"
    )
    # Range boundaries are sampled, so materialize the block ids before anything depends on them.
    blocks = materialize(
        partitioned.withColumn("block", spark_partition_id()), "trip-blocks"
    )

    def find_matches(block: pd.DataFrame) -> pd.DataFrame:
        return _match_block(block, tolerance)

    return (
        _build_match_tasks(blocks, tolerance, trips_per_block)
        .groupBy("block", "share")
        .applyInPandas(find_matches, _MATCH_SCHEMA)
        .groupBy(
            "ride_id", "start_station_id", timestamp_micros("start").alias("started_at")
        )
        .agg(
            F.min(struct("first_start", "first_ride"))["first_ride"].alias(
                "duplicate_of"
            ),
            F.sum("matches").alias("earlier_matches"),
        )
        .select(
            "ride_id",
            "duplicate_of",
            "earlier_matches",
            "start_station_id",
            "started_at",
        )
    )


def _find_duplicate_candidates(trips: DataFrame, tolerance: int) -> DataFrame:
    """Return trips that share a start/end time bucket with another, as every match does."""
    bucket_width = 8 * (tolerance + 1)
    bucketed = trips.withColumn("cell", xxhash64(*_MATCH_KEYS))
    for time_col in ("start", "end"):
        buckets = expr(
            f"sequence(({time_col} - {tolerance}) DIV {bucket_width}, {time_col} DIV {bucket_width})"
        )
        exploded = bucketed.withColumn("step", explode(buckets))
        bucketed = exploded.withColumn("cell", xxhash64("cell", "step")).drop("step")
    shared_buckets = materialize(
        bucketed.groupBy("cell").count().where("count > 1"), "shared-cells"
    )
    return bucketed.join(shared_buckets, "cell", "left_semi").drop("cell").distinct()


def _build_match_tasks(
    blocks: DataFrame, tolerance: int, trips_per_block: int
) -> DataFrame:
    """Union each block with its lookback trips. Only rows with ``trips`` > 0 count as matches.

    A lookback larger than a block is hashed into shards (``share``), and the block is replicated
    to each shard as a separate task. This limits each task to roughly two blocks of rows.
    """
    lookback = materialize(_get_lookback_trips(blocks, tolerance), "lead-ins")
    shard_counts = lookback.groupBy("block").agg(
        expr(f"ceil(count(*) / {trips_per_block}) AS shares")
    )
    sharded_lookback = lookback.join(shard_counts, "block").withColumns(
        {"share": pmod(xxhash64("ride_id"), col("shares")), "is_own": lit(False)}
    )
    replicated_blocks = (
        blocks.join(shard_counts, "block", "left")
        .withColumn("share", expr("explode(sequence(0, coalesce(shares, 1) - 1))"))
        .withColumns({"trips": expr("IF(share = 0, 1, 0)"), "is_own": lit(True)})
    )
    return replicated_blocks.unionByName(sharded_lookback).drop("shares")


def _get_lookback_trips(blocks: DataFrame, tolerance: int) -> DataFrame:
    """Return, per block, earlier blocks' trips that start within the tolerance of its first trip.

    Trips from one block with identical match keys and times are aggregated into a single row.
    """
    block_starts = (
        blocks.groupBy(col("block").alias("later_block"))
        .agg(
            F.min(struct(*_MATCH_KEYS, col("start").alias("first_start"))).alias("head")
        )
        .select("later_block", "head.*")
    )
    # Start times within the tolerance of each other fall in the same or adjacent buckets.
    bucket_width = tolerance + 1
    buckets = expr(
        f"sequence((first_start - {tolerance}) DIV {bucket_width}, first_start DIV {bucket_width})"
    )
    block_starts = materialize(
        block_starts.withColumn("step", explode(buckets)), "block-heads"
    )
    join_keys = [*_MATCH_KEYS, "step"]
    return (
        blocks.withColumn("step", expr(f"start DIV {bucket_width}"))
        .join(block_starts, join_keys, "left_semi")
        .groupBy("block", *join_keys, "start", "end")
        .agg(row_count("trips"), F.min("ride_id").alias("ride_id"))
        .join(block_starts, join_keys)
        .where(f"block < later_block AND start >= first_start - {tolerance}")
        .select(
            col("later_block").alias("block"),
            *_MATCH_KEYS,
            "ride_id",
            "start",
            "end",
            "trips",
        )
    )


def _match_block(block: pd.DataFrame, tolerance: int) -> pd.DataFrame:
    block = block.sort_values([*_MATCH_KEYS, "start", "ride_id"], ignore_index=True)
    starts = _compute_rank_ranges(block["start"], tolerance)
    ends = _compute_rank_ranges(block["end"], tolerance)

    # A row's candidates run from index `earliest` up to, but not including, the row itself.
    group_offset = block.groupby(_MATCH_KEYS, sort=False).ngroup().to_numpy() * len(
        block
    )
    earliest = np.searchsorted(
        group_offset + starts.rank, group_offset + starts.near_from
    )
    rows = np.flatnonzero(
        block["is_own"].to_numpy() & (earliest < np.arange(len(block)))
    )
    tree = _MergeSortTree(ends.rank, block["trips"].to_numpy())
    match_counts = tree.count(
        earliest[rows], rows, ends.near_from[rows], ends.near_to[rows]
    )
    rows = rows[match_counts > 0]
    match_counts = match_counts[match_counts > 0]

    low, high = earliest[rows], rows
    while (high - low > 1).any():
        middle = (low + high) // 2
        in_first_half = (
            tree.count(low, middle, ends.near_from[rows], ends.near_to[rows]) > 0
        )
        low = np.where(in_first_half, low, middle)
        high = np.where(in_first_half, middle, high)

    return block.loc[rows, ["ride_id", "start_station_id", "start"]].assign(
        matches=match_counts,
        first_start=block["start"].to_numpy()[low],
        first_ride=block["ride_id"].to_numpy()[low],
    )


class _RankRanges(NamedTuple):
    """Each timestamp's dense rank and the half-open range of ranks within the tolerance of it."""

    rank: np.ndarray
    near_from: np.ndarray
    near_to: np.ndarray


def _compute_rank_ranges(times: pd.Series, tolerance: int) -> _RankRanges:
    times = times.to_numpy()
    unique_times, rank = np.unique(times, return_inverse=True)
    return _RankRanges(
        rank,
        np.searchsorted(unique_times, times - tolerance),
        np.searchsorted(unique_times - tolerance, times, side="right"),
    )


class _MergeSortTree:
    """Merge-sort tree that sums the weights within both an index range and a value range."""

    def __init__(self, values: np.ndarray, weights: np.ndarray) -> None:
        self._values, self._weights = values, weights
        self._levels: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def count(
        self, left: np.ndarray, right: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """For each query, sum the weights with index in [left, right) and value in [low, high)."""
        totals = np.zeros(len(left), dtype=np.int64)
        level = 0
        while (active := left < right).any():
            keys, prefix_sums = self._level(level)
            for bound, node in ((left, left), (right, right - 1)):
                mask = active & (bound % 2 == 1)
                offset = node[mask] * len(keys)
                totals[mask] += (
                    prefix_sums[np.searchsorted(keys, offset + high[mask])]
                    - prefix_sums[np.searchsorted(keys, offset + low[mask])]
                )
            left = (left + 1) // 2
            right = right // 2
            level = level + 1
        return totals

    def _level(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Return keys sorted by value within nodes of size 2 ** level, and weight prefix sums."""
        if level not in self._levels:
            size = len(self._values)
            keys = (np.arange(size) >> level) * size + self._values
            order = np.argsort(keys)
            self._levels[level] = keys[order], np.append(
                0, np.cumsum(self._weights[order])
            )
        return self._levels[level]
