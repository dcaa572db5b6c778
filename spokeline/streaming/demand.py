"""Streaming aggregations of departures and arrivals."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, window
from pyspark.sql.streaming import StreamingQuery

from spokeline import schemas
from spokeline.functions.measures import row_count
from spokeline.functions.times import parse_year_first_time
from spokeline.operators.cleaning import clean_trips
from spokeline.operators.frames import with_columns_once
from spokeline.operators.stations import (
    flow_counts,
    count_sliding_window_departures,
    station_events,
)
from spokeline.schemas import BIGINT, TEXT, TIMESTAMP
from spokeline.sources.layers import AggregateTable
from spokeline.sources.parquet_table import ParquetTable
from spokeline.streaming.control import StreamingJob
from spokeline.streaming.deduplication import start_deduplication_by_key
from spokeline.streaming.event_time import from_event_time, to_event_time
from spokeline.streaming.views import publish_view

log = logging.getLogger(__name__)

BALANCE_VIEW = "station_balance"
WATERMARK_DELAY = "24 hours"

WINDOW = schemas.build_schema(window_start=TIMESTAMP, window_end=TIMESTAMP)
CLOSED_HOURS = schemas.build_schema(WINDOW, trips=BIGINT)
STATION_DEMAND = schemas.build_schema(
    schemas.build_schema(start_station_id=TEXT),
    WINDOW,
    departures=BIGINT,
    member_trips=BIGINT,
)
_DISTINCT_TRIPS = schemas.build_schema(
    **{name: schemas.PARSED_TRIP[name].dataType for name in schemas.REQUIRED_COLUMNS}
)


def demand_table(spark: SparkSession, path: str) -> AggregateTable:
    """Return the table of departure counts per station and sliding window."""
    return AggregateTable(
        spark, path, STATION_DEMAND, ["start_station_id", *WINDOW.names]
    )


def start_station_demand(
    job: StreamingJob,
    raw_trips: DataFrame,
    demand: AggregateTable,
    window_duration: str = "60 minutes",
    slide_duration: str = "15 minutes",
) -> None:
    """Start counting departures per station and sliding window, accepting arbitrarily late trips.

    Windows are never finalized, so counts are stored in the table rather than in streaming state.
    Each micro-batch is applied exactly once.
    """

    def aggregate_batch(batch_df: DataFrame, batch_id: str) -> None:
        demand.add(
            count_sliding_window_departures(batch_df, window_duration, slide_duration),
            batch_id,
        )

    departures = clean_trips(raw_trips).select(
        "start_station_id", "started_at", "member_casual"
    )
    job.for_each_batch("station_demand", departures, aggregate_batch)


class LateDataListener:
    """Tracks the late data dropped by a query's watermark.

    Spark counts dropped rows after partial aggregation, so each one represents a task's late trips
    for one hour, not a single trip. The count is 0 if and only if no trip was dropped.
    """

    def __init__(self, query: StreamingQuery) -> None:
        self._query = query
        self._dropped: dict[int, int] = {}

    def report(self) -> int:
        """Log drop counts for batches since the last call and return the cumulative total."""
        for progress in self._query.recentProgress:
            dropped = sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            )
            if dropped and progress.batchId not in self._dropped:
                self._dropped[progress.batchId] = dropped
                log.warning(
                    "Batch %d dropped %d groups of late trips",
                    progress.batchId,
                    dropped,
                )
        return sum(self._dropped.values())


def start_hourly_trip_counts(
    job: StreamingJob,
    raw_trips: DataFrame,
    output_dir: str,
    lateness: str = WATERMARK_DELAY,
) -> LateDataListener:
    """Append each hourly window's trip count once event time is ``lateness`` past its end.

    Finalized windows are evicted, so state holds only the open windows.
    """
    event_time = to_event_time(parse_year_first_time(col("started_at")))
    hourly_counts = (
        with_columns_once(raw_trips, {"event_time": event_time})
        .dropna(subset="event_time")
        .withWatermark("event_time", lateness)
        .groupBy(window("event_time", "1 hour"))
        .agg(row_count("trips"))
        .select(
            from_event_time(col("window.start")).alias("window_start"),
            from_event_time(col("window.end")).alias("window_end"),
            "trips",
        )
    )
    writer = (
        hourly_counts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_dir)
    )
    return LateDataListener(job.start("closed_hours", writer))


def start_station_balance(
    job: StreamingJob, raw_trips: DataFrame, stations: DataFrame
) -> None:
    """Maintain the ``station_balance`` view of departures and arrivals per station.

    One query deduplicates the trips, and a second aggregates the result.
    """
    trips = ParquetTable(job.spark, f"{job.state_folder}/trips", _DISTINCT_TRIPS)
    dedup_keys = _DISTINCT_TRIPS.names
    start_deduplication_by_key(
        job,
        "distinct_trips",
        clean_trips(raw_trips).select(*dedup_keys),
        dedup_keys,
        trips,
    )

    station_lookup = stations.select("station_id", "station_name", "capacity")
    totals = (
        station_events(trips.stream())
        .groupBy("station_id")
        .agg(
            *flow_counts(),
            expr("max(IF(change < 0, at, NULL)) AS last_departure"),
            expr("max(IF(change > 0, at, NULL)) AS last_arrival"),
        )
    )
    balances = totals.join(station_lookup, "station_id", "left")
    publish_view(
        job, BALANCE_VIEW, balances.select(*station_lookup.columns, *totals.columns[1:])
    )
