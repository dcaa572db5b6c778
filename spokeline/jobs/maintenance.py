"""Backfills, upserts and incremental refreshes that rewrite as little data as possible."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, try_divide, when

from spokeline import schemas
from spokeline.functions.missing import any_null
from spokeline.operators.cleaning import derived_columns
from spokeline.operators.forecasts import get_latest_forecasts
from spokeline.operators.register import merge_station_updates
from spokeline.operators.stations import aggregate_station_day_totals
from spokeline.schemas import BIGINT, DATE, DOUBLE, TEXT
from spokeline.scratch import materialize
from spokeline.sources.parquet_table import ParquetTable, by_month
from spokeline.sources.quarantine import Quarantine

log = logging.getLogger(__name__)

STATION_DAY_SUMMARY_SCHEMA = schemas.build_schema(
    start_station_id=TEXT,
    trip_date=DATE,
    trips=BIGINT,
    member_trips=BIGINT,
    casual_trips=BIGINT,
    timed_trips=BIGINT,
    total_minutes=DOUBLE,
    max_duration=DOUBLE,
    loads=BIGINT,
    last_load=TEXT,
)


def backfill_month(warehouse: ParquetTable, month: date, quarantine: Quarantine) -> int:
    """Recompute one month's derived columns and quarantine its invalid rows.

    Returns the number of rows remaining in the partition. Other partitions are not read.
    """
    partition = f"{month:%Y-%m}"
    reason = when(any_null("ended_at", *schemas.ROUTE_COLUMNS), "missing_value").when(
        col("ended_at") <= col("started_at"), "non_positive_duration"
    )
    flagged_df = warehouse.open().read([partition]).withColumn("reason", reason)
    quarantined_count = quarantine.keep_deleted(flagged_df.filter("reason IS NOT NULL"))
    valid_df = flagged_df.filter("reason IS NULL").withColumns(derived_columns())
    valid_count = warehouse.replace_partitions(valid_df, [partition], rebalance=False)
    log.info(
        "Repaired %d rows of %s and quarantined %d",
        valid_count,
        partition,
        quarantined_count,
    )
    return valid_count


def upsert_station_registry(
    registry: ParquetTable, raw_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Insert new stations and update changed names. Returns the registry with each ``action``."""
    merged_df = materialize(
        merge_station_updates(registry.open().read(), raw_df, run_time), "register"
    )
    registry.replace(merged_df)
    return merged_df


class StationDaySummary:
    """Dashboard table of trips per start station and day, refreshed incrementally on each load."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = ParquetTable(
            spark, path, STATION_DAY_SUMMARY_SCHEMA, by_month("trip_date")
        )

    def refresh(self, new_trips: DataFrame, load_id: str) -> None:
        """Merge new or late-arriving trips, reading and rewriting only the affected partitions."""
        totals = aggregate_station_day_totals(new_trips).withColumns(
            {"loads": lit(1), "new_load": lit(load_id)}
        )
        sum_columns = [
            "trips",
            "member_trips",
            "casual_trips",
            "timed_trips",
            "total_minutes",
            "loads",
        ]
        merge_totals(
            self.table,
            totals,
            ["start_station_id", "trip_date"],
            [
                *(f"sum({name}) AS {name}" for name in sum_columns),
                "max(max_duration) AS max_duration",
                "coalesce(max(new_load), max(last_load)) AS last_load",
            ],
            load_id,
        )

    def report(self, load_id: str) -> DataFrame:
        """Return the summary with the ``action`` the latest load, ``load_id``, took on each row."""
        action = (
            when(col("last_load") != load_id, "unchanged")
            .when(col("loads") > 1, "updated")
            .otherwise("inserted")
        )
        return self.table.read().select(
            "start_station_id",
            "trip_date",
            "trips",
            "member_trips",
            "casual_trips",
            try_divide("total_minutes", "timed_trips").alias("avg_duration"),
            "max_duration",
            action.alias("action"),
        )


def merge_totals(
    table: ParquetTable,
    totals: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[str],
    change_id: str,
) -> None:
    """Merge totals into the table using the SQL in ``agg_exprs``. Idempotent per ``change_id``."""
    if table.open().has_applied(change_id):
        return
    totals = materialize(totals, "new-totals")
    combined_df = table.read(table.partitions_of(totals)).unionByName(
        totals, allowMissingColumns=True
    )
    table.replace_partitions(
        combined_df.groupBy(*keys).agg(*map(expr, agg_exprs)), change_id=change_id
    )


def current_forecasts_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the dashboard table with one forecast per station and day."""
    return ParquetTable(
        spark, path, schemas.DEMAND_FORECASTS, by_month("forecast_date")
    )


def publish_forecasts(table: ParquetTable, forecasts: DataFrame) -> None:
    """Upsert forecasts, keeping the latest per station and day regardless of arrival order."""
    updates_df = materialize(get_latest_forecasts(forecasts), "new-forecasts")
    partitions = table.open().partitions_of(updates_df)
    table.replace_partitions(
        get_latest_forecasts(table.read(partitions).unionByName(updates_df))
    )
