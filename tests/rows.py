"""Builders for small test inputs. All rides, stations and names are synthetic."""

from __future__ import annotations

import csv
import os
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokeline import schemas

LOAD_TIME = datetime(2025, 3, 8, 2)


def raw_trip(ride_id: str | None = "r1", **changes) -> dict:
    """Build a valid raw trip, by default ten minutes and 3.33 km on Monday, 1 July 2024."""
    return {
        "ride_id": ride_id,
        "rideable_type": "classic_bike",
        "started_at": "2024-07-01 08:00:00",
        "ended_at": "2024-07-01 08:10:00",
        "start_station_name": "Alder Square",
        "start_station_id": "A",
        "end_station_name": "Birch Lane",
        "end_station_id": "B",
        "start_lat": 43.0,
        "start_lng": -36.0,
        "end_lat": 43.03,
        "end_lng": -36.0,
        "member_casual": "member",
        "source_file": "a.csv",
    } | changes


def stored_trip(
    trip_id: int,
    start: datetime = datetime(2024, 7, 1, 8),
    minutes: float = 10,
    **changes,
) -> dict:
    """Build a valid warehouse row with the given ID and the ride ID ``r<trip_id>``."""
    return raw_trip(f"r{trip_id}") | {
        "id": trip_id,
        "started_at": start,
        "ended_at": start + timedelta(minutes=minutes),
        "trip_duration_minutes": float(minutes),
        "hour": start.hour,
        "day_of_week": f"{start:%A}",
        "month": start.month,
        "year": start.year,
        "created_at": start + timedelta(days=1),
        "updated_at": start + timedelta(days=1),
        **changes,
    }


def ride(ride_id: str | None = "r1", **changes) -> dict:
    """Build a feature table row."""
    values = (ride_id, "A", "B", 8, 2, 7, 1.0, 10.0)
    return dict(zip(schemas.PROCESSED_RIDES.names, values)) | changes


def status_report(
    report_id: int, reported_at: datetime, bikes: int | None, docks: int = 5, **changes
) -> dict:
    """Build a status report of available bikes and docks for station A."""
    return (
        dict(
            zip(
                schemas.STATION_STATUS.names,
                (report_id, "A", reported_at, bikes, docks),
            )
        )
        | changes
    )


def small_forest() -> list[dict]:
    """Build three trees: one splits on distance then hour, one on month, one is a single leaf."""
    nodes = [
        (1, 1, 0, False, "distance", 2.0, 1.0, 2, 3, 0.0),
        (2, 1, 1, True, "leaf", 1.0, 0.0, 2, 2, 6.0),
        (3, 1, 1, False, "hour_of_day", 4.0, 2.0, 4, 5, 0.0),
        (4, 1, 2, True, "leaf", 1.0, 0.0, 4, 4, 15.0),
        (5, 1, 2, True, "leaf", 1.0, 0.0, 5, 5, 30.0),
        (10, 2, 0, False, "month", 3.0, 2.0, 12, 11, 0.0),
        (11, 2, 1, True, "leaf", 1.0, 0.0, 11, 11, 12.0),
        (12, 2, 1, True, "leaf", 1.0, 0.0, 12, 12, -3.0),
        (7, 3, 0, True, "leaf", 1.0, 0.0, 7, 7, 9.0),
    ]
    return [dict(zip(schemas.DURATION_MODEL.names, node)) for node in nodes]


def create_df(
    spark: SparkSession, schema: StructType, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from dictionaries. Missing keys become null, and timestamps are UTC."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {
            k: v.replace(tzinfo=None) if isinstance(v, datetime) else v
            for k, v in row.items()
        }
        for row in table.to_pylist()
    ]


def values(df: DataFrame, *columns: str) -> list:
    """Return sorted values for one column, or sorted tuples for several, with nulls last."""
    rows = [tuple(row.values()) for row in records(df.select(*columns))]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write a Parquet dataset. The model defaults to ``small_forest()``, other tables to empty."""
    tables = {"duration_model": small_forest()} | tables
    for name, schema in schemas.DATASET_TABLES.items():
        arrow_schema = to_arrow_schema(schema, timestamp_utc=False)
        table = pa.Table.from_pylist(tables.get(name, []), arrow_schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_csv(
    path: Path,
    trips: Iterable[dict],
    columns: Sequence[str] = schemas.TRIP_COLUMNS,
    modified: float | None = None,
) -> None:
    """Atomically write trips to a CSV file with a header row."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}.draft")
    with temp_path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, columns, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(trips)
    if modified:
        os.utime(temp_path, (modified, modified))
    temp_path.replace(path)


def data_files(folder: Path | str) -> set[Path]:
    """Recursively list the Parquet files in a directory."""
    return set(Path(folder).rglob("*.parquet"))
