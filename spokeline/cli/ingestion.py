"""Commands for ingesting source files and maintaining the warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from spokeline import schemas
from spokeline.cli.arguments import CheckFailed, open_quarantine, open_warehouse
from spokeline.jobs import loading, maintenance
from spokeline.jobs.cleaning import CleanedFolder, clean_folder
from spokeline.operators.load_checks import summarize_load
from spokeline.operators.quality import MIN_CLEAN_PERCENT, evaluate_quality_gate
from spokeline.sources.finished_files import ProcessedFileLog
from spokeline.sources.landing import CsvLandingZone
from spokeline.sources.parquet_table import ParquetTable, publish
from spokeline.sources.warehouse import parquet_warehouse, register_warehouse


def check_quality(
    spark: SparkSession,
    landing: str,
    output: str,
    quarantine: str | None = None,
    min_clean_percent: float = MIN_CLEAN_PERCENT,
) -> None:
    """Write a data quality report for the source files, and fail if any file does not pass."""
    source = CsvLandingZone(spark, landing, open_quarantine(spark, quarantine, output))
    report = publish(evaluate_quality_gate(source.trips(), min_clean_percent), output)
    rejected_files = source.quarantine.refused_files.read(source.names()).select(
        "source_file"
    )
    failed_files = (
        report.filter("NOT passed")
        .select("source_file")
        .union(rejected_files)
        .distinct()
    )
    if count := failed_files.count():
        raise CheckFailed(
            f"{count} files were refused or have failed the checks; see {output}"
        )


def clean(
    spark: SparkSession,
    landing: str,
    cleaned: str,
    quarantine: str | None = None,
    only_changed: bool = False,
    strict_header: bool = False,
    multi_line: bool = False,
    time_formats: Sequence[str] = (),
    csv_copy: str | None = None,
) -> None:
    """Clean each source CSV file and write the result to cleaned_<name>."""
    quarantine_store = open_quarantine(spark, quarantine, cleaned)
    source = CsvLandingZone(
        spark,
        landing,
        quarantine_store,
        by_header=not strict_header,
        multi_line=multi_line,
    )
    cleaned_folder = CleanedFolder(spark, cleaned, time_formats)
    if only_changed:
        cleaned_folder.refresh(source, source.quarantine)
    else:
        clean_folder(source, cleaned_folder)
    if csv_copy:
        cleaned_folder.export_csv(csv_copy)


def load_newest(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    quarantine: str | None = None,
    load_time: datetime | None = None,
) -> None:
    """Load the most recently modified CSV file atomically."""
    source = CsvLandingZone(
        spark, landing, open_quarantine(spark, quarantine, warehouse)
    )
    table = open_warehouse(spark, warehouse)
    report = loading.load_newest_file(source, table, load_time or datetime.now(UTC))
    if report.refused_for:
        raise CheckFailed(
            f"The newest file was refused for its {', '.join(report.refused_for)}"
        )


def ingest(
    spark: SparkSession,
    landing: str,
    cleaned: str,
    warehouse: str,
    quarantine: str | None = None,
    load_time: datetime | None = None,
    only_changed: bool = False,
    multi_line: bool = False,
    time_formats: Sequence[str] = (),
) -> None:
    """Run the nightly ingest: clean, deduplicate, load, and print the daily load summary."""
    quarantine_store = open_quarantine(spark, quarantine, cleaned)
    source = CsvLandingZone(spark, landing, quarantine_store, multi_line=multi_line)
    cleaned_folder = CleanedFolder(spark, cleaned, time_formats)
    load_log = ProcessedFileLog(spark, f"{cleaned_folder.path}.loaded")
    with (
        load_log.changes(source) if only_changed else nullcontext(source.names())
    ) as file_names:
        summary = loading.run_daily_ingest(
            source.trips(file_names),
            cleaned_folder,
            open_warehouse(spark, warehouse),
            source.quarantine,
            load_time or datetime.now(UTC),
            file_names,
        )
    summary.show()


def merge(
    spark: SparkSession,
    cleaned: str,
    warehouse_folder: str,
    quarantine: str | None = None,
    load_time: datetime | None = None,
) -> None:
    """Upsert new and corrected rides from the cleaned outputs into the warehouse."""
    actions = loading.merge_corrections(
        CleanedFolder(spark, cleaned).read(),
        parquet_warehouse(spark, warehouse_folder),
        open_quarantine(spark, quarantine, warehouse_folder),
        load_time or datetime.now(UTC),
    )
    actions.groupBy("action").count().orderBy("action").show()


def validate(
    spark: SparkSession, warehouse: str, load_date: date | None = None
) -> None:
    """Print a daily load's trip count, station count and mean duration, and fail if it is empty."""
    trips = open_warehouse(spark, warehouse).read()
    summary = summarize_load(trips, load_date or datetime.now(UTC).date()).first()
    for name, value in summary.asDict().items():
        print(f"{name}: {value}")
    if not summary.total_trips:
        raise CheckFailed(f"No trips were loaded on {summary.load_date}")


def register_table(
    spark: SparkSession, warehouse_folder: str, name: str = "bike_trips"
) -> None:
    """Register the warehouse in the Spark catalog, or add its new monthly partitions."""
    register_warehouse(parquet_warehouse(spark, warehouse_folder), name)


def backfill(
    spark: SparkSession,
    warehouse_folder: str,
    month: date,
    quarantine: str | None = None,
) -> None:
    """Recompute one month's derived columns and quarantine its invalid rows."""
    warehouse = parquet_warehouse(spark, warehouse_folder)
    maintenance.backfill_month(
        warehouse, month, open_quarantine(spark, quarantine, warehouse_folder)
    )


def update_stations(
    spark: SparkSession,
    landing: str,
    stations: str,
    quarantine: str | None = None,
    load_time: datetime | None = None,
) -> None:
    """Upsert new and renamed stations from the raw trips into the station registry."""
    raw_trips = CsvLandingZone(
        spark, landing, open_quarantine(spark, quarantine, stations)
    ).trips()
    registry = ParquetTable(spark, stations, schemas.BIKE_STATIONS)
    actions = maintenance.upsert_station_registry(
        registry, raw_trips, load_time or datetime.now(UTC)
    )
    actions.groupBy("action").count().orderBy("action").show()
