"""Cleaning job that writes one output per source file."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spokeline import schemas
from spokeline.functions.measures import row_count
from spokeline.operators.cleaning import clean_trips
from spokeline.parallel import run_concurrently
from spokeline.sources.files import FileSystem
from spokeline.sources.finished_files import ProcessedFileLog
from spokeline.sources.journal import ALL_ENTRIES, Journal
from spokeline.sources.landing import CsvLandingZone, LandingZone, write_csv_with_header
from spokeline.sources.parquet_table import ParquetTable, Partitioning
from spokeline.sources.quarantine import Quarantine

log = logging.getLogger(__name__)

_BY_FILE = Partitioning("cleaned", "source_file", separator="_")


class CleanedFolder:
    """A directory with one Parquet partition, ``cleaned_<name>``, per source file.

    Files processed by ``refresh`` are tracked in the sibling path ``<folder>.finished``.
    ``time_formats``, such as ``Y/m/d H:M``, are accepted in addition to the built-in formats.
    """

    def __init__(
        self, spark: SparkSession, folder: str, time_formats: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.time_formats = time_formats
        self.path = folder.rstrip("/")
        self.outputs = ParquetTable(spark, self.path, schemas.CLEANED_TRIPS, _BY_FILE)
        self.finished = ProcessedFileLog(spark, f"{self.path}.finished")

    def read(self, file_names: Collection[str] | None = None) -> DataFrame:
        """Read the cleaned trips for the given source files, or for all files by default."""
        return self.outputs.read(file_names)

    def write(
        self,
        raw_trips: DataFrame,
        file_names: Collection[str] = (),
        quarantine: Quarantine | None = None,
    ) -> int:
        """Clean raw trips, overwrite their source files' partitions, and return the row count.

        Every file in ``file_names`` gets a partition, even if all of its rows are rejected.
        Rejected rows are excluded from the count and written to ``quarantine``, if provided.
        """
        cleaned_trips = clean_trips(raw_trips, self.time_formats)
        rows_written, _ = run_concurrently(
            self.spark,
            lambda: self.outputs.replace_partitions(
                cleaned_trips, file_names, rebalance=False
            ),
            lambda: quarantine
            and quarantine.keep_rejected(raw_trips, file_names, self.time_formats),
        )
        for file_name in file_names:
            self.outputs.create_partition(file_name)
        log.info("Wrote %d cleaned trips to %s", rows_written, self.path)
        return rows_written

    def refresh(
        self,
        landing: LandingZone,
        quarantine: Quarantine | None = None,
        modified_before: datetime | None = None,
    ) -> list[str]:
        """Clean the files that are new or have changed since the last run; return their names.

        Files modified at or after ``modified_before``, if given, are deferred to a later run.
        """
        self.outputs.open()
        with self.finished.changes(landing, modified_before) as file_names:
            if file_names:
                self.write(landing.trips(file_names), file_names, quarantine)
        return file_names

    def inventory(self) -> DataFrame:
        """Return the processed files with their cleaned row counts and total trip minutes."""
        file_stats = (
            self.read()
            .groupBy(col("source_file").alias("file_name"))
            .agg(
                row_count("cleaned_rows"),
                F.sum("trip_duration_minutes").alias("total_minutes"),
            )
        )
        return self.finished.read().join(file_stats, "file_name", "left").fillna(0)

    def export_csv(self, folder: str) -> None:
        """Export the cleaned trips as CSV with headers, for tools that cannot read Parquet."""
        fs = FileSystem(self.spark)
        trips = self.read().withColumnRenamed("source_file", _BY_FILE.column)
        journal = Journal(fs, folder.rstrip("/"))
        journal.refuse_foreign()
        with journal.change() as transaction:
            write_csv_with_header(trips, transaction.staging, _BY_FILE.column)
            _BY_FILE.name_folders(fs, transaction.staging)
            transaction.outdated.add(ALL_ENTRIES)


def clean_folder(landing: CsvLandingZone, target: CleanedFolder) -> int:
    """Clean every CSV file in the landing zone and return the number of rows written."""
    file_names = landing.names()
    return target.write(
        landing.trips(file_names, target.time_formats), file_names, landing.quarantine
    )
