"""Streaming ingestion of trip files from the landing directory.

One query parses and cleans the files into a staging table in the job's state directory. A second
streams from that table, deduplicates rides against keyed state, and appends the new ones, so the
cost of a batch depends only on its own size. The warehouse is read only once, when a job starts
without state, to seed the state with existing ride IDs.
"""

from __future__ import annotations

import logging
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, isnull

from spokeline import schemas
from spokeline.operators.cleaning import clean_trips, has_oversized_text
from spokeline.operators.csv_records import parse_trip_files
from spokeline.operators.duplicates import PREFERENCE
from spokeline.parallel import run_concurrently
from spokeline.sources.landing import read_csv_text
from spokeline.sources.parquet_table import ParquetTable, by_month
from spokeline.sources.quarantine import Quarantine
from spokeline.sources.table import Table
from spokeline.streaming.control import StreamingJob
from spokeline.streaming.deduplication import start_deduplication_by_key

log = logging.getLogger(__name__)

_CANDIDATES = schemas.build_schema(schemas.CLEANED_TRIPS, is_stored=schemas.BOOLEAN)
_STORED_RIDES = "stored-rides"


def streamed_warehouse(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of cleaned trips written by streaming ingestion."""
    return ParquetTable(spark, path, schemas.CLEANED_TRIPS, by_month("started_at"))


def start_continuous_load(
    job: StreamingJob, new_files: DataFrame, warehouse: Table, quarantine: Quarantine
) -> None:
    """Parse, clean and load the CSV files listed in ``new_files``, quarantining invalid data."""
    candidates = ParquetTable(
        job.spark, f"{job.state_folder}/candidates", _CANDIDATES
    ).open()
    if not candidates.has_applied(_STORED_RIDES):
        existing_rides = (
            warehouse.open().read().selectExpr("ride_id", "true AS is_stored")
        )
        candidates.append(existing_rides, _STORED_RIDES)

    def load_batch(batch_df: DataFrame, batch_id: str) -> None:
        uris, file_names = batch_df.agg(
            collect_set("uri"), collect_set("source_file")
        ).first()
        parsed = parse_trip_files(
            read_csv_text(job.spark, [unquote(uri) for uri in uris])
        )
        cleaned = clean_trips(parsed.trips)
        valid_count, *_ = run_concurrently(
            job.spark,
            lambda: candidates.append(cleaned.filter(~has_oversized_text()), batch_id),
            lambda: quarantine.keep_unreadable(parsed, file_names),
            lambda: quarantine.keep_rejected(parsed.trips, file_names),
            lambda: quarantine.keep_too_long(cleaned, file_names),
        )
        log.info(
            "Found %d usable trips in %s", valid_count, ", ".join(sorted(file_names))
        )

    job.for_each_batch("load", new_files, load_batch)
    dedup_order = ["is_stored", "source_file", *PREFERENCE]
    rides = candidates.stream()
    is_new = isnull("is_stored")
    start_deduplication_by_key(
        job, "new_rides", rides, ["ride_id"], warehouse, dedup_order, is_new
    )
