"""Tracks the deliveries a job has processed so that its next run can skip them."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, zeroifnull

from spokeline import schemas
from spokeline.functions.times import time_literal
from spokeline.operators.frames import keep_first_per_key
from spokeline.sources.landing import LandingZone
from spokeline.sources.parquet_table import ParquetTable

log = logging.getLogger(__name__)


class ProcessedFileLog:
    """A table of file names, their modification times and the runs that processed them."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = schemas.build_schema(schemas.TRIP_FILES, written_in_run=schemas.INT)
        self._table = ParquetTable(spark, path, schema)

    def read(self) -> DataFrame:
        """Return the latest log entry for each file."""
        return keep_first_per_key(
            self._table.open().read(), ["file_name"], [desc("written_in_run")]
        )

    @contextmanager
    def changes(
        self, landing_zone: LandingZone, modified_before: datetime | None = None
    ) -> Iterator[list[str]]:
        """Yield the names of new and modified files, and mark them processed on success.

        Files modified at or after ``modified_before``, if given, are deferred to a later run.
        """
        listing_df = landing_zone.listing()
        processed_df = self.read()
        if modified_before:
            listing_df = listing_df.filter(
                col("modified_at") < time_literal(modified_before)
            )
        changed_df = listing_df.join(
            processed_df, ["file_name", "modified_at"], "left_anti"
        )
        file_names = sorted(
            row.file_name for row in changed_df.select("file_name").collect()
        )
        log.info("%d files are new or have changed", len(file_names))
        yield file_names
        if file_names:
            next_run = (
                self._table.read().agg(zeroifnull(F.max("written_in_run")) + 1).scalar()
            )
            self._table.append(changed_df.withColumn("written_in_run", next_run))
