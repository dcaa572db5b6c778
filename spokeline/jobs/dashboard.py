"""End-to-end pipeline from raw trips to the station dashboard."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spokeline import schemas
from spokeline.jobs.cleaning import CleanedFolder
from spokeline.jobs.loading import highest_id, load_new_trips
from spokeline.jobs.scoring import predict_unscored
from spokeline.ml.duration import DurationModel
from spokeline.operators.features import build_feature_table
from spokeline.operators.load_checks import find_unloaded_rides
from spokeline.operators.predictions import build_station_dashboard
from spokeline.sources.files import FileSystem
from spokeline.sources.parquet_table import ParquetTable, publish
from spokeline.sources.quarantine import Quarantine
from spokeline.sources.table import Table

log = logging.getLogger(__name__)


class LoadValidationError(Exception):
    """Raised when a delivered ride is missing or duplicated in the warehouse after a load."""


@dataclass(frozen=True)
class DashboardPipeline:
    """Cleans, loads, validates, scores and publishes trips, storing its tables under ``folder``.

    A run is identified by its load time. It checkpoints the warehouse's initial high-water mark and
    its scores under ``runs``, so a retry skips completed work and matches an uninterrupted run.
    """

    warehouse: Table
    predictions: Table
    model: DurationModel
    quarantine: Quarantine
    folder: str

    def run(
        self,
        raw_df: DataFrame,
        load_time: datetime,
        file_names: Collection[str] | None = None,
    ) -> DataFrame:
        """Run all stages and return the dashboard. ``file_names`` are the sources of ``raw_df``."""
        run_id = f"{load_time:%Y%m%dT%H%M%S%f}"
        try:
            last_id = highest_id(self.warehouse.open().read())
            is_new = col("id") > self._last_id_before(run_id, last_id)
            trips = self._load(raw_df, load_time, file_names, last_id)
            rides = publish(build_feature_table(trips), f"{self.folder}/features")
            logged_scores, new_scores = self._score(rides, run_id)
            stations = build_station_dashboard(
                trips.withColumn("is_new", is_new), logged_scores, new_scores
            )
            dashboard = publish(stations, f"{self.folder}/dashboard")
        except Exception:
            log.error(
                "The run with the load time %s failed; it is safe to retry it",
                load_time,
            )
            raise
        log.info("The run with the load time %s is complete", load_time)
        return dashboard

    def _last_id_before(self, run_id: str, last_id: int) -> int:
        """Checkpoint ``last_id`` on the run's first attempt and return the checkpointed value."""
        fs = FileSystem(self.quarantine.spark)
        checkpoint_path = f"{self.folder}/runs/{run_id}/last_id"
        if not fs.exists(checkpoint_path):
            fs.write_text(checkpoint_path, str(last_id))
        return int(fs.read_text(checkpoint_path))

    def _load(
        self,
        raw_df: DataFrame,
        load_time: datetime,
        file_names: Collection[str] | None,
        last_id: int,
    ) -> DataFrame:
        cleaned_folder = CleanedFolder(raw_df.sparkSession, f"{self.folder}/cleaned")
        cleaned_folder.write(raw_df, file_names or (), self.quarantine)
        cleaned_df = cleaned_folder.read(file_names)
        load_new_trips(
            cleaned_df,
            self.warehouse,
            self.quarantine,
            load_time,
            file_names or (),
            last_id,
        )
        trips = self.warehouse.read()
        if mismatch_count := find_unloaded_rides(cleaned_df, trips).count():
            raise LoadValidationError(
                f"{mismatch_count} delivered rides are not in the warehouse exactly once."
            )
        return trips

    def _score(self, rides: DataFrame, run_id: str) -> tuple[DataFrame, DataFrame]:
        """Score rides that have no prediction; return the logged predictions and the new scores."""
        path = f"{self.folder}/runs/{run_id}/scores"
        scores_table = ParquetTable(rides.sparkSession, path, schemas.PREDICTIONS)
        logged_scores = self.predictions.open().read()
        is_retry = scores_table.has_applied(run_id)
        scores_table.append(predict_unscored(rides, self.model, logged_scores), run_id)
        new_scores = scores_table.read()
        log.info(
            "Scored %d rides",
            self.predictions.append(new_scores, f"dashboard-{run_id}"),
        )
        # Re-read on retry: other jobs may have logged conflicting predictions in the meantime.
        return (self.predictions.read() if is_retry else logged_scores), new_scores
