"""Streaming alerts for stations that stay empty or full.

Each micro-batch of reports is combined with a few carryover rows per station that summarize its
open episode, then sessionized into episodes by the batch operator. The cost of a batch therefore
depends only on its size and the number of stations, and work stays distributed across tasks even
when reports are skewed toward one station.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, desc, lit

from spokeline import schemas
from spokeline.operators.availability import episodes, readings, stock_state
from spokeline.operators.frames import WriteMetrics, keep_first_per_key
from spokeline.schemas import BIGINT, TEXT, TIMESTAMP
from spokeline.scratch import materialize
from spokeline.sources.layers import LayeredTable
from spokeline.sources.parquet_table import ParquetTable
from spokeline.streaming.control import StreamingJob

log = logging.getLogger(__name__)

ALERT_MINUTES = 30

ALERTS = schemas.build_schema(
    station_id=TEXT,
    began_at=TIMESTAMP,
    state=TEXT,
    alerted_at=TIMESTAMP,
    cleared_at=TIMESTAMP,
    readings=BIGINT,
)
# Per station: the latest reading, which has a report_id, plus one or two rows summarizing the
# episode before it.
_CARRYOVER_SCHEMA = schemas.build_schema(
    station_id=TEXT,
    reported_at=TIMESTAMP,
    state=TEXT,
    readings=BIGINT,
    report_id=BIGINT,
)
_REPORT_KEYS = ["station_id", "reported_at"]


class StockoutAlerts:
    """Raises and stores an alert when a station has been empty or full for ``minutes``.

    Each station's reports must arrive in timestamp order; late reports are dropped and their count
    is logged. The latest reading can still be superseded by a later report with the same timestamp,
    so an episode is only finalized once two readings follow it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, minutes: float = ALERT_MINUTES
    ) -> None:
        self.minutes = minutes
        self._filed = ParquetTable(spark, f"{folder}/filed", ALERTS)
        self._carried = LayeredTable(spark, f"{folder}/carried", _CARRYOVER_SCHEMA)

    def start(self, job: StreamingJob, status_reports: DataFrame) -> None:
        """Start or resume processing a stream of status reports."""
        self._filed.open()
        job.for_each_batch("stockouts", status_reports, self._take)

    def read(self) -> DataFrame:
        """Return all alerts as of the latest batch. Open alerts have a null ``cleared_at``."""
        provisional_alerts = _select_alerts(
            episodes(self._carried.read(), self.minutes)
        )
        # Finalized alerts are written before the carryover, so an episode can briefly be in both.
        alerts = self._filed.read().withColumn("is_filed", lit(True))
        alerts = alerts.unionByName(provisional_alerts, allowMissingColumns=True)
        return keep_first_per_key(alerts, ALERTS.names[:2], [desc("is_filed")]).drop(
            "is_filed"
        )

    def _take(self, batch_df: DataFrame, batch_id: str) -> None:
        if self._carried.has_applied(batch_id):
            return
        states = self._with_carried(batch_df)
        latest = keep_first_per_key(states, ["station_id"], [desc("reported_at")])
        latest = materialize(latest, "latest-readings")
        episodes_df = episodes(
            states.join(latest, _REPORT_KEYS, "left_anti"), self.minutes
        )
        episodes_df = materialize(episodes_df, "episodes")
        finalized_count = self._filed.append(
            _select_alerts(episodes_df.filter("cleared_at IS NOT NULL")), batch_id
        )

        unpivot_expr = (
            "stack(2, began_at, readings, alerted_at, 0L) AS (reported_at, readings)"
        )
        open_episodes = episodes_df.filter("cleared_at IS NULL").selectExpr(
            "station_id", "state", unpivot_expr
        )
        carryover = latest.unionByName(open_episodes.dropna(), allowMissingColumns=True)
        self._carried.replace(carryover, batch_id)
        log.info("Filed %d cleared alerts", finalized_count)

    def _with_carried(self, batch_df: DataFrame) -> DataFrame:
        carryover = self._carried.read()
        high_water_marks = carryover.dropna().selectExpr(
            "station_id", "reported_at AS reached"
        )
        new_readings = readings(batch_df).withColumns(
            {"state": stock_state(), "readings": lit(1)}
        )
        combined = new_readings.join(
            high_water_marks, "station_id", "left"
        ).unionByName(carryover, True)
        is_late = coalesce(col("reported_at") < col("reached"), lit(False))
        deduplicated = keep_first_per_key(
            combined.select(*_CARRYOVER_SCHEMA.names, is_late.alias("is_late")),
            [*_REPORT_KEYS, "is_late"],
            [desc("report_id"), desc("readings")],
        )
        metrics = WriteMetrics(late=count_if("is_late"))
        states = materialize(metrics.watch(deduplicated), "readings")
        if metrics["late"]:
            log.warning("Ignored %d readings that came out of order", metrics["late"])
        return states.filter("NOT is_late").drop("is_late")


def _select_alerts(episodes_df: DataFrame) -> DataFrame:
    return episodes_df.filter("state != 'normal' AND alerted_at IS NOT NULL").select(
        *ALERTS.names
    )
