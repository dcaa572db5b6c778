"""Stream-stream join of live predictions with trips later loaded into the warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit

from spokeline import schemas
from spokeline.functions.times import time_literal
from spokeline.schemas import BOOLEAN, DOUBLE, TEXT, TIMESTAMP
from spokeline.session import ROCKSDB_STATE_SETTINGS, using_settings
from spokeline.sources.parquet_table import ParquetTable
from spokeline.streaming.control import StreamingJob
from spokeline.streaming.event_time import (
    max_watermark_time,
    from_event_time,
    to_event_time,
)

_PREDICTION_KEYS = ["ride_id", "processing_timestamp"]
# Ticks are heartbeat rows that advance the watermark. Their join key is stored rather than added as
# a literal. Otherwise, for a heartbeat-only batch, Catalyst would infer a filter on that key and
# apply it to the other stream as well.
_TICKS = schemas.build_schema(key=TEXT, time=TIMESTAMP, is_row=BOOLEAN)
_OUTCOMES = schemas.build_schema(
    ride_id=TEXT,
    processing_timestamp=TIMESTAMP,
    matched=BOOLEAN,
    actual_duration=DOUBLE,
    loaded_at=TIMESTAMP,
)


class OutcomeMatcher:
    """Joins a prediction stream to a stream of loaded trips and writes the result as Parquet.

    A prediction matches the trip with the same ``ride_id`` loaded within the next ``wait_hours``.
    If both watermarks pass that join window without a match, it is emitted as unmatched. State
    therefore covers only the join window plus ``lateness``, the allowance for out-of-order data.

    Predictions for the same ride in the same batch share an outcome. They are aggregated into one
    row, which enters the join once both streams are ``lateness`` past its timestamp. Join state
    per ride is therefore bounded by time, regardless of the number of duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        wait_hours: int = 48,
        lateness: str = "1 hour",
    ) -> None:
        self.spark = spark
        self.wait_hours = wait_hours
        self.lateness = lateness
        self._output = f"{folder}/outcomes"
        self._ticks = ParquetTable(spark, f"{folder}/ticks", _TICKS).open()

    def start(
        self, job: StreamingJob, predictions: DataFrame, trips: DataFrame
    ) -> None:
        """Start the join query in ``job``, or resume it from the job's checkpoint."""
        distinct_predictions = (
            self._timed(predictions, "processing_timestamp", "predicted_at")
            .groupBy("key", "predicted_at")
            .agg(count("is_row").alias("rows"))
            .filter("rows > 0")
        )
        loaded_trips = self._timed(
            trips, "created_at", "loaded", "trip_duration_minutes"
        )
        join_condition = expr(
            "key = trip_key AND loaded >= predicted_at"
            f" AND loaded <= predicted_at + INTERVAL {self.wait_hours} HOURS"
        )
        outcomes = distinct_predictions.join(
            loaded_trips.withColumnRenamed("key", "trip_key"), join_condition, "left"
        ).select(
            expr("substring(key, 2) AS ride_id"),
            from_event_time(col("predicted_at")).alias("processing_timestamp"),
            isnotnull("trip_key").alias("matched"),
            col("trip_duration_minutes").alias("actual_duration"),
            from_event_time(col("loaded")).alias("loaded_at"),
        )
        writer = outcomes.writeStream.format("parquet").option("path", self._output)
        with using_settings(self.spark, ROCKSDB_STATE_SETTINGS):
            job.start("outcomes", writer)

    def advance(self, timestamp: datetime | None = None) -> None:
        """Emit a heartbeat that advances both streams to ``timestamp`` (default: end of stream).

        An idle stream does not advance its watermark, so the last predictions would otherwise
        remain pending.
        """
        heartbeat = {
            "key": lit(""),
            "time": time_literal(timestamp) if timestamp else max_watermark_time(),
        }
        self._ticks.append(self.spark.range(1, numPartitions=1).withColumns(heartbeat))

    def with_outcomes(
        self, prediction_log: DataFrame, has_ended: bool = False
    ) -> DataFrame:
        """Return each resolved prediction with its outcome and absolute error.

        If ``has_ended`` is true, all predictions count as resolved, and those without a match are
        marked as unmatched.
        """
        outcomes = self.spark.read.schema(_OUTCOMES).parquet(self._output)
        error = F.abs(col("predicted_duration") - col("actual_duration"))
        predictions = prediction_log.select(
            *_PREDICTION_KEYS, "predicted_duration"
        ).dropna(subset=_PREDICTION_KEYS)
        resolved = predictions.join(
            outcomes, _PREDICTION_KEYS, "left" if has_ended else "inner"
        )
        return resolved.fillna({"matched": False}).withColumn("absolute_error", error)

    def _timed(
        self, df: DataFrame, time_col: str, event_time_col: str, *value_cols: str
    ) -> DataFrame:
        """Union the stream with the heartbeats and apply a single watermark.

        A null join key would be filtered out before reaching the watermark, so heartbeats use an
        empty key. Data rows use ``ride_id`` with a one-character prefix to avoid colliding with it.
        """
        keyed_df = df.dropna(subset=["ride_id", time_col]).selectExpr(
            "concat('#', ride_id) AS key",
            f"{time_col} AS time",
            "true AS is_row",
            *value_cols,
        )
        return (
            keyed_df.unionByName(self._ticks.stream(), allowMissingColumns=True)
            .withColumn(event_time_col, to_event_time(col("time")))
            .drop("time")
            .withWatermark(event_time_col, self.lateness)
        )
