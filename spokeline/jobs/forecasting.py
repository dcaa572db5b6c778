"""Jobs that generate and backtest the weekly demand forecast."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit

from spokeline import schemas
from spokeline.functions.measures import error_summary, row_count
from spokeline.functions.times import time_literal
from spokeline.ml.demand import DemandHistory, DemandModel
from spokeline.operators.frames import create_empty_df
from spokeline.parallel import run_concurrently
from spokeline.schemas import BIGINT, DATE, DOUBLE, TEXT
from spokeline.sources.parquet_table import ParquetTable, Partitioning, publish

log = logging.getLogger(__name__)

BACKTEST_SCHEMA = schemas.build_schema(
    station_id=TEXT,
    forecast_date=DATE,
    cutoff_date=DATE,
    actual_demand=BIGINT,
    predicted_demand=DOUBLE,
    confidence_lower=DOUBLE,
    confidence_upper=DOUBLE,
)


def issued_forecasts_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of all issued forecasts, partitioned by model version."""
    by_version = Partitioning("version", "model_version")
    return ParquetTable(spark, path, schemas.DEMAND_FORECASTS, by_version)


def forecast_next_week(
    trips: DataFrame,
    stations: DataFrame,
    forecasts_table: ParquetTable,
    model_folder: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Forecast the seven days after the last trip, save the model, and write and return the rows.

    The model is versioned by its last training date, so a rerun overwrites its own forecasts.
    ``run_time`` defaults to midnight at the end of that date.
    """
    history = DemandHistory.of(trips)
    if history is None:
        log.warning("There are no trips to forecast from")
        return create_empty_df(trips.sparkSession, forecasts_table.schema)
    version = f"demand-{history.last_date}"
    model = DemandModel.fit(history.before(week=1))
    model.save(trips.sparkSession, f"{model_folder}/{version}")
    forecast_df = model.predict(history.grid(stations, week=1)).withColumns(
        {
            "forecast_id": concat_ws("/", lit(version), "forecast_date", "station_id"),
            "model_version": lit(version),
            "created_at": time_literal(
                run_time or history.last_date + timedelta(days=1)
            ),
        }
    )
    log.info(
        "Issued %d forecasts as %s",
        forecasts_table.replace_partitions(forecast_df, [version]),
        version,
    )
    return forecasts_table.read([version])


def backtest(
    trips: DataFrame, stations: DataFrame, folder: str, weeks: int = 3
) -> DataFrame:
    """Run a walk-forward backtest over the last ``weeks`` weeks; return forecasts and actuals.

    Results are written to ``<folder>/forecasts`` and per-cutoff metrics to ``<folder>/scores``.
    """
    history = DemandHistory.of(trips)
    if history is None:
        log.warning("There are no trips to test on")
        return create_empty_df(trips.sparkSession, BACKTEST_SCHEMA)

    def forecast_week(week: int) -> DataFrame:
        forecast_df = DemandModel.fit(history.before(week)).predict(
            history.grid(stations, week)
        )
        cutoff = history.last_date + timedelta(weeks=week - 1)
        result_df = forecast_df.withColumns(
            {"cutoff_date": lit(cutoff), "actual_demand": col("demand")}
        )
        return result_df.select(*BACKTEST_SCHEMA.names)

    tasks = (partial(forecast_week, week) for week in range(1 - weeks, 1))
    forecasts = reduce(DataFrame.union, run_concurrently(trips.sparkSession, *tasks))
    backtest_df = publish(forecasts, f"{folder}/forecasts")
    scores = backtest_df.groupBy("cutoff_date").agg(
        row_count("forecasts"),
        *error_summary(col("predicted_demand") - col("actual_demand")),
        expr(
            "avg(int(actual_demand BETWEEN confidence_lower AND confidence_upper)) AS coverage"
        ),
    )
    publish(scores, f"{folder}/scores")
    return backtest_df
