"""Selection of the latest demand forecasts and evaluation of forecast accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    datediff,
    desc,
    desc_nulls_last,
    to_date,
    when,
    zeroifnull,
)

from spokeline.functions.measures import error_summary, row_count
from spokeline.functions.missing import any_null
from spokeline.operators.frames import keep_first_per_key
from spokeline.operators.stations import daily_demand
from spokeline.scratch import materialize

_FORECAST_KEYS = ["station_id", "forecast_date"]


def filter_valid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Keep forecasts with a non-null station, date and predicted demand."""
    return forecasts.dropna(subset=[*_FORECAST_KEYS, "predicted_demand"])


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest valid forecast for each station and date."""
    newest_first = [desc_nulls_last("created_at"), desc("forecast_id")]
    return keep_first_per_key(
        filter_valid_forecasts(forecasts), _FORECAST_KEYS, newest_first
    )


def forecast_accuracy(forecasts: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute error metrics and interval coverage by model version and lead time in days.

    A forecast is evaluated only if it was issued before its target date and that date is within
    the date range of the trips.
    """
    min_date, max_date = (
        trips.agg(to_date(agg_fn("started_at"))).scalar() for agg_fn in (F.min, F.max)
    )
    demand = daily_demand(trips).withColumnRenamed("demand_date", "forecast_date")
    actual = zeroifnull("demand")
    is_covered = when(
        ~any_null("confidence_lower", "confidence_upper"),
        actual.between(col("confidence_lower"), col("confidence_upper")),
    )
    return (
        filter_valid_forecasts(forecasts)
        .withColumn("lead_days", datediff("forecast_date", "created_at"))
        .filter(
            (col("lead_days") >= 1) & col("forecast_date").between(min_date, max_date)
        )
        .join(materialize(demand, "daily-demand"), _FORECAST_KEYS, "left")
        .groupBy("model_version", "lead_days")
        .agg(
            row_count("forecasts"),
            *error_summary(col("predicted_demand") - actual),
            avg(is_covered.cast("int")).alias("coverage"),
        )
    )
