"""Station demand, flow and availability forecasts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from spokeline.jobs import forecasting, maintenance
from spokeline.ml import hourly_flow
from spokeline.operators import forecasts
from spokeline.plans import sql_fragments as sql
from spokeline.plans.sandbox import RUN_TIME
from spokeline.scratch import new_scratch_path
from spokeline.sources.dataset import read_table, read_tables


def forecast_station_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast and save next week's daily departures, with intervals, per registered station."""
    trips, stations = read_tables(spark, data_dir, "bike_trips", "bike_stations")
    output_dir = new_scratch_path(spark, "demand")
    forecast_table = forecasting.issued_forecasts_table(
        spark, f"{output_dir}/forecasts"
    )
    return forecasting.forecast_next_week(
        trips, stations, forecast_table, f"{output_dir}/models"
    )


def backtest_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the demand model on the last three weeks and return forecasts with actuals."""
    trips, stations = read_tables(spark, data_dir, "bike_trips", "bike_stations")
    return forecasting.backtest(trips, stations, new_scratch_path(spark, "backtest"))


def forecast_hourly_station_flow(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return predicted and actual hourly flow per station on ``day`` (default: last trip date)."""
    trips, stations = read_tables(spark, data_dir, "bike_trips", "bike_stations")
    day = day or hourly_flow.last_start_date(trips) or RUN_TIME.date()
    return hourly_flow.forecast_hourly_flow(trips, stations, day)


def forecast_bike_availability(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Forecast hourly bike and dock availability on ``day`` (default: day after the last trip)."""
    trips, stations = read_tables(spark, data_dir, "bike_trips", "bike_stations")
    day = day or (hourly_flow.last_start_date(trips) or RUN_TIME.date()) + timedelta(
        days=1
    )
    return hourly_flow.forecast_availability(trips, stations, day)


def publish_current_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all issued forecasts into the dashboard's current forecasts table and return it."""
    issued_forecasts = read_table(spark, data_dir, "demand_forecasts")
    current_table = maintenance.current_forecasts_table(
        spark, new_scratch_path(spark, "current-forecasts")
    )
    maintenance.publish_forecasts(current_table, issued_forecasts)
    return current_table.read()


PUBLISH_CURRENT_FORECASTS_SQL = """
SELECT * FROM demand_forecasts
WHERE station_id IS NOT NULL AND forecast_date IS NOT NULL AND predicted_demand IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_id, forecast_date
    ORDER BY created_at DESC NULLS LAST, forecast_id DESC) = 1"""


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate issued forecasts against actual demand, by model version and lead time."""
    issued_forecasts, trips = read_tables(
        spark, data_dir, "demand_forecasts", "bike_trips"
    )
    return forecasts.forecast_accuracy(issued_forecasts, trips)


FORECAST_ACCURACY_SQL = f"""
WITH {sql.DAILY_DEMAND_CTE}, {sql.calendar("started_at")},
judged AS (
    SELECT f.*, (forecast_date - created_at::DATE)::INT AS lead_days, coalesce(trips, 0) AS actual,
           predicted_demand - actual AS miss
    FROM demand_forecasts f
    LEFT JOIN daily ON daily.station_id = f.station_id AND day = forecast_date
    WHERE f.station_id IS NOT NULL AND forecast_date IN (SELECT day FROM calendar))
SELECT model_version, lead_days, count(*) AS forecasts, avg(miss) AS mean_error,
       avg(abs(miss)) AS mean_absolute_error, sqrt(avg(miss * miss)) AS rmse,
       avg((actual BETWEEN confidence_lower AND confidence_upper)::INT)
           FILTER (confidence_lower + confidence_upper IS NOT NULL) AS coverage
FROM judged WHERE lead_days >= 1 AND miss IS NOT NULL GROUP BY 1, 2"""
