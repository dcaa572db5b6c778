"""Features, training, batch scoring and monitoring of the trip duration model."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spokeline import schemas
from spokeline.jobs import scoring, training
from spokeline.jobs.dashboard import DashboardPipeline
from spokeline.ml.evaluation import feature_importance
from spokeline.operators import features, predictions
from spokeline.plans import sql_fragments as sql
from spokeline.plans.sandbox import (
    RUN_TIME,
    create_model_store,
    create_quarantine,
    load_saved_model,
    copy_table,
    copy_warehouse,
)
from spokeline.plans.warehouse import TRIPS_AFTER_FULL_LOAD_SQL
from spokeline.schemas import FEATURES
from spokeline.scratch import new_scratch_path
from spokeline.sources.dataset import read_table, read_tables, table_path
from spokeline.sources.parquet_table import ParquetTable, publish


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive duration, calendar and distance features for raw trips, as live scoring does."""
    enriched_trips = features.add_live_features(
        read_table(spark, data_dir, "raw_trips")
    )
    return enriched_trips.select(
        "ride_id", "started_at_ts", "ended_at_ts", "trip_duration_minutes", *FEATURES
    )


TRIP_FEATURES_SQL = f"""
WITH {sql.LIVE_FEATURES_CTE}
SELECT ride_id, started_at_ts, ended_at_ts, ride_duration AS trip_duration_minutes,
       hour_of_day, day_of_week, month, distance
FROM live"""


def build_processed_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the batch scoring feature table from warehouse trips, then write and return it."""
    rides = features.build_feature_table(read_table(spark, data_dir, "bike_trips"))
    return publish(rides, new_scratch_path(spark, "features"))


_FEATURE_COLUMNS_SQL = f"""ride_id, start_station_id, end_station_id,
    hour(started_at)::INT AS hour_of_day, dayofweek(started_at)::INT + 1 AS day_of_week,
    month(started_at)::INT AS month, {sql.DISTANCE} AS distance,
    trip_duration_minutes AS ride_duration"""

BUILD_PROCESSED_RIDES_SQL = f"SELECT {_FEATURE_COLUMNS_SQL} FROM bike_trips"


def standardize_ride_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ride's four features, both unscaled and scaled to unit standard deviation."""
    rides = read_table(spark, data_dir, "processed_rides")
    return training.standardize_features(rides, new_scratch_path(spark, "scaling"))


STANDARDIZE_RIDE_FEATURES_SQL = f"""
SELECT ride_id, hour_of_day, day_of_week, month, distance,
       {sql.repeat_template("coalesce(@ / nullif(stddev_samp(@) OVER (), 0), 0) AS scaled_@", FEATURES)}
FROM processed_rides WHERE {sql.HAS_FEATURES}"""


def process_and_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on raw trips, save it and return the reloaded model's predictions."""
    raw_trips = read_table(spark, data_dir, "raw_trips")
    features_path = new_scratch_path(spark, "features")
    return training.process_and_train(
        raw_trips, features_path, create_model_store(spark)
    )


def tune_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validation error for each forest size; refit and save the best model."""
    return training.tune(
        read_table(spark, data_dir, "processed_rides"), create_model_store(spark)
    )


def challenge_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare saved (champion) and retrained (challenger) predictions per ride; flag the winner."""
    rides = read_table(spark, data_dir, "processed_rides")
    return training.challenge(
        rides, table_path(data_dir, "duration_model"), create_model_store(spark)
    )


def score_rides_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full feature table into a new predictions table and return it."""
    table = ParquetTable(
        spark, new_scratch_path(spark, "predictions"), schemas.PREDICTIONS
    )
    rides = read_table(spark, data_dir, "processed_rides")
    scoring.score_rides(rides, load_saved_model(spark, data_dir), table)
    return table.read()


SCORE_RIDES_BATCH_SQL = f"""
WITH RECURSIVE {sql.scored_rides_cte("processed_rides")} SELECT {sql.PREDICTION_COLUMNS} FROM scored"""


def score_unscored_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append predictions for rides missing from the prediction log and return only the new rows."""
    rides = read_table(spark, data_dir, "processed_rides")
    prediction_log = copy_table(spark, data_dir, "ride_predictions")
    return scoring.score_new_rides(
        rides, load_saved_model(spark, data_dir), prediction_log
    )


SCORE_UNSCORED_RIDES_SQL = f"""
WITH RECURSIVE unscored AS (
    SELECT * FROM processed_rides
    ANTI JOIN (SELECT * FROM ride_predictions WHERE predicted_duration IS NOT NULL) USING (ride_id)
    WHERE ride_id IS NOT NULL AND {sql.HAS_FEATURES}
    QUALIFY row_number() OVER (
        PARTITION BY ride_id ORDER BY {", ".join(schemas.PROCESSED_RIDES.names)}) = 1),
{sql.scored_rides_cte("unscored")}
SELECT {sql.PREDICTION_COLUMNS} FROM scored"""


def compact_ride_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the prediction log to the latest prediction per ride, then write and return it."""
    latest = predictions.get_latest_predictions(
        read_table(spark, data_dir, "ride_predictions")
    )
    return publish(latest, new_scratch_path(spark, "latest-predictions"))


COMPACT_RIDE_PREDICTIONS_SQL = f"""
SELECT {sql.PREDICTION_COLUMNS}, processing_timestamp, count(*) OVER ride AS times_scored,
       max(predicted_duration) OVER ride - min(predicted_duration) OVER ride AS prediction_spread
FROM ride_predictions WHERE ride_id IS NOT NULL AND predicted_duration IS NOT NULL
WINDOW ride AS (PARTITION BY ride_id)
QUALIFY row_number() OVER (
    ride ORDER BY processing_timestamp DESC NULLS LAST, {sql.PREDICTION_COLUMNS}) = 1"""


def deliveries_to_dashboard(
    spark: SparkSession, data_dir: str, load_time: datetime = RUN_TIME
) -> DataFrame:
    """Clean, load and score all raw trips in one run and return the station dashboard."""
    pipeline = DashboardPipeline(
        copy_warehouse(spark, data_dir),
        copy_table(spark, data_dir, "ride_predictions"),
        load_saved_model(spark, data_dir),
        create_quarantine(spark),
        new_scratch_path(spark, "dashboard"),
    )
    return pipeline.run(read_table(spark, data_dir, "raw_trips"), load_time)


DELIVERIES_TO_DASHBOARD_SQL = f"""
WITH RECURSIVE loaded AS ({TRIPS_AFTER_FULL_LOAD_SQL}),
logged AS ({COMPACT_RIDE_PREDICTIONS_SQL}),
unscored AS (SELECT {_FEATURE_COLUMNS_SQL} FROM loaded ANTI JOIN logged USING (ride_id)),
{sql.scored_rides_cte("unscored")}
SELECT loaded.start_station_id, count(*) AS total_trips, count(*) - count(id) AS new_trips,
       count(scored.ride_id) AS newly_scored, count(predicted) AS predicted_trips,
       avg(trip_duration_minutes) AS actual_avg_duration, avg(predicted) AS predicted_avg_duration,
       avg(abs(predicted - trip_duration_minutes)) AS mean_absolute_error
FROM loaded LEFT JOIN (SELECT ride_id, id FROM bike_trips) USING (ride_id)
LEFT JOIN scored USING (ride_id)
LEFT JOIN (SELECT ride_id, predicted_duration AS predicted FROM logged
           UNION ALL SELECT ride_id, predicted_duration FROM scored) USING (ride_id)
GROUP BY 1"""


def daily_prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily prediction error metrics, with an alert flag for drops in accuracy."""
    return predictions.compute_daily_accuracy(
        read_table(spark, data_dir, "ride_predictions")
    )


DAILY_PREDICTION_ACCURACY_SQL = """
WITH days AS (
    SELECT processing_timestamp::DATE AS metric_date, count(*) AS total_predictions,
           avg(miss) AS mean_error, avg(abs(miss)) AS mean_absolute_error,
           sqrt(avg(miss * miss)) AS rmse, count(*) FILTER (abs(miss) <= 5) AS hits
    FROM (SELECT *, predicted_duration - ride_duration AS miss FROM ride_predictions)
    WHERE processing_timestamp IS NOT NULL GROUP BY 1)
SELECT * EXCLUDE (hits), hits / total_predictions AS accuracy_within_5_mins,
       sum(hits) OVER earlier / sum(total_predictions) OVER earlier AS baseline_accuracy,
       coalesce(4 * hits * sum(total_predictions) OVER earlier
                < 3 * total_predictions * sum(hits) OVER earlier, false) AS alert
FROM days WINDOW earlier AS (
    ORDER BY metric_date RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)"""


def prediction_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction error per trip segment, using warehouse durations as ground truth."""
    prediction_log, trips = read_tables(
        spark, data_dir, "ride_predictions", "bike_trips"
    )
    return predictions.compute_error_by_segment(prediction_log, trips)


PREDICTION_ERROR_BY_SEGMENT_SQL = """
SELECT member_casual, rideable_type,
       CASE WHEN minutes < 10 THEN 'short' WHEN minutes < 30 THEN 'medium' ELSE 'long' END
           AS length_band,
       count(*) AS predictions, count(DISTINCT ride_id) AS rides, avg(miss) AS mean_error,
       avg(abs(miss)) AS mean_absolute_error, avg((abs(miss) <= 5)::INT) AS accuracy_within_5_mins
FROM (SELECT t.*, trip_duration_minutes AS minutes,
             predicted_duration - trip_duration_minutes AS miss
      FROM ride_predictions JOIN bike_trips t USING (ride_id))
WHERE minutes > 0 AND miss IS NOT NULL GROUP BY 1, 2, 3"""


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize actual ride durations for each five-minute bucket of predicted duration."""
    return predictions.compute_calibration(
        read_table(spark, data_dir, "ride_predictions")
    )


PREDICTION_CALIBRATION_SQL = """
SELECT floor(predicted_duration / 5) * 5 AS band_start, count(*) AS predictions,
       avg(predicted_duration) AS mean_predicted, avg(ride_duration) AS mean_actual,
       quantile_cont(ride_duration, 0.1) AS p10_actual,
       quantile_cont(ride_duration, 0.9) AS p90_actual
FROM ride_predictions
WHERE predicted_duration IS NOT NULL AND ride_duration IS NOT NULL GROUP BY 1"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly feature drift (population stability index) against the feature table."""
    trips, rides = read_tables(spark, data_dir, "bike_trips", "processed_rides")
    return features.feature_drift(trips, rides)


_FEATURE_BINS_SQL = """unnest(['hour_of_day', 'day_of_week', 'distance']) AS feature,
    unnest([hour_of_day, day_of_week, IF(distance >= 10, 10, floor(distance))]) AS bin"""

FEATURE_DRIFT_SQL = f"""
WITH observed AS (
    SELECT month_start, feature, bin, count(*) AS n,
           sum(count(*)) OVER (PARTITION BY month_start, feature)::BIGINT AS trips
    FROM (SELECT date_trunc('month', started_at)::DATE AS month_start, {_FEATURE_BINS_SQL}
          FROM ({BUILD_PROCESSED_RIDES_SQL})
          JOIN (SELECT ride_id, started_at FROM bike_trips) USING (ride_id)
          WHERE started_at IS NOT NULL)
    GROUP BY 1, 2, 3),
usual AS (
    SELECT feature, bin, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share
    FROM (SELECT {_FEATURE_BINS_SQL} FROM processed_rides) GROUP BY 1, 2),
shares AS (
    SELECT month_start, feature, trips, bin,
           greatest(sum(a), 1e-4) AS a, greatest(sum(b), 1e-4) AS b
    FROM (SELECT month_start, feature, trips, bin, n / trips AS a, 0 AS b FROM observed
          UNION ALL
          SELECT month_start, feature, trips, bin, 0, share
          FROM (SELECT DISTINCT month_start, feature, trips FROM observed)
          JOIN usual USING (feature))
    GROUP BY 1, 2, 3, 4)
SELECT month_start, feature, trips, sum((a - b) * ln(a / b)) AS psi FROM shares GROUP BY 1, 2, 3"""


def duration_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in the saved model's error when each feature is replaced by its mean."""
    rides = read_table(spark, data_dir, "processed_rides")
    return feature_importance(rides, load_saved_model(spark, data_dir))


DURATION_FEATURE_IMPORTANCE_SQL = f"""
WITH RECURSIVE variants AS (
    SELECT withheld, ride_duration, {sql.repeat_template("IF(withheld = '@', mean_@, @) AS @", FEATURES)}
    FROM (SELECT *, unnest({["nothing", *FEATURES]}) AS withheld
          FROM (SELECT *, {sql.repeat_template("avg(@) OVER () AS mean_@", FEATURES)}
                FROM processed_rides WHERE {sql.HAS_FEATURES} AND ride_duration > 0))),
{sql.scored_rides_cte("variants")},
errors AS (
    SELECT withheld, count(*) AS rides, avg(abs(predicted_duration - ride_duration)) AS mae
    FROM scored GROUP BY withheld)
SELECT e.withheld AS feature, e.rides, base.mae AS base_mae, e.mae AS withheld_mae,
       e.mae / nullif(base.mae, 0) AS error_ratio
FROM errors e JOIN errors base ON base.withheld = 'nothing' AND e.withheld != 'nothing'"""
