"""Aggregations of duration predictions. The first two also support streaming DataFrames."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    floor,
    isnull,
    lit,
    row_number,
    struct,
    to_date,
    unix_date,
    unix_micros,
    when,
    window,
    zeroifnull,
)

from spokeline import schemas
from spokeline.functions.measures import (
    RIDER_TYPES,
    accuracy,
    error_summary,
    is_accurate,
    mean_absolute_error,
    prediction_error,
    rider_trips,
    row_count,
)
from spokeline.operators.frames import ascending, ascending_struct
from spokeline.operators.quantiles import compute_exact_quantiles

METRIC_WINDOW = "5 minutes"

# Exclusive upper bounds of the short and medium duration bands; all other trips are long.
DURATION_BAND_MINUTES = (10, 30)


def station_totals(predictions: DataFrame) -> DataFrame:
    """Aggregate trips, actual and predicted duration and rider types by start station id and name."""
    return predictions.groupBy("start_station_id", "start_station_name").agg(
        row_count("total_trips"),
        avg("ride_duration").alias("actual_avg_duration"),
        avg("predicted_duration").alias("predicted_avg_duration"),
        *map(rider_trips, RIDER_TYPES),
        F.max("processing_timestamp").alias("last_update"),
    )


def window_metrics(
    predictions: DataFrame,
    time: str = "processing_timestamp",
    length: str = METRIC_WINDOW,
) -> DataFrame:
    """Compute mean absolute error, prediction count and accuracy per tumbling window."""
    error = prediction_error()
    return (
        predictions.groupBy(window(time, length))
        .agg(
            mean_absolute_error(error), row_count("total_predictions"), accuracy(error)
        )
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "* EXCEPT (window)",
        )
    )


def rank_busiest_stations(totals: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` rows of :func:`station_totals` by trip count, ranked from 1."""
    sort_order = [
        desc("total_trips"),
        *ascending("start_station_id", "start_station_name"),
    ]
    rank = row_number().over(Window.orderBy(*sort_order)).alias("place")
    top_stations = totals.orderBy(*sort_order).limit(top_n)
    return top_stations.select(rank, "*").drop("start_station_id", "last_update")


def get_latest_windows(metrics: DataFrame, num_windows: int = 5) -> DataFrame:
    """Return the most recent rows of :func:`window_metrics`."""
    return metrics.orderBy(desc("window_end")).limit(num_windows)


def get_latest_predictions(prediction_log: DataFrame) -> DataFrame:
    """Return each ride's latest prediction, with the count and range of its predictions."""
    # Bitwise NOT reverses the timestamp order and, unlike negation, cannot overflow.
    sort_key = struct(
        isnull("processing_timestamp"),
        bitwise_not(unix_micros("processing_timestamp")),
        ascending_struct(*schemas.PREDICTIONS.names[1:]).alias("prediction"),
    )
    return (
        prediction_log.dropna(subset=["ride_id", "predicted_duration"])
        .groupBy("ride_id")
        .agg(
            *(
                F.min(sort_key)["prediction"][c].alias(c)
                for c in schemas.PREDICTIONS.names[1:]
            ),
            F.max("processing_timestamp").alias("processing_timestamp"),
            row_count("times_scored"),
            (F.max("predicted_duration") - F.min("predicted_duration")).alias(
                "prediction_spread"
            ),
        )
    )


def build_station_dashboard(
    trips: DataFrame, prediction_log: DataFrame, new_scores: DataFrame
) -> DataFrame:
    """Compare trips with their latest predictions, aggregated by start station.

    ``trips`` flags newly loaded rows with ``is_new``, and ``new_scores`` holds newly scored rides.
    Rides without a prediction in ``prediction_log`` fall back to their new score, so the log does
    not need to include the new scores.
    """
    latest_predictions = get_latest_predictions(prediction_log).select(
        "ride_id", "predicted_duration"
    )
    new_predictions = new_scores.selectExpr(
        "ride_id",
        "nanvl(predicted_duration, NULL) AS new_score",
        "true AS is_newly_scored",
    )
    predicted = coalesce("predicted_duration", "new_score")
    actual = col("trip_duration_minutes")
    return (
        trips.join(latest_predictions, "ride_id", "left")
        .join(new_predictions, "ride_id", "left")
        .groupBy("start_station_id")
        .agg(
            row_count("total_trips"),
            count_if("is_new").alias("new_trips"),
            F.count("is_newly_scored").alias("newly_scored"),
            F.count(predicted).alias("predicted_trips"),
            avg(actual).alias("actual_avg_duration"),
            avg(predicted).alias("predicted_avg_duration"),
            mean_absolute_error(predicted - actual),
        )
    )


def compute_daily_accuracy(
    prediction_log: DataFrame, baseline_days: int = 28, alert_ratio: float = 0.75
) -> DataFrame:
    """Compute daily errors and flag accuracy below ``alert_ratio`` times the trailing baseline."""
    error = prediction_error()
    # An unpartitioned window is safe because there is only one row per day.
    baseline_window = Window.orderBy(unix_date("metric_date")).rangeBetween(
        -baseline_days, -1
    )
    baseline_hits = F.sum("hits").over(baseline_window)
    baseline_total = F.sum("total_predictions").over(baseline_window)

    def to_decimal(count: Column) -> Column:
        return count.cast("decimal(15, 0)")

    # Cross-multiply so that rounding cannot affect a day exactly at the threshold.
    threshold = (
        to_decimal(baseline_hits)
        * to_decimal(col("total_predictions"))
        * Decimal(str(alert_ratio))
    )
    is_below_threshold = (
        to_decimal(col("hits")) * to_decimal(baseline_total) < threshold
    )
    return (
        prediction_log.dropna(subset="processing_timestamp")
        .groupBy(to_date("processing_timestamp").alias("metric_date"))
        .agg(
            row_count("total_predictions"),
            *error_summary(error),
            accuracy(error),
            count_if(is_accurate(error)).alias("hits"),
        )
        .withColumns(
            {
                "baseline_accuracy": baseline_hits / baseline_total,
                "alert": coalesce(is_below_threshold, lit(False)),
            }
        )
        .drop("hits")
    )


def compute_error_by_segment(prediction_log: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute errors against warehouse durations by rider type, bike type and duration band."""
    # Pre-aggregate replayed duplicates into one weighted row before the join.
    predictions = (
        prediction_log.dropna(subset=["ride_id", "predicted_duration"])
        .groupBy("ride_id", "predicted_duration")
        .agg(row_count("copies"))
    )
    duration = col("trip_duration_minutes")
    short_limit, medium_limit = DURATION_BAND_MINUTES
    band = (
        when(duration < short_limit, "short")
        .when(duration < medium_limit, "medium")
        .otherwise("long")
    )
    error = col("predicted_duration") - duration

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * col("copies")) / F.sum("copies")

    return (
        predictions.join(trips.filter(duration > 0), "ride_id")
        .groupBy("member_casual", "rideable_type", band.alias("length_band"))
        .agg(
            F.sum("copies").alias("predictions"),
            count_distinct("ride_id").alias("rides"),
            weighted_mean(error).alias("mean_error"),
            weighted_mean(F.abs(error)).alias("mean_absolute_error"),
            weighted_mean(is_accurate(error).cast("int")).alias(
                "accuracy_within_5_mins"
            ),
        )
    )


def compute_calibration(prediction_log: DataFrame, band_minutes: int = 5) -> DataFrame:
    """Summarize actual durations for each band of predicted duration.

    ``p10_actual`` and ``p90_actual`` give an empirical prediction interval for the band.
    """
    band = floor(col("predicted_duration") / band_minutes) * float(band_minutes)
    return compute_exact_quantiles(
        prediction_log.dropna(
            subset=["ride_duration", "predicted_duration"]
        ).withColumn("band_start", band),
        ["band_start"],
        "ride_duration",
        {"p10_actual": 0.1, "p90_actual": 0.9},
        also=[
            row_count("predictions"),
            avg("predicted_duration").alias("mean_predicted"),
            avg("ride_duration").alias("mean_actual"),
        ],
    )


def reconcile_with_totals(
    written_predictions: DataFrame, totals: DataFrame
) -> DataFrame:
    """Compare each station's rows in the predictions table with its running trip total."""
    prediction_rows = written_predictions.selectExpr(
        "start_station_id", "ride_id", "predicted_duration"
    )
    running_totals = totals.select("start_station_id", "total_trips")
    return (
        prediction_rows.unionByName(running_totals, allowMissingColumns=True)
        .groupBy("start_station_id")
        .agg(
            count_if(isnull("total_trips")).alias("written_rows"),
            count_distinct("ride_id").alias("distinct_rides"),
            avg("predicted_duration").alias("predicted_avg_duration"),
            zeroifnull(F.sum("total_trips")).alias("running_trips"),
        )
    )
