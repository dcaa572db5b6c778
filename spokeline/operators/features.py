"""Feature engineering and drift monitoring for the duration model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofweek,
    expr,
    floor,
    greatest,
    hour,
    isnotnull,
    least,
    lit,
    log,
    month,
    trunc,
    when,
)

from spokeline import schemas
from spokeline.functions.geo import trip_distance
from spokeline.functions.missing import any_null
from spokeline.functions.times import (
    parse_year_first_time,
    whole_second_minutes_between,
)
from spokeline.operators.frames import with_columns_once
from spokeline.scratch import materialize

# Distance drift uses 1 km bins, with all longer rides falling into this last bin.
_MAX_DISTANCE_BIN = 10
# Lower bound on a bin's share, which keeps the logarithm finite for empty bins.
_MIN_BIN_SHARE = 0.0001


def model_features(start_time_col: str) -> dict[str, Column]:
    """Return the four feature expressions shared by training, batch scoring and live scoring."""
    return {
        "hour_of_day": hour(start_time_col),
        "day_of_week": dayofweek(start_time_col),
        "month": month(start_time_col),
        "distance": trip_distance(),
    }


def has_features() -> Column:
    """Check whether all model features are non-null."""
    return ~any_null(*schemas.FEATURES)


def add_live_features(raw: DataFrame) -> DataFrame:
    """Add timestamps, duration and features to raw trips without filtering or cleaning them."""
    timestamps = {
        f"{name}_ts": parse_year_first_time(col(name)) for name in schemas.TIME_COLUMNS
    }
    duration = whole_second_minutes_between("started_at_ts", "ended_at_ts")
    return with_columns_once(raw, timestamps).withColumns(
        {"trip_duration_minutes": duration, **model_features("started_at_ts")}
    )


def build_feature_table(trips: DataFrame) -> DataFrame:
    """Build the feature table for training and batch scoring from cleaned or stored trips."""
    label = {"ride_duration": col("trip_duration_minutes")}
    with_features = trips.withColumns(model_features("started_at") | label)
    return with_features.selectExpr(*schemas.PROCESSED_RIDES.names)


def filter_labelled_rides(rides: DataFrame) -> DataFrame:
    """Keep rides with all features and a positive duration, for training or evaluation."""
    return rides.filter(has_features() & (col("ride_duration") > 0))


def feature_drift(trips: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) per feature and month.

    ``baseline`` is the feature table to compare against.
    """
    monthly_features = trips.dropna(subset="started_at").withColumns(
        {"month_start": trunc("started_at", "month"), **model_features("started_at")}
    )
    # The baseline is counted in the same aggregation, as a group with a null month_start.
    distance_bin = floor(least("distance", lit(_MAX_DISTANCE_BIN)))
    bins = (
        monthly_features.unionByName(baseline, allowMissingColumns=True)
        .withColumn("distance", when(isnotnull("distance"), distance_bin))
        .unpivot(
            "month_start", ["hour_of_day", "day_of_week", "distance"], "feature", "bin"
        )
        .groupBy("month_start", "feature", expr("coalesce(string(bin), 'null') AS bin"))
        .count()
        .withColumn(
            "trips", F.sum("count").over(Window.partitionBy("month_start", "feature"))
        )
        .withColumn("share", col("count") / col("trips"))
    )
    bins = materialize(bins, "feature-bins")
    keys = ["month_start", "feature", "trips"]
    observed = bins.filter("month_start IS NOT NULL")
    baseline_bins = bins.filter("month_start IS NULL").selectExpr(
        "feature", "bin", "share AS usual_share"
    )
    expected = observed.select(*keys).distinct().join(baseline_bins, "feature")
    share, baseline_share = (
        greatest(name, lit(_MIN_BIN_SHARE)) for name in ("share", "usual_share")
    )
    return (
        observed.join(expected, [*keys, "bin"], "full")
        .groupBy(*keys)
        .agg(F.sum((share - baseline_share) * log(share / baseline_share)).alias("psi"))
    )
