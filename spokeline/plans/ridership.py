"""Ridership charts and reports by rider type, time period and trip duration."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokeline.jobs.reporting import write_exploration
from spokeline.operators import charts, ridership, sketches
from spokeline.operators.cleaning import clean_trips
from spokeline.plans import sql_fragments as sql
from spokeline.scratch import new_scratch_path
from spokeline.sources.dataset import read_table
from spokeline.sources.parquet_table import publish


def _duration_bins_sql(trips_table: str) -> str:
    return f"""
    durations AS (
        SELECT x, min(x) OVER () AS smallest, max(x) OVER () AS largest
        FROM (SELECT trip_duration_minutes AS x FROM {trips_table}) WHERE x IS NOT NULL),
    binned AS (
        SELECT smallest - IF(smallest = largest, 0.5, 0) AS lo,
               largest + IF(smallest = largest, 0.5, 0) AS hi,
               least(floor((x - lo) * 50 / (hi - lo)), 49)::INT AS bin
        FROM durations)"""


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw trips, write the data for the four exploration charts and return bucket counts."""
    cleaned_df = clean_trips(read_table(spark, data_dir, "raw_trips"))
    return write_exploration(cleaned_df, new_scratch_path(spark, "exploration"))


EXPLORATION_REPORT_SQL = f"""
WITH {sql.cleaned()}, {_duration_bins_sql("cleaned")}
SELECT chart, bucket, count(*) AS trips FROM (
    SELECT 'duration' AS chart, bin::VARCHAR AS bucket FROM binned
    UNION ALL SELECT 'hour', hour::VARCHAR FROM cleaned
    UNION ALL SELECT 'rider_type', member_casual FROM cleaned
    UNION ALL SELECT 'weekday_hour', day_of_week || ' ' || hour FROM cleaned)
WHERE bucket IS NOT NULL GROUP BY ALL"""


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count warehouse trips by hour of day."""
    return charts.count_trips_by(read_table(spark, data_dir, "bike_trips"), "hour")


TRIPS_BY_HOUR_SQL = """
SELECT hour, count(*) AS trips FROM bike_trips WHERE hour IS NOT NULL GROUP BY ALL"""


def trips_by_rider_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count warehouse trips by rider type, without normalizing the stored values."""
    return charts.count_trips_by(
        read_table(spark, data_dir, "bike_trips"), "member_casual"
    )


TRIPS_BY_RIDER_TYPE_SQL = """
SELECT member_casual, count(*) AS trips
FROM bike_trips WHERE member_casual IS NOT NULL GROUP BY ALL"""


def weekday_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot trip counts by weekday and hour for the heat map."""
    return charts.weekday_hour_matrix(read_table(spark, data_dir, "bike_trips"))


WEEKDAY_HOUR_MATRIX_SQL = f"""
SELECT day_of_week, {sql.repeat_template("nullif(count(*) FILTER (hour = @), 0) AS h@", range(24))}
FROM bike_trips WHERE day_of_week IS NOT NULL AND hour BETWEEN 0 AND 23 GROUP BY day_of_week"""


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of all trip durations with 50 equal-width bins."""
    return charts.duration_histogram(read_table(spark, data_dir, "bike_trips"))


DURATION_HISTOGRAM_SQL = f"""
WITH {_duration_bins_sql("bike_trips")}
SELECT bin, lo + bin * (hi - lo) / 50 AS bin_start, lo + (bin + 1) * (hi - lo) / 50 AS bin_end,
       coalesce(n, 0) AS trips, bin_start < 60 AND bin_end > 0 AS in_view
FROM (SELECT lo, hi, unnest(range(50))::INT AS bin FROM (SELECT DISTINCT lo, hi FROM binned))
LEFT JOIN (SELECT bin, count(*) AS n FROM binned GROUP BY bin) USING (bin)"""


def duration_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kernel density estimate overlaid on the duration histogram."""
    return charts.duration_density(read_table(spark, data_dir, "bike_trips"))


DURATION_DENSITY_SQL = """
WITH durations AS (
    SELECT x, count(*) OVER () AS n, min(x) OVER () AS lo, max(x) OVER () AS hi,
           stddev_samp(x) OVER () * pow(count(*) OVER (), -0.2) AS h
    FROM (SELECT trip_duration_minutes AS x FROM bike_trips) WHERE x IS NOT NULL),
curve AS (
    SELECT point, n, hi - lo AS width, lo + point * (hi - lo) / 199 AS duration_minutes,
           sum(exp(-pow((lo + point * (hi - lo) / 199 - x) / h, 2) / 2) / (n * h * sqrt(2 * pi())))
               AS estimate
    FROM (SELECT *, unnest(range(200))::INT AS point FROM durations WHERE hi > lo) GROUP BY ALL)
SELECT point, duration_minutes, IF(estimate < 1e-15, 0, estimate) AS density,
       density * n * width / 50 AS expected_trips
FROM curve"""


def rider_type_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trip start times and durations by rider type."""
    return ridership.summarize_rider_behavior(read_table(spark, data_dir, "bike_trips"))


RIDER_TYPE_BEHAVIOR_SQL = """
SELECT IF(member_casual IN ('member', 'casual'), member_casual, 'other') AS rider_type,
       isodow(started_at) > 5 AS is_weekend, hour(started_at)::INT AS hour, count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY rider_type) AS share_of_type,
       count(*) FILTER (start_station_id = end_station_id) AS round_trips,
       avg(trip_duration_minutes) AS avg_duration,
       quantile_cont(trip_duration_minutes, 0.5) AS median_duration,
       quantile_cont(trip_duration_minutes, 0.9) AS p90_duration
FROM bike_trips WHERE started_at IS NOT NULL GROUP BY 1, 2, 3"""


def seasonal_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage by year, month and rider type, with subtotals."""
    return ridership.build_seasonal_rollup(read_table(spark, data_dir, "bike_trips"))


SEASONAL_ROLLUP_SQL = """
SELECT CASE grouping(year, month, member_casual)
            WHEN 0 THEN 'rider' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'total' END AS level,
       year, month, member_casual, count(*) AS trips, sum(trip_duration_minutes) AS total_minutes,
       avg(trip_duration_minutes) AS avg_duration,
       count(DISTINCT start_station_id) AS active_stations
FROM bike_trips GROUP BY ROLLUP (year, month, member_casual)"""


def daily_ridership_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily trip counts with a 7-day moving average and year-over-year growth."""
    return ridership.compute_daily_trend(read_table(spark, data_dir, "bike_trips"))


DAILY_RIDERSHIP_TREND_SQL = f"""
WITH {sql.calendar("started_at")},
days AS (
    SELECT day AS trip_date, count(ride_id) AS trips, {sql.RIDER_COUNTS}
    FROM calendar LEFT JOIN bike_trips ON started_at::DATE = day GROUP BY day)
SELECT d.*,
       (SELECT IF(count(*) = 7, avg(trips), NULL) FROM days w
        WHERE w.trip_date BETWEEN d.trip_date - 6 AND d.trip_date) AS avg_7_days,
       y.trips AS trips_year_before, (d.trips - y.trips) / nullif(y.trips, 0) AS yearly_growth
FROM days d LEFT JOIN days y ON y.trip_date = d.trip_date - 364"""


def usage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the usage cube over the dashboard's three filter dimensions."""
    cube_df = ridership.usage_cube(read_table(spark, data_dir, "bike_trips"))
    return publish(cube_df, new_scratch_path(spark, "usage-cube"))


USAGE_CUBE_SQL = """
SELECT grouping(member_casual, rideable_type, day_of_week)::INT AS rolled_up,
       member_casual, rideable_type, day_of_week, count(*) AS trips,
       avg(trip_duration_minutes) AS avg_duration,
       count(DISTINCT (start_station_id, end_station_id))
           FILTER (start_station_id IS NOT NULL AND end_station_id IS NOT NULL) AS routes
FROM bike_trips GROUP BY CUBE (member_casual, rideable_type, day_of_week) HAVING count(*) > 0"""


def peak_concurrent_rides(
    spark: SparkSession, data_dir: str, horizon: date | None = None
) -> DataFrame:
    """Compute peak concurrent rides per day, by default until the last ride ends."""
    return ridership.compute_daily_peak_concurrency(
        read_table(spark, data_dir, "bike_trips"), horizon
    )


DAILY_PEAKS_THROUGH_2099_SQL = """
WITH rides AS (
    SELECT started_at, least(ended_at, TIMESTAMP '2100-01-01') AS stop
    FROM bike_trips WHERE ended_at > started_at),
pieces AS (
    SELECT midnight::DATE AS trip_date, greatest(started_at, midnight) AS since, stop
    FROM (SELECT *, unnest(range(started_at::DATE::TIMESTAMP, stop, INTERVAL 1 DAY)) AS midnight
          FROM rides)),
levels AS (
    SELECT trip_date, instant, count(*) AS active_rides,
           count(*) FILTER (since <= instant AND instant < stop) AS under_way
    FROM (SELECT DISTINCT trip_date, since AS instant FROM pieces) JOIN pieces USING (trip_date)
    GROUP BY ALL)
SELECT trip_date, active_rides, under_way AS peak_rides, instant AS peak_at FROM levels
QUALIFY row_number() OVER (PARTITION BY trip_date ORDER BY under_way DESC, instant) = 1"""


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose duration exceeds the upper IQR fence for their start station."""
    return ridership.duration_outliers(read_table(spark, data_dir, "bike_trips"))


DURATION_OUTLIERS_SQL = """
WITH timed AS (SELECT * FROM bike_trips WHERE trip_duration_minutes > 0),
quartiles AS (
    SELECT start_station_id, quantile_cont(trip_duration_minutes, 0.25) AS q1,
           quantile_cont(trip_duration_minutes, 0.75) AS q3
    FROM timed GROUP BY start_station_id HAVING count(*) >= 20)
SELECT ride_id, start_station_id, trip_duration_minutes, q3 + 3 * (q3 - q1) AS upper_fence
FROM timed JOIN quartiles USING (start_station_id)
WHERE trip_duration_minutes - upper_fence > 1e-6"""


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trip duration percentiles per station and system-wide."""
    return sketches.estimate_duration_percentiles(
        read_table(spark, data_dir, "bike_trips")
    )
