"""Common table expressions (CTEs) and SQL fragments shared across plans."""

from __future__ import annotations

from collections.abc import Iterable

from spokeline import schemas
from spokeline.functions.missing import NA_TOKEN_LIST

TRIP_COLUMNS = ", ".join(schemas.TRIP_COLUMNS)
PARSED_COLUMNS = ", ".join(schemas.PARSED_TRIP.names)
PREDICTION_COLUMNS = ", ".join(schemas.PREDICTIONS.names)
HAS_FEATURES = " AND ".join(f"{name} IS NOT NULL" for name in schemas.FEATURES)
DISTANCE = "111 * sqrt(pow(end_lat - start_lat, 2) + pow(end_lng - start_lng, 2))"
DURATION_MINUTES = "(epoch_us(ended_at) - epoch_us(started_at)) / 6e7"
EXCEEDS_LENGTH_LIMIT = "coalesce({}, false)".format(
    " OR ".join(
        f"length({name}) > {limit}" for name, limit in schemas.LENGTH_LIMITS.items()
    )
)
DEDUPE_ORDER = """started_at, ended_at, rideable_type, start_station_name, start_station_id,
    end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual,
    source_file"""


def null_if_missing(expr: str) -> str:
    """Return SQL that replaces missing-value tokens in a string expression with null."""
    return f"CASE WHEN {expr} NOT IN ({NA_TOKEN_LIST}) THEN {expr} END"


def repeat_template(
    template: str, values: Iterable[object], separator: str = ", "
) -> str:
    """Substitute each value for ``@`` in a SQL template and join the results."""
    return separator.join(template.replace("@", str(value)) for value in values)


def parsed_times_cte(raw_table: str = "raw_trips") -> str:
    """Build the ``times`` CTE: distinct timestamp strings with count, format and parsed value."""
    return rf"""
    time_texts AS (
        SELECT time_text, count(*) AS occurrences, trim(time_text, ' ') AS t
        FROM (SELECT unnest([started_at, ended_at]) AS time_text FROM {raw_table})
        WHERE time_text IS NOT NULL GROUP BY time_text),
    forms(format_no, pattern, y, m, d) AS (VALUES
        (1, '\d{{4}}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?', 1, 2, 3),
        (2, '\d{{4}}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?\.\d{{1,9}}', 1, 2, 3),
        (3, '\d{{4}}-\d\d?-\d\d? \d\d?:\d\d?', 1, 2, 3),
        (4, '\d{{4}}-\d\d?-\d\d?', 1, 2, 3),
        (5, '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d?:\d\d?', 3, 1, 2),
        (6, '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d?', 3, 1, 2),
        (7, '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d?:\d\d?', 3, 2, 1),
        (8, '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d?', 3, 2, 1),
        (9, '\d{{4}}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?(\.\d{{1,9}})?(Z|[+-]\d\d:\d\d)?', 1, 2, 3)),
    time_fields AS (
        SELECT time_text, format_no, n[y] AS yy, n[m] AS mm, n[d] AS dd,
               coalesce(n[4], 0) AS hh, coalesce(n[5], 0) AS mi, coalesce(n[6], 0) AS ss,
               rpad(regexp_extract(t, '\.(\d+)', 1), 6, '0')::BIGINT AS micros,
               CASE WHEN regexp_matches(t, 'T.*[+-]')
                    THEN (n[-2] * 60 + n[-1]) * IF(t LIKE '%+%', 1, -1) ELSE 0 END AS zone_minutes
        FROM (SELECT *, TRY_CAST(regexp_extract_all(t, '\d+') AS BIGINT[]) AS n FROM time_texts)
        JOIN forms ON regexp_full_match(t, pattern)),
    readings AS (
        SELECT time_text, format_no,
               try(make_date(yy, mm, dd))::TIMESTAMP + to_microseconds(
                   ((hh * 60 + mi - zone_minutes) * 60 + ss) * 1000000 + micros) AS parsed_at
        FROM time_fields WHERE yy BETWEEN 1678 AND 2261 AND hh < 24 AND mi < 60 AND ss < 60),
    times AS (
        SELECT time_text, occurrences, min(format_no) AS format_no,
               arg_min(parsed_at, format_no) AS parsed_at
        FROM time_texts
        LEFT JOIN (SELECT * FROM readings WHERE parsed_at IS NOT NULL) USING (time_text)
        GROUP BY time_text, occurrences)"""


def timed_trips_cte(raw_table: str = "raw_trips") -> str:
    """Build the ``timed`` CTE: raw trips with parsed start/end timestamps and format numbers."""
    return f"""{parsed_times_cte(raw_table)},
    timed AS (
        SELECT r.*, s.parsed_at AS start_time, s.format_no AS start_format,
               e.parsed_at AS end_time, e.format_no AS end_format
        FROM {raw_table} r
        LEFT JOIN times s ON s.time_text = r.started_at
        LEFT JOIN times e ON e.time_text = r.ended_at)"""


def cleaned(raw_table: str = "raw_trips") -> str:
    """Build the ``cleaned`` CTE: valid rows of ``raw_table`` with derived columns."""
    station_cols = (
        "start_station_name",
        "start_station_id",
        "end_station_name",
        "end_station_id",
    )
    nullify_template = null_if_missing("@") + " AS @"
    return f"""{timed_trips_cte(raw_table)},
    cleaned AS (
        SELECT {TRIP_COLUMNS}, {DURATION_MINUTES} AS trip_duration_minutes,
               hour(started_at)::INT AS hour, dayname(started_at) AS day_of_week,
               month(started_at)::INT AS month, year(started_at)::INT AS year, source_file
        FROM (SELECT * REPLACE (
                  {repeat_template(nullify_template, ("ride_id", "rideable_type", *station_cols, "member_casual"))},
                  start_time AS started_at, end_time AS ended_at) FROM timed)
        WHERE {repeat_template("@ IS NOT NULL", schemas.REQUIRED_COLUMNS, " AND ")}
          AND ended_at > started_at)"""


def scored_rides_cte(rides_table: str) -> str:
    """Build the ``scored`` CTE: rides with non-null features, scored by the saved forest model.

    The enclosing query must use ``WITH RECURSIVE``.
    """
    feature_cols = ", ".join(schemas.FEATURES)
    return f"""
    walk AS (
        SELECT {feature_cols}, node_id
        FROM (SELECT DISTINCT {feature_cols} FROM {rides_table} WHERE {HAS_FEATURES})
        JOIN duration_model ON node_depth = 0
        UNION ALL
        SELECT {feature_cols},
               IF(CASE feature {repeat_template("WHEN '@' THEN @", schemas.FEATURES, " ")} END / feature_std
                  <= threshold, left_id, right_id)
        FROM walk JOIN duration_model USING (node_id) WHERE NOT is_leaf),
    scored AS (
        SELECT * FROM {rides_table} JOIN (
            SELECT {feature_cols}, avg(node_value) AS predicted_duration
            FROM walk JOIN duration_model USING (node_id) WHERE is_leaf GROUP BY ALL
        ) USING ({feature_cols}))"""


def calendar(column: str) -> str:
    """Build the ``calendar`` CTE: a date spine covering the range of a ``bike_trips`` column."""
    return f"""
    calendar AS (
        SELECT unnest(generate_series(
            min({column})::DATE, max({column})::DATE, INTERVAL 1 DAY))::DATE AS day
        FROM bike_trips)"""


LIVE_FEATURES_CTE = f"""{timed_trips_cte()},
    live AS (
        SELECT *, (floor(epoch_us(ended_at_ts) / 1e6) - floor(epoch_us(started_at_ts) / 1e6)) / 60
                      AS ride_duration,
               hour(started_at_ts)::INT AS hour_of_day,
               dayofweek(started_at_ts)::INT + 1 AS day_of_week,
               month(started_at_ts)::INT AS month, {DISTANCE} AS distance
        FROM (SELECT *, IF(start_format NOT BETWEEN 5 AND 8, start_time, NULL) AS started_at_ts,
                        IF(end_format NOT BETWEEN 5 AND 8, end_time, NULL) AS ended_at_ts
              FROM timed))"""

STATION_EVENTS_CTE = """
    station_events AS (
        SELECT * FROM (
            SELECT start_station_id AS station_id, started_at AS event_time, -1 AS change
            FROM bike_trips
            UNION ALL
            SELECT end_station_id, ended_at, 1 FROM bike_trips)
        WHERE station_id IS NOT NULL)"""

FLOW_COUNTS = """count(*) FILTER (change < 0) AS departures,
    count(*) FILTER (change > 0) AS arrivals,
    coalesce(sum(change), 0)::BIGINT AS net_flow"""

RIDER_COUNTS = repeat_template(
    "count(*) FILTER (member_casual = '@') AS @_trips", ("member", "casual")
)

DAILY_DEMAND_CTE = """
    daily AS (
        SELECT start_station_id AS station_id, started_at::DATE AS day, count(*) AS trips
        FROM bike_trips
        WHERE start_station_id IS NOT NULL AND started_at IS NOT NULL GROUP BY ALL)"""

STATUS_READINGS_CTE = """
    readings AS (
        SELECT * FROM station_status
        WHERE station_id IS NOT NULL AND reported_at IS NOT NULL
          AND bikes_available >= 0 AND docks_available >= 0
        QUALIFY report_id = max(report_id) OVER (PARTITION BY station_id, reported_at))"""
