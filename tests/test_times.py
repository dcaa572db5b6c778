"""Tests for trip timestamp parsing. The invalid strings are synthetic test data."""

from __future__ import annotations

from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from spokeline import schemas
from spokeline.functions.times import parse_time, parse_year_first_time
from spokeline.operators.quality import time_formats
from tests.awkward import INVALID_TIME_STRINGS
from tests.rows import create_df, raw_trip, values

EXAMPLES = {
    "2024-01-02 10:00:07": (1, datetime(2024, 1, 2, 10, 0, 7)),
    "2024-1-2 9:5:7.123456789": (2, datetime(2024, 1, 2, 9, 5, 7, 123456)),
    "  2024-01-02 10:15 ": (3, datetime(2024, 1, 2, 10, 15)),
    "2261-12-31": (4, datetime(2261, 12, 31)),
    "1/13/2024 10:00:59": (5, datetime(2024, 1, 13, 10, 0, 59)),
    "01/02/2024 10:00": (6, datetime(2024, 1, 2, 10)),
    "29/02/2024 23:59:59": (7, datetime(2024, 2, 29, 23, 59, 59)),
    "13/01/2024 10:00": (8, datetime(2024, 1, 13, 10)),
    "2024-01-01T23:30:00.5-02:00": (9, datetime(2024, 1, 2, 1, 30, 0, 500000)),
    "1678-01-01T00:00:00Z": (9, datetime(1678, 1, 1)),
}


def parse(spark, time_strings, parser=parse_time) -> dict:
    df = create_df(
        spark,
        schemas.build_schema(text=schemas.TEXT),
        [{"text": text} for text in time_strings],
    )
    return dict(values(df.withColumn("time", parser(F.col("text"))), "text", "time"))


def test_time_formats_reports_format_number_and_parsed_timestamp(spark):
    trips = [raw_trip(started_at=text, ended_at=None) for text in EXAMPLES]
    report_df = time_formats(create_df(spark, schemas.RAW_TRIPS, trips))
    actual = values(report_df, "time_text", "format_no", "parsed_at")
    assert {text: (format_no, ts) for text, format_no, ts in actual} == EXAMPLES


def test_invalid_timestamps_parse_to_null(spark):
    assert parse(spark, INVALID_TIME_STRINGS) == dict.fromkeys(INVALID_TIME_STRINGS)


def test_year_first_parser_returns_null_for_slash_dates(spark):
    expected = {text: None if "/" in text else ts for text, (_, ts) in EXAMPLES.items()}
    assert parse(spark, EXAMPLES, parse_year_first_time) == expected


def test_extra_formats_are_tried_after_default_formats(spark):
    extra_formats = ["Y/m/d H:M:S.f", "Y/m/d", "d.m.Y (H)", "d/m/Y H:M"]
    expected = {
        " 2024/1/02 10:00:07.123456789": datetime(2024, 1, 2, 10, 0, 7, 123456),
        "2024/01/02": datetime(2024, 1, 2),
        "2.1.2024 (9)": datetime(2024, 1, 2, 9),
        "01/02/2024 10:00": datetime(2024, 1, 2, 10),
        **dict.fromkeys(
            ["2024/02/30", "1677/01/02", "2x1x2024 (9)", "2024/01/02 10:00"]
        ),
    }
    assert (
        parse(spark, expected, lambda col: parse_time(col, extra_formats)) == expected
    )
    with pytest.raises(ValueError, match="needs Y, m and d"):
        parse_time(lit(""), ["yyyy/MM/dd"])


def test_slash_dates_parse_month_first_with_day_first_fallback(spark):
    def parse_with_strptime(text: str) -> datetime | None:
        for pattern in ("%m/%d/%Y %H:%M", "%d/%m/%Y %H:%M"):
            try:
                return datetime.strptime(text, pattern)
            except ValueError:
                continue
        return None

    time_strings = [
        f"{a}/{b}/{year} 7:05"
        for a in range(33)
        for b in range(33)
        for year in (2023, 2024)
    ]
    assert parse(spark, time_strings) == {
        text: parse_with_strptime(text) for text in time_strings
    }


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.datetimes(datetime(1678, 1, 1), datetime(2261, 12, 31)), min_size=20)
)
def test_iso_timestamps_round_trip(spark, times):
    expected = {ts.isoformat(separator): ts for ts in times for separator in " T"}
    assert parse(spark, expected) == expected
