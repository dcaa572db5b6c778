"""Mixed-format timestamp parsing, trip durations and calendar fields."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    hour,
    isnotnull,
    lit,
    month,
    regexp_replace,
    trim,
    unix_micros,
    unix_seconds,
    weekday,
    when,
    year,
)

MICROS_PER_MINUTE = 60_000_000

# Ordered to match Spark's dayofweek values, which start at 1.
DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)

# 1678 to 2261: the full years that nanosecond timestamps in downstream tools can represent.
_YEAR = r"(?:2[01]\d\d|1[7-9]\d\d|16[89]\d|167[89]|22[0-5]\d|226[01])"
_YEAR_FIRST = rf"{_YEAR}-\d\d?-\d\d?"
_MONTH_FIRST = rf"(1[0-2]|0?[1-9])/(\d\d?)/({_YEAR})"
_DAY_FIRST = rf"(\d\d?)/(\d\d?)/({_YEAR})"
_MINUTES = r"\d\d?:\d\d?"
_SECONDS = rf"{_MINUTES}:\d\d?"
_FRACTION = r"\.\d{1,9}"
_ZONE = r"Z|[+-]\d\d:\d\d"

# Supported formats mapped to their date and time-of-day regexes, in order of precedence and
# numbered from 1.
TIME_FORMATS = {
    "Y-m-d H:M:S": (_YEAR_FIRST, f" {_SECONDS}"),
    "Y-m-d H:M:S.f": (_YEAR_FIRST, f" {_SECONDS}{_FRACTION}"),
    "Y-m-d H:M": (_YEAR_FIRST, f" {_MINUTES}"),
    "Y-m-d": (_YEAR_FIRST, ""),
    "m/d/Y H:M:S": (_MONTH_FIRST, f" {_SECONDS}"),
    "m/d/Y H:M": (_MONTH_FIRST, f" {_MINUTES}"),
    "d/m/Y H:M:S": (_DAY_FIRST, f" {_SECONDS}"),
    "d/m/Y H:M": (_DAY_FIRST, f" {_MINUTES}"),
    "Y-m-dTH:M:S[.f][zone]": (_YEAR_FIRST, f"T{_SECONDS}(?:{_FRACTION})?(?:{_ZONE})?"),
}

# Format codes allowed in custom formats, mapped to their regexes.
_FIELDS = {"Y": _YEAR, "f": r"\d{1,9}", **dict.fromkeys("mdHMS", r"\d\d?")}


def parse_time(text: Column, further_formats: Sequence[str] = ()) -> Column:
    """Parse a timestamp in any supported format; return null if it is unrecognized or invalid.

    Ambiguous slash-separated dates are parsed month first. The regexes only determine the field
    order; a single cast then does the parsing, which is much cheaper than trying a formatter for
    each format in turn.

    ``further_formats`` are tried in order after the built-in ones. They look like ``Y/m/d H:M``,
    with ``S`` for seconds and ``f`` for fractional seconds; other characters match literally.
    """
    text = trim(text)
    year_first = (
        when(_matches_date_order(text, _YEAR_FIRST), text)
        .when(
            _matches_date_order(text, _MONTH_FIRST),
            regexp_replace(text, _MONTH_FIRST, "$3-$1-$2"),
        )
        .when(
            _matches_date_order(text, _DAY_FIRST),
            regexp_replace(text, _DAY_FIRST, "$3-$2-$1"),
        )
    )
    candidates = year_first, *(_to_year_first(text, fmt) for fmt in further_formats)
    return coalesce(*(candidate.try_cast("timestamp") for candidate in candidates))


def parse_year_first_time(text: Column) -> Column:
    """Parse a year-first timestamp like :func:`parse_time`.

    Slash-separated dates return null, because live scoring does not guess the day/month order.
    """
    text = trim(text)
    return when(_matches_date_order(text, _YEAR_FIRST), text).try_cast("timestamp")


def time_format_number(text: Column) -> Column:
    """Return the 1-based index of the first matching format, even if the date is invalid."""
    text = trim(text)
    return coalesce(
        *(
            when(text.rlike(rf"\A{date_regex}{time_regex}\z"), index)
            for index, (date_regex, time_regex) in enumerate(
                TIME_FORMATS.values(), start=1
            )
        )
    )


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the minutes from ``start`` to ``end``, including fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_MINUTE


def whole_second_minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the minutes from ``start`` to ``end`` after truncating both to whole seconds."""
    return (unix_seconds(end) - unix_seconds(start)) / 60


def calendar_fields(time_col: str) -> dict[str, Column]:
    """Derive the warehouse's calendar columns from a start timestamp."""
    day_names_sql = ", ".join(f"'{name}'" for name in DAY_NAMES)
    return {
        "hour": hour(time_col),
        "day_of_week": expr(f"elt(dayofweek(`{time_col}`), {day_names_sql})"),
        "month": month(time_col),
        "year": year(time_col),
    }


def is_weekend(time_col: Column | str) -> Column:
    """Return whether the timestamp falls on a Saturday or Sunday."""
    return weekday(time_col) >= 5


def time_literal(value: date) -> Column:
    """Build a timestamp literal. Naive values are UTC, regardless of the system time zone."""
    return lit(value.isoformat()).cast("timestamp")


def is_between(time_col: str, start: date | None, end: date | None) -> Column:
    """Return whether the timestamp is non-null and in ``[start, end)``. None means unbounded."""
    meets_lower_bound = (
        col(time_col) >= time_literal(start) if start else isnotnull(time_col)
    )
    return (
        meets_lower_bound & (col(time_col) < time_literal(end))
        if end
        else meets_lower_bound
    )


def _to_year_first(text: Column, time_format: str) -> Column:
    """Normalize a string in ``time_format`` to year-first order; return null if it doesn't match."""
    codes = [char for char in time_format if char in _FIELDS]
    if len(set(codes)) < len(codes) or not set("Ymd") <= set(codes):
        raise ValueError(
            f"The format {time_format!r} needs Y, m and d, and no field twice."
        )
    parts = (
        f"(?<{char}>{_FIELDS[char]})" if char in _FIELDS else re.escape(char)
        for char in time_format
    )
    pattern = rf"\A{''.join(parts)}\z"
    substitutions = {code: f"${{{code}}}" if code in codes else "0" for code in _FIELDS}
    replacement = "{Y}-{m}-{d} {H}:{M}:{S}.{f}".format(**substitutions)
    return when(text.rlike(pattern), regexp_replace(text, pattern, replacement))


def _matches_date_order(text: Column, date_order: str) -> Column:
    time_pattern = "|".join(
        time_regex
        for date_regex, time_regex in TIME_FORMATS.values()
        if date_regex == date_order
    )
    return text.rlike(rf"\A{date_order}(?:{time_pattern})\z")
