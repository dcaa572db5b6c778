"""Event-time conversions for watermarking.

The initial watermark is the Unix epoch, so Spark would drop pre-1970 timestamps as late even in the
first batch. To avoid this, timestamps are shifted forward by one Gregorian calendar cycle (400
years) during processing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

_CALENDAR_CYCLE = "INTERVAL 146097 DAYS"
# Leaves room for the calendar shift, join window and watermark delay before timestamps overflow in
# the year 294247.
_MAX_TIMESTAMP = "TIMESTAMP '+290000-01-01'"


def max_watermark_time() -> Column:
    """Return the latest timestamp that a watermark can be advanced to."""
    return expr(_MAX_TIMESTAMP)


def to_event_time(timestamp: Column) -> Column:
    """Cap a timestamp at :func:`max_watermark_time` and shift it forward for watermarking."""
    return when(timestamp > max_watermark_time(), max_watermark_time()).otherwise(
        timestamp
    ) + expr(_CALENDAR_CYCLE)


def from_event_time(event_time: Column) -> Column:
    """Convert a shifted event time back to the original timestamp."""
    return event_time - expr(_CALENDAR_CYCLE)
