"""Time column expressions.

Buckets are computed on epoch microseconds, so 10-minute, hourly and daily
buckets are aligned to UTC whatever the session time zone. Text formats use
`date_format`, which follows the session zone; `sanpulse.session` pins it to
UTC for every job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60 * 1_000_000

# Bucket widths of the three rollup grains, in minutes.
GRAIN_MINUTES = {"10min": 10, "hour": 60, "day": 1440}

# Timestamp layouts of the export files and of the stores' keys.
EXPORT_TIME_FORMAT = "yyyy/MM/dd HH:mm"
STORE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
HOUR_LABEL_FORMAT = "yyyy-MM-dd HH"
MINUTE_LABEL_FORMAT = "yyyy-MM-dd HH:mm"
DAY_LABEL_FORMAT = "yyyy-MM-dd"
TIME_OF_DAY_FORMAT = "HH:mm:ss"
DAY_COMPACT_FORMAT = "yyyyMMdd"
DAY_TABLE_FORMAT = "'y'yyyy'm'MM'd'dd"


def floor_to(ts: Column, minutes: int) -> Column:
    """Floor a timestamp to a multiple of `minutes` since the epoch (UTC-aligned)."""
    width = minutes * MICROS_PER_MINUTE
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def bucket_of(ts: Column, grain: str) -> Column:
    """The start of the grain's bucket holding ts: '10min', 'hour' or 'day'."""
    return floor_to(ts, GRAIN_MINUTES[grain])


def utc_day(ts: Column) -> Column:
    """The UTC date of a timestamp."""
    return F.to_date(floor_to(ts, GRAIN_MINUTES["day"]))


def parse_time(text: Column, fmt: str) -> Column:
    """Parse text with a layout; NULL instead of an error when it does not parse."""
    return F.try_to_timestamp(text, F.lit(fmt))


def hour_start(as_of) -> Column:
    """The start of the clock hour holding `as_of` (a timestamp literal or column)."""
    return floor_to(_ts(as_of), 60)


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("timestamp")


def ts_literal(value) -> Column:
    """A timestamp literal from text or a datetime."""
    return _ts(value)
