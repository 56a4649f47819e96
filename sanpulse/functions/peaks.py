"""The peak of a bucket and the time of that peak, as one hash-aggregatable key.

`max(struct(value, ts))` gives the peak and its latest time in one pass, but
Spark plans struct maxima as a sort-based aggregate. Packing the value and the
time into one decimal(38,0) keeps the aggregate in `HashAggregate`, with a
map-side partial phase, and the ordering is exactly the struct's:

    key = value * 10^4 * 10^18 + (epoch microseconds + 10^17)

The time part lies in [0, 10^18) for every timestamp Spark can hold, so a
larger value always wins and, on equal values, the later time wins. The key is
mergeable: the max of keys of partial buckets is the key of their union, which
is how hourly and daily rows are rolled up from finer rows exactly.

For metrics whose peak is their minimum (optical power), the value is negated
before packing, so the maximum key is the minimum value, again with the latest
time on ties.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sanpulse.functions.numbers import VALUE_TYPE

_TIME_SPAN = 10**18
_TIME_OFFSET = 10**17
_KEY_TYPE = "decimal(38,0)"


def peak_key(value: Column, ts: Column, lowest: Column | bool = False) -> Column:
    """The packed key of a (value, ts) sample; NULL when the value is NULL.

    `lowest` (a boolean column or constant) flips the order so that the
    smallest value wins.
    """
    scaled = (value * F.lit(10000)).cast(_KEY_TYPE)
    signed = F.when(_as_col(lowest), -scaled).otherwise(scaled)
    micros = (F.unix_micros(ts) + F.lit(_TIME_OFFSET)).cast(_KEY_TYPE)
    return (signed * F.lit(_TIME_SPAN).cast(_KEY_TYPE) + micros).cast(_KEY_TYPE)


def peak_value(key: Column, lowest: Column | bool = False) -> Column:
    """The value packed in a key."""
    time_part = F.pmod(key, F.lit(_TIME_SPAN).cast(_KEY_TYPE))
    scaled = ((key - time_part) / F.lit(_TIME_SPAN)).cast(_KEY_TYPE)
    signed = F.when(_as_col(lowest), -scaled).otherwise(scaled)
    return (signed / F.lit(10000)).cast(VALUE_TYPE)


def peak_time(key: Column) -> Column:
    """The timestamp packed in a key."""
    time_part = F.pmod(key, F.lit(_TIME_SPAN).cast(_KEY_TYPE))
    return F.timestamp_micros((time_part - F.lit(_TIME_OFFSET)).cast("bigint"))


def _as_col(flag: Column | bool) -> Column:
    return flag if isinstance(flag, Column) else F.lit(bool(flag))
