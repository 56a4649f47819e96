"""Reshaping samples into the stores' shapes: per-instant snapshots and per-series day lists.

Run after last-write dedup, so each component (or time) occurs once per
snapshot (or series-day). Samples that carry the `hour` or `day` they were dealt
out by are found in place. Each list is bounded by the number of components
of one metric, or by the points of one series in one day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanpulse.functions import strings
from sanpulse.functions.times import utc_day
from sanpulse.schema import SERIES


def to_snapshots(samples: DataFrame) -> DataFrame:
    """One row per (device, metric, ts): snap_key and every component's value, sorted by component."""
    hour = ["hour"] if "hour" in samples.columns else []
    grouped = samples.groupBy("device_type", "serial", "metric", *hour, "ts").agg(
        F.sort_array(F.collect_list(F.struct("component", "value"))).alias("cells")
    )
    return grouped.select(
        strings.snap_key(F.col("ts"), F.col("serial"), F.col("metric")).alias("snap_key"),
        "device_type",
        "serial",
        "metric",
        "ts",
        "cells",
    )


def to_series(samples: DataFrame) -> DataFrame:
    """One row per series and UTC day: the dotted series key and its (ts, value) points in time order."""
    day = samples["day"] if "day" in samples.columns else utc_day(F.col("ts")).alias("day")
    grouped = samples.groupBy(*SERIES, day).agg(
        F.sort_array(F.collect_list(F.struct("ts", "value"))).alias("points")
    )
    return grouped.select(
        *SERIES,
        F.to_date("day").alias("day"),
        strings.series_key(F.col("serial"), F.col("metric"), F.col("component")).alias("series_key"),
        "points",
    )
