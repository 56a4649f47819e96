"""The two key-value stores as tables: per-instant snapshots and per-series point lists.

Both flatten with `inline` over their arrays and split their composite keys
with `split`; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanpulse.functions import strings, times
from sanpulse.functions.numbers import parse_value


def entry_count(store: DataFrame, lists: str) -> int:
    """How many entries the lists of a store hold together."""
    return store.agg(F.sum(F.size(lists))).first()[0] or 0


def snapshot_keys(snapshots: DataFrame) -> DataFrame:
    """Snapshots with their key split: device_type, serial, metric, time text, ts and the cells.

    The key is 'time::serial::metric', sometimes with a fourth '::unit' part,
    which is ignored.
    """
    time_text, serial, metric = strings.split_snap_key(F.col("snap_key"))
    return snapshots.select(
        "device_type",
        serial.alias("serial"),
        metric.alias("metric"),
        time_text.alias("time_text"),
        times.parse_time(time_text, times.STORE_TIME_FORMAT).alias("ts"),
        "cells",
    )


def typed_snapshot_cells(keyed: DataFrame, *keep: str) -> DataFrame:
    """One typed sample per cell of snapshots with split keys; columns named in `keep` come first."""
    facts = [*keep, "device_type", "serial", "metric", "ts"]
    return keyed.select(*facts, F.inline("cells")).select(
        *facts[:-1], F.col("port").alias("component"), "ts", parse_value(F.col("value")).alias("value")
    )


def snapshot_samples(snapshots: DataFrame) -> DataFrame:
    """One typed sample per snapshot cell; a snapshot stored twice gives its cells twice."""
    return typed_snapshot_cells(snapshot_keys(snapshots))


def series_points(series: DataFrame) -> DataFrame:
    """One row per stored point: serial, metric, component from the key, point time text and value text.

    The key splits at its first two dots only, so dotted component names survive.
    """
    serial, metric, component = strings.split_series_key(F.col("series_key"))
    return series.select(
        serial.alias("serial"),
        metric.alias("metric"),
        component.alias("component"),
        F.inline(F.col("points")),
    )


def series_store_samples(series: DataFrame) -> DataFrame:
    """One typed sample per stored point (serial unpadded, device_type 'array')."""
    return series_points(series).select(
        F.lit("array").alias("device_type"),
        "serial",
        "metric",
        "component",
        times.parse_time(F.col("t"), times.STORE_TIME_FORMAT).alias("ts"),
        parse_value(F.col("v")).alias("value"),
    )


def time_index_entries(index: DataFrame) -> DataFrame:
    """The hour index as rows: device_type, serial, index_hour and each listed time once.

    The key is '<device_type>_latest_time_<serial>_<yyyy-MM-dd HH>'.
    """
    key = F.col("index_key")
    device_type = F.substring_index(key, "_latest_time_", 1)
    serial_and_hour = F.substring_index(key, "_latest_time_", -1)
    return index.select(
        device_type.alias("device_type"),
        F.regexp_replace(serial_and_hour, r"_[^_]*$", "").alias("serial"),
        F.substring(key, -13, 13).alias("index_hour"),
        F.explode(F.array_distinct(F.col("times"))).alias("time_text"),
    )
