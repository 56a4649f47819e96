"""Schemas of the tables the engine reads and writes.

Tables are always read with an explicit schema: a padded serial such as
'00007' must stay text, and partition values must never be inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The series key of every sample and rollup.
SERIES = ["device_type", "serial", "metric", "component"]

# The landing table of delivered cells, values still as text.
PERF_SAMPLES = StructType(
    [
        StructField("seq", LongType()),
        StructField("device_type", StringType()),
        StructField("serial", StringType()),
        StructField("metric", StringType()),
        StructField("component", StringType()),
        StructField("ts", TimestampType()),
        StructField("value", StringType()),
        StructField("pulled_at", TimestampType()),
    ]
)

# Typed samples, as appended by the ingest jobs.
SAMPLES = StructType(
    [
        StructField("device_type", StringType()),
        StructField("serial", StringType()),
        StructField("metric", StringType()),
        StructField("component", StringType()),
        StructField("ts", TimestampType()),
        StructField("value", DecimalType(18, 4)),
        StructField("seq", LongType()),
    ]
)

EXPORT_FILES = StructType(
    [
        StructField("path", StringType()),
        StructField("modification_time", TimestampType()),
        StructField("length", LongType()),
        StructField("content", StringType()),
    ]
)

EXPORT_ARCHIVES = StructType(
    [
        StructField("path", StringType()),
        StructField("modification_time", TimestampType()),
        StructField("length", LongType()),
        StructField("content", BinaryType()),
    ]
)

DEVICE_SNAPSHOTS = StructType(
    [
        StructField("snap_key", StringType()),
        StructField("device_type", StringType()),
        StructField(
            "cells",
            ArrayType(StructType([StructField("port", StringType()), StructField("value", StringType())])),
        ),
    ]
)

TIME_INDEX = StructType(
    [StructField("index_key", StringType()), StructField("times", ArrayType(StringType()))]
)

SERIES_POINT = StructType([StructField("t", StringType()), StructField("v", StringType())])

SERIES_STORE = StructType(
    [
        StructField("series_key", StringType()),
        StructField("points", ArrayType(SERIES_POINT)),
        StructField("last_write", TimestampType()),
    ]
)

# The 11-column record form of the mixed rollup table; the length of
# check_date tells the grain (16: 10-minute, 13: hourly, 10: daily).
ROLLUP_RECORDS = StructType(
    [
        StructField("ins_date", StringType()),
        StructField("check_date", StringType()),
        StructField("device_type", StringType()),
        StructField("flag_1", StringType()),
        StructField("flag_2", StringType()),
        StructField("flag_3", StringType()),
        StructField("flag_4", StringType()),
        StructField("cols_value_max", DoubleType()),
        StructField("cols_value_avg", DoubleType()),
        StructField("cols_max_date", StringType()),
        StructField("mdb_key", StringType()),
    ]
)
RECORD_COLUMNS = [f.name for f in ROLLUP_RECORDS.fields]
RECORD_KEY = ["check_date", "device_type", "flag_1", "flag_2", "flag_4"]
CHECK_DATE_LENGTH = {"10min": 16, "hour": 13, "day": 10}

DEVICES = StructType(
    [
        StructField("device_id", LongType()),
        StructField("device_type", StringType()),
        StructField("serial", StringType()),
        StructField("model", StringType()),
        StructField("host_name", StringType()),
        StructField("site", StringType()),
        StructField("port_count", IntegerType()),
        StructField("added_at", TimestampType()),
    ]
)

MONITOR_LIST = StructType(
    [
        StructField("file_name", StringType()),
        StructField("alias", StringType()),
        StructField("monitored", BooleanType()),
    ]
)

TABLES = {
    "perf_samples": PERF_SAMPLES,
    "export_files": EXPORT_FILES,
    "export_archives": EXPORT_ARCHIVES,
    "device_snapshots": DEVICE_SNAPSHOTS,
    "time_index": TIME_INDEX,
    "series_store": SERIES_STORE,
    "stored_rollups": ROLLUP_RECORDS,
    "devices": DEVICES,
    "monitor_list": MONITOR_LIST,
}

# The seven-column text record of the relational raw-table layout.
RAW_ROLLUP_COLUMNS = [
    "check_date",
    "ctrl_unum",
    "flag_nm",
    "cols_nm",
    "cols_value_max",
    "cols_value_max_datetime",
    "cols_value_avg",
]

# The five text columns of the raw sample table, for bulk loading.
RAW_SAMPLE_COLUMNS = ["check_date", "ctrl_unum", "flag_nm", "cols_nm", "cols_value"]
