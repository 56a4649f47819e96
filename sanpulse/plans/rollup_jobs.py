"""Rollup jobs over the sample landing table (`perf_samples`).

Each job reads the landing table, keeps the last write per series and time,
applies the number rule and rolls the values up. Samples are dealt out once, by
series and clock hour; the last-write aggregate and rollups up to the hour
find their rows in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanpulse.functions.numbers import NO_IO_SENTINEL
from sanpulse.operators import rollups
from sanpulse.operators.samples import valued_samples
from sanpulse.schema import SERIES
from sanpulse.sources.tables import read_table


def _valued(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valued_samples(read_table(spark, tables_dir, "perf_samples"))


def rollup_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and clock hour: n, exact total, mean to 2 places, peak and its latest time."""
    return rollups.rollup(_valued(spark, tables_dir), "hour")


def rollup_10min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and 10-minute bucket (aligned to the hour); empty buckets give no row."""
    return rollups.rollup(_valued(spark, tables_dir), "10min")


def rollup_low_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10-minute and hourly rows where optical power metrics ('SFP') report their minimum as the peak."""
    rows = rollups.rollup_grains(_valued(spark, tables_dir), rollups.GRAINS, low_peak=True)
    return rows.select(*rollups.ROLLUP_COLUMNS, "grain")


def rollup_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rows kept from the hourly rows: max of peaks, unrounded mean of means, latest peak time."""
    hourly = rollups.rollup(_valued(spark, tables_dir), "hour")
    return rollups.daily_from_hourly(hourly).select(*SERIES, "day", "n", "avg", "peak", "peak_ts")


def rollup_daily_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rows straight from the samples: weighted mean to 2 places, true peak and its time."""
    return rollups.daily_exact(_valued(spark, tables_dir))


def rollup_all_grains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10-minute, hourly and daily rows of every series in one table, told apart by `grain`."""
    return rollups.all_grains(_valued(spark, tables_dir))


def masked_response_hourly(spark: SparkSession, tables_dir: str, sentinels=(NO_IO_SENTINEL,)) -> DataFrame:
    """Hourly rollups that ignore the 'no I/O' sentinel, so idle minutes do not drag means down."""
    kept = rollups.without_sentinels(_valued(spark, tables_dir), sentinels)
    return rollups.rollup(kept, "hour")


def extreme_samples(spark: SparkSession, tables_dir: str, grain: str = "hour") -> DataFrame:
    """Per series and bucket, the samples holding the maximum and the minimum, the latest on ties."""
    return rollups.extreme_samples(_valued(spark, tables_dir), grain)


def collect_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and clock hour, its time-value points newest first, with their count."""
    points = rollups.collect_points(_valued(spark, tables_dir))
    return points.select(*SERIES, "hour", "n", F.col("points").cast("array<struct<ts:timestamp,value:decimal(18,4)>>").alias("points"))
