"""Catalog jobs: devices, metrics, days, latest sample times and the hour index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sanpulse.operators import catalogs
from sanpulse.sources.stores import snapshot_keys
from sanpulse.sources.tables import read_table


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "perf_samples")


def latest_sample_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest sample time of each device, as the true maximum."""
    return catalogs.latest_sample_time(_samples(spark, tables_dir))


def distinct_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The days present in the samples, with their row counts."""
    return catalogs.distinct_days(_samples(spark, tables_dir))


def device_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The known devices grown by every device that appears in the samples."""
    return catalogs.device_catalog(_samples(spark, tables_dir), read_table(spark, tables_dir, "devices"))


def metric_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct metrics per vendor with the number of devices reporting them."""
    return catalogs.metric_catalog(_samples(spark, tables_dir))


def device_metric_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every device of a vendor with every metric of that vendor, and whether samples exist for the pair."""
    return catalogs.device_metric_pairs(_samples(spark, tables_dir), read_table(spark, tables_dir, "devices"))


def hour_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and clock hour, the snapshot times newest first, each filed under its own hour."""
    keys = snapshot_keys(read_table(spark, tables_dir, "device_snapshots"))
    return catalogs.hour_index(keys.select("device_type", "serial", "ts"))
