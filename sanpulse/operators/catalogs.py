"""Catalogs and indexes kept beside the samples: devices, metrics, days, latest times, hour index.

All are aggregates with map-side partial phases, so a device that holds a
large share of the samples is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanpulse.functions.times import bucket_of, utc_day
from sanpulse.sources.tables import bounded_broadcast, stage

DEVICE = ["device_type", "serial"]


def latest_sample_time(samples: DataFrame) -> DataFrame:
    """The newest sample time of each device, whatever order the deliveries came in."""
    return samples.groupBy(*DEVICE).agg(F.max("ts").alias("latest_ts"))


def distinct_days(samples: DataFrame) -> DataFrame:
    """The UTC days present, with the number of rows of each."""
    return samples.groupBy(utc_day(F.col("ts")).alias("day")).agg(F.count(F.lit(1)).alias("rows"))


def device_catalog(samples: DataFrame, known: DataFrame) -> DataFrame:
    """Devices found in the samples or already known, with where each was found."""
    seen = samples.select(*DEVICE).distinct().withColumn("in_samples", F.lit(True))
    listed = known.select(*DEVICE).distinct().withColumn("known", F.lit(True))
    both = seen.join(listed, DEVICE, "full_outer")
    return both.select(*DEVICE, F.coalesce("in_samples", F.lit(False)).alias("in_samples"), F.coalesce("known", F.lit(False)).alias("known"))


def metric_catalog(samples: DataFrame) -> DataFrame:
    """The distinct metrics per vendor, with the number of devices reporting each."""
    return samples.groupBy("device_type", "metric").agg(F.count_distinct("serial").alias("devices"))


def device_metric_pairs(samples: DataFrame, known: DataFrame) -> DataFrame:
    """Every device of a vendor paired with every metric of that vendor: the work list of a rollup run.

    The samples are read once, for the (device, metric) combinations they
    hold. The metric list per vendor is broadcast after a size check, and
    the pairs come from an equi-join on the vendor.
    """
    seen = stage(samples.select(*DEVICE, "metric").distinct(), "seen-metrics")
    devices = seen.select(*DEVICE).unionByName(known.select(*DEVICE)).distinct()
    metrics = seen.select("device_type", "metric").distinct()
    pairs = devices.join(bounded_broadcast(metrics), "device_type")
    return pairs.join(seen.withColumn("has_samples", F.lit(True)), DEVICE + ["metric"], "left").select(
        *DEVICE, "metric", F.coalesce("has_samples", F.lit(False)).alias("has_samples")
    )


def hour_index(snapshot_times: DataFrame) -> DataFrame:
    """Per device and clock hour, the distinct snapshot times, newest first.

    Each time is filed under its own hour. A device-hour holds at most one
    entry per distinct time, so the list is bounded by the time resolution.
    """
    return snapshot_times.filter(F.col("ts").isNotNull()).groupBy(*DEVICE, bucket_of(F.col("ts"), "hour").alias("hour")).agg(
        F.sort_array(F.collect_set("ts"), asc=False).alias("times")
    )
