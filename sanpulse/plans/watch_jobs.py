"""Jobs that watch the devices: load and workload, unusual load, missed pulls and failing optics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sanpulse.functions.numbers import NO_IO_SENTINEL, TOTAL_TYPE, exact_mean_2dp
from sanpulse.functions.peaks import peak_key, peak_time, peak_value
from sanpulse.functions.strings import is_sfp
from sanpulse.functions.times import bucket_of, utc_day
from sanpulse.operators import rollups
from sanpulse.operators.samples import deal_out, valued_samples
from sanpulse.schema import SERIES
from sanpulse.sources import stores
from sanpulse.sources.tables import read_table

LOAD_METRICS = ("Port_IOPS", "Port_KBPS", "LDEV_IOPS", "throughput")
PORT = ["device_type", "serial", "component"]
MICROS_PER_DAY = 86_400_000_000
DEVICE_METRIC = ["device_type", "serial", "metric"]


def total_moments(perf: DataFrame, metrics=LOAD_METRICS) -> DataFrame:
    """Per device, metric and moment, the sum over all components and the component with the largest part of it."""
    return valued_samples(perf.filter(F.col("metric").isin(*metrics)), DEVICE_METRIC).groupBy(*DEVICE_METRIC, "hour", "ts").agg(
        F.sum("value").alias("total"),
        F.min(F.struct((-F.col("value")).alias("load"), "component")).alias("top"),
    )


def device_total_load(spark: SparkSession, tables_dir: str, metrics=LOAD_METRICS) -> DataFrame:
    """Per device, metric and hour, the load summed over all components at each moment.

    Gives the mean and the largest of these totals, the latest time of the
    largest, and the component that carried most of it. The peaks of single
    components need not coincide, so they cannot be added up instead.
    """
    moments = total_moments(read_table(spark, tables_dir, "perf_samples"), metrics)
    hours = moments.groupBy(*DEVICE_METRIC, "hour").agg(
        F.count("total").alias("n"),
        F.sum("total").cast(TOTAL_TYPE).alias("total"),
        F.max(F.struct("total", "ts", F.col("top.component").alias("component"))).alias("peak"),
    )
    return hours.select(
        *DEVICE_METRIC,
        "hour",
        "n",
        exact_mean_2dp(F.col("total"), F.col("n"), "decimal(38,2)").alias("avg_total"),
        F.col("peak.total").cast("decimal(38,4)").alias("peak_total"),
        F.col("peak.ts").alias("peak_ts"),
        F.col("peak.component").alias("top_component"),
    )


def hourly_baseline_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' hourly mean beside its mean level at that hour of the day on all earlier days.

    Hours without an earlier day to compare with give no row.
    """
    hourly = rollups.rollup(valued_samples(read_table(spark, tables_dir, "perf_samples")), "hour")
    earlier = Window.partitionBy(*SERIES, F.hour("bucket")).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    compared = hourly.select(*SERIES, "bucket", "avg", F.count("avg").over(earlier).alias("baseline_days"), F.sum("avg").over(earlier).cast(TOTAL_TYPE).alias("levels"))
    baseline = exact_mean_2dp(F.col("levels"), F.col("baseline_days"))
    return compared.filter(F.col("baseline_days") > 0).withColumn("baseline", baseline).select(
        *SERIES,
        "bucket",
        "avg",
        "baseline_days",
        "baseline",
        (F.col("avg") - F.col("baseline")).cast("decimal(19,2)").alias("change"),
        F.when(F.col("baseline") != 0, F.col("avg").cast("double") / F.col("baseline").cast("double")).alias("ratio"),
    )


def missed_pulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The time ranges in which a device delivered no samples of a metric, ready to be requested again.

    Neighbouring sample times are compared within each day, then across days,
    so no task holds a device's whole history.
    """
    times = read_table(spark, tables_dir, "perf_samples").select(*DEVICE_METRIC, utc_day(F.col("ts")).alias("day"), "ts").distinct()
    in_day = Window.partitionBy(*DEVICE_METRIC, "day").orderBy("ts")
    across = Window.partitionBy(*DEVICE_METRIC).orderBy("day")
    days = times.groupBy(*DEVICE_METRIC, "day").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    steps = times.select(*DEVICE_METRIC, F.col("ts").alias("last_before"), F.lead("ts").over(in_day).alias("first_after")).unionByName(
        days.select(*DEVICE_METRIC, F.col("last").alias("last_before"), F.lead("first").over(across).alias("first_after"))
    )
    minutes = F.when(F.col("metric").contains("_Long_"), 15).otherwise(1)
    intervals = F.floor((F.unix_micros("first_after") - F.unix_micros("last_before")) / (minutes * 60_000_000))
    asked = F.concat_ws(":", F.date_format("last_before", "yyyyMMddHHmm"), F.date_format("first_after", "yyyyMMddHHmm"))
    return steps.withColumn("missed", intervals - 1).filter(F.col("missed") >= 1).select(
        *DEVICE_METRIC, "last_before", "first_after", "missed", F.when(F.col("device_type") == "array", asked).alias("request_range")
    )


def optics_decline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend per day and lowest reading of each port's optical power, beside how often the port counted CRC errors.

    The trend is the least-squares line through all readings; a port needs
    readings on two days to have one.
    """
    perf = read_table(spark, tables_dir, "perf_samples")
    optics = perf.filter(is_sfp(F.col("metric")))
    # Times count from the first reading: as doubles since 1970 they would leave the slope too few digits.
    start = optics.agg(F.min(F.unix_micros("ts"))).first()[0] or 0
    elapsed = (F.unix_micros("ts") - F.lit(start)).cast("double")
    lowest = peak_key(F.col("value"), F.col("ts"), True)
    power = valued_samples(optics).groupBy(*SERIES).agg(
        F.count("value").alias("n"),
        F.max(lowest).alias("lowest"),
        (F.regr_slope(F.col("value").cast("double"), elapsed) * MICROS_PER_DAY).alias("slope_per_day"),
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
    )
    errors = valued_samples(perf.filter(F.col("metric") == "CRC")).filter(F.col("value") > 0).groupBy(*PORT).agg(F.count("ts").alias("crc_times"))
    return power.filter(utc_day(F.col("first")) < utc_day(F.col("last"))).join(errors, PORT, "left").select(
        *SERIES,
        "n",
        peak_value(F.col("lowest"), True).alias("lowest"),
        peak_time(F.col("lowest")).alias("lowest_ts"),
        "slope_per_day",
        F.coalesce("crc_times", F.lit(0)).cast("bigint").alias("crc_times"),
    )


def port_workload_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each port's requests, throughput, request size and response time per hour, from the snapshot store.

    Response time is weighted by the requests it applies to; moments without
    requests, marked by a response of -3, have none.
    """
    metrics = {"Port_IOPS": "iops", "Port_KBPS": "kbps", "Port_Response": "reply"}
    snapshots = read_table(spark, tables_dir, "device_snapshots")
    samples = stores.snapshot_samples(snapshots).filter(F.col("metric").isin(*metrics) & F.col("ts").isNotNull())
    dealt = deal_out(samples.withColumn("hour", bucket_of(F.col("ts"), "hour")), [*PORT, "hour"], stores.entry_count(snapshots, "cells"))
    moments = dealt.groupBy(*PORT, "hour", "ts").agg(*(F.max(F.when(F.col("metric") == m, F.col("value"))).alias(c) for m, c in metrics.items()))
    readings = moments.filter(F.col("iops").isNotNull() & F.col("kbps").isNotNull())
    weight = F.when((F.col("iops") > 0) & (F.col("reply") != NO_IO_SENTINEL), F.col("iops").cast("double"))
    hours = readings.groupBy(*PORT, "hour").agg(
        F.count("ts").alias("n"),
        F.sum("iops").cast(TOTAL_TYPE).alias("iops"),
        F.sum("kbps").cast(TOTAL_TYPE).alias("kbps"),
        F.sum(weight * F.col("reply").cast("double")).alias("waited"),
        F.sum(weight).alias("weight"),
    )
    return hours.select(
        *PORT,
        "hour",
        "n",
        exact_mean_2dp(F.col("iops"), F.col("n")).alias("avg_iops"),
        exact_mean_2dp(F.col("kbps"), F.col("n")).alias("avg_kbps"),
        F.when(F.col("iops") != 0, F.col("kbps").cast("double") / F.col("iops").cast("double")).alias("kb_per_io"),
        (F.col("waited") / F.col("weight")).alias("response"),
    )
