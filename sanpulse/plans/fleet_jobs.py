"""Jobs over the whole fleet: load totals, the components that carry most of it, a daily report, causes of slowness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sanpulse.functions.numbers import NO_IO_SENTINEL, TOTAL_TYPE, exact_mean_2dp
from sanpulse.functions.strings import is_sfp
from sanpulse.functions.times import utc_day
from sanpulse.operators import rollups
from sanpulse.operators.companions import companions
from sanpulse.operators.samples import last_write_values, valued_samples
from sanpulse.plans.watch_jobs import DEVICE_METRIC, total_moments
from sanpulse.schema import SERIES
from sanpulse.sources.tables import read_table

DEVICE = ["device_type", "serial"]
BUSY_METRICS = ("Port_IOPS", "Port_KBPS", "LDEV_IOPS", "PHY_Short_MP", "throughput")
LEAST_HOURS = 3


def listed_devices(devices: DataFrame) -> DataFrame:
    """Host name and site of each device, from its entry with the largest id."""
    return devices.groupBy(*DEVICE).agg(F.max_by(F.struct("host_name", "site"), "device_id").alias("entry")).select(*DEVICE, "entry.*")


def fleet_load_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean load per device, day and metric, with sums per site and for the fleet from the same pass."""
    moments = total_moments(read_table(spark, tables_dir, "perf_samples"))
    days = moments.groupBy(*DEVICE_METRIC, utc_day(F.col("hour")).alias("day")).agg(F.sum("total").cast(TOTAL_TYPE).alias("total"), F.count("total").alias("n"))
    loads = days.withColumn("load", exact_mean_2dp(F.col("total"), F.col("n"), "decimal(38,2)"))
    placed = loads.join(listed_devices(read_table(spark, tables_dir, "devices")).drop("host_name"), DEVICE, "left")
    fleet = [F.col("day"), F.col("metric")]
    site = [*fleet, F.col("site")]
    device = [*site, *map(F.col, DEVICE)]
    sums = placed.groupingSets([device, site, fleet], *device).agg(
        F.when(F.grouping("serial") == 0, "device").when(F.grouping("site") == 0, "site").otherwise("fleet").alias("level"),
        F.count("load").alias("devices"),
        F.sum("load").cast("decimal(38,2)").alias("load"),
    )
    return sums.select("day", "metric", "level", "site", *DEVICE, "devices", "load")


def hot_components(spark: SparkSession, tables_dir: str, metrics=BUSY_METRICS, k: int = 10) -> DataFrame:
    """The k components that most often had a device's largest value, per metric and day."""
    samples = valued_samples(read_table(spark, tables_dir, "perf_samples").filter(F.col("metric").isin(*metrics)), DEVICE_METRIC)
    moment = Window.partitionBy(*DEVICE_METRIC, "hour", "ts")
    top = samples.withColumn("top", F.max("value").over(moment)).withColumn("first", F.min("component").over(moment))
    leads = (F.col("value") == F.col("top")) & (F.col("top") > 0)
    days = top.groupBy(*DEVICE_METRIC, utc_day(F.col("hour")).alias("day"), "component").agg(
        F.count_if(leads).alias("times_led"),
        F.sum("value").cast(TOTAL_TYPE).alias("total"),
        # Each moment is counted at one of its components.
        F.count_if((F.col("component") == F.col("first")) & (F.col("top") > 0)).alias("counted"),
    )
    day = Window.partitionBy(*DEVICE_METRIC, "day")
    order = day.orderBy(F.desc("times_led"), F.desc("total"), "component")
    whole = F.sum("total").over(day)
    ranked = days.select(
        *DEVICE_METRIC,
        "day",
        F.row_number().over(order).alias("rank"),
        "component",
        "times_led",
        F.sum("counted").over(day).alias("moments"),
        F.when(whole != 0, F.col("total").cast("double") / whole.cast("double")).alias("share"),
    )
    return ranked.filter((F.col("rank") <= k) & (F.col("times_led") > 0))


def fleet_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per device and day, also for days without a delivery."""
    perf, devices = read_table(spark, tables_dir, "perf_samples"), read_table(spark, tables_dir, "devices")
    samples = last_write_values(perf)
    value, metric = F.col("value"), F.col("metric")
    largest = lambda where: F.max(F.when(where, value))
    found = samples.groupBy(*DEVICE, utc_day(F.col("hour")).alias("day")).agg(
        F.count("ts").alias("delivered"),
        F.count_if(value.isNull()).alias("unusable"),
        F.max("ts").alias("last_ts"),
        largest(metric == "PHY_Short_MP").alias("top_busy"),
        largest(metric.isin("Port_Response", "LDEV_Response") & (value != NO_IO_SENTINEL)).alias("top_response"),
        F.min(F.when(is_sfp(metric), value)).alias("lowest_optics"),
        F.count_if((metric == "CRC") & (value > 0)).alias("crc_times"),
    )
    # A history has few days, so each device can be given the list of all.
    days = [row.day for row in perf.select(utc_day(F.col("ts")).alias("day")).distinct().orderBy("day").collect()]
    known = devices.select(*DEVICE).union(perf.select(*DEVICE)).distinct()
    lines = known.select(*DEVICE, F.explode(F.lit(days).cast("array<date>")).alias("day"))
    report = lines.join(listed_devices(devices), DEVICE, "left").join(found, [*DEVICE, "day"], "left")
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return report.select("day", *DEVICE, "host_name", "site", zero("delivered"), zero("unusable"), "last_ts", "top_busy", "top_response", "lowest_optics", zero("crc_times"))


def _mean(value: Column) -> Column:
    """An unrounded mean that is the same for equal ratios."""
    return F.sum(value).cast("decimal(28,4)") / F.count(value)


def latency_drivers(spark: SparkSession, tables_dir: str, least_hours: int = LEAST_HOURS) -> DataFrame:
    """How closely the load of each series follows the response time of its device, hour by hour."""
    samples = valued_samples(read_table(spark, tables_dir, "perf_samples"))
    replies = samples.filter((F.col("metric") == "Port_Response") & (F.col("value") != NO_IO_SENTINEL))
    response = replies.groupBy(*DEVICE, "hour").agg(_mean(F.col("value")).alias("reply"))
    load = samples.filter(~F.col("metric").contains("Response")).groupBy(*SERIES, "hour").agg(_mean(F.col("value")).alias("busy"))
    varies = lambda name: F.min(name) != F.max(name)
    reply, busy = F.col("reply").cast("double"), F.col("busy").cast("double")
    found = load.join(response, [*DEVICE, "hour"]).groupBy(*SERIES).agg(
        F.count("hour").alias("hours"),
        # A side that never changes has no spread to divide by.
        F.try_divide(F.covar_pop(reply, busy), F.stddev_pop(reply) * F.stddev_pop(busy)).alias("correlation"),
        (varies("reply") & varies("busy")).alias("varies"),
    )
    return found.filter(F.col("varies") & (F.col("hours") >= least_hours)).select(*SERIES, "hours", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "correlation")).alias("correlation"))


def port_companions(spark: SparkSession, tables_dir: str, min_hours: int = 12) -> DataFrame:
    """For each port the port anywhere in the fleet whose hourly traffic moves most like its own."""
    traffic = read_table(spark, tables_dir, "perf_samples").filter(F.col("metric").isin("Port_KBPS", "throughput"))
    return companions(rollups.rollup(valued_samples(traffic), "hour"), min_hours)
