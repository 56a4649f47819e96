"""Jobs that judge the service of the devices: response times, overload, link errors, new load levels, even series."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sanpulse.functions.numbers import NO_IO_SENTINEL, VALUE_TYPE, exact_div
from sanpulse.functions.times import MICROS_PER_MINUTE, bucket_of, floor_to
from sanpulse.operators import rollups
from sanpulse.operators.samples import valued_samples
from sanpulse.schema import SERIES
from sanpulse.session import new_run_dir
from sanpulse.sinks.writers import write_partitioned
from sanpulse.sources.tables import read_table

DEVICE = ["device_type", "serial"]
PORT = ["device_type", "serial", "component"]
RESPONSE_METRICS = ("Port_Response", "LDEV_Response")
# Values a sketch keeps per level; its ranks are then off by far less than a hundredth.
SKETCH_SIZE = 1000
# Above these values a processor, cache, port or volume is overloaded.
OVERLOAD_LIMITS = {"PHY_Short_MP": 80, "PHY_Short_Write_Pending_Rate": 30, "Port_Response": 1000, "LDEV_Response": 1000}
OVERLOAD_GAP = "10 minutes"
MAX_GAP_MINUTES = 15


# ------------------------------------------------------------ response times


def response_summaries(perf: DataFrame) -> DataFrame:
    """Per series and hour: how many response times there are, the largest, and a mergeable sketch of all of them."""
    replies = valued_samples(perf.filter(F.col("metric").isin(*RESPONSE_METRICS))).filter(F.col("value") != NO_IO_SENTINEL)
    return replies.groupBy(*SERIES, "hour").agg(
        F.count("value").alias("n"),
        F.max("value").alias("peak"),
        F.kll_sketch_agg_double(F.col("value").cast("double"), F.lit(SKETCH_SIZE)).alias("sketch"),
    )


def percentiles_of(summaries: DataFrame, grain: str) -> DataFrame:
    """Percentiles of each hour, or of each day merged from its hours; the samples are not needed again."""
    merged = summaries.groupBy(*SERIES, bucket_of(F.col("hour"), grain).alias("bucket")).agg(
        F.sum("n").alias("n"), F.max("peak").alias("peak"), F.kll_merge_agg_double("sketch").alias("sketch")
    )
    found = F.kll_sketch_get_quantile_double("sketch", F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99)))
    rows = merged.withColumn("found", found)
    return rows.select(*SERIES, F.lit(grain).alias("grain"), "bucket", "n", *(F.get("found", F.lit(i)).alias(name) for i, name in enumerate(("p50", "p95", "p99"))), "peak")


def response_percentiles(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Median, 95th and 99th percentile of response times per port or volume, hour and day.

    Moments without I/O are ignored. The hourly summaries are stored in `table`,
    partitioned by day (a new folder by default), where a rerun replaces the
    days it covers; `percentiles_of` gives any longer period from them.
    """
    table = table or new_run_dir(spark, "response-summaries")
    fresh = response_summaries(read_table(spark, tables_dir, "perf_samples"))
    write_partitioned(fresh.withColumn("day", F.to_date("hour")), table, ["day"], mode="overwrite")
    stored = spark.read.schema(fresh.schema).parquet(table)
    return percentiles_of(stored, "hour").unionByName(percentiles_of(stored, "day"))


# ------------------------------------------------------------ overload


def overload_episodes(spark: SparkSession, tables_dir: str, limits: dict[str, int] | None = None, gap: str = OVERLOAD_GAP) -> DataFrame:
    """Each device's overload spells across all its components, with their worst moment.

    A spell goes on while values above their metric's limit are at most `gap`
    apart. The spells are found from the distinct moments of a device; the values
    then join them by the hour, so a device with many values keeps many tasks busy.
    """
    limits = limits or OVERLOAD_LIMITS
    # Loads of different metrics are compared as whole multiples, which needs no rounding.
    common = math.lcm(*limits.values())
    weight = F.coalesce(*(F.when(F.col("metric") == name, F.lit(common // limit)) for name, limit in limits.items()))
    samples = valued_samples(read_table(spark, tables_dir, "perf_samples").filter(F.col("metric").isin(*limits)))
    load = (F.col("value") * weight.cast("decimal(12,0)")).alias("load")
    breaches = samples.select(*SERIES, "hour", "ts", "value", load).filter(F.col("load") > common)
    session = F.session_window("ts", gap)
    spells = breaches.select(*DEVICE, "ts").distinct().groupBy(*DEVICE, session).agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"))
    hours = F.sequence(bucket_of(F.col("start_ts"), "hour"), bucket_of(F.col("end_ts"), "hour"), F.expr("INTERVAL 1 HOUR"))
    by_hour = spells.select(*DEVICE, "start_ts", "end_ts", F.explode(hours).alias("hour"))
    members = breaches.join(by_hour, [*DEVICE, "hour"]).filter(F.col("ts").between(F.col("start_ts"), F.col("end_ts")))
    spell = [*DEVICE, "start_ts", "end_ts"]
    worst = F.min(F.struct((-F.col("load")).alias("load"), (-F.unix_micros("ts")).alias("time"), "metric", "component", "ts", "value"))
    series = members.groupBy(*spell, "metric", "component").agg(F.count("ts").alias("breaches"), worst.alias("worst"))
    return series.groupBy(*spell).agg(
        F.sum("breaches").alias("breaches"),
        F.count("component").alias("series"),
        F.sort_array(F.collect_set("metric")).alias("metrics"),
        F.min("worst").alias("worst"),
    ).select(*spell, "breaches", "series", "metrics", *(F.col(f"worst.{name}").alias(f"worst_{name}") for name in ("ts", "metric", "component", "value")))


# ------------------------------------------------------------ link errors


def crc_last_optics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last optical power readings at or before each time a port reported CRC errors, however old.

    Readings are carried forward within each hour, and from hour to hour by
    the last one of each, so no task sorts a port's whole history of samples.
    """
    optics = {"tx": "SFP_TX_POWOR", "rx": "SFP_RX_POWOR"}
    perf = read_table(spark, tables_dir, "perf_samples").filter(F.col("metric").isin("CRC", *optics.values()))
    samples = valued_samples(perf, PORT)
    readings = samples.select(*PORT, "hour", "ts", "metric", "value", *(F.when(F.col("metric") == metric, F.struct("ts", "value")).alias(name) for name, metric in optics.items()))
    so_far = Window.partitionBy(*PORT, "hour").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*PORT).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    errors = readings.select(*PORT, "hour", "ts", "metric", "value", *(F.max(name).over(so_far).alias(name) for name in optics)).filter("metric = 'CRC' and value > 0")
    hours = readings.groupBy(*PORT, "hour").agg(*(F.max(name).alias(name) for name in optics))
    before = hours.select(*PORT, "hour", *(F.max(name).over(earlier).alias(f"{name}_before") for name in optics))
    found = errors.join(before, [*PORT, "hour"]).select(*PORT, "ts", F.col("value").alias("crc"), *(F.coalesce(name, f"{name}_before").alias(name) for name in optics))
    return found.select(*PORT, "ts", "crc", *(F.col(f"{name}.{field}").alias(f"{name}_{what}") for name in optics for field, what in (("value", "power"), ("ts", "ts"))))


# ------------------------------------------------------------ even series


def even_minute_series(spark: SparkSession, tables_dir: str, max_gap: int = MAX_GAP_MINUTES) -> DataFrame:
    """Every series with one value per minute; gaps of at most `max_gap` minutes are filled on a straight line and marked.

    Neighbours are paired within each hour, then across hours.
    """
    samples = valued_samples(read_table(spark, tables_dir, "perf_samples")).filter(F.col("value") != NO_IO_SENTINEL)
    minutes = samples.groupBy(*SERIES, "hour", floor_to(F.col("ts"), 1).alias("minute")).agg(F.max_by("value", "ts").alias("value"))
    point = F.struct("minute", "value")
    inside = Window.partitionBy(*SERIES, "hour").orderBy("minute")
    across = Window.partitionBy(*SERIES).orderBy("hour")
    measured = minutes.select(*SERIES, "minute", "value", F.lead(point).over(inside).alias("next"))
    ends = minutes.groupBy(*SERIES, "hour").agg(F.min(point).alias("first"), F.max(point).alias("last"))
    joints = ends.select(*SERIES, "last.minute", "last.value", F.lead("first").over(across).alias("next"))
    steps = measured.unionByName(joints).withColumn("gap", ((F.unix_micros("next.minute") - F.unix_micros("minute")) / MICROS_PER_MINUTE).cast("int"))
    filled = steps.filter(F.col("gap").between(2, max_gap)).select("*", F.explode(F.sequence(F.lit(1), F.col("gap") - 1)).alias("at"))
    whole = lambda value: (value * 10_000).cast("decimal(24,0)")
    line = whole(F.col("value")) * (F.col("gap") - F.col("at")) + whole(F.col("next.value")) * F.col("at")
    size = exact_div((F.abs(line) * 2 + F.col("gap")).cast("decimal(38,0)"), (F.col("gap") * 2).cast("decimal(10,0)"))
    between = (F.when(line < 0, -size).otherwise(size) / 10_000).cast(VALUE_TYPE)
    minute = F.timestamp_micros(F.unix_micros("minute") + F.col("at") * MICROS_PER_MINUTE)
    return measured.select(*SERIES, "minute", "value", F.lit(False).alias("filled")).unionByName(
        filled.select(*SERIES, minute.alias("minute"), between.alias("value"), F.lit(True).alias("filled"))
    )


# ------------------------------------------------------------ load levels


def level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hour at which each series' load moved to a new level: the split of its hourly means with the least squared error.

    Works on the sums up to each hour. Splits whose errors differ by less than a
    billionth of the whole count as equal, and the earliest of them is taken.
    """
    hourly = rollups.rollup(valued_samples(read_table(spark, tables_dir, "perf_samples")), "hour")
    every = Window.partitionBy(*SERIES)
    order = every.orderBy("bucket")
    level = F.col("avg").cast("double")
    centred = hourly.select(*SERIES, "bucket", "avg", F.avg(level).over(every).alias("middle"), F.count("avg").over(every).alias("hours"))
    # Distances from the middle keep the sums small, and with them the loss of digits.
    away = F.col("avg").cast("double") - F.col("middle")
    sums = centred.select(
        *SERIES, "middle", "hours",
        F.lead("bucket").over(order).alias("shift_at"),
        F.row_number().over(order).cast("long").alias("hours_before"),
        F.sum(away).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("before"),
        F.sum(away).over(every).alias("all"),
        F.sum(away * away).over(every).alias("whole"),
        (F.min("avg").over(every) != F.max("avg").over(every)).alias("moves"),
    ).filter("moves and shift_at is not null")
    after, hours_after = F.col("all") - F.col("before"), F.col("hours") - F.col("hours_before")
    split = sums.withColumn("error", F.col("whole") - F.col("before") * F.col("before") / F.col("hours_before") - after * after / hours_after)
    best = split.withColumn("least", F.min("error").over(every)).filter(F.col("error") <= F.col("least") + 1e-9 * F.col("whole"))
    first = best.groupBy(*SERIES).agg(F.min(F.struct("shift_at", "hours_before", hours_after.alias("hours_after"), (F.col("middle") + F.col("before") / F.col("hours_before")).alias("mean_before"), (F.col("middle") + after / hours_after).alias("mean_after"), (1 - F.col("error") / F.col("whole")).alias("explained"))).alias("found"))
    return first.select(*SERIES, "found.*")
