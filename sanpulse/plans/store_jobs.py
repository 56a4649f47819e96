"""Jobs around the two stores: loading them from exports, flattening them, rolling snapshots up.

The per-instant snapshot store holds one row per (time, device, metric) with
every component's value; the per-series store one row per series with its
time-value points. Loading, draining and rolling up are grouped aggregates
and joins; each collected list is bounded by one snapshot's components or
one series' points of the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanpulse.functions import strings, times
from sanpulse.functions.numbers import exact_mean_2dp, parse_value
from sanpulse.operators import catalogs, records, reshape, rollups
from sanpulse.operators.samples import deal_out, last_write_values
from sanpulse.schema import SERIES
from sanpulse.session import new_run_dir
from sanpulse.sinks import rollup_table
from sanpulse.sinks.writers import write_bulk_text, write_rollups
from sanpulse.sources import exports, stores
from sanpulse.sources.tables import aliases, bounded_broadcast, monitored_name_list, read_table, stage

DEFAULT_AS_OF = "2026-03-06 00:00:00"
IDLE_TTL = "2 days"
ROLLUP_OUT = SERIES + ["bucket", "n", "avg", "peak", "peak_ts", "grain"]


# ------------------------------------------------------------ flattening


def series_store_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed sample per stored point of the per-series store."""
    return stores.series_store_samples(read_table(spark, tables_dir, "series_store"))


def snapshot_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed sample per cell of the snapshot store; the way switch data enters the samples."""
    return stores.snapshot_samples(read_table(spark, tables_dir, "device_snapshots"))


def index_hour_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot samples each hour-index entry lists; listed times without a snapshot give nothing."""
    entries = stores.time_index_entries(read_table(spark, tables_dir, "time_index"))
    snapshots = stores.snapshot_keys(read_table(spark, tables_dir, "device_snapshots"))
    listed = entries.join(snapshots, ["device_type", "serial", "time_text"])
    return stores.typed_snapshot_cells(listed, "index_hour")


def hourly_count_max_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored series and hour of the per-series store: count, maximum and 2-place mean."""
    points = stores.series_points(read_table(spark, tables_dir, "series_store"))
    valued = points.select(
        "serial", "metric", "component", F.substring("t", 1, 13).alias("hour"), parse_value(F.col("v")).alias("value")
    ).filter(F.col("value").isNotNull())
    grouped = valued.groupBy("serial", "metric", "component", "hour").agg(
        F.max("value").alias("max_value"), F.sum("value").alias("total"), F.count("value").alias("n")
    )
    return grouped.select(
        "serial", "metric", "component", "hour", "max_value", exact_mean_2dp(F.col("total"), F.col("n")).alias("avg_value"), "n"
    )


def samples_to_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last-write samples reshaped into per-instant snapshots."""
    typed = last_write_values(read_table(spark, tables_dir, "perf_samples"), ["device_type", "serial", "metric"])
    return reshape.to_snapshots(typed)


def samples_to_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last-write samples reshaped into per-series, per-day point lists."""
    typed = last_write_values(read_table(spark, tables_dir, "perf_samples"), span="day")
    return reshape.to_series(typed)


def expire_idle(series: DataFrame, as_of: str, ttl: str = IDLE_TTL) -> DataFrame:
    """Series written within `ttl` before as_of, unchanged with all their points, however old."""
    cutoff = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {ttl}")
    return series.filter(F.col("last_write") > cutoff)


def expire_idle_series(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Drop whole series not written for two days before as_of; active series keep every point."""
    return expire_idle(read_table(spark, tables_dir, "series_store"), as_of)


def drain_rows(series: DataFrame) -> DataFrame:
    """The per-series store as raw text sample rows, each with the day of its own time."""
    points = stores.series_points(series)
    return points.select(
        F.col("t").alias("check_date"),
        F.col("serial").alias("ctrl_unum"),
        F.col("metric").alias("flag_nm"),
        F.col("component").alias("cols_nm"),
        F.col("v").alias("cols_value"),
        times.parse_time(F.substring("t", 1, 10), times.DAY_LABEL_FORMAT).cast("date").alias("day"),
    )


def series_store_drain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the per-series store into raw rows, written as tab-separated text, one folder per day."""
    rows = drain_rows(read_table(spark, tables_dir, "series_store"))
    out = new_run_dir(spark, "series-drain")
    if not rows.isEmpty():
        write_bulk_text(rows, f"{out}/raw")
    return rows


# ------------------------------------------------------------ comparing stores


def reconcile_sample_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One history of the landing table and both stores: which of them hold a sample, and whether their values differ.

    The three are stacked and grouped once by series and time. Serials and
    metric aliases of the per-series store are brought to the landing form.
    """
    landing = read_table(spark, tables_dir, "perf_samples").select(*SERIES, "ts", parse_value(F.col("value")).alias("value"), "seq")
    snapshot_store, series_store = read_table(spark, tables_dir, "device_snapshots"), read_table(spark, tables_dir, "series_store")
    n_rows = landing.count() + stores.entry_count(snapshot_store, "cells") + stores.entry_count(series_store, "points")
    snapshots = stores.snapshot_samples(snapshot_store)
    full_names = read_table(spark, tables_dir, "monitor_list").groupBy("alias").agg(F.min("file_name").alias("file_name"))
    points = stores.series_store_samples(series_store).withColumn("serial", strings.pad_serial(F.col("serial")))
    series = points.join(bounded_broadcast(full_names), F.col("metric") == F.col("alias"), "left").withColumn(
        "metric", F.coalesce(strings.metric_of_csv(F.col("file_name")), F.col("metric"))
    ).select(*snapshots.columns)
    stacked = landing.withColumn("store", F.lit("landing"))
    for name, samples in (("snapshots", snapshots), ("series", series)):
        stacked = stacked.unionByName(samples.withColumn("store", F.lit(name)), allowMissingColumns=True)

    def of(store: str, column: str):
        return F.when(F.col("store") == store, F.col(column))

    values = ["landing_value", "snapshot_value", "series_value"]
    dealt = deal_out(stacked.filter(F.col("ts").isNotNull()).withColumn("hour", times.bucket_of(F.col("ts"), "hour")), [*SERIES, "hour"], n_rows)
    return dealt.groupBy(*SERIES, "hour", "ts").agg(
        *(F.bool_or(F.col("store") == name).alias(f"in_{name}") for name in ("landing", "snapshots", "series")),
        F.max_by("value", of("landing", "seq")).alias("landing_value"),
        F.max(of("snapshots", "value")).alias("snapshot_value"),
        F.max(of("series", "value")).alias("series_value"),
    ).drop("hour").withColumn("conflict", F.coalesce(F.least(*values) < F.greatest(*values), F.lit(False))).select(
        *SERIES, "ts", "in_landing", "in_snapshots", "in_series", *values, "conflict"
    )


# ------------------------------------------------------------ loading stores


def _export_cells(spark: SparkSession, tables_dir: str, monitored_only: bool) -> DataFrame:
    files = read_table(spark, tables_dir, "export_files")
    names = monitored_name_list(read_table(spark, tables_dir, "monitor_list")) if monitored_only else None
    chosen = exports.select_files(files, names)
    rows = exports.data_rows(exports.file_facts(chosen)).filter(F.col("ts").isNotNull())
    return exports.cells(rows)


def series_store_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export CSV file as per-series store rows: dotted key, points by time, last write."""
    cells = _export_cells(spark, tables_dir, monitored_only=False)
    alias = aliases(read_table(spark, tables_dir, "monitor_list"))
    named = cells.join(bounded_broadcast(alias), "file_name", "left")
    flag = F.coalesce(F.col("alias"), F.col("metric"))
    keyed = named.select(
        strings.series_key(F.col("serial_plain"), flag, F.col("component")).alias("series_key"),
        "ts",
        "cell",
        F.struct("modification_time", "path", "line_no", "cell_no").alias("arrival"),
    )
    latest = keyed.groupBy("series_key", "ts").agg(
        F.max_by("cell", "arrival").alias("v"),
        F.max("arrival.modification_time").alias("written"),
    )
    return latest.groupBy("series_key").agg(
        F.sort_array(F.collect_list(F.struct(F.date_format("ts", times.STORE_TIME_FORMAT).alias("t"), F.col("v")))).alias("points"),
        F.max("written").alias("last_write"),
    )


def series_store_load(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Load every export CSV file into the per-series store; with as_of, series idle for two days before it are dropped."""
    store = series_store_rows(spark, tables_dir)
    if as_of is not None:
        store = expire_idle(store, as_of)
    out = new_run_dir(spark, "series-store")
    store.write.parquet(out)
    return spark.read.schema(store.schema).parquet(out)


def snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitored export files as snapshot store rows; the latest file wins a repeated cell."""
    cells = _export_cells(spark, tables_dir, monitored_only=True)
    latest = cells.groupBy("serial", "metric", "ts", "component").agg(
        F.max_by(parse_value(F.col("cell")), F.struct("modification_time", "path", "line_no", "cell_no")).alias("value")
    )
    grouped = latest.groupBy("serial", "metric", "ts").agg(
        F.sort_array(F.collect_list(F.struct("component", "value"))).alias("cells")
    )
    return grouped.select(
        strings.snap_key(F.col("ts"), F.col("serial"), F.col("metric")).alias("snap_key"), "serial", "metric", "ts", "cells"
    )


def snapshot_store_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load monitored export files into the snapshot store with its catalogs, hour index and latest times.

    Writes, under a fresh run folder: the snapshots, the device and metric
    catalogs grown by the new devices and metrics, the hourly lists of
    sample times (newest first) and each device's latest sample time.
    """
    out = new_run_dir(spark, "snapshot-store")
    snapshots = snapshot_rows(spark, tables_dir).withColumn("device_type", F.lit("array"))
    snapshots.write.parquet(f"{out}/snapshots")
    stored = spark.read.parquet(f"{out}/snapshots")
    known = read_table(spark, tables_dir, "devices")
    catalogs.device_catalog(stored, known).write.parquet(f"{out}/device_catalog")
    stored.groupBy("device_type", "metric").agg(F.count_distinct("serial").alias("devices")).write.parquet(f"{out}/metric_catalog")
    catalogs.hour_index(stored.select("device_type", "serial", "ts")).write.parquet(f"{out}/hour_index")
    catalogs.latest_sample_time(stored).write.parquet(f"{out}/latest_time")
    return stored.select("snap_key", "serial", "metric", "ts", "cells")


# ------------------------------------------------------------ snapshot rollups


def snapshot_values(snapshots: DataFrame) -> DataFrame:
    """Snapshot samples with a value, one per series and time: the largest value when stored twice."""
    samples = stores.snapshot_samples(snapshots).filter(F.col("value").isNotNull() & F.col("ts").isNotNull())
    by_hour = samples.withColumn("hour", times.bucket_of(F.col("ts"), "hour"))
    dealt = deal_out(by_hour, [*SERIES, "hour"], stores.entry_count(snapshots, "cells"))
    return dealt.groupBy(*SERIES, "hour", "ts").agg(F.max("value").alias("value"))


def snapshot_rollups(values: DataFrame) -> DataFrame:
    """10-minute and hourly rows of snapshot values, optical power reporting its minimum."""
    return rollups.rollup_grains(values, rollups.GRAINS, low_peak=True).select(*ROLLUP_OUT)


def snapshot_rollup_backfill(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Recompute 10-minute and hourly rollups over the whole snapshot store and overwrite their day partitions.

    `table` is the folder of the rollups (a new one by default). Days that the
    store no longer covers stay as they are; the rows of the others are returned.
    """
    rows = snapshot_rollups(snapshot_values(read_table(spark, tables_dir, "device_snapshots")))
    table = table or new_run_dir(spark, "snapshot-backfill")
    staged = stage(rows, "snapshot-rollups")
    write_rollups(staged, table)
    return staged.select(*ROLLUP_OUT)


def hourly_rollup_cycle(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One hourly cycle: roll up the previous clock hour of snapshot samples and refresh that day's daily rows.

    A sample counts when its own time lies in the hour, whatever hour the
    index files it under. Both grains are appended to the hour's day
    partitions of the rollup table (that day staged from the stored table); then the
    daily rows of every vendor the hour touched are recomputed from its
    stored hourly rows of that day, in one partition rewrite. An hour
    without samples changes nothing.
    """
    end = times.hour_start(as_of)
    start = end - F.expr("INTERVAL 1 HOUR")
    # Keys start with the time, so the hour is cut out of the store while it is read.
    first, last = (F.date_format(t, times.STORE_TIME_FORMAT) for t in (start, end))
    snapshots = read_table(spark, tables_dir, "device_snapshots").filter((F.col("snap_key") >= first) & (F.col("snap_key") < last))
    values = snapshot_values(snapshots).filter((F.col("ts") >= start) & (F.col("ts") < end))
    fresh = snapshot_rollups(values)
    out = new_run_dir(spark, "hourly-cycle")
    fresh.write.parquet(f"{out}/fresh")
    staged = spark.read.parquet(f"{out}/fresh")
    table = f"{out}/rollup_table"
    # Only the hour's day partitions change, so only they are staged.
    the_day = F.col("ins_date") == F.date_format(start, times.DAY_LABEL_FORMAT)
    rollup_table.create(read_table(spark, tables_dir, "stored_rollups").filter(the_day), table)
    if not staged.isEmpty():
        rollup_table.append(records.to_store_records(staged), table)
        scope = staged.select(F.date_format("bucket", times.DAY_LABEL_FORMAT).alias("ins_date"), "device_type")
        rollup_table.replace_days(spark, table, scope)
    return staged.select(*ROLLUP_OUT)
