"""Structured Streaming jobs: ingest, dedup, windowed rollups, running daily rows, latest times.

Every stream has a checkpoint; file sinks and `foreachBatch` writers keyed
by batch id make restarts neither lose nor repeat output. Event time is the
sample time `ts`; the watermark delay (30 minutes by default) exceeds the
15-minute long-range sampling interval.

Shapes:

* rollups: first arrival per (series, ts) with `min_by(value, seq)`, then a
  tumbling-window aggregate; both are append-mode aggregations chained under
  one watermark, so a window is emitted once, after it closes.
* dedup: per batch the first row of every series and time, without those
  that the stored days already hold, so every key is stored once.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from sanpulse.functions import times
from sanpulse.functions.numbers import parse_value
from sanpulse.functions.peaks import peak_key
from sanpulse.operators import rollups
from sanpulse.schema import PERF_SAMPLES, SERIES
from sanpulse.sources import exports
from sanpulse.sources.tables import read_written

DEFAULT_DELAY = "30 minutes"


def file_table_stream(spark: SparkSession, path_glob: str, table_schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files as they are listed under a path or glob."""
    reader = spark.readStream.schema(table_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path_glob)


def raw_export_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw export files landing under `root` at any depth: path, modification_time, content."""
    reader = spark.readStream.format("text").option("wholetext", True).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.load(root)
    return lines.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modification_time"),
        F.col("value").alias("content"),
    )


def export_samples(files: DataFrame, names: list[str] | None) -> DataFrame:
    """Typed samples from a stream (or batch) of export file rows, parsed as in batch ingest."""
    chosen = exports.select_files(files, names)
    rows = exports.data_rows(exports.file_facts(chosen))
    return exports.typed_cells(rows).select(F.lit("array").alias("device_type"), "serial", "metric", "component", "ts", "value")


def start_file_sink(stream: DataFrame, path: str, checkpoint: str, partition_cols=("day",)):
    """Append a stream to a partitioned Parquet folder, once, until the available input is consumed."""
    return (
        stream.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .partitionBy(*partition_cols)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


# ------------------------------------------------------------------ rollups


def first_arrival_values(samples: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Per series and ts the value of the smallest seq (even if NULL), finalised once the watermark passes ts."""
    watermarked = samples.withWatermark("ts", delay).select(*SERIES, "ts", "value", "seq")
    # Hardly any rows share a series and time, so grouping them before they are dealt out would only take memory.
    return watermarked.repartition(*SERIES, "ts").groupBy(*SERIES, "ts").agg(
        F.min_by(parse_value(F.col("value")), F.col("seq")).alias("value")
    )


def windowed_rollup(values: DataFrame, grain: str) -> DataFrame:
    """Tumbling-window rollup rows of valued samples; append mode emits each window after it closes."""
    width = f"{times.GRAIN_MINUTES[grain]} minutes"
    valued = values.filter(F.col("value").isNotNull())
    partial = valued.groupBy(*SERIES, F.window("ts", width).alias("w")).agg(
        F.count("value").alias("n"),
        F.sum("value").cast("decimal(38,4)").alias("total"),
        F.max(peak_key(F.col("value"), F.col("ts"))).alias("peak_key"),
    )
    return rollups.finish(partial.withColumn("bucket", F.col("w.start")).drop("w"))


# -------------------------------------------------------------------- dedup


def store_first_arrivals(batch: DataFrame, batch_id: int, path: str) -> None:
    """Append the batch's first row per series and time, unless an earlier batch has stored that time.

    The stored rows of the days that the batch touches are the memory of the
    stream, so a first arrival counts however late it is. A replayed batch
    replaces its own rows.
    """
    key = [*SERIES, "ts"]
    first = batch.groupBy(*key).agg(F.min_by(F.struct("seq", "value", "pulled_at"), "seq").alias("row"))
    first = first.select("row.seq", *key, "row.value", "row.pulled_at", times.utc_day(F.col("ts")).alias("day"))
    stored = read_written(batch.sparkSession, path, StructType([*PERF_SAMPLES.fields, StructField("day", DateType()), StructField("batch_id", LongType())]))
    earlier = stored.filter(F.col("batch_id") != batch_id).join(first.select("day").distinct(), "day", "left_semi").select(*(F.col(name).alias(f"_{name}") for name in key))
    same = reduce(and_, (F.col(name).eqNullSafe(F.col(f"_{name}")) for name in key))
    store_batch(first.join(earlier, same, "left_anti"), batch_id, path)


# ------------------------------------------------- foreachBatch writers


def append_batch(batch: DataFrame, batch_id: int, path: str, partition_cols=()) -> None:
    """Write one micro-batch into its own `batch_id=` folder; a replayed batch overwrites its own output."""
    writer = batch.write.mode("overwrite")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(f"{path}/batch_id={batch_id}")


def store_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch into its days' folders, apart from other batches; a replayed batch overwrites its own output."""
    rows = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(path)


def latest_times(updates: DataFrame) -> DataFrame:
    """The current latest time per device from the update log: the largest reported value."""
    return updates.groupBy("device_type", "serial").agg(F.max("latest_ts").alias("latest_ts"))


MAX_PRUNED_DAYS = 1000


def refresh_daily(spark: SparkSession, hourly_path: str, daily_path: str, batch: DataFrame) -> None:
    """Recompute the daily rows of the days a batch of hourly rows touched, from every stored hour of those days.

    Stored hours are partitioned by day. When a batch touches up to 1000
    days (the usual case: one or two), they are applied as a partition
    filter, so the refresh reads only those days' folders; a larger batch
    (a backfill) is restricted with a semi-join on its days instead.
    """
    touched = batch.select("day").distinct()
    days = [r.day for r in touched.limit(MAX_PRUNED_DAYS + 1).collect()]
    stored = spark.read.parquet(hourly_path)
    if len(days) <= MAX_PRUNED_DAYS:
        stored = stored.filter(F.col("day").isin(days))
    else:
        stored = stored.join(touched, "day", "left_semi")
    stored = stored.drop("batch_id", "day")
    daily = rollups.daily_from_hourly(stored)
    daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(daily_path)
