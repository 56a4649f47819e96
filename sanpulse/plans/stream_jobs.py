"""Streaming jobs over the landing tables, run until the available input is consumed.

Each job streams the table's files, writes through a checkpointed sink in
a fresh run folder, and returns the sink's content read back in batch. The
same job started again on the same folders resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanpulse.functions import times
from sanpulse.operators.rollups import daily_from_hourly
from sanpulse.operators.samples import ROWS_PER_TASK
from sanpulse.schema import EXPORT_FILES, PERF_SAMPLES, SAMPLES, SERIES
from sanpulse.session import limit_scans, new_run_dir
from sanpulse.sources.tables import monitored_name_list, read_table, read_written
from sanpulse.streaming import silence, streams

SILENT_AFTER = "15 minutes"
ROLLUP_COLUMNS = SERIES + ["bucket", "n", "total", "avg", "peak", "peak_ts"]
STATE_STORE = "spark.sql.streaming.stateStore"
# All stores of an executor share one bounded piece of memory; counting their rows would read each key before it is written.
STATE_ON_DISK = {
    f"{STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def _table_glob(tables_dir: str, name: str) -> str:
    """A glob naming one table's Parquet files, usable as a streaming file source."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def sample_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return streams.file_table_stream(spark, _table_glob(tables_dir, "perf_samples"), PERF_SAMPLES)


@contextmanager
def state_tasks(spark: SparkSession, tables_dir: str) -> Iterator[None]:
    """Streams started here keep their state on disk, in enough parts for the samples that wait.

    A window's samples are state until it closes, which a large backlog would fill
    the executors' memory with. A checkpoint keeps the store and number of parts it began with.
    """
    limit_scans(spark)
    parts = "spark.sql.shuffle.partitions"
    needed = -(-read_table(spark, tables_dir, "perf_samples").count() // ROWS_PER_TASK)
    settings = STATE_ON_DISK | {parts: str(max(int(spark.conf.get(parts)), needed))}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _run(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def run_export_ingest(spark: SparkSession, files_stream: DataFrame, names: list[str] | None, out: str) -> str:
    """Append typed samples of each newly listed export file to `<out>/samples`, partitioned by day."""
    samples = streams.export_samples(files_stream, names).withColumn("day", times.utc_day(F.col("ts")))
    _run(streams.start_file_sink(samples, f"{out}/samples", f"{out}/checkpoint"))
    return f"{out}/samples"


def stream_export_ingest(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Ingest export files as a stream; processed files are tracked in the checkpoint."""
    names = monitored_name_list(read_table(spark, tables_dir, "monitor_list"))
    files = streams.file_table_stream(spark, _table_glob(tables_dir, "export_files"), EXPORT_FILES)
    path = run_export_ingest(spark, files, names, out or new_run_dir(spark, "stream-ingest"))
    return read_written(spark, path, SAMPLES).select("device_type", "serial", "metric", "component", "ts", "value")


def run_dedup(samples_stream: DataFrame, out: str) -> str:
    """Store the first arrival of every series and time under `<out>/samples`, by day and batch."""
    path = f"{out}/samples"
    write = samples_stream.writeStream.foreachBatch(lambda batch, batch_id: streams.store_first_arrivals(batch, batch_id, path))
    _run(write.option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    return path


def stream_dedup(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Remove repeats of overlapping pulls in a stream; the stored days tell which times are known."""
    path = run_dedup(sample_stream(spark, tables_dir), out or new_run_dir(spark, "stream-dedup"))
    return read_written(spark, path, PERF_SAMPLES).select(*[f.name for f in PERF_SAMPLES.fields])


def closed_windows(samples_stream: DataFrame, grain: str, delay: str = streams.DEFAULT_DELAY) -> DataFrame:
    """Rollup rows of the windows that the watermark has passed, with their day."""
    rows = streams.windowed_rollup(streams.first_arrival_values(samples_stream, delay), grain)
    return rows.withColumn("day", times.utc_day(F.col("bucket")))


def run_windowed_rollup(samples_stream: DataFrame, grain: str, out: str, delay: str = streams.DEFAULT_DELAY) -> str:
    _run(streams.start_file_sink(closed_windows(samples_stream, grain, delay), f"{out}/rollups", f"{out}/checkpoint"))
    return f"{out}/rollups"


def stream_rollup_10min(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """10-minute rollups emitted once each window closes under the watermark."""
    samples = sample_stream(spark, tables_dir)
    with state_tasks(spark, tables_dir):
        path = run_windowed_rollup(samples, "10min", out or new_run_dir(spark, "stream-10min"))
    return read_written(spark, path, closed_windows(samples, "10min").schema).select(*ROLLUP_COLUMNS)


def stream_rollup_hourly(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Hourly rollups emitted once each window closes under the watermark."""
    samples = sample_stream(spark, tables_dir)
    with state_tasks(spark, tables_dir):
        path = run_windowed_rollup(samples, "hour", out or new_run_dir(spark, "stream-hourly"))
    return read_written(spark, path, closed_windows(samples, "hour").schema).select(*ROLLUP_COLUMNS)


def run_running_daily(spark: SparkSession, samples_stream: DataFrame, out: str, delay: str = streams.DEFAULT_DELAY) -> str:
    """Closed hourly rows are stored per batch, then the touched days' daily rows are recomputed and replaced."""
    hourly = closed_windows(samples_stream, "hour", delay)
    hourly_path, daily_path = f"{out}/hourly", f"{out}/daily"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # The batch is used three times; keeping it avoids re-running the micro-batch plan.
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if batch.isEmpty():
                return
            streams.store_batch(batch, batch_id, hourly_path)
            streams.refresh_daily(spark, hourly_path, daily_path, batch)
        finally:
            batch.unpersist()

    query = hourly.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start()
    _run(query)
    return daily_path


def stream_running_daily(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Daily rows kept current from the stream's closed hourly rows."""
    samples = sample_stream(spark, tables_dir)
    with state_tasks(spark, tables_dir):
        path = run_running_daily(spark, samples, out or new_run_dir(spark, "stream-daily"))
    hours = spark.createDataFrame([], closed_windows(samples, "hour").schema)
    return read_written(spark, path, daily_from_hourly(hours.drop("day")).schema).select(*SERIES, "day", "n", "avg", "peak", "peak_ts")


def run_latest_time(samples_stream: DataFrame, out: str) -> str:
    """Per-device maxima in update mode; each batch's updated rows are logged under its batch id."""
    latest = samples_stream.groupBy("device_type", "serial").agg(F.max("ts").alias("latest_ts"))
    updates = f"{out}/updates"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        streams.append_batch(batch, batch_id, updates)

    query = (
        latest.writeStream.outputMode("update")
        .foreachBatch(each_batch)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return updates


def stream_latest_time(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Each device's newest sample time, kept current as samples stream in."""
    path = run_latest_time(sample_stream(spark, tables_dir), out or new_run_dir(spark, "stream-latest"))
    return streams.latest_times(read_written(spark, path, "device_type string, serial string, latest_ts timestamp"))



def run_silence_watch(samples_stream: DataFrame, out: str, timeout: str = SILENT_AFTER) -> None:
    """Raise alarms under `<out>/alarms` for devices that stopped delivering, as batches arrive."""
    write = samples_stream.writeStream.foreachBatch(lambda batch, batch_id: silence.hear_batch(batch, batch_id, out, timeout))
    _run(write.option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())


def silent_devices(spark: SparkSession, tables_dir: str, timeout: str = SILENT_AFTER, out: str | None = None) -> DataFrame:
    """When each device fell silent and when it was heard again; alarms are raised while the stream runs."""
    out = out or new_run_dir(spark, "silence")
    run_silence_watch(sample_stream(spark, tables_dir), out, timeout)
    return silence.silences(read_written(spark, f"{out}/heard", silence.HEARD), timeout)
