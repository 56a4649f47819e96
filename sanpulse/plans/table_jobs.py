"""Jobs on the stored rollup table and on day-partitioned sample tables.

Queries over `stored_rollups` read it as the mixed 11-column table. Jobs
whose purpose is a change of the table (upsert, insert of new keys, vendor
day replacement, backfill) never write into the given table: they write the
new content of the partitions they change to a fresh run folder and return
the table as it now reads, the untouched stored partitions plus that
content. Applied in place, `sinks.rollup_table` rewrites the same
partitions of a table folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanpulse.functions import times
from sanpulse.functions.strings import is_sfp
from sanpulse.operators import merges, records, rollups
from sanpulse.operators.samples import valued_samples
from sanpulse.schema import RECORD_COLUMNS, RECORD_KEY, ROLLUP_RECORDS, SERIES
from sanpulse.session import new_run_dir
from sanpulse.sinks import rollup_table
from sanpulse.sinks.writers import write_partitioned
from sanpulse.sources.tables import bounded_broadcast, read_table, read_written, stage

# Parameters of the registered runs: a day, a vendor and a reference time
# inside the covered period.
DEFAULT_DAY = "2026-03-03"
DEFAULT_VENDOR = "switch"
DEFAULT_AS_OF = "2026-03-05 00:00:00"


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_rollups")


def fresh_hourly_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly rollups of the samples (optical power reports its minimum) as 11-column records."""
    valued = valued_samples(read_table(spark, tables_dir, "perf_samples"))
    hourly = rollups.rollup(valued, "hour", low_peak=True)
    return records.to_store_records(hourly, "hour")


def _staged_fresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fresh hourly records written once to the run folder, so each use reads them instead of recomputing."""
    path = new_run_dir(spark, "fresh-hourly")
    fresh_hourly_records(spark, tables_dir).write.parquet(path)
    return spark.read.schema(ROLLUP_RECORDS).parquet(path)


def _changed_table(spark: SparkSession, stored: DataFrame, touched: DataFrame | None, content: DataFrame, job: str) -> DataFrame:
    """Write the new content of the touched partitions and return the table as it now reads.

    The given table is only read: the new content of the (ins_date,
    device_type) partitions in `touched` is written, partitioned, to a run
    folder, and the result is the stored rows of every other partition plus
    that content. With `touched` None the content is appended (no stored
    row changes). The write is proportional to the change, not the table.
    """
    path = new_run_dir(spark, job)
    rollup_table.create(content, path)
    written = rollup_table.read_records(spark, path)
    kept = stored if touched is None else stored.join(touched, rollup_table.PARTITIONS, "left_anti")
    return kept.select(*RECORD_COLUMNS).unionByName(written)


# ------------------------------------------------------------ read-only queries


def stored_rollups_of_grain(
    spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, device_type: str = DEFAULT_VENDOR, grain: str = "hour"
) -> DataFrame:
    """One grain of one vendor and day from the mixed table, copies included."""
    stored = _stored(spark, tables_dir)
    picked = stored.filter((F.col("ins_date") == day) & (F.col("device_type") == device_type))
    return records.of_grain(picked, grain)


def peak_below_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored records whose peak is below their mean, for metrics whose peak is a maximum."""
    stored = _stored(spark, tables_dir)
    return stored.filter(
        F.col("cols_value_max").isNotNull()
        & F.col("cols_value_avg").isNotNull()
        & (F.col("cols_value_max") < F.col("cols_value_avg"))
        & ~is_sfp(F.col("flag_2"))
    )


def g1_rollup_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored hourly and daily rollups as seven-column text records."""
    return records.g1_records(_stored(spark, tables_dir))


def daily_max_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rows from the stored hourly records: numeric peak, its time, exact 2-place mean of means."""
    hourly = records.of_grain(_stored(spark, tables_dir), "hour")
    return records.daily_from_stored_hours(hourly)


def rollup_store_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All grains computed from the samples as 11-column records."""
    valued = valued_samples(read_table(spark, tables_dir, "perf_samples"))
    return records.to_store_records(rollups.all_grains(valued))


def new_rollup_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fresh hourly records whose key is not stored yet."""
    return merges.new_rollup_keys(fresh_hourly_records(spark, tables_dir), _stored(spark, tables_dir))


def matched_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fresh hourly records whose key is stored, with how many stored rows they replace."""
    return merges.matched_rollups(fresh_hourly_records(spark, tables_dir), _stored(spark, tables_dir))


# -------------------------------------------------------------- table changes


def upsert_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge fresh hourly records into the stored table, rewriting only the touched partitions.

    Touched partitions are those of the fresh rows and those holding a
    stored row with a matched key (a row may have been stored in the next
    day's partition).
    """
    stored, fresh = _stored(spark, tables_dir), _staged_fresh(spark, tables_dir)
    matched = stored.join(fresh.select(*RECORD_KEY).distinct(), RECORD_KEY, "left_semi").select(*rollup_table.PARTITIONS)
    touched = bounded_broadcast(fresh.select(*rollup_table.PARTITIONS).unionByName(matched).distinct(), staged=True)
    content = merges.upsert(stored.join(touched, rollup_table.PARTITIONS, "left_semi"), fresh)
    return _changed_table(spark, stored, touched, content, "upserted-rollups")


def insert_missing_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append only fresh hourly records whose key is not stored; stored rows are never rewritten."""
    stored = _stored(spark, tables_dir)
    new_rows = merges.new_rollup_keys(_staged_fresh(spark, tables_dir), stored)
    return _changed_table(spark, stored, None, new_rows, "inserted-rollups")


def replace_vendor_day(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, device_type: str = DEFAULT_VENDOR) -> DataFrame:
    """Recompute one vendor's daily records of one day from its stored hourly records."""
    stored = _stored(spark, tables_dir)
    touched = spark.createDataFrame([(day, device_type)], "ins_date string, device_type string")
    in_scope = stored.filter((F.col("ins_date") == day) & (F.col("device_type") == device_type))
    return _changed_table(spark, stored, F.broadcast(touched), merges.recompute_daily(in_scope), "replaced-vendor-day")


def closed_days(samples: DataFrame, as_of: str) -> DataFrame:
    """The UTC days of the samples before as_of's day."""
    cutoff = F.to_date(F.lit(as_of).cast("timestamp"))
    days = samples.select(times.utc_day(F.col("ts")).alias("day")).distinct()
    return days.filter(F.col("day") < cutoff)


def daily_backfill_rows(spark: SparkSession, tables_dir: str, stored: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily rows for every closed day of the samples whose daily key is not among the stored records."""
    days = closed_days(read_table(spark, tables_dir, "perf_samples"), as_of)
    day_text = days.select(F.date_format("day", times.DAY_LABEL_FORMAT).alias("day_text"))
    hourly = records.of_grain(stored, "hour").withColumn("day_text", F.substring("check_date", 1, 10))
    hourly = hourly.join(bounded_broadcast(day_text, staged=True), "day_text", "left_semi").drop("day_text")
    daily = records.daily_from_stored_hours(hourly)
    stored_daily = records.of_grain(stored, "day").select(
        F.col("check_date").alias("_day"),
        "device_type",
        F.col("flag_1").alias("serial"),
        F.col("flag_2").alias("metric"),
        F.col("flag_4").alias("component"),
    ).distinct()
    keyed = daily.withColumn("_day", F.date_format("day", times.DAY_LABEL_FORMAT))
    return keyed.join(stored_daily, ["_day", "device_type", "serial", "metric", "component"], "left_anti").select("day", *SERIES, "peak", "peak_ts", "avg")


def daily_backfill(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, table: str | None = None) -> DataFrame:
    """Build daily rows for closed days from stored hours and insert those whose key is not stored.

    They are inserted into `table`, a folder of records beside the given ones
    (a new one by default). A rerun on it finds every key stored and inserts
    nothing.
    """
    table = table or new_run_dir(spark, "backfilled-records")
    stored = _stored(spark, tables_dir)
    known = stored.unionByName(read_written(spark, table, ROLLUP_RECORDS).select(*stored.columns))
    staged = stage(daily_backfill_rows(spark, tables_dir, known, as_of), "backfill-rows")
    rollup_table.append(records.daily_rows_as_records(staged), table)
    return staged


def raw_table_hourly_upsert(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Hourly rollups of the samples as seven-column text records, upserted into a day-partitioned hourly table.

    `table` is its folder (a new one by default). Rows of other hours and days
    in it stay untouched; the run's records are returned.
    """
    valued = valued_samples(read_table(spark, tables_dir, "perf_samples"))
    fresh = stage(records.raw_hourly_records(rollups.rollup(valued, "hour")), "raw-hourly-records")
    upsert_raw_hourly(spark, table or new_run_dir(spark, "raw-hourly-table"), fresh)
    return fresh


RAW_KEY = ["check_date", "ctrl_unum", "flag_nm", "cols_nm"]


def upsert_raw_hourly(spark: SparkSession, path: str, fresh: DataFrame) -> None:
    """Upsert seven-column hourly records into `<path>/day=<yyyy-MM-dd>/`: matched keys take the new values."""
    fresh = fresh.withColumn("day", F.substring("check_date", 1, 10))
    stored = read_written(spark, path, fresh.schema)
    touched = fresh.select("day").distinct()
    kept = stored.join(bounded_broadcast(touched, staged=True), "day", "left_semi").join(fresh.select(*RAW_KEY), RAW_KEY, "left_anti")
    staging = new_run_dir(spark, "raw-hourly-staging")
    write_partitioned(kept.unionByName(fresh), staging, ["day"], mode="overwrite")
    write_partitioned(spark.read.schema(fresh.schema).parquet(staging), path, ["day"], mode="overwrite")

