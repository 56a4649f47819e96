"""The stored rollup table: 11-column records in Parquet, partitioned by day and vendor.

Layout: `<path>/ins_date=<yyyy-MM-dd>/device_type=<type>/part-*.parquet`.
Changes rewrite whole partitions with dynamic partition overwrite, so a
merge touches only the partitions whose content changes. Because a table
cannot be overwritten while it is being read, the new content of the
touched partitions is first written to a staging folder next to the run,
then copied over the touched partitions. There is a single writer per
table; the rewrite is atomic per partition, not across partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sanpulse.operators import merges
from sanpulse.schema import RECORD_COLUMNS, ROLLUP_RECORDS
from sanpulse.session import new_run_dir
from sanpulse.sinks.writers import write_partitioned
from sanpulse.sources.tables import bounded_broadcast

PARTITIONS = ["ins_date", "device_type"]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The whole table with its explicit schema (partition values stay text)."""
    return spark.read.schema(ROLLUP_RECORDS).parquet(path).select(*RECORD_COLUMNS)


def create(records: DataFrame, path: str) -> None:
    """Write records as a new table (or append to an existing one)."""
    write_partitioned(records.select(*RECORD_COLUMNS), path, PARTITIONS, mode="append")


def append(records: DataFrame, path: str) -> None:
    """Append records; stored rows are not rewritten."""
    write_partitioned(records.select(*RECORD_COLUMNS), path, PARTITIONS, mode="append")


def _rewrite(spark: SparkSession, path: str, new_content: DataFrame) -> None:
    """Replace the (ins_date, device_type) partitions that `new_content` holds rows for.

    Dynamic overwrite only replaces partitions that receive rows; a
    partition whose new content is empty keeps its files, since the table's
    folders are not this job's to delete.
    """
    staging = new_run_dir(spark, "rollup-staging")
    write_partitioned(new_content.select(*RECORD_COLUMNS), staging, PARTITIONS, mode="overwrite")
    staged = read_records(spark, staging)
    write_partitioned(staged, path, PARTITIONS, mode="overwrite")


def _touched_content(spark: SparkSession, path: str, touched: DataFrame) -> DataFrame:
    """The stored rows of the touched partitions (a broadcast semi-join on the staged partition list)."""
    stored = read_records(spark, path)
    return stored.join(bounded_broadcast(touched, staged=True), PARTITIONS, "left_semi")


def replace_days(spark: SparkSession, path: str, scope: DataFrame) -> None:
    """Recompute the daily records of every (ins_date, device_type) partition in `scope`, in one rewrite."""
    part = _touched_content(spark, path, scope.select(*PARTITIONS).distinct())
    _rewrite(spark, path, merges.recompute_daily(part))
