"""Writers for the engine's tables.

Samples and rollups are Parquet folders partitioned by UTC day (and, for
rollups, by device type and grain), so day-scoped reads and rewrites touch
only their own partitions. Serials are never partition columns: a padded
serial read back from a folder name would turn into a number.

Writes rebalance rows by partition value: small pieces of a partition meet in
one task and one file, while a partition with a large share of all rows is split
over several tasks. `maxRecordsPerFile` bounds file size.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sanpulse.functions.times import utc_day


MAX_RECORDS_PER_FILE = 5_000_000
PIECE_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
PIECE_BYTES = "16m"


@contextmanager
def small_pieces(spark: SparkSession) -> Iterator[None]:
    """Rebalance into pieces that a writing task can sort in little memory: telemetry takes over ten times its shuffled size there."""
    before = spark.conf.get(PIECE_SIZE, None)
    spark.conf.set(PIECE_SIZE, PIECE_BYTES)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(PIECE_SIZE)
        else:
            spark.conf.set(PIECE_SIZE, before)


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], mode: str = "append") -> None:
    """Write Parquet partitioned by `partition_cols`.

    mode 'overwrite' with the session's dynamic partition overwrite replaces
    only the partitions the rows touch.
    """
    writer = df.hint("rebalance", *partition_cols).write.mode(mode).partitionBy(*partition_cols).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    with small_pieces(df.sparkSession):
        writer.parquet(path)


def write_samples(samples: DataFrame, path: str, mode: str = "append") -> None:
    """Append typed samples to the day-partitioned samples table."""
    write_partitioned(samples.withColumn("day", utc_day(F.col("ts"))), path, ["day"], mode)


def bulk_field(value: Column) -> Column:
    """A value in the text format of relational bulk loaders: NULL is \\N; backslashes, tabs and line breaks are escaped."""
    text = value.cast("string")
    for raw, escaped in (("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return F.coalesce(text, F.lit("\\N"))


def write_bulk_text(rows: DataFrame, path: str, day_col: str = "day") -> None:
    """Tab-separated text without header, one folder per day, for bulk loading. Values come back unchanged, blanks included.

    The rows of a day meet in few files, as in the other writers.
    """
    fields = [bulk_field(F.col(name)) for name in rows.columns if name != day_col]
    lines = rows.select(F.concat_ws("\t", *fields).alias("line"), day_col)
    with small_pieces(rows.sparkSession):
        lines.hint("rebalance", day_col).write.mode("append").partitionBy(day_col).text(path)


def write_quarantine(rows: DataFrame, path: str) -> None:
    """Append rows set apart for inspection."""
    rows.write.mode("append").parquet(path)


def write_database(df: DataFrame, url: str, table: str, properties: dict | None = None, partitions: int | None = None) -> None:
    """Append rows to a relational table over JDBC, creating it when missing.

    Each Spark partition is one parallel connection; `partitions` caps the
    number of concurrent writers the database has to absorb.
    """
    out = df.coalesce(partitions) if partitions else df
    writer = out.write.mode("append").format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def write_rollups(rollups: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Rollup rows (with a `grain` column) partitioned by UTC day of the bucket, device type and grain.

    With the default mode only the (day, device_type, grain) partitions the
    rows touch are replaced, so recomputing some days leaves the others.
    """
    write_partitioned(rollups.withColumn("day", utc_day(F.col("bucket"))), path, ["day", "device_type", "grain"], mode)
