"""Reading the telemetry tables (Parquet) with explicit schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanpulse import schema
from sanpulse.session import new_run_dir, use_utc


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of tables, `<tables_dir>/<name>.parquet`, with its known schema."""
    use_utc(spark)
    reader = spark.read
    known = schema.TABLES.get(name)
    if known is not None:
        reader = reader.schema(known)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def monitored_names(monitor_list: DataFrame) -> DataFrame:
    """The file names of the monitored metrics, as a one-column DataFrame."""
    return monitor_list.filter(F.col("monitored")).select("file_name").distinct()


MAX_LISTED_NAMES = 10_000


def monitored_name_list(monitor_list: DataFrame) -> list[str] | DataFrame:
    """The monitored file names: a sorted list, or the one-column table when the list is long.

    The monitor list is configuration (a handful of rows), so it is normally
    collected and scans filter file names with `isin`. Beyond 10,000 names
    the `file_name` DataFrame is returned instead, and file selection becomes
    a semi-join with it.
    """
    names = monitored_names(monitor_list).filter(F.col("file_name").isNotNull())
    listed = [r.file_name for r in names.limit(MAX_LISTED_NAMES + 1).collect()]
    if len(listed) > MAX_LISTED_NAMES:
        return names
    return sorted(listed)


def aliases(monitor_list: DataFrame) -> DataFrame:
    """file_name -> alias for the metrics that have a short alias."""
    return monitor_list.filter(F.col("alias").isNotNull()).select("file_name", "alias").dropDuplicates(["file_name"])


BROADCAST_MAX_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, staged: bool = False) -> DataFrame:
    """Mark a side for broadcast only after checking it holds at most `max_rows` rows.

    Beyond the bound the side is returned unmarked and the planner falls back
    to a shuffled join. A side derived from a large table (a distinct list of
    days, hours or partitions) is `staged`: written once to a run folder
    under the shared checkpoint folder, so the size check and the join read
    that small table instead of recomputing it from the large one.
    """
    side = stage(df, "broadcast-side") if staged else df
    rows = side.limit(max_rows + 1).count()
    return F.broadcast(side) if rows <= max_rows else side


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write a DataFrame to a fresh run folder and read it back, cutting its lineage."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_written(spark: SparkSession, path: str, table_schema) -> DataFrame:
    """What a job has written to `path`, or no rows where nothing has been written yet."""
    try:
        return spark.read.schema(table_schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], table_schema)


def read_day_partitioned(spark: SparkSession, path: str, table_schema, day: str | None = None) -> DataFrame:
    """A table written partitioned by `day`, whole or for one day.

    The schema is explicit (partition values are never inferred) and the day
    predicate is on the partition column, so only that day's folder is listed
    and read.
    """
    df = spark.read.schema(table_schema).parquet(path)
    return df if day is None else df.filter(F.col("day") == F.lit(day).cast("date"))
