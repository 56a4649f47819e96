"""Ingest jobs: export files and archives into typed samples and raw text rows.

The read side is one narrow stage per file (see `sources.exports`). `seq` follows
arrival order (modification time, then path); only these keys are sorted for it,
never file contents. Jobs that write put their output in a fresh run folder
under the shared checkpoint folder and return what they wrote, read back with
its schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from sanpulse import schema
from sanpulse.functions import strings, times
from sanpulse.operators import rollups
from sanpulse.operators.samples import deal_out
from sanpulse.schema import SERIES
from sanpulse.session import limit_arrow_batches, new_run_dir, ship_package
from sanpulse.sinks.writers import write_bulk_text, write_quarantine, write_rollups, write_samples
from sanpulse.sources import archives as zips
from sanpulse.sources import exports
from sanpulse.sources.tables import aliases, bounded_broadcast, monitored_name_list, read_table, read_written, stage

GRAIN_ROWS = (
    "device_type string, serial string, metric string, component string, grain string, "
    "bucket timestamp, n bigint, avg double, peak decimal(18,4), peak_ts timestamp"
)
SAMPLE_COLUMNS = ["device_type", "serial", "metric", "component", "ts", "value", "seq"]


def _names(spark: SparkSession, tables_dir: str) -> list[str] | DataFrame:
    return monitored_name_list(read_table(spark, tables_dir, "monitor_list"))


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_files")


# ---------------------------------------------------------------- file level


def filter_monitored_files(spark: SparkSession, tables_dir: str, names: list[str] | None = ...) -> DataFrame:
    """Export files of the monitored metrics; every CSV file when names is None."""
    chosen = _names(spark, tables_dir) if names is ... else names
    return exports.select_files(_files(spark, tables_dir), chosen)


def name_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's name, stem and metric: the monitored metrics' short alias, else the stem."""
    files = _files(spark, tables_dir).select("path", strings.base_name(F.col("path")).alias("file_name"))
    alias = aliases(read_table(spark, tables_dir, "monitor_list"))
    named = files.join(bounded_broadcast(alias), "file_name", "left")
    return named.select(
        "path",
        "file_name",
        strings.stem(F.col("file_name")).alias("stem"),
        F.coalesce(F.col("alias"), strings.stem(F.col("file_name"))).alias("metric"),
    )


def normalize_serials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's serial as written, trimmed of its model, and zero-padded to 20."""
    return exports.normalize_serials(_files(spark, tables_dir))


def export_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per CSV export file with the facts of its preamble and its data row count."""
    return exports.manifest(_files(spark, tables_dir))


# ----------------------------------------------------------------- samples


def parsed_rows(files: DataFrame, names: list[str] | DataFrame | None) -> DataFrame:
    """Data rows of the chosen files, with file facts and arrival `seq`."""
    chosen = exports.select_files(files, names)
    ordered = exports.with_arrival_seq(chosen, ["modification_time", "path"])
    return exports.data_rows(exports.file_facts(ordered))


def samples_of_rows(rows: DataFrame) -> DataFrame:
    """Typed samples (device_type 'array') from parsed data rows."""
    return exports.typed_cells(rows).select(F.lit("array").alias("device_type"), "serial", "metric", "component", "ts", "value", "seq")


def load_export_files(files: DataFrame, names: list[str] | DataFrame | None, out_dir: str) -> dict[str, str]:
    """Parse export files and append samples by day; quarantine rows whose time does not parse."""
    rows = parsed_rows(files, names)
    paths = {"samples": f"{out_dir}/samples", "quarantine": f"{out_dir}/quarantine"}
    write_samples(samples_of_rows(rows), paths["samples"])
    write_quarantine(exports.bad_time_rows(rows), paths["quarantine"])
    return paths


def read_samples(spark: SparkSession, path: str) -> DataFrame:
    """The samples table as written, with its explicit schema."""
    stored = StructType(schema.SAMPLES.fields + [StructField("day", DateType())])
    return spark.read.schema(stored).parquet(path).select(*SAMPLE_COLUMNS)


def ingest_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read every export file, keep monitored CSV metrics and append typed samples by day.

    Returns the samples the run appended.
    """
    out = new_run_dir(spark, "ingest-export-files")
    paths = load_export_files(_files(spark, tables_dir), _names(spark, tables_dir), out)
    return read_samples(spark, paths["samples"])


def archive_entries(archives: DataFrame, names: list[str] | DataFrame | None) -> DataFrame:
    """The listed CSV entries of all archives, unpacked once into a run folder, with an error row per unreadable archive."""
    limit_arrow_batches(archives.sparkSession)
    # Only listed entries are unpacked, however the list is given, so damage elsewhere in an archive never matters.
    listed = [row.file_name for row in names.toLocalIterator()] if isinstance(names, DataFrame) else names
    return stage(zips.expand_archives(archives, listed), "archive-entries")


def load_export_archives(archives: DataFrame, names: list[str] | DataFrame | None, out_dir: str) -> dict[str, str]:
    """Expand archives in parallel, append the samples of their CSV entries by day, quarantine unreadable ones.

    `seq` grows with archive time, path and entry name.
    """
    entries = archive_entries(archives, names)
    files = exports.with_arrival_seq(zips.entry_files(entries), ["modification_time", "archive_path", "entry"])
    paths = {"samples": f"{out_dir}/samples", "quarantine": f"{out_dir}/quarantine"}
    write_samples(samples_of_rows(exports.data_rows(exports.file_facts(files, F.col("file_name")))), paths["samples"])
    write_quarantine(zips.unreadable(entries), paths["quarantine"])
    return paths


def ingest_export_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expand ZIP archives of export pulls into typed samples; unreadable archives are quarantined."""
    ship_package(spark)
    out = new_run_dir(spark, "ingest-export-archives")
    paths = load_export_archives(read_table(spark, tables_dir, "export_archives"), _names(spark, tables_dir), out)
    return read_samples(spark, paths["samples"])


# ----------------------------------------------------------------- rollups


def latest_values(rows: DataFrame) -> DataFrame:
    """One value per series and ts from parsed data rows: the cell that arrived last counts, even when it is NULL.

    Arrival is file (`seq`), line and cell, packed into one number as wide as
    the largest of each needs, so the plan stays a hash aggregate.
    """
    wide = "decimal(38,0)"
    within = F.col("line_no").cast("bigint") * F.lit(10**9) + F.col("cell_no")
    arrival = (F.col("seq").cast("decimal(19,0)") * F.lit(10**18).cast("decimal(19,0)") * F.lit(10) + within.cast("decimal(19,0)")).cast(wide)
    cells = exports.typed_cells(rows).withColumns({"device_type": F.lit("array"), "hour": times.bucket_of(F.col("ts"), "hour")})
    dealt = cells.select(*SERIES, "hour", "ts", "value", arrival.alias("arrival")).repartition(*SERIES, "hour")
    return dealt.groupBy(*SERIES, "hour", "ts").agg(F.max_by("value", "arrival").alias("value")).drop("hour")


def load_exports_to_rollups(files: DataFrame, archives: DataFrame, names: list[str] | DataFrame | None, out_dir: str) -> dict[str, str]:
    """Samples by day, rollups by day, vendor and grain, and both quarantines, from export files and archives together."""
    entries = archive_entries(archives, names)
    facts = ["source_path", "entry", "path", "file_name", "modification_time", "content"]
    loose = exports.select_files(files, names).withColumns(
        {"source_path": F.col("path"), "entry": F.lit(""), "file_name": strings.base_name(F.col("path"))}
    )
    packed = zips.entry_files(entries).withColumnRenamed("archive_path", "source_path")
    together = exports.with_arrival_seq(loose.select(*facts).unionByName(packed.select(*facts)), ["modification_time", "source_path", "entry"])
    rows = exports.data_rows(exports.file_facts(together, F.col("file_name")))
    paths = {name: f"{out_dir}/{name}" for name in ("samples", "rollups", "bad_rows", "bad_archives")}
    write_quarantine(zips.unreadable(entries), paths["bad_archives"])
    write_quarantine(exports.bad_time_rows(rows), paths["bad_rows"])
    samples = latest_values(rows)
    write_samples(samples, paths["samples"])
    stored = read_written(files.sparkSession, paths["samples"], samples.schema).filter(F.col("value").isNotNull())
    dealt = deal_out(stored.withColumn("hour", times.bucket_of(F.col("ts"), "hour")), [*SERIES, "hour"], stored.count())
    write_rollups(rollups.all_grains(dealt), paths["rollups"])
    return paths


def exports_to_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10-minute, hourly and daily rollups straight from export files and ZIP archives; overlapping pulls count once."""
    ship_package(spark)
    out = new_run_dir(spark, "exports-to-rollups")
    paths = load_exports_to_rollups(_files(spark, tables_dir), read_table(spark, tables_dir, "export_archives"), _names(spark, tables_dir), out)
    return read_written(spark, paths["rollups"], GRAIN_ROWS).select(*SERIES, "grain", "bucket", "n", "avg", "peak", "peak_ts")


# --------------------------------------------------------------- raw text


def raw_text_rows(rows: DataFrame, alias: DataFrame) -> DataFrame:
    """The five text columns of the raw sample table, nothing converted."""
    named = rows.join(bounded_broadcast(alias), "file_name", "left")
    return exports.cells(named.filter(F.col("ts").isNotNull())).select(
        F.date_format("ts", times.MINUTE_LABEL_FORMAT).alias("check_date"),
        F.col("serial_plain").alias("ctrl_unum"),
        F.coalesce(F.col("alias"), F.col("metric")).alias("flag_nm"),
        F.col("component").alias("cols_nm"),
        F.col("cell").alias("cols_value"),
    )


def export_raw_text_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitored export files as raw text rows, written as tab-separated bulk-load text per day."""
    files = exports.select_files(_files(spark, tables_dir), _names(spark, tables_dir))
    rows = exports.data_rows(exports.file_facts(files))
    text = raw_text_rows(rows, aliases(read_table(spark, tables_dir, "monitor_list")))
    out = new_run_dir(spark, "export-raw-text")
    write_bulk_text(text.withColumn("day", F.substring("check_date", 1, 10)), f"{out}/raw")
    return text
