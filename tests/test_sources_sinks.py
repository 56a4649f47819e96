"""Round trips through files: export folder trees, archive trees, day-partitioned samples, bulk text.

File contents are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

from pyspark.sql import functions as F

from sanpulse import schema
from sanpulse.plans import ingest_jobs
from sanpulse.session import ship_package
from sanpulse.sinks.writers import write_bulk_text, write_rollups, write_samples
from sanpulse.sources import archives, exports
from sanpulse.sources.tables import read_day_partitioned, read_table
from sanpulse.operators import rollups
from sanpulse.operators.samples import valued_samples
from test_exports import DIRTY, GOLDEN


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as handle:
        handle.write(text)


def test_export_tree_is_read_at_any_depth(spark, scratch):
    _write(f"{scratch}/exports/70001/pull_1/Port_dat/Port_Response.csv", GOLDEN)
    _write(f"{scratch}/exports/70002/deeper/pull_2/Port_dat/Port_IOPS.csv", DIRTY)
    _write(f"{scratch}/exports/70002/deeper/pull_2/export.log", "not an export")
    files = exports.read_export_tree(spark, f"{scratch}/exports")
    assert files.count() == 2
    rows = ingest_jobs.parsed_rows(files, ["Port_Response.csv", "Port_IOPS.csv"])
    samples = ingest_jobs.samples_of_rows(rows)
    assert samples.filter(F.col("metric") == "Port_Response").count() == 10
    assert samples.filter(F.col("metric") == "Port_IOPS").count() == 6


def test_archive_tree_round_trip(spark, scratch):
    ship_package(spark)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("Port_dat/Port_Response.csv", GOLDEN)
        zf.writestr("export.log", "log")
    os.makedirs(f"{scratch}/archives/70001", exist_ok=True)
    with open(f"{scratch}/archives/70001/pull_1.zip", "wb") as handle:
        handle.write(buf.getvalue())
    with open(f"{scratch}/archives/70001/pull_2.zip", "wb") as handle:
        handle.write(buf.getvalue()[:40])
    found = archives.read_archive_tree(spark, f"{scratch}/archives")
    assert found.count() == 2
    paths = ingest_jobs.load_export_archives(found, ["Port_Response.csv"], f"{scratch}/out")
    assert spark.read.parquet(paths["samples"]).count() == 10
    assert spark.read.parquet(paths["quarantine"]).count() == 1


def test_samples_table_round_trip_and_day_pruning(spark, tables, scratch):
    files = read_table(spark, tables, "export_files")
    names = ["Port_IOPS.csv", "Port_KBPS.csv", "Port_Response.csv", "PHY_Short_MP.csv", "PHY_Short_Write_Pending_Rate.csv"]
    samples = ingest_jobs.samples_of_rows(ingest_jobs.parsed_rows(files, names))
    write_samples(samples, f"{scratch}/samples")
    back = ingest_jobs.read_samples(spark, f"{scratch}/samples")
    assert back.exceptAll(samples).count() == 0 and samples.exceptAll(back).count() == 0
    assert {r.serial for r in back.select("serial").distinct().collect()} == {r.serial for r in samples.select("serial").distinct().collect()}
    day = back.select(F.min(F.to_date("ts")).alias("d")).first().d
    one_day = read_day_partitioned(spark, f"{scratch}/samples", _stored_samples_schema(), str(day))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "day" in plan
    assert one_day.count() == back.filter(F.to_date("ts") == day).count()


def _stored_samples_schema():
    from pyspark.sql.types import DateType, StructField, StructType

    return StructType(schema.SAMPLES.fields + [StructField("day", DateType())])


def test_bulk_text_writes_one_folder_per_day(spark, scratch):
    rows = spark.createDataFrame(
        [("2024-03-05 09:58", "70001", "PR", "P1-A", "9", dt.date(2024, 3, 5)), ("2024-03-06 00:01", "70001", "PR", "P1-A", None, dt.date(2024, 3, 6))],
        "check_date string, ctrl_unum string, flag_nm string, cols_nm string, cols_value string, day date",
    )
    write_bulk_text(rows, f"{scratch}/raw")
    days = sorted(d for d in os.listdir(f"{scratch}/raw") if d.startswith("day="))
    assert days == ["day=2024-03-05", "day=2024-03-06"]
    text = spark.read.option("sep", "\t").option("nullValue", "\\N").csv(f"{scratch}/raw").collect()
    assert sorted((r._c0, r._c4) for r in text) == [("2024-03-05 09:58", "9"), ("2024-03-06 00:01", None)]


def test_rollup_rewrite_replaces_only_touched_partitions(spark, tables, scratch):
    valued = valued_samples(read_table(spark, tables, "perf_samples"))
    rows = rollups.rollup_grains(valued, rollups.GRAINS, low_peak=True)
    write_rollups(rows, f"{scratch}/rollups")
    before = spark.read.parquet(f"{scratch}/rollups").count()
    first_day = rows.select(F.min(F.to_date("bucket"))).first()[0]
    again = rows.filter(F.to_date("bucket") == first_day)
    write_rollups(again, f"{scratch}/rollups")
    assert spark.read.parquet(f"{scratch}/rollups").count() == before


def test_replace_days_equals_one_vendor_at_a_time(spark, scratch):
    from sanpulse.operators import merges
    from sanpulse.sinks import rollup_table

    def rec(day, check, vendor, serial, metric, peak, avg, peak_time):
        return (day, check, vendor, serial, metric, "", "P1", peak, avg, peak_time, f"{serial}-{metric}")

    # Records made up for the test: two vendors on one day, a stale daily row, a NULL mean,
    # a repeated hourly row and a day outside the scope.
    rows = [
        rec("2024-03-05", "2024-03-05 09", "array", "A1", "MP", 5.0, 2.0, "09:10"),
        rec("2024-03-05", "2024-03-05 10", "array", "A1", "MP", 7.0, None, "10:40"),
        rec("2024-03-05", "2024-03-05 10", "array", "A1", "MP", 7.0, None, "10:40"),
        rec("2024-03-05", "2024-03-05", "array", "A1", "MP", 1.0, 1.0, "00:00"),
        rec("2024-03-05", "2024-03-05 11", "switch", "S1", "SFP_RX", -3.5, -4.25, "11:05"),
        rec("2024-03-06", "2024-03-06 01", "array", "A1", "MP", 9.0, 9.0, "01:00"),
        rec("2024-03-06", "2024-03-06", "array", "A1", "MP", 9.0, 9.0, "01:00"),
    ]
    records = spark.createDataFrame(rows, schema.ROLLUP_RECORDS)
    expected = merges.replace_vendor_day(merges.replace_vendor_day(records, "2024-03-05", "array"), "2024-03-05", "switch")
    rollup_table.create(records, f"{scratch}/table")
    scope = spark.createDataFrame([("2024-03-05", "array"), ("2024-03-05", "switch")], "ins_date string, device_type string")
    rollup_table.replace_days(spark, f"{scratch}/table", scope)
    got = rollup_table.read_records(spark, f"{scratch}/table")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    daily = got.filter((F.col("check_date") == "2024-03-05") & (F.col("device_type") == "array")).first()
    assert (daily.cols_value_max, daily.cols_value_avg, daily.cols_max_date) == (7.0, 2.0, "10:40")


def test_long_monitor_lists_select_the_same_files(spark, tables, scratch, monkeypatch):
    from sanpulse.sources import tables as table_sources

    monitor = read_table(spark, tables, "monitor_list")
    listed = table_sources.monitored_name_list(monitor)
    monkeypatch.setattr(table_sources, "MAX_LISTED_NAMES", 0)
    as_table = table_sources.monitored_name_list(monitor)
    assert isinstance(listed, list) and not isinstance(as_table, list)
    files = read_table(spark, tables, "export_files")
    by_list = ingest_jobs.samples_of_rows(ingest_jobs.parsed_rows(files, listed)).drop("seq")
    by_table = ingest_jobs.samples_of_rows(ingest_jobs.parsed_rows(files, as_table)).drop("seq")
    assert by_list.count() > 0
    assert by_list.exceptAll(by_table).count() == 0 and by_table.exceptAll(by_list).count() == 0
    ship_package(spark)
    archived = read_table(spark, tables, "export_archives")
    from_list = ingest_jobs.load_export_archives(archived, listed, f"{scratch}/list")
    from_table = ingest_jobs.load_export_archives(archived, as_table, f"{scratch}/table")
    a = spark.read.parquet(from_list["samples"]).drop("seq")
    b = spark.read.parquet(from_table["samples"]).drop("seq")
    assert a.count() > 0 and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_replace_vendor_day_empties_a_day_without_hourly_rows(spark, scratch):
    from sanpulse.plans import table_jobs

    # Records made up for the test: the array's day holds only a stale daily row.
    rows = [
        ("2024-03-05", "2024-03-05", "array", "A1", "MP", "", "P1", 1.0, 1.0, "00:00", "A1-MP"),
        ("2024-03-05", "2024-03-05 10", "switch", "S1", "MP", "", "P1", 4.0, 3.0, "10:20", "S1-MP"),
        ("2024-03-06", "2024-03-06", "array", "A1", "MP", "", "P1", 2.0, 2.0, "00:00", "A1-MP"),
    ]
    spark.createDataFrame(rows, schema.ROLLUP_RECORDS).write.parquet(f"{scratch}/stored_rollups.parquet")
    got = table_jobs.replace_vendor_day(spark, scratch, "2024-03-05", "array").collect()
    assert sorted((r.ins_date, r.check_date, r.device_type) for r in got) == [
        ("2024-03-05", "2024-03-05 10", "switch"),
        ("2024-03-06", "2024-03-06", "array"),
    ]
