"""Jobs on quiet input, on repeated runs and on late data; the rows are made up for the tests."""

from __future__ import annotations

import io
import zipfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sanpulse import schema
from sanpulse.functions.numbers import double_to_2dp_text
from sanpulse.plans import ingest_jobs, rollup_jobs, store_jobs, stream_jobs, table_jobs, watch_jobs
from sanpulse.sinks.writers import write_bulk_text

START = datetime(2024, 3, 5, 10)


def sample(seq, minutes, value="5", late_minutes=0, component="P1"):
    ts = START + timedelta(minutes=minutes)
    return (seq, "array", "70001", "MP", component, ts, value, ts + timedelta(minutes=late_minutes))


def landing(spark, folder, rows, name="part"):
    spark.createDataFrame(rows, schema.PERF_SAMPLES).coalesce(1).write.mode("append").parquet(f"{folder}/perf_samples.parquet")
    return str(folder)


def test_late_first_arrivals_stay_and_repeats_go_across_restarts(spark, scratch):
    batches = [
        [sample(1, 0), sample(2, 1), sample(3, 1, "6"), sample(4, 0, component=None)],
        [sample(5, 1, "7"), sample(6, 40), sample(7, 0, component=None)],
        [sample(8, -1800, "9"), sample(9, 40, "8")],
    ]
    for rows in batches:
        found = stream_jobs.stream_dedup(spark, landing(spark, f"{scratch}/in", rows), out=f"{scratch}/out")
    assert sorted(row.seq for row in found.collect()) == [1, 2, 4, 6, 8]


@pytest.mark.parametrize("job", [stream_jobs.stream_rollup_10min, stream_jobs.stream_rollup_hourly, stream_jobs.stream_running_daily])
def test_open_windows_give_no_rows_and_come_after_a_restart(spark, scratch, job):
    folder = landing(spark, f"{scratch}/in", [sample(1, 0, "4"), sample(2, 1, "6")])
    first = job(spark, folder, out=f"{scratch}/out")
    assert first.count() == 0
    later = job(spark, landing(spark, folder, [sample(3, 300)]), out=f"{scratch}/out")
    assert later.columns == first.columns
    assert [(row.n, float(row.avg), float(row.peak)) for row in later.collect()] == [(2, 5.0, 6.0)]


def test_latest_time_resumes(spark, scratch):
    for seq, minutes in ((1, 5), (2, 60), (3, 30)):
        found = stream_jobs.stream_latest_time(spark, landing(spark, f"{scratch}/in", [sample(seq, minutes)]), out=f"{scratch}/out")
    assert [row.latest_ts for row in found.collect()] == [START + timedelta(minutes=60)]


def test_empty_tables_give_empty_results(spark, scratch):
    for name in ("perf_samples", "export_files", "export_archives", "device_snapshots", "series_store"):
        spark.createDataFrame([], schema.TABLES[name]).write.parquet(f"{scratch}/{name}.parquet")
    spark.createDataFrame([("a.csv", None, True)], schema.TABLES["monitor_list"]).write.parquet(f"{scratch}/monitor_list.parquet")
    quiet = (
        stream_jobs.stream_export_ingest,
        table_jobs.raw_table_hourly_upsert,
        store_jobs.snapshot_rollup_backfill,
        store_jobs.reconcile_sample_stores,
        ingest_jobs.ingest_export_archives,
        ingest_jobs.exports_to_rollups,
        watch_jobs.optics_decline,
        watch_jobs.port_workload_hourly,
    )
    for job in quiet:
        assert job(spark, scratch).count() == 0


def test_bulk_text_brings_every_value_back(spark, scratch):
    values = ["5", " 5 ", "a\tb", "a\\tb", "", "\\N", None, "x\ny", "c:\\"]
    write_bulk_text(spark.createDataFrame([(str(i), v, "2024-03-05") for i, v in enumerate(values)], "i string, v string, day string"), f"{scratch}/raw")
    undo = {"\\": "\\", "t": "\t", "n": "\n", "r": "\r"}

    def plain(field):
        if field == "\\N":
            return None
        letters = iter(field)
        return "".join(undo[next(letters)] if c == "\\" else c for c in letters)

    lines = [row.value.split("\t") for row in spark.read.text(f"{scratch}/raw").collect()]
    assert {int(i): plain(v) for i, v in lines} == dict(enumerate(values))


def test_a_second_backfill_inserts_nothing(spark, tables, scratch):
    first = table_jobs.daily_backfill(spark, tables, table=f"{scratch}/records")
    assert first.columns[:2] == ["day", "device_type"] and first.count() > 0
    assert table_jobs.daily_backfill(spark, tables, table=f"{scratch}/records").count() == 0


def test_every_series_is_loaded_unless_a_time_is_given(spark, tables):
    every = store_jobs.series_store_load(spark, tables)
    assert every.count() == store_jobs.series_store_rows(spark, tables).count() > store_jobs.series_store_load(spark, tables, as_of="2026-03-06 00:00:00").count()


def test_damage_in_an_unlisted_entry_never_matters(spark, scratch):
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as archive:
        archive.writestr("Port_dat/a.csv", 'a\nSerial number : 70001(X)\nFrom : 2024/03/05 09:59\nTo   : 2024/03/05 10:00\nsampling rate : 1\n\n"No.","time","P1"\n"1","2024/03/05 10:00",5\n')
        archive.writestr("Port_dat/other.csv", "made-up entry to damage")
    damaged = data.getvalue().replace(b"made-up entry", b"MADE-UP entry", 1)
    archives = spark.createDataFrame([("x.zip", START, len(damaged), bytearray(damaged))], schema.TABLES["export_archives"])
    names = spark.createDataFrame([("a.csv",)], "file_name string")
    for i, form in enumerate((["a.csv"], names)):
        paths = ingest_jobs.load_export_archives(archives, form, f"{scratch}/{i}")
        assert ingest_jobs.read_samples(spark, paths["samples"]).count() == 1
        assert spark.read.parquet(paths["quarantine"]).count() == 0


def test_means_round_from_their_shortest_decimal(spark):
    values = [12.344999999999999, 12.345, -0.005, 0.0049999999999999996, 7.0]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select(double_to_2dp_text(F.col("v")).alias("t")).collect()
    assert [row.t for row in rows] == ["12.34", "12.35", "-0.01", "0.00", "7.00"]


def test_hourly_rollup_shuffles_the_samples_once(spark, tables):
    plan = rollup_jobs.rollup_hourly(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
