"""ZIP archive expansion, and streams: restart from a checkpoint, closed windows equal batch.

Archive contents are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from pyspark.sql import functions as F

from sanpulse import schema
from sanpulse.operators import rollups
from sanpulse.operators.samples import valued_samples
from sanpulse.plans import ingest_jobs, stream_jobs
from sanpulse.session import ship_package
from sanpulse.sources.tables import monitored_name_list, read_table
from sanpulse.streaming import streams
from test_exports import GOLDEN

NAMES = ["Port_Response.csv"]


def _zip(entries: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in entries.items():
            zf.writestr(name, text)
    return buf.getvalue()


def test_archives_expand_and_quarantine(spark, scratch):
    ship_package(spark)
    good = _zip({"Port_dat/Port_Response.csv": GOLDEN, "export.log": "log", "Port_dat/Port_IOPS_Detail.csv": GOLDEN})
    truncated = good[: len(good) // 2]
    rows = [
        ("archives/70001/pull_1.zip", dt.datetime(2024, 3, 5, 10, 6), len(good), bytearray(good)),
        ("archives/70001/pull_2.zip", dt.datetime(2024, 3, 5, 10, 7), len(truncated), bytearray(truncated)),
    ]
    archives = spark.createDataFrame(rows, schema.EXPORT_ARCHIVES)
    paths = ingest_jobs.load_export_archives(archives, NAMES, scratch)
    samples = spark.read.parquet(paths["samples"])
    assert samples.count() == 10
    assert {r.metric for r in samples.collect()} == {"Port_Response"}
    quarantine = spark.read.parquet(paths["quarantine"]).collect()
    assert [q.path for q in quarantine] == ["archives/70001/pull_2.zip"]


def test_stream_ingest_resumes_without_loss_or_repeats(spark, tables, scratch):
    files = read_table(spark, tables, "export_files")
    names = monitored_name_list(read_table(spark, tables, "monitor_list"))
    landing = f"{scratch}/landing"
    ordered = files.orderBy("path").collect()
    half = len(ordered) // 2
    spark.createDataFrame(ordered[:half], schema.EXPORT_FILES).coalesce(1).write.parquet(f"{landing}/wave=1")
    out = f"{scratch}/stream"

    def stream():
        return streams.file_table_stream(spark, f"{landing}/*/*.parquet", schema.EXPORT_FILES)

    stream_jobs.run_export_ingest(spark, stream(), names, out)
    first = spark.read.parquet(f"{out}/samples").count()
    spark.createDataFrame(ordered[half:], schema.EXPORT_FILES).coalesce(1).write.parquet(f"{landing}/wave=2")
    stream_jobs.run_export_ingest(spark, stream(), names, out)
    got = spark.read.parquet(f"{out}/samples").select("serial", "metric", "component", "ts", "value")
    batch = ingest_jobs.samples_of_rows(ingest_jobs.parsed_rows(files, names)).select("serial", "metric", "component", "ts", "value")
    assert 0 < first < got.count()
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_stream_hourly_equals_batch_on_closed_windows(spark, tables, scratch):
    stream_rows = stream_jobs.stream_rollup_hourly(spark, tables)
    perf = read_table(spark, tables, "perf_samples")
    cutoff = perf.agg(F.max("ts")).first()[0] - dt.timedelta(minutes=30)
    first_arrival = perf.groupBy(*schema.SERIES, "ts").agg(F.min_by("value", "seq").alias("value"), F.min("seq").alias("seq"))
    batch = rollups.rollup(valued_samples(first_arrival), "hour").filter(F.col("bucket") + F.expr("INTERVAL 1 HOUR") <= F.lit(cutoff))
    cols = rollups.ROLLUP_COLUMNS
    assert stream_rows.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    assert batch.select(*cols).exceptAll(stream_rows.select(*cols)).count() == 0


def test_running_daily_is_the_same_with_and_without_day_pruning(spark, tables, scratch, monkeypatch):
    pruned = spark.read.parquet(stream_jobs.run_running_daily(spark, stream_jobs.sample_stream(spark, tables), f"{scratch}/pruned"))
    monkeypatch.setattr(streams, "MAX_PRUNED_DAYS", 0)
    joined = spark.read.parquet(stream_jobs.run_running_daily(spark, stream_jobs.sample_stream(spark, tables), f"{scratch}/joined"))
    assert pruned.count() > 0
    assert pruned.exceptAll(joined).count() == 0 and joined.exceptAll(pruned).count() == 0
