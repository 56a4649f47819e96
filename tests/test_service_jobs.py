"""Percentiles, overload spells, even series and alarms on hand-made samples, and the shuffles of the reshaping jobs."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sanpulse.operators import samples
from sanpulse.plans import fleet_jobs, service_jobs, store_jobs, stream_jobs, watch_jobs
from sanpulse.schema import PERF_SAMPLES
from sanpulse.session import SCAN_LIMIT
from sanpulse.sinks import writers
from sanpulse.sources.tables import read_table
from sanpulse.streaming import streams

START = dt.datetime(2026, 3, 2, 23, 0)
SCHEMA = "seq long, device_type string, serial string, metric string, component string, ts timestamp, value string, pulled_at timestamp"


def store(spark, path, rows):
    """Samples given as (minutes after the start, metric, component, value), of one array."""
    made = [(seq, "array", "1", metric, component, START + dt.timedelta(minutes=at), value, START + dt.timedelta(minutes=at)) for seq, (at, metric, component, value) in enumerate(rows)]
    spark.createDataFrame(made, SCHEMA).select(*PERF_SAMPLES.fieldNames()).write.mode("append").parquet(f"{path}/perf_samples.parquet")
    return path


@pytest.mark.parametrize("step", [0.02, 1])
def test_percentiles_keep_their_bounds(spark, scratch, step):
    rng = random.Random(8)
    rows = [(i * step, "Port_Response", "p", str(rng.choice([-3, rng.randint(0, 9), rng.randint(0, 5000)]))) for i in range(6000)]
    found = service_jobs.response_percentiles(spark, store(spark, scratch, rows), table=f"{scratch}/summaries").collect()
    buckets = defaultdict(list)
    for at, _, _, value in rows:
        ts = START + dt.timedelta(minutes=at)
        if value != "-3":
            buckets["hour", ts.replace(minute=0, second=0, microsecond=0)].append(float(value))
            buckets["day", ts.replace(hour=0, minute=0, second=0, microsecond=0)].append(float(value))
    assert {(row.grain, row.bucket) for row in found} == set(buckets)
    for row in found:
        values = buckets[row.grain, row.bucket]
        n = len(values)
        assert (row.n, float(row.peak)) == (n, max(values))
        assert row.p50 <= row.p95 <= row.p99 <= row.peak
        for share, value in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert value in values
            assert sum(v < value for v in values) <= (share + 0.01) * n
            assert sum(v <= value for v in values) >= (share - 0.01) * n


def test_overload_goes_on_over_midnight_and_short_calm(spark, scratch):
    rows = [(58, "PHY_Short_MP", "a", "80"), (59, "PHY_Short_MP", "a", "81"), (65, "Port_Response", "b", "5"), (69, "Port_Response", "b", "2000"), (69, "PHY_Short_MP", "c", "160"), (79, "PHY_Short_MP", "a", "90"), (90, "PHY_Short_MP", "a", "90")]
    first, second = service_jobs.overload_episodes(spark, store(spark, scratch, rows)).orderBy("start_ts").collect()
    minute = lambda at: START + dt.timedelta(minutes=at)
    assert (first.start_ts, first.end_ts, first.breaches, first.series) == (minute(59), minute(79), 4, 3)
    assert first.metrics == ["PHY_Short_MP", "Port_Response"]
    assert (first.worst_ts, first.worst_metric, first.worst_component, first.worst_value) == (minute(69), "PHY_Short_MP", "c", 160)
    assert (second.start_ts, second.breaches) == (minute(90), 1)


def test_gaps_are_filled_on_a_straight_line(spark, scratch):
    rows = [(58, "M", "a", "1"), (61, "M", "a", "-3"), (62, "M", "a", "2.5"), (62.5, "M", "a", "2"), (78, "M", "a", "9"), (80, "M", "a", "-8.9999")]
    found = service_jobs.even_minute_series(spark, store(spark, scratch, rows)).orderBy("minute").collect()
    got = [((row.minute - START).total_seconds() / 60, float(row.value), row.filled) for row in found]
    assert got == [(58, 1, False), (59, 1.25, True), (60, 1.5, True), (61, 1.75, True), (62, 2, False), (78, 9, False), (79, 0.0001, True), (80, -8.9999, False)]


def test_loads_that_never_change_have_no_correlation(spark, scratch):
    rows = [(60 * hour, *cell) for hour, reply in enumerate((1, 4, 2, 8)) for cell in (("Port_Response", "p", str(reply)), ("Port_IOPS", "p", str(100 - reply)), ("Port_IOPS", "q", "5"))]
    found = fleet_jobs.latency_drivers(spark, store(spark, scratch, rows)).collect()
    assert [(row.component, row.hours, round(row.correlation, 9)) for row in found] == [("p", 4, -1)]


def test_alarms_are_raised_once_and_silences_end_when_a_device_is_heard(spark, scratch):
    def deliver(rows):
        made = [(1, "switch", serial, "CRC", "p", START, "0", START + dt.timedelta(minutes=at)) for serial, at in rows]
        spark.createDataFrame(made, SCHEMA).select(*PERF_SAMPLES.fieldNames()).coalesce(1).write.mode("append").parquet(f"{scratch}/perf_samples.parquet")
        silent = stream_jobs.silent_devices(spark, scratch, out=f"{scratch}/watch").collect()
        alarms = spark.read.parquet(f"{scratch}/watch/alarms").collect()
        minutes = lambda ts: None if ts is None else (ts - START).total_seconds() / 60
        return sorted((row.serial, minutes(row.silent_from), minutes(row.heard_again)) for row in silent), sorted((row.serial, minutes(row.silent_from)) for row in alarms)

    stream = lambda: streams.file_table_stream(spark, f"{scratch}/perf_samples.parque[t]", PERF_SAMPLES)
    assert deliver([("a", 0), ("a", 15), ("b", 0), ("b", 40)]) == ([("a", 15, None), ("b", 0, 40)], [("a", 15)])
    assert deliver([("b", 50)]) == ([("a", 15, None), ("b", 0, 40)], [("a", 15)])
    assert deliver([("a", 70), ("b", 20)]) == ([("a", 15, 70), ("b", 0, 20), ("b", 20, 40), ("b", 50, None)], [("a", 15), ("b", 50)])
    stream_jobs.run_silence_watch(stream(), f"{scratch}/watch")
    assert spark.read.parquet(f"{scratch}/watch/alarms").count() == 2


@pytest.mark.parametrize(("job", "exchanges"), [(store_jobs.samples_to_snapshots, 1), (store_jobs.samples_to_series, 1), (watch_jobs.device_total_load, 1)])
def test_samples_are_shuffled_once(spark, tables, job, exchanges):
    plan = job(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\bExchange\b", plan)) == exchanges


def test_a_larger_table_gets_more_tasks_not_larger_ones(spark, tables, monkeypatch):
    perf = read_table(spark, tables, "perf_samples")
    few = samples.valued_samples(perf)
    monkeypatch.setattr(samples, "ROWS_PER_TASK", 100)
    many = samples.valued_samples(perf)
    assert many.rdd.getNumPartitions() == -(-perf.count() // 100) > few.rdd.getNumPartitions()
    assert sorted(many.collect()) == sorted(few.collect())


def test_a_larger_table_is_read_in_small_pieces(spark, scratch, monkeypatch):
    spark.range(80).repartition(80).write.parquet(f"{scratch}/files")
    spark.conf.unset(SCAN_LIMIT)
    at_once = spark.read.parquet(f"{scratch}/files").rdd.getNumPartitions()
    monkeypatch.setattr(samples, "ROWS_PER_TASK", 100)
    files = spark.read.parquet(f"{scratch}/files")
    samples.deal_out(files, ["id"], 10_000)
    pieces = files.rdd.getNumPartitions()
    spark.conf.unset(SCAN_LIMIT)
    assert pieces > 2 * at_once


def test_larger_snapshot_stores_get_more_tasks(spark, tables, monkeypatch):
    snapshots = read_table(spark, tables, "device_snapshots")
    monkeypatch.setattr(samples, "ROWS_PER_TASK", 100)
    cells = snapshots.select(F.explode("cells")).count()
    assert store_jobs.snapshot_values(snapshots).rdd.getNumPartitions() == -(-cells // 100)


def test_a_large_day_is_written_in_pieces(spark, tables, scratch, monkeypatch):
    part = read_table(spark, tables, "perf_samples").filter(F.to_date("ts") == "2026-03-03").withColumn("day", F.to_date("ts"))
    day = part.union(part).union(part).union(part)
    before = spark.conf.get(writers.PIECE_SIZE)
    monkeypatch.setattr(writers, "PIECE_BYTES", "4k")
    writers.write_partitioned(day, f"{scratch}/days", ["day"])
    assert len(spark.read.parquet(f"{scratch}/days").inputFiles()) > 1
    assert spark.read.parquet(f"{scratch}/days").count() == day.count()
    assert spark.conf.get(writers.PIECE_SIZE) == before


def test_first_arrivals_are_dealt_out_before_they_are_grouped(spark, tables):
    plan = streams.first_arrival_values(read_table(spark, tables, "perf_samples"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")


def test_streams_keep_their_state_in_enough_parts(spark, tables, monkeypatch):
    parts = "spark.sql.shuffle.partitions"
    before, rows = spark.conf.get(parts), read_table(spark, tables, "perf_samples").count()
    monkeypatch.setattr(stream_jobs, "ROWS_PER_TASK", 100)
    with stream_jobs.state_tasks(spark, tables):
        assert int(spark.conf.get(parts)) == -(-rows // 100) > int(before)
    assert spark.conf.get(parts) == before


def test_samples_of_open_windows_are_kept_on_disk(spark, tables, scratch):
    provider = f"{stream_jobs.STATE_STORE}.providerClass"
    before = spark.conf.get(provider, None)
    stream_jobs.stream_rollup_hourly(spark, tables, out=f"{scratch}/hours")
    kept = {path.suffix for path in Path(scratch).glob("hours/checkpoint/state/0/*/*")}
    assert ".zip" in kept and ".delta" not in kept
    assert spark.conf.get(provider, None) == before
