"""Stored means are averaged without cutting digits; hours that lose their values leave the stored table."""

from __future__ import annotations

import datetime as dt

import pytest

from sanpulse.operators.records import daily_from_stored_hours
from sanpulse.plans.store_jobs import snapshot_rollup_backfill
from sanpulse.plans.table_jobs import raw_table_hourly_upsert
from sanpulse.schema import PERF_SAMPLES, ROLLUP_RECORDS


@pytest.mark.parametrize(
    ("means", "expected"),
    [
        ([12.344999999999999], 12.34),
        ([12.345], 12.35),
        ([-12.345], -12.35),
        ([0.005, 0.005, None], 0.01),
        ([0.0049999999999999, 0.005], 0.0),
        ([123456789012.125, 123456789012.125], 123456789012.13),
        ([None], None),
    ],
)
def test_daily_mean_keeps_every_digit(spark, means, expected):
    rows = [("2026-03-03", f"2026-03-03 {hour:02}", "array", "1", "M", "", "c", 5.0, mean, "01:00:00", "1::M") for hour, mean in enumerate(means)]
    stored = spark.createDataFrame(rows, "ins_date string, check_date string, device_type string, flag_1 string, flag_2 string, flag_3 string, flag_4 string, cols_value_max double, cols_value_avg double, cols_max_date string, mdb_key string")
    assert sorted(stored.columns) == sorted(ROLLUP_RECORDS.fieldNames())
    assert daily_from_stored_hours(stored).first().avg == expected


def test_a_second_upsert_updates_matched_hours_and_leaves_the_others(spark, scratch):
    hour = dt.datetime(2026, 3, 3, 5)

    def run(name, rows):
        given = [(seq, "array", "1", "M", "c", hour + dt.timedelta(hours=at), value, hour) for seq, at, value in rows]
        spark.createDataFrame(given, "seq long, device_type string, serial string, metric string, component string, ts timestamp, value string, pulled_at timestamp").select(*PERF_SAMPLES.fieldNames()).write.parquet(f"{scratch}/{name}/perf_samples.parquet")
        return {row.check_date: row.cols_value_max for row in raw_table_hourly_upsert(spark, f"{scratch}/{name}", table=f"{scratch}/hourly").collect()}

    stored = lambda: {row.check_date: row.cols_value_max for row in spark.read.parquet(f"{scratch}/hourly").collect()}
    assert run("first", [(1, 0, "7"), (2, 1, "8"), (3, 24, "9")]) == stored() == {"2026-03-03 05": "7", "2026-03-03 06": "8", "2026-03-04 05": "9"}
    assert run("second", [(4, 0, "70"), (5, 2, "1")]) == {"2026-03-03 05": "70", "2026-03-03 07": "1"}
    assert stored() == {"2026-03-03 05": "70", "2026-03-03 06": "8", "2026-03-03 07": "1", "2026-03-04 05": "9"}


def test_a_backfill_replaces_the_days_it_covers(spark, scratch):
    def run(name, rows):
        given = [(f"{ts}::1::M", "array", [("p", value)]) for ts, value in rows]
        spark.createDataFrame(given, "snap_key string, device_type string, cells array<struct<port string, value string>>").write.parquet(f"{scratch}/{name}/device_snapshots.parquet")
        snapshot_rollup_backfill(spark, f"{scratch}/{name}", table=f"{scratch}/rollups")
        return sorted((row.bucket.day, row.grain, float(row.avg)) for row in spark.read.parquet(f"{scratch}/rollups").collect())

    assert run("first", [("2026-03-03 05:00:00", "1"), ("2026-03-04 05:00:00", "2")]) == [(3, "10min", 1), (3, "hour", 1), (4, "10min", 2), (4, "hour", 2)]
    assert run("second", [("2026-03-04 06:00:00", "5")]) == [(3, "10min", 1), (3, "hour", 1), (4, "10min", 5), (4, "hour", 5)]
