"""Plan shape and algebraic properties of the rollups."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from sanpulse.functions.numbers import exact_mean_2dp, parse_value
from sanpulse.operators import merges, rollups
from sanpulse.operators.samples import valued_samples
from sanpulse.plans import rollup_jobs, table_jobs
from sanpulse.schema import SERIES
from sanpulse.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rollup_plan_stays_in_the_jvm_with_hash_aggregates(spark, tables):
    plan = _plan(rollup_jobs.rollup_hourly(spark, tables))
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_rollup_reads_only_the_columns_it_needs(spark, tables):
    plan = _plan(rollup_jobs.rollup_hourly(spark, tables))
    assert "pulled_at" not in plan


def test_hourly_totals_equal_sums_of_10min_rows(spark, tables):
    valued = valued_samples(read_table(spark, tables, "perf_samples"))
    ten = rollups.rollup(valued, "10min").withColumn("hour", F.date_trunc("hour", "bucket"))
    summed = ten.groupBy(*SERIES, F.col("hour").alias("bucket")).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    hourly = rollups.rollup(valued, "hour").select(*SERIES, "bucket", "n", F.col("total").cast("decimal(38,4)").alias("total"))
    summed = summed.select(*SERIES, "bucket", "n", F.col("total").cast("decimal(38,4)").alias("total"))
    assert hourly.exceptAll(summed).count() == 0 and summed.exceptAll(hourly).count() == 0


def test_results_do_not_depend_on_partition_count(spark, tables):
    base = rollup_jobs.rollup_hourly(spark, tables)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = rollup_jobs.rollup_hourly(spark, tables)
        assert base.exceptAll(again).count() == 0 and again.exceptAll(base).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_number_rule_and_exact_rounding(spark):
    # Made-up values covering every branch of the number rule.
    texts = [" 12 ", "12a", "n/a", "", None, "+15", "7.", "-3", "1,024", "007", "99999999999999999999", "1.00005", "١٢"]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r.x for r in df.select(parse_value(F.col("v")).alias("x")).collect()]
    assert got == [Decimal("12"), None, None, None, None, None, None, Decimal("-3"), None, Decimal("7"), None, Decimal("1.0001"), None]
    means = spark.createDataFrame(
        [(Decimal("2.01"), 2), (Decimal("-2.01"), 2), (Decimal("0.0150"), 1), (Decimal("-0.0150"), 1)], "t decimal(38,4), n bigint"
    )
    assert [r.m for r in means.select(exact_mean_2dp(F.col("t"), F.col("n")).alias("m")).collect()] == [
        Decimal("1.01"),
        Decimal("-1.01"),
        Decimal("0.02"),
        Decimal("-0.02"),
    ]


def test_optical_power_peak_is_the_minimum_with_its_own_time(spark):
    # Made-up receive-power readings: 410, 395.5, 402 at minutes 1, 2, 3.
    rows = [("switch", "s1", "SFP_RX_POWOR", "p1", f"2024-03-05 10:0{i}:00", Decimal(v), i) for i, v in [(1, "410"), (2, "395.5"), (3, "402")]]
    df = spark.createDataFrame(rows, "device_type string, serial string, metric string, component string, ts string, value decimal(18,4), seq bigint")
    df = df.withColumn("ts", F.col("ts").cast("timestamp"))
    for grain in ("10min", "hour"):
        r = rollups.rollup(df, grain, low_peak=True).collect()[0]
        assert r.peak == Decimal("395.5") and r.peak_ts.minute == 2 and r.avg == Decimal("402.50")


def test_upsert_then_insert_missing_is_a_no_op(spark, tables):
    fresh = table_jobs.fresh_hourly_records(spark, tables)
    stored = read_table(spark, tables, "stored_rollups")
    merged = merges.upsert(stored, fresh)
    again = merges.insert_missing(merged, fresh)
    assert again.count() == merged.count()
    assert merges.new_rollup_keys(fresh, merged).count() == 0
