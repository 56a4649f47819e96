"""Operators on the sample landing table: last-write dedup, typing, quarantine, overlaps.

The landing table holds one row per delivered cell, value as text, with a
`seq` giving arrival order. Overlapping pulls deliver some cells again;
the last write (largest seq) of a series and time is the one that counts.

Every operator here is a `groupBy` aggregate, never a window, so a key that was
delivered a huge number of times is never held in memory as a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanpulse.functions.numbers import parse_value, value_problem
from sanpulse.functions.times import bucket_of
from sanpulse.schema import SERIES
from sanpulse.session import limit_scans

SAMPLE_KEY = SERIES + ["ts"]
# Rows that one task groups at a time: some hundred MB of memory.
ROWS_PER_TASK = 250_000


def deal_out(rows: DataFrame, keys: list[str], n_rows: int) -> DataFrame:
    """Bring the rows of each key together, in tasks whose size does not grow with the table.

    Left to itself Spark joins partitions until there are about as many as
    cores, so a task's memory would grow with the table. That is only right for
    small tables; larger ones get a number of partitions that fits their `n_rows`,
    and are read in small pieces, as the reading tasks hold their rows too.
    """
    tasks = -(-n_rows // ROWS_PER_TASK)
    few = tasks <= rows.sparkSession.sparkContext.defaultParallelism
    if few:
        return rows.repartition(*keys)
    limit_scans(rows.sparkSession)
    return rows.repartition(tasks, *keys)


def dedup_last_write(perf: DataFrame) -> DataFrame:
    """One row per series and ts: the row with the largest seq, all columns unchanged.

    The later write wins even when its value is NULL or junk and an earlier
    one was a number. Rows are dealt out by series and hour first, so that they
    are sorted once, for both steps of the aggregate.
    """
    latest = F.max_by(F.struct("seq", "value", "pulled_at"), "seq").alias("_last")
    dealt = deal_out(perf.withColumn("_hour", bucket_of(F.col("ts"), "hour")), [*SERIES, "_hour"], perf.count())
    return dealt.groupBy(*SERIES, "_hour", "ts").agg(latest).select(
        F.col("_last.seq").alias("seq"),
        *SERIES,
        "ts",
        F.col("_last.value").alias("value"),
        F.col("_last.pulled_at").alias("pulled_at"),
    )


def last_write_values(perf: DataFrame, together: list[str] = SERIES, span: str = "hour") -> DataFrame:
    """Typed samples after last-write dedup: K, ts, value decimal(18,4) or NULL, seq, and the start of their hour or day.

    Rows are dealt out by series and clock hour, which holds a bounded number
    of samples. Dedup and every rollup up to the hour then find their rows in
    place, so the samples are shuffled once. A job that brings other rows
    together names the columns that they share (`together`, some of K) and the
    `span` ("hour" or "day") that holds them; it must group by that column too.

    The number rule is applied before the aggregate so that its buffer is a
    fixed-width (decimal, bigint) pair and the plan stays a hash aggregate.
    """
    rows = perf.withColumn(span, bucket_of(F.col("ts"), span)).select(*SERIES, span, "ts", "value", "seq")
    dealt = deal_out(rows, [*together, span], perf.count())
    return dealt.groupBy(*SERIES, span, "ts").agg(
        F.max_by(parse_value(F.col("value")), "seq").alias("value"),
        F.max("seq").alias("seq"),
    )


def valued_samples(perf: DataFrame, together: list[str] = SERIES, span: str = "hour") -> DataFrame:
    """Last-write samples that hold a usable number (NULLs are ignored by every rollup)."""
    return last_write_values(perf, together, span).filter(F.col("value").isNotNull())


def typed_rows(perf: DataFrame) -> DataFrame:
    """Every landing row with its value typed (no dedup): the raw-table view."""
    return perf.withColumn("value", parse_value(F.col("value")))


def invalid_sample_values(perf: DataFrame) -> DataFrame:
    """The rows whose value is missing or unusable, with the reason: 'null', 'overflow' or 'not_a_number'."""
    return perf.withColumn("reason", value_problem(F.col("value"))).filter(F.col("reason").isNotNull())


def overlap_conflicts(perf: DataFrame) -> DataFrame:
    """Series and times delivered more than once, telling plain repeats from corrected values.

    A NULL value counts as one distinct text; `conflict` is true when the
    copies' texts are not all equal.
    """
    grouped = perf.groupBy(*SAMPLE_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min_by(F.col("value"), F.col("seq")).alias("first_value"),
        F.max_by(F.col("value"), F.col("seq")).alias("last_value"),
        F.min("value").alias("_lo"),
        F.max("value").alias("_hi"),
        F.max(F.col("value").isNull().cast("int")).alias("_has_null"),
        F.min(F.col("value").isNull().cast("int")).alias("_all_null"),
    )
    conflict = (F.col("_lo") != F.col("_hi")) | ((F.col("_has_null") == 1) & (F.col("_all_null") == 0))
    return grouped.filter(F.col("copies") > 1).select(
        *SAMPLE_KEY,
        "copies",
        "first_seq",
        "last_seq",
        "first_value",
        "last_value",
        F.coalesce(conflict, F.lit(False)).alias("conflict"),
    )
