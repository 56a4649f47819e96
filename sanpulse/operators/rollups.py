"""Rollups: per series and bucket, the count, exact sum, 2-place mean, peak and peak time.

Input is typed samples (series key, ts, a non-NULL decimal value), one per
series and time, as `operators.samples.valued_samples` gives them.

The work is split into a mergeable partial (n, exact total, packed peak key)
and a finish step. Partials of 10-minute buckets merge into hours and days
exactly, so one pass over the samples feeds every grain; each grain is a
hash aggregate with a map-side partial phase, which also absorbs hot series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sanpulse.functions.numbers import TOTAL_TYPE, exact_mean_2dp, mean_of_means, sentinel_match
from sanpulse.functions.peaks import peak_key, peak_time, peak_value
from sanpulse.functions.strings import is_sfp
from sanpulse.functions.times import bucket_of, utc_day
from sanpulse.schema import SERIES

GRAINS = ("10min", "hour")
ROLLUP_COLUMNS = SERIES + ["bucket", "n", "total", "avg", "peak", "peak_ts"]


def _lowest(low_peak: bool) -> Column:
    """Whether a series reports its minimum as the peak."""
    return is_sfp(F.col("metric")) if low_peak else F.lit(False)


def _buckets(rows: DataFrame, time: str, grain: str) -> list[Column | str]:
    """Grouping columns of a grain's buckets. The hour joins them where rows are dealt out by it, which spares a shuffle."""
    own = ["hour"] if "hour" in rows.columns and grain != "day" else []
    return [*SERIES, *own, bucket_of(F.col(time), grain).alias("bucket")]


def partial_rollup(samples: DataFrame, grain: str, low_peak: bool = False) -> DataFrame:
    """Per series and bucket: n, exact total and the packed peak key."""
    return samples.groupBy(*_buckets(samples, "ts", grain)).agg(
        F.count("value").alias("n"),
        F.sum("value").cast(TOTAL_TYPE).alias("total"),
        F.max(peak_key(F.col("value"), F.col("ts"), _lowest(low_peak))).alias("peak_key"),
    )


def coarsen(partials: DataFrame, grain: str) -> DataFrame:
    """Merge partials into a coarser grain; exact because every part is mergeable."""
    return partials.groupBy(*_buckets(partials, "bucket", grain)).agg(
        F.sum("n").alias("n"),
        F.sum("total").cast(TOTAL_TYPE).alias("total"),
        F.max("peak_key").alias("peak_key"),
    )


def finish(partials: DataFrame, low_peak: bool = False, keep=()) -> DataFrame:
    """From partials to rollup rows: avg to 2 places half away from zero, peak and latest peak time.

    Columns named in `keep` pass through unchanged.
    """
    return partials.select(
        *SERIES,
        "bucket",
        "n",
        "total",
        exact_mean_2dp(F.col("total"), F.col("n")).alias("avg"),
        peak_value(F.col("peak_key"), _lowest(low_peak)).alias("peak"),
        peak_time(F.col("peak_key")).alias("peak_ts"),
        *keep,
    )


def rollup(samples: DataFrame, grain: str, low_peak: bool = False) -> DataFrame:
    """Rollup rows of one grain ('10min', 'hour' or 'day') straight from the samples."""
    return finish(partial_rollup(samples, grain, low_peak), low_peak)


def rollup_grains(samples: DataFrame, grains=GRAINS, low_peak: bool = False) -> DataFrame:
    """Several grains from one pass over the samples, with a `grain` column.

    The finest grain is aggregated from the samples; coarser ones are merged
    from its partials, so the samples are shuffled once.
    """
    current = partial_rollup(samples, grains[0], low_peak)
    out = finish(current.withColumn("grain", F.lit(grains[0])), low_peak, keep=["grain"])
    for grain in grains[1:]:
        current = coarsen(current, grain)
        out = out.unionByName(finish(current.withColumn("grain", F.lit(grain)), low_peak, keep=["grain"]))
    return out


def daily_from_hourly(hourly: DataFrame) -> DataFrame:
    """The kept daily row from hourly rows.

    n is summed; peak is the largest hourly peak for every metric (optical
    power included); avg is the unweighted, unrounded mean of the rounded
    hourly means; peak_ts is the latest hourly peak time of the day,
    whichever hour holds the peak.
    """
    return hourly.groupBy(*SERIES, utc_day(F.col("bucket")).alias("day")).agg(
        F.sum("n").alias("n"),
        mean_of_means(F.sum("avg"), F.count("avg")).alias("avg"),
        F.max("peak").alias("peak"),
        F.max("peak_ts").alias("peak_ts"),
    )


def daily_exact(samples: DataFrame) -> DataFrame:
    """Daily rows straight from the samples: weighted mean to 2 places, true peak and its time."""
    return rollup(samples, "day").select(*SERIES, F.to_date("bucket").alias("day"), "n", "avg", "peak", "peak_ts")


def all_grains(samples: DataFrame) -> DataFrame:
    """10-minute and hourly rows (optical power reports the minimum) and daily rows from the hours.

    avg is a double at every grain; daily rows have their bucket at midnight UTC.
    """
    fine = rollup_grains(samples, GRAINS, low_peak=True)
    hourly = fine.filter(F.col("grain") == "hour")
    daily = daily_from_hourly(hourly).select(
        *SERIES,
        F.lit("day").alias("grain"),
        F.col("day").cast("timestamp").alias("bucket"),
        "n",
        "avg",
        "peak",
        "peak_ts",
    )
    fine_rows = fine.select(*SERIES, "grain", "bucket", "n", F.col("avg").cast("double").alias("avg"), "peak", "peak_ts")
    return fine_rows.unionByName(daily)


def without_sentinels(samples: DataFrame, sentinels) -> DataFrame:
    """Samples whose value is not one of the sentinels (for every metric)."""
    if not sentinels:
        return samples
    return samples.filter(~sentinel_match(F.col("value"), tuple(sentinels)))


def extreme_samples(samples: DataFrame, grain: str = "hour") -> DataFrame:
    """Per series and bucket, the sample with the largest and the one with the smallest value.

    On ties the latest ts wins. Both are hash aggregates over packed keys; the
    sample's seq rides along with `max_by` on the same key.
    """
    high = peak_key(F.col("value"), F.col("ts"), False)
    low = peak_key(F.col("value"), F.col("ts"), True)
    grouped = samples.groupBy(*_buckets(samples, "ts", grain)).agg(
        F.max(high).alias("_hi"),
        F.max_by("seq", high).alias("_hi_seq"),
        F.max(low).alias("_lo"),
        F.max_by("seq", low).alias("_lo_seq"),
    )
    pair = F.array(
        F.struct(
            F.lit("max").alias("kind"),
            peak_time(F.col("_hi")).alias("ts"),
            peak_value(F.col("_hi")).alias("value"),
            F.col("_hi_seq").alias("seq"),
        ),
        F.struct(
            F.lit("min").alias("kind"),
            peak_time(F.col("_lo")).alias("ts"),
            peak_value(F.col("_lo"), True).alias("value"),
            F.col("_lo_seq").alias("seq"),
        ),
    )
    return grouped.select(*SERIES, "bucket", F.inline(pair))


def collect_points(samples: DataFrame) -> DataFrame:
    """Per series and clock hour, its (ts, value) points newest first, with their count.

    A series-hour holds at most one point per distinct time, so each list is
    bounded by the sampling resolution.
    """
    dealt = samples if "hour" in samples.columns else samples.withColumn("hour", bucket_of(F.col("ts"), "hour"))
    return dealt.groupBy(*SERIES, "hour").agg(
        F.count("value").alias("n"),
        F.sort_array(F.collect_list(F.struct("ts", "value")), asc=False).alias("points"),
    )
