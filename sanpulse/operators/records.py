"""Rollups in the record layouts of the relational rollup tables.

The mixed rollup table stores all grains in 11 columns; the length of
`check_date` tells the grain. The raw-table layout stores hourly and daily
rows in seven text columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sanpulse.functions import strings, times
from sanpulse.functions.numbers import double_to_2dp_text, exact_div, plain_decimal_text, shortest_decimal
from sanpulse.schema import CHECK_DATE_LENGTH, RAW_ROLLUP_COLUMNS, RECORD_COLUMNS


def check_date(bucket: Column, grain: Column) -> Column:
    """The bucket as text whose length tells the grain: 16, 13 or 10 characters."""
    return (
        F.when(grain == "10min", F.date_format(bucket, times.MINUTE_LABEL_FORMAT))
        .when(grain == "hour", F.date_format(bucket, times.HOUR_LABEL_FORMAT))
        .when(grain == "day", F.date_format(bucket, times.DAY_LABEL_FORMAT))
    )


def to_store_records(rollups: DataFrame, grain: str | None = None) -> DataFrame:
    """Rollup rows (series, bucket, avg, peak, peak_ts and a `grain` column or argument) as 11-column records."""
    g = F.lit(grain) if grain else F.col("grain")
    return rollups.select(
        F.date_format("bucket", times.DAY_LABEL_FORMAT).alias("ins_date"),
        check_date(F.col("bucket"), g).alias("check_date"),
        "device_type",
        F.col("serial").alias("flag_1"),
        F.col("metric").alias("flag_2"),
        F.lit("").alias("flag_3"),
        F.col("component").alias("flag_4"),
        F.col("peak").cast("double").alias("cols_value_max"),
        F.col("avg").cast("double").alias("cols_value_avg"),
        F.date_format("peak_ts", times.TIME_OF_DAY_FORMAT).alias("cols_max_date"),
        strings.mdb_key(F.col("serial"), F.col("metric")).alias("mdb_key"),
    )


def of_grain(records: DataFrame, grain: str) -> DataFrame:
    """The records of one grain, told by the length of check_date."""
    return records.filter(F.length("check_date") == CHECK_DATE_LENGTH[grain])


def mean_from(total: Column, n: Column) -> Column:
    """The exact mean total / n of decimals with up to 20 places, half away from zero to 2 places, as a double.

    Whole part and rest are divided apart, so that no digit of the sum is cut.
    """
    size = F.abs(total)
    count = n.cast("decimal(12,0)")
    rest = F.pmod(size, count).cast("decimal(32,20)")
    half = count * F.lit("0.5").cast("decimal(1,1)")
    hundredths = exact_div(size, count) * F.lit(100) + exact_div(rest * F.lit(100) + half, count)
    signed = F.when(total < 0, -hundredths).otherwise(hundredths)
    return F.when(n > 0, (signed / F.lit(100)).cast("decimal(38,2)").cast("double"))


def daily_from_stored_hours(hourly_records: DataFrame) -> DataFrame:
    """Daily rows from stored hourly records, each row counted as stored.

    peak is the numerically largest cols_value_max; peak_ts the day plus the
    cols_max_date of a row holding it (the latest if several); avg the exact
    mean of the non-NULL cols_value_avg, each read as its shortest decimal,
    rounded half away from zero to 2 places.
    """
    day = F.substring("check_date", 1, 10)
    avg_dec = shortest_decimal(F.col("cols_value_avg"))
    grouped = hourly_records.groupBy(
        day.alias("day_text"), "device_type", F.col("flag_1").alias("serial"), F.col("flag_2").alias("metric"), F.col("flag_4").alias("component")
    ).agg(
        F.max(F.struct(F.col("cols_value_max"), F.col("cols_max_date"))).alias("_peak"),
        F.sum(avg_dec).alias("_avg_total"),
        F.count(avg_dec).alias("_avg_n"),
    )
    return grouped.select(
        F.to_date("day_text").alias("day"),
        "device_type",
        "serial",
        "metric",
        "component",
        F.col("_peak.cols_value_max").alias("peak"),
        F.try_to_timestamp(F.concat_ws(" ", "day_text", "_peak.cols_max_date"), F.lit(times.STORE_TIME_FORMAT)).alias("peak_ts"),
        mean_from(F.col("_avg_total"), F.col("_avg_n")).alias("avg"),
    )


def daily_rows_as_records(daily: DataFrame) -> DataFrame:
    """Daily rows (day, series, peak, peak_ts, avg) as 11-column records."""
    day_text = F.date_format("day", times.DAY_LABEL_FORMAT)
    return daily.select(
        day_text.alias("ins_date"),
        day_text.alias("check_date"),
        "device_type",
        F.col("serial").alias("flag_1"),
        F.col("metric").alias("flag_2"),
        F.lit("").alias("flag_3"),
        F.col("component").alias("flag_4"),
        F.col("peak").cast("double").alias("cols_value_max"),
        F.col("avg").cast("double").alias("cols_value_avg"),
        F.date_format("peak_ts", times.TIME_OF_DAY_FORMAT).alias("cols_max_date"),
        strings.mdb_key(F.col("serial"), F.col("metric")).alias("mdb_key"),
    ).select(*RECORD_COLUMNS)


def g1_records(records: DataFrame) -> DataFrame:
    """Stored hourly and daily records in the seven-column text layout."""
    kept = records.filter(F.length("check_date").isin(13, 10) & F.col("cols_value_avg").isNotNull())
    return kept.select(
        "check_date",
        F.col("flag_1").alias("ctrl_unum"),
        F.col("flag_2").alias("flag_nm"),
        F.col("flag_4").alias("cols_nm"),
        double_to_2dp_text(F.col("cols_value_max")).alias("cols_value_max"),
        F.concat_ws(" ", F.substring("check_date", 1, 10), F.col("cols_max_date")).alias("cols_value_max_datetime"),
        double_to_2dp_text(F.col("cols_value_avg")).alias("cols_value_avg"),
    ).select(*RAW_ROLLUP_COLUMNS)


def raw_hourly_records(hourly: DataFrame) -> DataFrame:
    """Hourly rollups as seven-column text records of the raw-table layout."""
    return hourly.select(
        F.date_format("bucket", times.HOUR_LABEL_FORMAT).alias("check_date"),
        F.col("serial").alias("ctrl_unum"),
        F.col("metric").alias("flag_nm"),
        F.col("component").alias("cols_nm"),
        plain_decimal_text(F.col("peak")).alias("cols_value_max"),
        F.date_format("peak_ts", times.STORE_TIME_FORMAT).alias("cols_value_max_datetime"),
        F.col("avg").cast("string").alias("cols_value_avg"),
    )
