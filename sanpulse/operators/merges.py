"""Merging fresh rollup records into a stored rollup table, as DataFrame algebra.

Parquet has no MERGE or DELETE, so every merge is computed as the new
content of the partitions it touches (see `sinks.rollup_table` for the
partition-scoped rewrite). Keys are compared exactly. The joins are
shuffle joins on the five key columns; the fresh side is de-duplicated to
one row per key first, so no key multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanpulse.schema import RECORD_COLUMNS, RECORD_KEY


def _keys(df: DataFrame) -> DataFrame:
    return df.select(*RECORD_KEY).distinct()


def new_rollup_keys(fresh: DataFrame, target: DataFrame) -> DataFrame:
    """Fresh records whose key occurs in no stored record."""
    return fresh.join(_keys(target), RECORD_KEY, "left_anti").select(*RECORD_COLUMNS)


def matched_rollups(fresh: DataFrame, target: DataFrame) -> DataFrame:
    """Fresh records whose key is stored, with `replaced`, the number of stored rows with that key."""
    counts = target.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("replaced"))
    return fresh.join(counts, RECORD_KEY, "inner").select(*RECORD_COLUMNS, "replaced")


def upsert(target: DataFrame, fresh: DataFrame) -> DataFrame:
    """The target after an upsert: matched keys take the single fresh row, new keys are added.

    Stored copies of a matched key collapse into the one fresh row; every
    other stored row stays as it is, copies included.
    """
    kept = target.join(_keys(fresh), RECORD_KEY, "left_anti")
    return kept.select(*RECORD_COLUMNS).unionByName(fresh.select(*RECORD_COLUMNS))


def insert_missing(target: DataFrame, fresh: DataFrame) -> DataFrame:
    """The target after an insert of only the new keys; stored rows are never changed."""
    return target.select(*RECORD_COLUMNS).unionByName(new_rollup_keys(fresh, target))


def recompute_daily(records: DataFrame) -> DataFrame:
    """Records with every (ins_date, device_type) group's daily rows rebuilt from its hourly rows.

    The rebuilt row per (serial, metric, component, mdb_key) takes the
    largest hourly peak, the unrounded mean of the non-NULL hourly means and
    the largest peak time of day as text; its check_date is the ins_date.
    Hourly and other rows stay, copies included. A group without hourly
    rows keeps no daily rows.
    """
    daily = F.length("check_date") == 10
    hourly = F.length("check_date") == 13
    fresh = (
        records.filter(hourly)
        .groupBy("ins_date", "device_type", "flag_1", "flag_2", "flag_4", "mdb_key")
        .agg(
            F.max("cols_value_max").alias("cols_value_max"),
            F.avg("cols_value_avg").alias("cols_value_avg"),
            F.max("cols_max_date").alias("cols_max_date"),
        )
        .select(
            "ins_date",
            F.col("ins_date").alias("check_date"),
            "device_type",
            "flag_1",
            "flag_2",
            F.lit("").alias("flag_3"),
            "flag_4",
            "cols_value_max",
            "cols_value_avg",
            "cols_max_date",
            "mdb_key",
        )
    )
    return records.filter(~daily).select(*RECORD_COLUMNS).unionByName(fresh)


def replace_vendor_day(records: DataFrame, day: str, device_type: str) -> DataFrame:
    """One vendor's daily records of one day, replaced by ones recomputed from that day's hourly records.

    Rows of other days, vendors and grains stay, copies included.
    """
    in_scope = (F.col("ins_date") == day) & (F.col("device_type") == device_type)
    return records.filter(~in_scope).select(*RECORD_COLUMNS).unionByName(recompute_daily(records.filter(in_scope)))
