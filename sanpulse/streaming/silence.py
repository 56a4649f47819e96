"""Devices that stop delivering: alarms while the stream runs, and every silence with its end.

A device is heard whenever a pull of it arrives, whatever the pull holds. Each
batch stores the moments at which it heard a device, by day, and the newest
moment of every device. A device whose newest moment lies more than the timeout
behind the newest of all is silent; its alarm is raised once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sanpulse.functions.times import utc_day
from sanpulse.sources.tables import read_written, stage
from sanpulse.streaming.streams import append_batch, store_batch

DEVICE = ["device_type", "serial"]
HEARD = "device_type string, serial string, heard timestamp, day date, batch_id long"
LATEST = "device_type string, serial string, heard timestamp, batch_id long"
ALARMS = "device_type string, serial string, silent_from timestamp, batch_id long"


def hear_batch(batch: DataFrame, batch_id: int, out: str, timeout: str) -> None:
    """Store what a batch says about the devices, and raise the alarms that follow; a replayed batch replaces its own output."""
    spark = batch.sparkSession
    heard = stage(batch.select(*DEVICE, F.col("pulled_at").alias("heard")).distinct(), "heard")
    store_batch(heard.withColumn("day", utc_day(F.col("heard"))), batch_id, f"{out}/heard")
    before = read_written(spark, f"{out}/latest", LATEST).filter(F.col("batch_id") == batch_id - 1).select(*DEVICE, "heard")
    latest = stage(before.unionByName(heard).groupBy(*DEVICE).agg(F.max("heard").alias("heard")), "latest")
    append_batch(latest, batch_id, f"{out}/latest")
    newest = latest.agg(F.max("heard").alias("newest")).first().newest
    if newest is not None:
        silent = latest.filter(F.col("heard") < F.lit(newest) - F.expr(f"INTERVAL {timeout}")).withColumnRenamed("heard", "silent_from")
        raised = read_written(spark, f"{out}/alarms", ALARMS).filter(F.col("batch_id") < batch_id)
        append_batch(silent.join(raised, [*DEVICE, "silent_from"], "left_anti"), batch_id, f"{out}/alarms")


def silences(heard: DataFrame, timeout: str) -> DataFrame:
    """Every silence between two neighbouring moments, and those that still last, which have no end.

    Moments are compared within each day, then across days.
    """
    moments = heard.select(*DEVICE, "day", "heard").distinct()
    inside = Window.partitionBy(*DEVICE, "day").orderBy("heard")
    across = Window.partitionBy(*DEVICE).orderBy("day")
    days = moments.groupBy(*DEVICE, "day").agg(F.min("heard").alias("first"), F.max("heard").alias("last"))
    newest = days.agg(F.max("last").alias("newest")).first().newest
    steps = moments.select(*DEVICE, F.col("heard").alias("silent_from"), F.lead("heard").over(inside).alias("heard_again")).filter("heard_again is not null")
    joints = days.select(*DEVICE, F.col("last").alias("silent_from"), F.lead("first").over(across).alias("heard_again"))
    until = F.coalesce("heard_again", F.lit(newest).cast("timestamp"))
    return steps.unionByName(joints).filter(until > F.col("silent_from") + F.expr(f"INTERVAL {timeout}"))
