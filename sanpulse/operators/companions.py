"""For each series the other series that rises and falls most like it.

Every series is compared with every other, in blocks: a task gets two blocks of
series and finds with a few matrix products the correlations over the hours that
two series share. Only the best partner of each series in each block leaves the
task. Correlations are exact, so weak likenesses are found as surely as strong ones.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanpulse.schema import SERIES
from sanpulse.session import ship_package
from sanpulse.sources.tables import stage

BLOCK_SERIES = 1000
# Relative variance below which the values that two series share count as constant.
CONSTANT = 1e-12


def _matrix(points: pd.Series, hours: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row per series and one column per hour: values less their mean, zero where missing; and which are there."""
    values, there = np.zeros((len(points), len(hours))), np.zeros((len(points), len(hours)))
    for row, own in enumerate(points):
        at = np.searchsorted(hours, [point["hour"] for point in own])
        level = np.array([point["level"] for point in own])
        spread = level.std() or 1.0
        values[row, at], there[row, at] = (level - level.mean()) / spread, 1
    return values, there


def likeness(one: pd.Series, other: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation and number of common hours for each series of one block with each of the other; NaN where a side is constant."""
    hours = np.unique([point["hour"] for points in (*one, *other) for point in points])
    (x, in_x), (y, in_y) = _matrix(one, hours), _matrix(other, hours)
    n = in_x @ in_y.T
    sum_x, sum_y = x @ in_y.T, in_x @ y.T
    squares_x, squares_y = n * (x * x @ in_y.T), n * (in_x @ (y * y).T)
    spread_x, spread_y = squares_x - sum_x**2, squares_y - sum_y**2
    varies = (spread_x > CONSTANT * squares_x) & (spread_y > CONSTANT * squares_y)
    with np.errstate(invalid="ignore", divide="ignore"):
        found = (n * (x @ y.T) - sum_x * sum_y) / np.sqrt(spread_x * spread_y)
    return np.where(varies, np.clip(found, -1, 1), np.nan), n


def _best(ids: pd.Series, others: pd.Series, found: np.ndarray, n: np.ndarray) -> pd.DataFrame:
    known = np.where(np.isnan(found), -2, found)
    at = known.argmax(axis=1)
    rows = np.arange(len(ids))
    best = pd.DataFrame({"id": ids.to_numpy(), "other": others.to_numpy()[at], "hours": n[rows, at].astype(np.int64), "likeness": known[rows, at]})
    return best[best["likeness"] > -2]


def companions(hourly: DataFrame, min_hours: int, block_series: int = BLOCK_SERIES) -> DataFrame:
    """(series, companion, hours, likeness) from hourly rows (K, bucket, avg), for series that have a likeness with any other."""
    ship_package(hourly.sparkSession)
    point = F.struct(F.unix_seconds("bucket").alias("hour"), F.col("avg").cast("double").alias("level"))
    series = stage(hourly.groupBy(*SERIES).agg(F.collect_list(point).alias("points")).withColumn("id", F.monotonically_increasing_id()), "series")
    blocks = math.ceil(series.count() / block_series) or 1
    dealt = series.select("id", "points", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))
    every = F.sequence(F.lit(0), F.lit(blocks - 1))
    # Each pair of blocks meets once, the lower number first.
    left = dealt.select("id", "points", F.col("block").alias("one"), F.explode(F.filter(every, lambda other: other >= F.col("block"))).alias("other"))
    right = dealt.select("id", "points", F.explode(F.filter(every, lambda one: one <= F.col("block"))).alias("one"), F.col("block").alias("other"))

    def compared(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if a.empty or b.empty:
            return pd.DataFrame({"id": [], "other": [], "hours": [], "likeness": []})
        found, n = likeness(a["points"], b["points"])
        found[(n < min_hours) | (a["id"].to_numpy()[:, None] == b["id"].to_numpy())] = np.nan
        return pd.concat([_best(a["id"], b["id"], found, n), _best(b["id"], a["id"], found.T, n.T)])

    pairs = left.groupBy("one", "other").cogroup(right.groupBy("one", "other")).applyInPandas(compared, "id long, other long, hours long, likeness double")
    best = pairs.groupBy("id").agg(F.max_by(F.struct("other", "hours", "likeness"), F.struct("likeness", -F.col("other"))).alias("best"))
    names = series.select("id", *SERIES)
    others = series.select(F.col("id").alias("other"), *(F.col(name).alias(f"other_{name}") for name in SERIES))
    found = best.select("id", "best.*").join(names, "id").join(others, "other")
    return found.select(*SERIES, *(f"other_{name}" for name in SERIES), "hours", "likeness")
