"""Companions of made-up series against correlations computed one by one."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest

from sanpulse.operators.companions import companions


@pytest.mark.parametrize("block_series", [1000, 7])
def test_companions_match_pairwise_correlations(spark, block_series):
    rng = random.Random(6)
    shapes = [[rng.gauss(0, 1) for _ in range(40)] for _ in range(6)]
    series = {}
    for name in range(30):
        shape, size = rng.choice(shapes), 10 ** rng.randint(0, 5)
        series[f"p{name}"] = {hour: round(size * (5 + value + rng.gauss(0, 0.4)), 2) for hour, value in enumerate(shape) if rng.random() < 0.8}
    series |= {"flat": dict.fromkeys(range(40), 5.0), "short": {1: 1.0, 2: 2.0}}
    start = dt.datetime(2026, 3, 2)
    rows = [("array", "1", "Port_KBPS", name, start + dt.timedelta(hours=hour), Decimal(str(value))) for name, points in series.items() for hour, value in points.items()]
    hourly = spark.createDataFrame(rows, "device_type string, serial string, metric string, component string, bucket timestamp, avg decimal(18,2)")

    def like(a, b):
        hours = sorted(series[a].keys() & series[b].keys())
        x, y = [series[a][h] for h in hours], [series[b][h] for h in hours]
        return np.corrcoef(x, y)[0, 1] if len(hours) >= 12 and len(set(x)) > 1 and len(set(y)) > 1 else -2

    found = {row.component: row for row in companions(hourly, 12, block_series).collect()}
    assert set(found) == {name for name in series if name.startswith("p")}
    for name, row in found.items():
        best = max(like(name, other) for other in series if other != name)
        assert row.likeness == pytest.approx(best, abs=1e-9) == like(name, row.other_component)
        assert row.hours == len(series[name].keys() & series[row.other_component].keys())
    assert companions(hourly.limit(0), 12).count() == 0
