"""Sliding means against a plain computation. The readings are made up."""

import json
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from gustline import schemas
from gustline.operators.windows import sliding_means

START = datetime(2025, 6, 2)


def test_sliding_means_without_a_copy_of_each_reading_per_window(spark):
    rng, rows, windows = random.Random(3), [], defaultdict(list)
    for i in range(300):
        at, city, temp = rng.randrange(0, 1500), rng.choice(["A", "B", None]), rng.choice([None, 1.0, 2.5, 7.25])
        body = {"city": city, "province": "P", "temperature": temp, "humidity": 5, "wind_speed": 2.0,
                "timestamp": (START - datetime(1970, 1, 1)).total_seconds() + at}
        rows.append((i, 0, "t", START, None, json.dumps(body).encode()))
        for back in range(4):
            windows[at // 15 * 15 - 15 * back, city].append(temp)
    out = sliding_means(spark.createDataFrame(rows, schemas.MESSAGE))
    assert "Expand" not in out._jdf.queryExecution().executedPlan().toString()
    got = {(int((r.window_start - START - timedelta(hours=7)).total_seconds()), r.city): (r.avg_temp, r.avg_wind_speed, r.n_readings)
           for r in out.collect()}
    assert len(got) == out.count() == len(windows)
    for key, temps in windows.items():
        known = [t for t in temps if t is not None]
        assert got[key] == (pytest.approx(sum(known) / len(known)) if known else None, 2.0, len(temps))
