"""Approximate aggregates stay within their stated error bounds, checked
against exact answers computed in Python."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gustline.functions.timecols import local_date
from gustline.operators.messages import timed_readings
from gustline.operators.windows import approx_distinct_cities_hourly, temperature_quantiles_daily
from gustline.sources.tables import read_messages
from tests.conftest import sf_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_rank_bounds(spark, scale):
    small_dir = sf_dir(scale)
    m = read_messages(spark, small_dir)
    r = timed_readings(m).where(F.col("temperature").isNotNull() & ~F.isnan("temperature"))
    vals = defaultdict(list)
    for row in r.select(local_date(F.col("event_time")).alias("day"), "province", "temperature").collect():
        vals[(row.day, row.province)].append(row.temperature)
    got = temperature_quantiles_daily(m).collect()
    assert len(got) == len(vals)
    for g in got:
        v = sorted(vals[(g.day, g.province)])
        n = len(v)
        assert g.n_values == n
        for q, x in ((0.5, g.p50), (0.9, g.p90)):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert v[lo - 1] <= x <= v[hi - 1], (q, n, x)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_places_within_five_percent(spark, scale):
    small_dir = sf_dir(scale)
    m = read_messages(spark, small_dir)
    r = timed_readings(m).where(F.col("city").isNotNull() & F.col("province").isNotNull())
    exact = defaultdict(set)
    counts = defaultdict(int)
    for row in r.select(F.date_trunc("hour", "event_time").alias("h"), "city", "province").collect():
        exact[row.h].add((row.city, row.province))
        counts[row.h] += 1
    got = approx_distinct_cities_hourly(m).collect()
    assert {g.hour for g in got} == set(exact)
    for g in got:
        e = len(exact[g.hour])
        assert g.n_readings == counts[g.hour]
        assert abs(g.approx_places - e) <= max(0.05 * e, 1)
