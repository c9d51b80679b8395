"""Per-place series against brute-force Python over the decoded readings."""

from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from gustline.operators.series import city_last_seen, city_silence_gaps, hourly_gap_fill, plausible_readings
from gustline.sources.tables import read_messages
from tests.conftest import sf_dir


def _readings(spark, data_dir):
    r = plausible_readings(read_messages(spark, data_dir), "1 hour", "msg_offset")
    return r.select("msg_offset", "city", "province", F.unix_micros("event_time").alias("t"),
                    "temperature", "humidity", "wind_speed").collect()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_silence_gaps_brute_force(spark, scale):
    small_dir = sf_dir(scale)
    rows = _readings(spark, small_dir)
    times = defaultdict(list)
    for r in rows:
        times[(r.city, r.province)].append(r.t)
    expected = {}
    for k, ts in times.items():
        d = sorted(set(ts))
        gaps = [(d[i + 1] - d[i], d[i]) for i in range(len(d) - 1)]
        if gaps:
            g = max(x[0] for x in gaps)
            expected[k] = (len(ts), g / 1e6, min(s for x, s in gaps if x == g))
        else:
            expected[k] = (len(ts), None, None)
    for bucket in (60, 3600, 10 ** 9):
        got = city_silence_gaps(read_messages(spark, small_dir), bucket_seconds=bucket).select(
            "city", "province", "n_readings", "max_gap_s", F.unix_micros("gap_start").alias("s")).collect()
        assert {(r.city, r.province): (r.n_readings, r.max_gap_s, r.s) for r in got} == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_last_seen_brute_force(spark, scale):
    small_dir = sf_dir(scale)
    rows = _readings(spark, small_dir)
    best = {}
    counts = defaultdict(int)
    for r in rows:
        k = (r.city, r.province)
        counts[k] += 1
        if k not in best or (r.t, -r.msg_offset) > (best[k].t, -best[k].msg_offset):
            best[k] = r
    got = city_last_seen(read_messages(spark, small_dir)).withColumn("t", F.unix_micros("last_event_time")).collect()
    assert len(got) == len(best)
    for g in got:
        b = best[(g.city, g.province)]
        assert (g.t, g.humidity, g.n_readings) == (b.t, b.humidity, counts[(g.city, g.province)])
        assert repr(g.temperature) == repr(b.temperature) and repr(g.wind_speed) == repr(b.wind_speed)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_gap_fill_brute_force(spark, scale):
    small_dir = sf_dir(scale)
    rows = _readings(spark, small_dir)
    hours = defaultdict(lambda: defaultdict(list))
    for r in rows:
        hours[(r.city, r.province)][r.t // 3_600_000_000].append(r)
    got = hourly_gap_fill(read_messages(spark, small_dir)).collect()
    by_key = defaultdict(dict)
    for g in got:
        by_key[(g.city, g.province)][g.hour_start] = g
    assert set(by_key) == set(hours)
    import datetime as dt
    for k, hs in hours.items():
        lo, hi = min(hs), max(hs)
        assert len(by_key[k]) == hi - lo + 1
        last = None
        for h in range(lo, hi + 1):
            start = dt.datetime(1970, 1, 1) + timedelta(hours=h, seconds=7 * 3600)
            row = by_key[k][start]
            if h in hs:
                temps = [r.temperature for r in hs[h] if r.temperature is not None]
                last = (sum(temps) / len(temps)) if temps else None
                assert row.filled is False
            else:
                assert row.filled is True
            if last is None or last != last:
                assert row.avg_temp is None or row.avg_temp != row.avg_temp
            else:
                assert abs(row.avg_temp - last) < 1e-9


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_exact_means_agree_with_float_means(spark, scale):
    small_dir = sf_dir(scale)
    from gustline.operators.windows import window_stats_batch

    m = read_messages(spark, small_dir)
    plain = {(r.window_start, r.city, r.province): r for r in window_stats_batch(m).collect()}
    exact = window_stats_batch(m.repartition(5), exact_scale=2).collect()
    assert len(exact) == len(plain)
    for e in exact:
        p = plain[(e.window_start, e.city, e.province)]
        for f in ("avg_temp", "avg_wind_speed"):
            a, b = getattr(e, f), getattr(p, f)
            assert (a is None and b is None) or (a != a and b != b) or abs(a - b) <= 1e-9 * max(1, abs(b))
