"""Laws checked on the given tables: the catalog splits into loaded and
rejected rows, and the latest sink revision is the last row written."""

import math
import os

import pyarrow.parquet as pq
import pytest

from gustline.plans import sink_jobs
from tests.conftest import sf_dir


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_latest_means_are_those_of_the_last_batch(spark, scale):
    def rank(value):
        return (0, 0) if value is None else (2, 0) if math.isnan(value) else (1, value)

    d = sf_dir(scale)
    newest = {}
    for row in pq.read_table(os.path.join(d, "weather_stats_log.parquet")).to_pylist():
        key = (row["window_start"], row["window_end"], row["city"], row["province"])
        order = (row["batch_id"], row["written_at"], rank(row["avg_temp"]), rank(row["avg_wind_speed"]))
        newest[key] = max(newest.get(key, (order, row)), (order, row), key=lambda x: x[0])
    got = sink_jobs.sink_latest_means_job(spark, d).collect()
    assert len(got) == len(newest)
    for g in got:
        want = newest[(g.window_start, g.window_end, g.city, g.province)][1]
        assert _same(g.avg_temp, want["avg_temp"]) and _same(g.avg_wind_speed, want["avg_wind_speed"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_producer_laws(spark, scale):
    from gustline.plans import ingest_jobs

    d = sf_dir(scale)
    pairs = {(r.request_id, r.location_id) for r in ingest_jobs.paired_readings_job(spark, d).collect()}
    built = [(r.request_id, r.location_id) for r in ingest_jobs.built_readings_job(spark, d).collect()]
    paired_rows = {(r.request_id, r.position): r.location_id for r in ingest_jobs.paired_readings_job(spark, d).collect()}
    rejected = [(r.request_id, paired_rows[(r.request_id, r.position)]) for r in ingest_jobs.reading_rejects_job(spark, d).collect()]
    assert sorted(built + rejected) == sorted((request_id, loc) for (request_id, _), loc in paired_rows.items())
    assert set(built) <= pairs
    ticks = {r.request_id: r.tick for r in ingest_jobs.complete_responses_job(spark, d).collect()}
    per_tick = {}
    for request_id, _ in built:
        per_tick[ticks[request_id]] = per_tick.get(ticks[request_id], 0) + 1
    counts = {r.tick: r.readings_sent for r in ingest_jobs.delivery_counts_job(spark, d).collect()}
    assert all(counts.get(t, 0) == n for t, n in per_tick.items())
    assert sum(counts.values()) == len(built)
