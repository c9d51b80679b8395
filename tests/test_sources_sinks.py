"""Catalog JSON reader, provider lookup, and the statistics sink's failure
and empty-batch behaviour. Catalogs, provider answers and messages here are
made up for the test."""

import json
import math
import os
import tempfile
from datetime import datetime, timezone

import pytest

from gustline import schemas
from gustline.sources.provider import fetch_conditions
from gustline.streaming.stats_job import statistics


def _catalog_file(records):
    path = os.path.join(tempfile.mkdtemp(prefix="catalog-"), "catalog.json")
    with open(path, "w", encoding="utf-8") as f:
        json.dump(records, f, ensure_ascii=False, indent=2)
    return path


def test_fetch_conditions_records_failures_and_keeps_nan(spark):
    def transport(lats, lngs, variables):
        if lats[0] > 50:
            raise ConnectionError("provider unreachable")
        if lats[0] > 40:
            return None
        return [[lat, float("nan"), lng] for lat, lng in zip(lats, lngs)]

    loc = lambda i, lat: (i, f"P{i}", "Tỉnh A", lat, 105.0)
    req = spark.createDataFrame(
        [(0, 5, [loc(1, 10.0), loc(2, 11.0)]), (1, 5, [loc(3, 45.0)]), (2, 5, [loc(4, 60.0)])],
        "request_id long, tick long, locations array<struct<location_id:long,city:string,admin_name:string,lat:double,lng:double>>",
    )
    fixed = datetime(2025, 6, 2, 0, 2, 30, tzinfo=timezone.utc)
    calls = {r.request_id: r for r in fetch_conditions(req, transport, clock=lambda: fixed).collect()}
    assert calls[0].responses[0][0] == 10.0 and math.isnan(calls[0].responses[0][1])
    assert calls[1].responses is None and calls[2].responses is None
    assert calls[0].tick == 5 and calls[0].fetched_at == datetime(2025, 6, 2, 0, 2, 30)


def _topic(spark, root, n):
    rows = []
    for i in range(n):
        body = {"city": "A", "province": "P", "temperature": 1.0 + i, "humidity": 1, "wind_speed": 1.0,
                "timestamp": 1704067200 + i}
        rows.append((i, 0, "weather_data", datetime(2024, 1, 1, 0, i), None, bytearray(json.dumps(body).encode())))
    path = os.path.join(root, "topic")
    spark.createDataFrame(rows, schemas.MESSAGE).coalesce(1).write.mode("append").parquet(path)
    return path


def test_spread_only_splits_under_split_scans(spark):
    from gustline.sources.tables import spread

    cores = spark.sparkContext.defaultParallelism
    few = spark.range(100, numPartitions=1)
    many = spark.range(100, numPartitions=cores * 2)
    assert spread(few).rdd.getNumPartitions() == cores
    assert spread(many).rdd.getNumPartitions() == cores * 2
    assert sorted(r.id for r in spread(few).collect()) == list(range(100))
