"""Repair of readings, and stations against their neighbours. All messages here
are made up, some misspelled on purpose."""

import datetime as dt
import json

import pytest
from gustline.operators.repair import repaired_readings
from gustline import schemas

GOOD = {"city": "A", "province": "P", "temperature": 1.5, "humidity": 60, "wind_speed": 2.0, "timestamp": 1748822400}


def messages(spark, bodies):
    rows = [(i, 0, "t", dt.datetime(2025, 6, 2), None, b if isinstance(b, bytes) or b is None else json.dumps(b).encode())
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.MESSAGE)


def changed(**fields):
    return {**{k: v for k, v in GOOD.items() if k not in fields}, **fields}


def without(name, **more):
    return {**{k: v for k, v in GOOD.items() if k != name}, **more}


@pytest.mark.parametrize("body, repaired, field, value", [
    (GOOD, None, None, None),
    (b"not json", None, None, None),
    (b"", None, None, None),
    (None, None, None, None),
    (without("city", City="B"), ["city"], "city", "B"),
    (without("city", City="true"), ["city"], "city", "true"),
    (without("city", City=True), None, None, None),
    (without("city", City="B", CITY="C"), None, None, None),
    (changed(city=None, City="B"), None, None, None),
    (changed(temperature="12.25"), ["temperature"], "temperature", 12.25),
    (changed(temperature="hot"), None, None, None),
    (changed(humidity=61.9), ["humidity"], "humidity", 61),
    (changed(humidity="-3.7"), ["humidity"], "humidity", -3),
    (changed(humidity=1e12), None, None, None),
    (changed(timestamp=1748822400000), ["timestamp"], "timestamp", 1748822400.0),
    (without("timestamp", TimeStamp="1748822400500"), ["timestamp"], "timestamp", 1748822400.5),
    (changed(timestamp="x", temperature="1"), ["temperature"], "timestamp", None),
])
def test_repairs(spark, body, repaired, field, value):
    got = repaired_readings(messages(spark, [body])).collect()
    assert [r.repaired for r in got] == ([repaired] if repaired else [])
    if got:
        assert got[0][field] == value
