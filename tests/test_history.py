"""Lookups with a time limit and the backfill of past conditions; the providers
and their answers are made up."""

import time
from datetime import date

import pytest

from gustline.sources.catalog_json import EmptyCatalog
from gustline.sources.provider import fetch_conditions
from gustline.streaming.history_job import backfill_history

CATALOG = "location_id long, city string, lat string, lng string, admin_name string, capital string, population string, population_proper string"
PLACES = [(1, "A", "10.005", "100", "P", None, "1", "1"), (2, None, "11", "101", None, None, "1", "1"), (60, "C", "12", "102", "P", None, "1", "1"),
          (61, "no place", "north", "102", "P", None, "1", "1")]


def failing(bad):
    """A provider for which ``bad(lat, day, attempt)`` names what goes wrong."""
    def provider(attempt):
        def answer(lats, lngs, variables, day):
            import threading
            trouble = bad(lats[0], day.day, attempt)
            if trouble == "hangs":
                threading.Event().wait()
            if trouble == "fails":
                raise OSError("made up for the test")
            found = [[[lat, hour + 0.9, attempt] for hour in range(24)] for lat in lats]
            return found + found[:1] if trouble == "too many" else found
        return answer
    return provider


def test_backfill(spark, tmp_path):
    catalog = spark.createDataFrame(PLACES, CATALOG)
    days = date(2025, 5, 1), date(2025, 5, 4)

    def bad(lat, day, attempt):
        return {(1, 1): "hangs", (2, 1): "too many", (2, 2): "fails"}.get((day, attempt), "fails" if day == 3 and lat == 12 else None)

    start = time.time()
    got = backfill_history(catalog, failing(bad), str(tmp_path), *days, seconds=2.0).collect()
    assert time.time() - start < 60
    expected = {}
    for place, lat in ((1, 10.005), (2, 11.0), (60, 12.0)):
        for day, attempts in ((1, 2), (2, 3), (3, 1), (4, 1)):
            if (place, day) != (60, 3):
                midnight = 1746057600 + 86400 * (day - 1)
                expected |= {(place, midnight + 3600 * h): (round(lat, 2), h, float(attempts), attempts) for h in range(24)}
    assert {(r.location_id, r.timestamp): (r.temperature, r.humidity, r.wind_speed, r.attempts) for r in got} == expected
    assert len(got) == len(expected) and {(r.location_id, r.city, r.province) for r in got} == {(1, "A", "P"), (2, None, None), (60, "C", "P")}
    given_up = spark.read.parquet(f"{tmp_path}/given_up").collect()
    assert [(r.day, r.location_ids, r.attempts) for r in given_up] == [(date(2025, 5, 3), [60], 3)]

    # The next run asks for that day and place alone, so that nothing else can change.
    again = backfill_history(catalog, failing(lambda lat, day, attempt: None if (lat, day) == (12, 3) else "fails"), str(tmp_path), *days).collect()
    assert len(again) == len(got) + 24 and set(got) < set(again)


def test_backfill_needs_a_catalog(spark, tmp_path):
    with pytest.raises(EmptyCatalog):
        backfill_history(spark.createDataFrame([], CATALOG), failing(lambda *_: None), str(tmp_path), date(2025, 5, 1), date(2025, 5, 1))


def test_hanging_calls_hold_up_no_others(spark):
    def provider(lats, lngs, variables):
        import threading
        if lats[0] < 5:
            threading.Event().wait()
        return [[lat, 1.0, 2.0] for lat in lats]

    requests = [(i, 0, [(i, "A", "P", float(i), 0.0)]) for i in range(20)]
    df = spark.createDataFrame(requests, "request_id long, tick long, locations array<struct<location_id long, city string, admin_name string, lat double, lng double>>")
    start = time.time()
    got = {r.request_id: r.responses for r in fetch_conditions(df.coalesce(1), provider, at_once=2, seconds=1.0).collect()}
    assert got == {i: None if i < 5 else [[float(i), 1.0, 2.0]] for i in range(20)}
    assert time.time() - start < 30
