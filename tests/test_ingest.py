"""Provider calls to readings: completeness, pairing, rejection, rounding.

Calls and answers are made up for the test.
"""

import math
from datetime import datetime, timezone

from pyspark.sql import functions as F

from gustline import schemas
from gustline.functions.measures import round_half_even
from gustline.operators.ingest import (built_readings, complete_responses, delivery_counts,
                                       ingest_readings, paired_readings, reading_rejects)
from gustline.operators.messages import decode_messages

T = datetime(2025, 6, 2, 0, 0, 30, 900000, tzinfo=timezone.utc)
NAN = float("nan")


def locs(*ids):
    return [(i, f"Phố {i}", "Tỉnh X", 10.0 + i, 105.0 + i) for i in ids]


def calls(spark):
    rows = [
        (1, 1, T, locs(1, 2, 3), [[0.125, 79.9, 0.375], [NAN, 50.0, 1.0], [21.0, NAN, 1.0]]),
        (2, 1, T, locs(4, 5, 6), [[1.0, 2.0, 3.0], [1.0, 2.0, 3.0]]),
        (3, 2, T, locs(7, 8, 9), [[1.0, 2.0, 3.0]] * 4),
        (4, 2, T, locs(10), None),
        (5, 3, T, locs(11), []),
        (6, 3, T, locs(12, 13, 14), [[2.675, 10.0, -0.125], [1.0, 2.0], [1.0, None, 2.0, 9.0]]),
    ]
    return spark.createDataFrame(rows, schemas.PROVIDER_CALL)


def test_complete_and_paired(spark):
    c = calls(spark)
    assert sorted(r.request_id for r in complete_responses(c).collect()) == [1, 6]
    pairs = paired_readings(c).collect()
    assert sorted((r.request_id, r.position, r.location_id) for r in pairs) == [
        (1, 0, 1), (1, 1, 2), (1, 2, 3), (6, 0, 12), (6, 1, 13), (6, 2, 14)]


def test_rejects_and_built_partition_pairs(spark):
    c = calls(spark)
    rej = {(r.request_id, r.position): r.reason for r in reading_rejects(c).collect()}
    assert rej == {(1, 2): "bad_humidity", (6, 1): "too_few_values", (6, 2): "null_value"}
    built = {r.location_id: r for r in built_readings(c).collect()}
    assert sorted(built) == [1, 2, 12]
    assert built[1].temperature == 0.12 and built[1].wind_speed == 0.38 and built[1].humidity == 79
    assert math.isnan(built[2].temperature)
    assert built[12].temperature == 2.67 and built[12].wind_speed == -0.12
    assert built[1].timestamp == int(T.timestamp())


def test_payload_round_trip(spark):
    rows = ingest_readings(calls(spark))
    msgs = rows.select(F.col("location_id").alias("msg_offset"), F.lit(0).alias("msg_partition"),
                       F.lit("weather_data").alias("topic"), F.current_timestamp().alias("broker_time"),
                       F.lit(None).cast("binary").alias("msg_key"), "payload")
    back = {r.msg_offset: r for r in decode_messages(msgs).collect()}
    for r in rows.collect():
        d = back[r.location_id]
        for f in ("city", "province", "humidity"):
            assert getattr(d, f) == getattr(r, f)
        for f in ("temperature", "wind_speed"):
            a, b = getattr(d, f), getattr(r, f)
            assert (math.isnan(a) and math.isnan(b)) or a == b
        assert d.timestamp == float(r.timestamp)


def test_delivery_counts(spark):
    got = {r.tick: r for r in delivery_counts(calls(spark)).collect()}
    assert (got[1].locations_requested, got[1].responses_received, got[1].readings_sent, got[1].calls_failed) == (6, 5, 2, 0)
    assert (got[2].locations_requested, got[2].responses_received, got[2].readings_sent, got[2].calls_failed) == (4, 4, 0, 1)
    assert (got[3].locations_requested, got[3].responses_received, got[3].readings_sent, got[3].calls_failed) == (4, 3, 1, 1)


def test_rounding_matches_exact_decimal_rounding(spark):
    # Exact ties, near-ties and single-precision values widened to double.
    import random
    import struct
    from decimal import ROUND_HALF_EVEN, Decimal

    rnd = random.Random(7)
    values = [0.125, 0.375, -0.125, 2.675, 1.005, 0.0, -0.0, 1e-9, 12345.675]
    values += [struct.unpack("f", struct.pack("f", rnd.uniform(-50, 50)))[0] for _ in range(3000)]
    values += [k / 8 for k in range(-400, 400)]
    # Decimal near-ties such as 2.675, whose nearest double lies just off the tie.
    values += [float(f"{s}{k}.{d:02d}5") for s in ("", "-") for k in range(0, 40) for d in range(100)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.r for r in df.select(round_half_even(F.col("x"), 2).alias("r")).collect()]
    for v, g in zip(values, got):
        want = float(Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))
        assert g == want, (v, g, want)
