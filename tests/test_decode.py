"""Lenient decoding of message bodies, one change at a time.

The bodies are made up for the test; each changes one thing in a valid
reading.
"""

import math

from pyspark.sql import functions as F

from gustline import schemas
from gustline.operators.messages import decode_messages, undecodable_messages, untimed_readings

BASE = '{"city": "Thử Một", "province": "Tỉnh A", "temperature": 21.5, "humidity": 80, "wind_speed": 4.25, "timestamp": 1704067200}'


def body(**changes):
    text = BASE
    for k, v in changes.items():
        text = text.replace(f'"{k}": ' + _orig(k), f'"{k}": {v}' if v is not None else "")
    return text


def _orig(k):
    return {"city": '"Thử Một"', "province": '"Tỉnh A"', "temperature": "21.5", "humidity": "80",
            "wind_speed": "4.25", "timestamp": "1704067200"}[k]


CASES = [
    ("plain", BASE.encode(), dict(city="Thử Một", temperature=21.5, humidity=80, timestamp=1704067200.0)),
    ("extra field", BASE.replace("}", ', "source": "x"}').encode(), dict(temperature=21.5)),
    ("int temperature", body(temperature="21").encode(), dict(temperature=21.0)),
    ("text temperature", body(temperature='"hot"').encode(), dict(temperature=None, humidity=80)),
    ("quoted number", body(temperature='"21.5"').encode(), dict(temperature=None)),
    ("quoted NaN", body(temperature='"NaN"').encode(), dict(temperature=None)),
    ("bare NaN", body(temperature="NaN").encode(), dict(temperature="nan")),
    ("fractional humidity", body(humidity="80.5").encode(), dict(humidity=None, temperature=21.5)),
    ("numeric city", body(city="7").encode(), dict(city="7")),
    ("object city", body(city='{"a": 1}').encode(), dict(city=None, province="Tỉnh A")),
    ("wrong case key", BASE.replace('"city"', '"City"').encode(), dict(city=None, province="Tỉnh A")),
    ("fractional time", body(timestamp="1704067200.75").encode(), dict(timestamp=1704067200.75, event_us=1704067200750000)),
    ("date string time", body(timestamp='"2024-01-01"').encode(), dict(timestamp=None, event_us=None)),
    ("NaN time", body(timestamp="NaN").encode(), dict(timestamp="nan", event_us=None)),
    ("huge time", body(timestamp="1e30").encode(), dict(timestamp=1e30, event_us=None)),
    ("milliseconds", body(timestamp="1704067200000").encode(), dict(event_us=1704067200000 * 1_000_000)),
    ("text like a boolean, nested boolean", body(city='"true"', humidity='80, "meta": {"city": true}').encode(), dict(city="true", humidity=80)),
    ("text like a number, nested number", body(city='"1.50", "meta": {"city": 1.5}').encode(), dict(city="1.50")),
    ("bare NaN, nested text", body(temperature='NaN, "old": {"temperature": "x"}').encode(), dict(temperature="nan")),
    ("object, nested text", body(city='{"city": "x"}').encode(), dict(city=None)),
    ("number with its zeros", body(city="10000000.0").encode(), dict(city="10000000.0")),
    ("null wind", body(wind_speed="null").encode(), dict(wind_speed=None, temperature=21.5)),
]

UNDECODABLE = [
    ("truncated", BASE[:40].encode(), "not_json_object"),
    ("plain text", b"temp=28.96 city=B", "not_json_object"),
    ("array", b'["A", "P", 1, 2, 3, 4]', "not_json_object"),
    ("not utf-8", b'\xff\xfe{"city": "B\xe1"}', "not_json_object"),
    ("empty", b"", "empty_payload"),
    ("null", None, "null_payload"),
]


def _messages(spark, payloads):
    rows = [(i, 0, "weather_data", None, None, bytearray(p) if p is not None else None) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, schemas.MESSAGE)
    return df.withColumn("broker_time", F.timestamp_seconds(F.lit(1704067260)))


def _check(value, expected):
    if expected == "nan":
        return value is not None and math.isnan(value)
    return value == expected


def test_field_by_field(spark):
    payloads = [c[1] for c in CASES]
    decoded = decode_messages(_messages(spark, payloads))
    # Far-future event times do not fit Python's datetime; compare microseconds.
    out = {r.msg_offset: r for r in decoded.withColumn("event_us", F.unix_micros("event_time")).drop("event_time").collect()}
    for i, (name, _, expected) in enumerate(CASES):
        row = out[i]
        for field, value in expected.items():
            assert _check(getattr(row, field), value), (name, field, getattr(row, field), value)


def test_undecodable_bodies(spark):
    payloads = [c[1] for c in UNDECODABLE] + [BASE.encode(), b'{"temperature": "hot"}']
    msgs = _messages(spark, payloads)
    reasons = {r.msg_offset: r.reason for r in undecodable_messages(msgs).collect()}
    assert reasons == {i: c[2] for i, c in enumerate(UNDECODABLE)}
    decoded = {r.msg_offset: r for r in decode_messages(msgs).collect()}
    for i in reasons:
        assert all(decoded[i][f] is None for f in schemas.READING_FIELDS)
    untimed = {r.msg_offset: r.decodable for r in untimed_readings(msgs).collect()}
    # Every undecodable body is untimed and not decodable; an object whose
    # fields are all wrong is decodable but untimed.
    assert untimed == {**{i: False for i in reasons}, len(payloads) - 1: True}


def test_single_expression_decoder_agrees(spark):
    from gustline.functions.decode import decode_reading, payload_text

    payloads = [c[1] for c in CASES] + [c[1] for c in UNDECODABLE]
    msgs = _messages(spark, payloads)
    struct = msgs.select("msg_offset", decode_reading(payload_text(F.col("payload"))).alias("r"))
    one = {r.msg_offset: r.r for r in struct.collect()}
    frame = {r.msg_offset: r for r in decode_messages(msgs).drop("event_time").collect()}
    for offset, row in frame.items():
        rec = one[offset]
        for f in schemas.READING_FIELDS:
            a, b = (None if rec is None else rec[f]), row[f]
            assert (a == b) or (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b)), (offset, f)
