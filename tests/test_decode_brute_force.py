"""The decoder against a plain-Python statement of the decoding rules, on
generated message bodies (made up for the test): right and wrong JSON kinds
per field, wrong-case and extra keys, NaN and infinities, big integers,
nested values, truncated bodies, non-objects and invalid UTF-8."""

import json
import math

from hypothesis import HealthCheck, given, settings as hsettings, strategies as st
from pyspark.sql import functions as F

from gustline import schemas
from gustline.operators.messages import decode_messages

FIELDS = schemas.READING_FIELDS

scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-2**40, 2**40),
    st.floats(allow_nan=True, allow_infinity=True),
    st.text(max_size=8),
)
values = st.one_of(scalars, st.lists(scalars, max_size=2), st.dictionaries(st.sampled_from(["a", "city"]), scalars, max_size=2))
keys = st.sampled_from(FIELDS + ["City", "TEMPERATURE", "source", "humidity "])
objects = st.dictionaries(keys, values, max_size=8)


@st.composite
def bodies(draw):
    obj = draw(objects)
    text = json.dumps(obj, ensure_ascii=draw(st.booleans()), indent=draw(st.sampled_from([None, 1])))
    kind = draw(st.sampled_from(["object"] * 6 + ["truncated", "array", "bad_utf8", "empty"]))
    if kind == "truncated" and len(text) > 2:
        return text[: draw(st.integers(1, len(text) - 1))].encode()
    if kind == "array":
        return json.dumps([obj]).encode()
    if kind == "bad_utf8":
        return b"\xff" + text.encode()
    if kind == "empty":
        return b""
    return text.encode()


def expected(body: bytes):
    try:
        obj = json.loads(body.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return {f: None for f in FIELDS}
    if not isinstance(obj, dict):
        return {f: None for f in FIELDS}
    out = {}
    for f in ("city", "province"):
        v = obj.get(f)
        number = isinstance(v, (int, float)) and not isinstance(v, bool)
        # Numbers keep their JSON text; the bodies were written by json.dumps.
        out[f] = v if isinstance(v, str) else (json.dumps(v) if number else None)
    for f in ("temperature", "wind_speed", "timestamp"):
        v = obj.get(f)
        out[f] = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    v = obj.get("humidity")
    ok = isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31
    out["humidity"] = v if ok else None
    return out


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@hsettings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(bodies(), min_size=5, max_size=40))
def test_decoder_follows_the_rules(spark, batch):
    rows = [(i, 0, "weather_data", None, None, bytearray(b)) for i, b in enumerate(batch)]
    msgs = spark.createDataFrame(rows, schemas.MESSAGE).withColumn("broker_time", F.current_timestamp())
    got = {r.msg_offset: r for r in decode_messages(msgs).drop("event_time").collect()}
    for i, body in enumerate(batch):
        want = expected(body)
        for f in FIELDS:
            assert same(got[i][f], want[f]), (body, f, got[i][f], want[f])
