"""Properties: decoding undoes encoding for any reading, and without late
rows each window group's last streamed revision equals the batch mean."""

import math

from hypothesis import HealthCheck, given, settings as hsettings, strategies as st
from pyspark.sql import functions as F

from gustline import schemas
from gustline.functions.encode import encode_reading
from gustline.operators.messages import decode_messages
from gustline.operators.windows import window_stats_batch
from gustline.sources.tables import read_messages
from gustline.streaming.changelog import StreamReplay

names = st.one_of(st.none(), st.text(min_size=0, max_size=12))
doubles = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=64))
readings = st.lists(
    st.tuples(names, names, doubles, st.one_of(st.none(), st.integers(-2**31, 2**31 - 1)), doubles,
              st.one_of(st.none(), st.integers(0, 4_000_000_000))),
    min_size=1, max_size=25,
)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@hsettings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=readings)
def test_decode_undoes_encode(spark, rows):
    df = spark.createDataFrame(
        [(i, *r) for i, r in enumerate(rows)],
        "i long, city string, province string, temperature double, humidity int, wind_speed double, timestamp long",
    )
    msgs = df.select(
        F.col("i").alias("msg_offset"), F.lit(0).alias("msg_partition"), F.lit("weather_data").alias("topic"),
        F.current_timestamp().alias("broker_time"), F.lit(None).cast("binary").alias("msg_key"),
        encode_reading().alias("payload"),
    )
    back = {r.msg_offset: r for r in decode_messages(msgs).drop("event_time").collect()}
    for i, r in enumerate(rows):
        d = back[i]
        expected = list(r[:5]) + [None if r[5] is None else float(r[5])]
        got = [d[f] for f in schemas.READING_FIELDS]
        assert all(_same(g, e) for g, e in zip(got, expected)), (got, expected)


def test_last_revision_equals_batch_mean_without_late_rows(spark, small_dir):
    m = read_messages(spark, small_dir)
    replay = StreamReplay(m)
    rows = replay.appended_rows()
    last = rows.groupBy("window_start", "city", "province").agg(
        F.max_by(F.struct("avg_temp", "avg_wind_speed"), "batch").alias("last"))
    dropped_groups = replay.dropped_rows().select(
        F.col("window_start").alias("w"), "msg_offset").join(
        replay.decoded.select("msg_offset", "city", "province"), "msg_offset")
    batch = {(r.window_start, r.city, r.province): r for r in window_stats_batch(m).collect()}
    from gustline.functions.timecols import wall_clock
    late = {(r.ws, r.city, r.province) for r in dropped_groups.select(
        wall_clock(F.col("w")).alias("ws"), "city", "province").collect()}
    checked = 0
    for r in last.collect():
        k = (r.window_start, r.city, r.province)
        if k in late:
            continue
        b = batch[k]
        for got, want in ((r.last.avg_temp, b.avg_temp), (r.last.avg_wind_speed, b.avg_wind_speed)):
            assert (got is None and want is None) or _same(got, want) or abs(got - want) <= 1e-9 * max(1, abs(want))
        checked += 1
    assert checked > 0.9 * len(batch)


@hsettings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(xs=st.lists(st.floats(min_value=-1e9, max_value=1e9, allow_nan=False), min_size=50, max_size=300))
def test_rounding_is_exact_for_any_double(spark, xs):
    from decimal import ROUND_HALF_EVEN, Decimal

    from gustline.functions.measures import round_half_even

    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r.r for r in df.select(round_half_even(F.col("x"), 2).alias("r")).collect()]
    for x, g in zip(xs, got):
        assert g == float(Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)), x
