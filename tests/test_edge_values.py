"""Values at the edges: non-finite means, odd JSON bodies, places named like
numbers and event times at the end of the range. All inputs are made up."""

import datetime as dt

from pyspark.sql import functions as F

from gustline import schemas
from gustline.functions.decode import is_json_object, with_decoded
from gustline.functions.encode import encode_reading
from gustline.operators.models import nowcast_features
from gustline.operators.series import city_silence_gaps, hourly_gap_fill
from gustline.operators.sink import stats_reconcile
from gustline.operators.windows import daily_province_means, window_stats_batch

AT = dt.datetime(2025, 6, 2, 7, 0)


def _messages(spark, bodies):
    rows = [(i, 0, "t", AT, None, b if b is None else bytearray(b.encode())) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "msg_offset long, msg_partition int, topic string, broker_time timestamp, msg_key binary, payload binary")


def test_a_number_never_matches_a_non_finite_mean(spark):
    nan, inf = float("nan"), float("inf")
    cases = [(nan, 5.0, "differ"), (5.0, nan, "differ"), (inf, 5.0, "differ"), (5.0, -inf, "differ"), (inf, -inf, "differ"),
             (nan, nan, "match"), (inf, inf, "match"), (None, None, "match"), (None, 1.0, "differ"), (1.0, 1.0, "match")]

    def table(side):
        rows = [(AT, AT, str(i), "p", c[side], 1.0) for i, c in enumerate(cases)]
        return spark.createDataFrame(rows, schemas.STATS)

    got = {int(r.city): r.status for r in stats_reconcile(table(0), table(1)).collect()}
    assert got == {i: c[2] for i, c in enumerate(cases)}


def test_single_quotes_and_white_space_are_no_objects(spark):
    m = _messages(spark, ["{'city':'a'}", " \n\t ", '{"city":"a"}'])
    assert [r.city for r in with_decoded(m, "msg_offset").orderBy("msg_offset").collect()] == [None, None, "a"]
    flags = m.select(is_json_object(F.col("payload").cast("string")).alias("ok")).collect()
    assert [r.ok for r in flags] == [False, False, True]


def test_a_place_called_nan_stays_text(spark):
    row = spark.createDataFrame([("NaN", "Infinity", float("nan"), 1, 2.0, 3.0)],
                                "city string, province string, temperature double, humidity int, wind_speed double, timestamp double")
    body = row.select(encode_reading(*row.columns).cast("string")).first()[0]
    assert '"city":"NaN"' in body and '"province":"Infinity"' in body and '"temperature":NaN' in body


def test_event_times_at_the_end_of_the_range_stop_no_job(spark):
    body = '{"city":"a","province":"p","temperature":1.0,"humidity":1,"wind_speed":1.0,"timestamp":%s}'
    m = _messages(spark, [body % 9223372036850, body % -9223372036850, body % 1748822400])
    assert window_stats_batch(m).count() == 1
    assert daily_province_means(m).count() == 1


def test_place_mean_holds_out_later_hours(spark):
    def means(last):
        rows = [("a", "p", dt.datetime(2025, 6, 2, h), t) for h, t in ((0, 10.0), (1, 20.0), (2, last))]
        hourly = spark.createDataFrame(rows, "city string, province string, hour timestamp, temp double")
        feats = nowcast_features(hourly, known_until=F.lit(dt.datetime(2025, 6, 2, 1)))
        return [r.place_mean for r in feats.orderBy("hour").collect()]

    assert means(30.0) == means(900.0) == [15.0, 15.0, 15.0]
