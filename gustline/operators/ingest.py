"""Producer side: from provider calls to reading messages.

A call asks the provider about up to a chunk of locations and gets one answer
per location, in request order. A call is complete when its answer list is
present, non-empty and exactly as long as its location list; only complete
calls yield readings. Answer ``i`` belongs to location ``i``; returned
coordinates are never compared. Within a complete call, an answer that cannot
become a reading is rejected on its own and the rest of the call is kept.

Calls hold at most a chunk of locations, so every array operation here is
bounded per row; exploding answers stays within the call's partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from gustline import settings
from gustline.functions.encode import encode_reading
from gustline.functions.measures import round_half_even, truncate_to_int
from gustline.functions.timecols import seconds_between, tick_time, utc_hour


def call_outcome(responses: Column, locations: Column) -> Column:
    """``failed`` (no answer list), ``empty``, ``mismatched`` or ``complete``."""
    return (
        F.when(responses.isNull(), "failed")
        .when(F.size(responses) == 0, "empty")
        .when(F.size(responses) != F.size(locations), "mismatched")
        .otherwise("complete")
    )


def is_complete(responses: Column, locations: Column) -> Column:
    return call_outcome(responses, locations) == F.lit("complete")


def answer_reject_reason(answer: Column) -> Column:
    """Why an answer cannot become a reading, or null when it can.

    ``too_few_values`` below three values (a missing answer has none),
    ``null_value`` when one of the first three is null, ``bad_humidity`` when
    the second value is NaN or infinite. NaN temperature or wind speed is not
    a reason: it travels on and poisons the means downstream.
    """
    n = F.coalesce(F.size(answer), F.lit(0))
    v0, v1, v2 = F.get(answer, 0), F.get(answer, 1), F.get(answer, 2)
    return (
        F.when(answer.isNull() | (n < 3), "too_few_values")
        .when(v0.isNull() | v1.isNull() | v2.isNull(), "null_value")
        .when(F.isnan(v1) | (F.abs(v1) == F.lit(float("inf"))), "bad_humidity")
    )


def complete_calls(calls: DataFrame) -> DataFrame:
    return calls.where(is_complete(F.col("responses"), F.col("locations")))


def complete_responses(calls: DataFrame) -> DataFrame:
    """Complete calls: request_id, tick and the number of requested locations."""
    return complete_calls(calls).select(
        "request_id", "tick", F.size("locations").alias("n_locations")
    )


def _paired(calls: DataFrame, *keep: str) -> DataFrame:
    """Complete calls exploded to one row per (call, position)."""
    zipped = F.arrays_zip(F.col("locations").alias("loc"), F.col("responses").alias("answer"))
    return complete_calls(calls).select(
        "request_id", "tick", *keep, F.posexplode(zipped).alias("position", "pair")
    ).select(
        "request_id",
        F.col("position").cast("int").alias("position"),
        "tick",
        *keep,
        F.col("pair.loc.location_id").alias("location_id"),
        F.col("pair.loc.city").alias("city"),
        F.col("pair.loc.admin_name").alias("admin_name"),
        F.col("pair.answer").alias("answer"),
    )


def paired_readings(calls: DataFrame) -> DataFrame:
    """Each answer of a complete call next to the location at its position."""
    return _paired(calls)


def reading_rejects(calls: DataFrame) -> DataFrame:
    """Answers of complete calls that cannot become readings, with the reason."""
    p = _paired(calls).withColumn("reason", answer_reject_reason(F.col("answer")))
    return p.where(F.col("reason").isNotNull()).select(
        "request_id", "position", "location_id", "reason"
    )


def shape_reading(answer: Column, scale: int = settings.MEASURE_SCALE) -> list[Column]:
    """Temperature, humidity and wind speed of an accepted answer: the first
    and third values rounded to ``scale`` decimals (exact ties to even, NaN
    kept), the second truncated toward zero. Values past the third are
    ignored."""
    return [
        round_half_even(F.get(answer, 0), scale).alias("temperature"),
        truncate_to_int(F.get(answer, 1)).alias("humidity"),
        round_half_even(F.get(answer, 2), scale).alias("wind_speed"),
    ]


def _built(calls: DataFrame) -> DataFrame:
    p = _paired(calls, "fetched_at")
    return p.where(answer_reject_reason(F.col("answer")).isNull()).select(
        "request_id",
        "tick",
        "location_id",
        "city",
        F.col("admin_name").alias("province"),
        *shape_reading(F.col("answer")),
        F.unix_seconds("fetched_at").alias("timestamp"),
    )


def built_readings(calls: DataFrame) -> DataFrame:
    """Typed readings; the send time is the call's ``fetched_at`` in whole
    epoch seconds, the same for every reading of a call."""
    return _built(calls).drop("tick")


def encoded_messages(calls: DataFrame) -> DataFrame:
    """One unkeyed UTF-8 JSON message body per built reading."""
    return _built(calls).select("request_id", "location_id", encode_reading().alias("payload"))


def ingest_readings(calls: DataFrame) -> DataFrame:
    """The producer job's output: every kept reading with its message body."""
    return _built(calls).withColumn("payload", encode_reading())


def readings_sent_per_call(responses: Column, locations: Column) -> Column:
    """Number of answers of a call that become readings (0 unless complete),
    counted in place with a higher-order filter instead of exploding."""
    accepted = F.size(F.filter(responses, lambda a: answer_reject_reason(a).isNull()))
    return F.when(is_complete(responses, locations), accepted).otherwise(F.lit(0))


def delivery_counts(calls: DataFrame) -> DataFrame:
    """Per poll tick: locations requested, answers received (incomplete calls
    included), readings sent and failed calls (answer list null or empty)."""
    r, loc = F.col("responses"), F.col("locations")
    return calls.groupBy("tick").agg(
        F.sum(F.size(loc)).cast("long").alias("locations_requested"),
        F.coalesce(F.sum(F.when(r.isNotNull(), F.size(r))), F.lit(0)).cast("long").alias("responses_received"),
        F.sum(readings_sent_per_call(r, loc)).cast("long").alias("readings_sent"),
        F.count(F.when(r.isNull() | (F.size(r) == 0), True)).alias("calls_failed"),
    )


def response_failure_rate_hourly(calls: DataFrame, epoch: str = settings.TICK_EPOCH,
                                 tick_seconds: int = settings.TICK_SECONDS) -> DataFrame:
    """Per UTC hour of the poll tick: how calls ended."""
    outcome = call_outcome(F.col("responses"), F.col("locations"))
    hour = utc_hour(tick_time(F.col("tick"), epoch, tick_seconds))
    return calls.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count(F.when(outcome == "failed", True)).alias("n_failed"),
        F.count(F.when(outcome == "empty", True)).alias("n_empty"),
        F.count(F.when(outcome == "mismatched", True)).alias("n_mismatched"),
        F.count(F.when(outcome == "complete", True)).alias("n_complete"),
    )


def request_fetch_latency_hourly(calls: DataFrame, epoch: str = settings.TICK_EPOCH,
                                 tick_seconds: int = settings.TICK_SECONDS) -> DataFrame:
    """Per UTC hour of the poll tick: seconds from tick to answer."""
    t = tick_time(F.col("tick"), epoch, tick_seconds)
    latency = seconds_between(F.col("fetched_at"), t)
    return calls.groupBy(utc_hour(t).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.avg(latency).alias("avg_latency_s"),
        F.max(latency).alias("max_latency_s"),
    )
