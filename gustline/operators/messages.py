"""Topic side: decoding messages and reporting on the topic's health.

Decoding is the expensive step (one JSON parse per message). Jobs decode once
and derive everything else from the decoded frame; batch jobs that run often
can read the landed readings table instead of the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gustline import schemas, settings
from gustline.functions.decode import is_json_object, payload_text, with_decoded
from gustline.functions.text import canonical
from gustline.functions.timecols import seconds_between, utc_hour
from gustline.workspace import materialize

DECODED = ["msg_offset", *schemas.READING_FIELDS, "event_time"]


def decode(messages: DataFrame, *keep: str) -> DataFrame:
    """Messages with the six reading fields and ``event_time`` decoded from
    the payload; ``keep`` names message columns to carry along."""
    return with_decoded(messages, *keep)


def decode_messages(messages: DataFrame) -> DataFrame:
    """One decoded row per message, keyed by ``msg_offset``."""
    return decode(messages, "msg_offset")


def timed_readings(messages: DataFrame, *keep: str) -> DataFrame:
    """Decoded readings that have an event time, i.e. that reach a window."""
    return decode(messages, *keep).where(F.col("event_time").isNotNull())


def undecodable_reason(payload) -> F.Column:
    """``null_payload``, ``empty_payload``, ``not_json_object`` or null."""
    text = payload_text(payload)
    return (
        F.when(payload.isNull(), "null_payload")
        .when(F.octet_length(payload) == 0, "empty_payload")
        .when(text.isNull() | ~is_json_object(text), "not_json_object")
    )


def undecodable_messages(messages: DataFrame) -> DataFrame:
    """Messages whose payload is not one complete JSON object, with why."""
    reason = undecodable_reason(F.col("payload"))
    return messages.select(
        "msg_offset", "msg_partition", "broker_time", "payload", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def untimed_readings(messages: DataFrame) -> DataFrame:
    """Messages that reach no window because their event time is unusable;
    ``decodable`` tells whether only the timestamp is at fault."""
    d = decode(messages, "msg_offset", "broker_time", "payload")
    return d.where(F.col("event_time").isNull()).select(
        "msg_offset",
        "broker_time",
        undecodable_reason(F.col("payload")).isNull().alias("decodable"),
    )


def field_quality_report(messages: DataFrame) -> DataFrame:
    """Per reading field: messages giving a value, a null or a NaN.

    One aggregation pass computes every count; the seven result rows are then
    produced by ``stack``.
    """
    d = decode(messages)
    fields = [*schemas.READING_FIELDS, "event_time"]
    doubles = {"temperature", "wind_speed", "timestamp"}
    aggs = [F.count(F.lit(1)).alias("n")]
    for name in fields:
        aggs.append(F.count(F.when(F.col(name).isNull(), True)).alias(f"{name}__null"))
        nan = F.isnan(F.col(name)) if name in doubles else F.lit(False)
        aggs.append(F.count(F.when(nan, True)).alias(f"{name}__nan"))
    totals = d.agg(*aggs)
    stack = "stack({}, {}) as (field, n_null, n_nan)".format(
        len(fields), ", ".join(f"'{n}', `{n}__null`, `{n}__nan`" for n in fields)
    )
    return totals.selectExpr("n as n_messages", stack).select(
        "field",
        "n_messages",
        "n_null",
        "n_nan",
        (F.col("n_messages") - F.col("n_null") - F.col("n_nan")).alias("n_value"),
    )


def redelivered_payloads(messages: DataFrame) -> DataFrame:
    """Payloads carried by two or more messages, compared as bytes.

    Grouping on the payload aggregates partially on each map task, so even a
    payload copied a huge number of times leaves one row per task.
    """
    m = messages.where(F.col("payload").isNotNull() & (F.octet_length("payload") > 0))
    return (
        m.groupBy("payload")
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.count(F.lit(1)).alias("copies"),
            F.min("broker_time").alias("first_broker_time"),
            F.max("broker_time").alias("last_broker_time"),
        )
        .where(F.col("copies") >= 2)
        .drop("payload")
    )


def far_future_readings(messages: DataFrame, horizon: str = settings.FUTURE_HORIZON) -> DataFrame:
    """Readings whose event time lies more than ``horizon`` after arrival."""
    d = decode(messages, "msg_offset", "broker_time")
    late_bound = F.col("broker_time") + F.expr(f"INTERVAL {horizon}")
    return d.where(F.col("event_time") > late_bound).select(
        "msg_offset", "broker_time", "event_time", "timestamp"
    )


def arrival_lag_hourly(messages: DataFrame) -> DataFrame:
    """Per broker hour (UTC): how late timed readings arrive."""
    d = timed_readings(messages, "broker_time")
    lag = seconds_between(F.col("broker_time"), F.col("event_time"))
    return d.groupBy(utc_hour(F.col("broker_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_timed"),
        F.count(F.when(lag > 30, True)).alias("n_over_30s"),
        F.count(F.when(lag > 3600, True)).alias("n_over_1h"),
        F.count(F.when(F.col("event_time") > F.col("broker_time"), True)).alias("n_future"),
    )


def topic_throughput_hourly(messages: DataFrame) -> DataFrame:
    """Messages, payload bytes and keyed messages per partition and broker
    hour. Reads only the broker columns and payload lengths."""
    return messages.groupBy(utc_hour(F.col("broker_time")).alias("hour"), "msg_partition").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.coalesce(F.sum(F.octet_length("payload")), F.lit(0)).cast("long").alias("payload_bytes"),
        F.count("msg_key").alias("n_keyed"),
    )


def key_spelling_variants(messages: DataFrame) -> DataFrame:
    """(city, province) byte pairs that share their canonical form (NFC,
    trimmed) with another byte pair, and so split one place's statistics.

    Messages are first reduced to distinct byte pairs with their counts; the
    Unicode normalisation then runs once per distinct pair.
    """
    d = decode(messages).where(F.col("city").isNotNull() & F.col("province").isNotNull())
    pairs = d.groupBy("city", "province").agg(F.count(F.lit(1)).alias("n_messages"))
    pairs = materialize(pairs.select(
        "city",
        "province",
        canonical(F.col("city")).alias("canonical_city"),
        canonical(F.col("province")).alias("canonical_province"),
        "n_messages",
    ))
    shared = (
        pairs.groupBy("canonical_city", "canonical_province")
        .agg(F.count(F.lit(1)).alias("n_spellings"))
        .where(F.col("n_spellings") >= 2)
        .drop("n_spellings")
    )
    return pairs.join(shared, ["canonical_city", "canonical_province"], "left_semi").select(
        "city", "province", "canonical_city", "canonical_province", "n_messages"
    )
