"""Window statistics rebuilt from a whole topic as a trustworthy history.

Damaged readings are repaired, spellings of a place are joined and copies of a
message count once. What cannot be counted is set aside with the reason, and
every message is accounted for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gustline import settings
from gustline.functions.measures import sum_lanes, total_of_lanes
from gustline.functions.text import canonical
from gustline.functions.timecols import wall_clock
from gustline.operators.messages import undecodable_reason
from gustline.operators.repair import with_repairs
from gustline.operators.windows import KEYS, in_window_range

MEASURES = {"temperature": "avg_temp", "wind_speed": "avg_wind_speed"}


def distinct_readings(messages: DataFrame) -> DataFrame:
    """One repaired reading per different payload, with the number of messages
    that carry it (``n_messages``), the first one's offset, and in ``reason`` why
    it reaches no window: ``null_payload``, ``empty_payload``, ``not_json_object``,
    ``no_event_time`` or ``event_time_out_of_range``; null if it reaches one.
    """
    once = messages.groupBy("payload").agg(F.min("msg_offset").alias("first_offset"), F.count(F.lit(1)).alias("n_messages"))
    reason = (
        F.when(undecodable_reason(F.col("payload")).isNotNull(), undecodable_reason(F.col("payload")))
        .when(F.col("event_time").isNull(), "no_event_time")
        .when(~in_window_range(), "event_time_out_of_range")
    )
    return with_repairs(once, "payload", "first_offset", "n_messages").withColumn("reason", reason)


def quarantined(readings: DataFrame) -> DataFrame:
    """The payloads of ``distinct_readings`` that reach no window, with the reason."""
    return readings.where(F.col("reason").isNotNull()).select("first_offset", "n_messages", "payload", "reason")


def message_counts(readings: DataFrame) -> DataFrame:
    """One row that accounts for every message: ``n_messages`` is the sum of
    ``n_counted``, ``n_copies`` (skipped) and ``n_quarantined``. ``n_repaired``
    are those counted or quarantined after a repair. Messages without a payload
    are no copies of each other."""
    own = F.when(F.col("payload").isNull(), F.col("n_messages")).otherwise(F.lit(1))
    reached = F.col("reason").isNull()

    def total(of, name):
        return F.coalesce(F.sum(of), F.lit(0)).alias(name)

    return readings.agg(
        total(F.col("n_messages"), "n_messages"),
        total(F.when(reached, own), "n_counted"),
        total(F.col("n_messages") - own, "n_copies"),
        total(F.when(~reached, own), "n_quarantined"),
        total(F.when(F.size("repaired") > 0, own), "n_repaired"),
    )


def rebuilt_stats(readings: DataFrame, duration: str = settings.WINDOW, zone: str = settings.LOCAL_ZONE) -> DataFrame:
    """Window means of ``distinct_readings`` by the canonical spelling of city
    and province, with the number of readings counted.

    The means are the same to the last bit whatever the order of the rows.
    Readings are first summed by the spelling they came with, so that the
    spellings of each window are brought to their canonical form, not every reading.
    """
    counted = readings.where(F.col("reason").isNull())
    parts, sums = [], {}
    for measure in MEASURES:
        sums[measure] = [f"{measure}_{i}" for i in range(5)]
        parts += [F.sum(lane).alias(name) for name, lane in zip(sums[measure], sum_lanes(F.col(measure)))]
        parts.append(F.count(measure).alias(f"n_{measure}"))
    spelled = counted.groupBy(F.window("event_time", duration).alias("window"), *KEYS).agg(*parts, F.count(F.lit(1)).alias("n_readings"))
    added = [c for c in spelled.columns if c not in ("window", *KEYS)]
    joined = spelled.select("window", *[canonical(F.col(k)).alias(k) for k in KEYS], *added).groupBy("window", *KEYS).agg(
        *[F.sum(c).alias(c) for c in added])
    means = [(total_of_lanes(*map(F.col, sums[m])) / F.when(F.col(f"n_{m}") > 0, F.col(f"n_{m}"))).alias(name) for m, name in MEASURES.items()]
    return joined.select(
        wall_clock(F.col("window.start"), zone).alias("window_start"), wall_clock(F.col("window.end"), zone).alias("window_end"),
        *KEYS, *means, "n_readings",
    )
