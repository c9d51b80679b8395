"""Per-place time series: silences, latest reading and a gap-filled hourly
series.

A hot place can carry a large share of all readings, so nothing here orders
a whole place's readings in one task. Gaps are found inside fixed time
buckets first (each bucket is a separate partition of the window), and the
gaps between buckets are then found on one row per non-empty bucket, whose
count is bounded by the time span, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from gustline import settings
from gustline.functions.timecols import utc_hour, wall_clock
from gustline.operators.joins import null_safe_join
from gustline.operators.messages import timed_readings
from gustline.workspace import materialize

KEYS = ["city", "province"]
_FAR = "decimal(20,0)"


def plausible_readings(messages: DataFrame, horizon: str = settings.FUTURE_HORIZON,
                       *keep: str) -> DataFrame:
    """Timed readings whose event time is not later than arrival plus
    ``horizon``: far-future clock errors are left out."""
    r = timed_readings(messages, "broker_time", *keep)
    return r.where(F.col("event_time") <= F.col("broker_time") + F.expr(f"INTERVAL {horizon}"))


def _micros(c):
    return F.unix_micros(c)


def city_silence_gaps(messages: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Per (city, province): readings, the longest gap in seconds between
    consecutive distinct event times, and the event time that begins it
    (earliest on ties)."""
    r = plausible_readings(messages)
    # One pass over the readings: distinct event times per place with their
    # multiplicity, checkpointed because both branches below read it (the
    # optimizer would otherwise prune each branch differently and decode the
    # topic once per branch).
    per_time = materialize(
        r.groupBy(*KEYS, _micros(F.col("event_time")).alias("t")).agg(F.count(F.lit(1)).alias("n"))
    )
    bucketed = per_time.withColumn("bucket", F.floor(F.col("t") / F.lit(bucket_seconds * 1_000_000)))

    # One hash partitioning by (place, bucket) serves both the in-bucket
    # gaps and the per-bucket bounds.
    in_bucket = Window.partitionBy(*KEYS, "bucket").orderBy("t")
    with_prev = bucketed.select(*KEYS, "bucket", "t", "n", F.lag("t").over(in_bucket).alias("prev"))
    inner = with_prev.where(F.col("prev").isNotNull()).select(
        *KEYS, F.col("prev").alias("start"), (F.col("t") - F.col("prev")).alias("gap")
    )
    bounds = with_prev.groupBy(*KEYS, "bucket").agg(
        F.min("t").alias("lo"), F.max("t").alias("hi"), F.sum("n").alias("n")
    )
    counts = bounds.groupBy(*KEYS).agg(F.sum("n").cast("long").alias("n_readings"))
    across = Window.partitionBy(*KEYS).orderBy("bucket")
    outer = bounds.select(
        *KEYS,
        F.lag("hi").over(across).alias("start"),
        # Two times can lie further apart than a long holds.
        (F.col("lo").cast(_FAR) - F.lag("hi").over(across)).alias("gap"),
    ).where(F.col("gap").isNotNull())

    gaps = inner.unionByName(outer)
    # Largest gap, earliest start on ties: maximise (gap, -start).
    best = gaps.groupBy(*KEYS).agg(F.max(F.struct("gap", (-F.col("start")).alias("neg_start"))).alias("b"))
    out = null_safe_join(counts, best, KEYS, "left")
    return out.select(
        *KEYS,
        "n_readings",
        (F.col("b.gap").cast("double") / F.lit(1_000_000.0)).alias("max_gap_s"),
        F.timestamp_micros(-F.col("b.neg_start")).alias("gap_start"),
    )


def city_last_seen(messages: DataFrame) -> DataFrame:
    """Latest plausible reading per (city, province); ties on event time go
    to the smallest offset. One aggregation with a map-side stage: the
    maximum of (event_time, -msg_offset, values)."""
    r = plausible_readings(messages, settings.FUTURE_HORIZON, "msg_offset")
    latest = F.max(
        F.struct(
            F.col("event_time").alias("t"),
            (-F.col("msg_offset")).alias("o"),
            "temperature", "humidity", "wind_speed",
        )
    ).alias("m")
    return r.groupBy(*KEYS).agg(latest, F.count(F.lit(1)).alias("n_readings")).select(
        *KEYS,
        F.col("m.t").alias("last_event_time"),
        F.col("m.temperature").alias("temperature"),
        F.col("m.humidity").alias("humidity"),
        F.col("m.wind_speed").alias("wind_speed"),
        "n_readings",
    )


def hourly_gap_fill(messages: DataFrame, zone: str = settings.LOCAL_ZONE,
                    oldest: str = settings.OLDEST_IN_SERIES) -> DataFrame:
    """A continuous hourly series per (city, province) from its first to its
    last hour with readings; hours without readings carry the latest earlier
    hour's means forward and are flagged ``filled``.

    The series is built from the hourly aggregate (one row per place and
    hour), so its size is bounded by places times hours in the span. Readings from
    more than ``oldest`` before they arrived are left out: a single one from
    an impossible date would fill billions of hours.
    """
    r = plausible_readings(messages).where(F.col("event_time") >= F.col("broker_time") - F.expr(f"INTERVAL {oldest}"))
    hourly = materialize(r.groupBy(*KEYS, utc_hour(F.col("event_time")).alias("hour")).agg(
        F.avg("temperature").alias("avg_temp"), F.avg("wind_speed").alias("avg_wind_speed")
    ))
    span = hourly.groupBy(*KEYS).agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    series = span.select(
        *KEYS, F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("hour")
    )
    means = hourly.select(*KEYS, "hour", F.struct("avg_temp", "avg_wind_speed").alias("means"))
    joined = null_safe_join(series, means, [*KEYS, "hour"], "left")
    carry = Window.partitionBy(*KEYS).orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    filled = joined.withColumn("carried", F.last("means", ignorenulls=True).over(carry))
    return filled.select(
        wall_clock(F.col("hour"), zone).alias("hour_start"),
        *KEYS,
        F.col("means").isNull().alias("filled"),
        F.col("carried.avg_temp").alias("avg_temp"),
        F.col("carried.avg_wind_speed").alias("avg_wind_speed"),
    )
