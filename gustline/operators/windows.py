"""Event-time statistics over readings.

Readings are decoded messages with a non-null ``event_time``. Groups compare
city and province byte for byte, and a null key forms its own group. A mean
ignores null values, is NaN when any value is NaN and null when there is no
value, which is exactly Spark's ``avg`` on doubles.

Every aggregation here is a hash aggregate with a partial (map-side) stage,
so a hot place only adds partial rows per task, not one huge group. Window
keys spread each place over many groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from gustline import settings
from gustline.functions.timecols import local_date, timedelta_micros, utc_hour, wall_clock
from gustline.functions.decode import MAX_EPOCH_SECONDS
from gustline.operators.messages import timed_readings

KEYS = ("city", "province")


def in_window_range(seconds: Column | None = None) -> Column:
    """Whether a reading's event time leaves room for a window or a local day
    around it; within two days of the ends of the timestamp range their bounds
    would overflow and fail the whole job. ``seconds`` is the event time as epoch
    seconds, ``timestamp`` if not given."""
    return F.abs(F.col("timestamp") if seconds is None else seconds) < F.lit(MAX_EPOCH_SECONDS - 2 * 86_400)


def window_readings(messages: DataFrame) -> DataFrame:
    """Timed readings that a window can hold."""
    return timed_readings(messages).where(in_window_range())


def mean_of(name: str, exact_scale: int | None = None) -> Column:
    """Mean of a double column: null values ignored, NaN if any value is NaN,
    null when there is no value.

    With ``exact_scale`` (for measures carrying that many decimals) the
    values are summed as whole units of 10**-exact_scale in a long and
    divided once, so the result does not depend on how rows are split over
    partitions; groups holding a non-finite value fall back to ``avg``.
    """
    c = F.col(name)
    if exact_scale is None:
        return F.avg(c)
    factor = float(10 ** exact_scale)
    finite = ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    units = F.sum(F.when(finite, F.round(c * F.lit(factor)).cast("long")))
    nonfinite = F.max(F.when(c.isNotNull() & ~finite, F.lit(1)))
    exact = units.cast("double") / F.count(c).cast("double") / F.lit(factor)
    return F.when(nonfinite.isNotNull(), F.avg(c)).otherwise(exact)


def mean_temp_wind(exact_scale: int | None = None) -> list[Column]:
    return [
        mean_of("temperature", exact_scale).alias("avg_temp"),
        mean_of("wind_speed", exact_scale).alias("avg_wind_speed"),
    ]


def window_means(readings: DataFrame, duration: str = settings.WINDOW,
                 slide: str | None = None, keys=KEYS,
                 aggs: list[Column] | None = None, time_col: str = "event_time") -> DataFrame:
    """Group readings by event-time window (aligned to the epoch, half-open)
    and ``keys``. The result keeps the window struct in column ``window``
    (UTC instants). Works on batch and streaming frames alike."""
    w = F.window(time_col, duration, slide) if slide else F.window(time_col, duration)
    return readings.groupBy(w.alias("window"), *keys).agg(*(aggs or mean_temp_wind()))


def distinct_window_means(readings: DataFrame, duration: str = settings.WINDOW, keys=KEYS) -> DataFrame:
    """``window_means`` of readings of which those with the same ``payload`` count once.

    Copies meet first, grouped by window and payload, so a place with many
    readings is spread over many groups. In a stream both aggregations run in
    append mode, and what they remember of a window goes when the watermark closes it.
    """
    measures = ("temperature", "wind_speed")
    once = readings.groupBy(F.window("event_time", duration).alias("window"), *keys, "payload").agg(*[F.first(m).alias(m) for m in measures])
    return window_means(once.select(F.window_time("window").alias("event_time"), *keys, *measures), duration, keys=keys)


def as_stats_rows(agg: DataFrame, zone: str = settings.LOCAL_ZONE, keys=KEYS,
                  measures=("avg_temp", "avg_wind_speed")) -> DataFrame:
    """Unnest the window bounds as wall clock in ``zone`` and fix the column
    order of the statistics table."""
    return agg.select(
        wall_clock(F.col("window.start"), zone).alias("window_start"),
        wall_clock(F.col("window.end"), zone).alias("window_end"),
        *keys,
        *measures,
    )


def window_stats(readings: DataFrame, duration: str = settings.WINDOW,
                 zone: str = settings.LOCAL_ZONE, exact_scale: int | None = None) -> DataFrame:
    """Mean temperature and wind speed per window, city and province."""
    return as_stats_rows(window_means(readings, duration, aggs=mean_temp_wind(exact_scale)), zone)


def window_stats_batch(messages: DataFrame, duration: str = settings.WINDOW,
                       zone: str = settings.LOCAL_ZONE, exact_scale: int | None = None) -> DataFrame:
    """The statistics job in batch over a whole topic: every timed reading
    counts, redelivered copies included. ``exact_scale=2`` gives means that
    are identical however the topic is partitioned."""
    return window_stats(window_readings(messages), duration, zone, exact_scale)


def distinct_payloads(messages: DataFrame) -> DataFrame:
    """One message per distinct payload (bytes), as an aggregation with a
    map-side stage so that heavily copied payloads collapse early."""
    return messages.where(F.col("payload").isNotNull()).groupBy("payload").agg(
        F.min("msg_offset").alias("msg_offset")
    )


def dedup_window_stats(messages: DataFrame, duration: str = settings.WINDOW,
                       zone: str = settings.LOCAL_ZONE) -> DataFrame:
    """Window statistics with byte-identical payloads counted once.
    Decoding runs after de-duplication, on fewer rows."""
    return window_stats_batch(distinct_payloads(messages), duration, zone)


def window_reading_counts(messages: DataFrame, duration: str = settings.WINDOW,
                          zone: str = settings.LOCAL_ZONE) -> DataFrame:
    """How many readings (and non-null measures) each window mean covers."""
    agg = window_means(
        window_readings(messages),
        duration,
        aggs=[
            F.count(F.lit(1)).alias("n_readings"),
            F.count("temperature").alias("n_temp"),
            F.count("wind_speed").alias("n_wind"),
        ],
    )
    return agg.select(
        wall_clock(F.col("window.start"), zone).alias("window_start"),
        *KEYS, "n_readings", "n_temp", "n_wind",
    )


def nan_windows(messages: DataFrame, duration: str = settings.WINDOW,
                zone: str = settings.LOCAL_ZONE) -> DataFrame:
    """Window groups whose means are poisoned by a NaN reading."""
    agg = window_means(
        window_readings(messages),
        duration,
        aggs=[
            F.count(F.when(F.isnan("temperature"), True)).alias("n_nan_temp"),
            F.count(F.when(F.isnan("wind_speed"), True)).alias("n_nan_wind"),
            F.count(F.lit(1)).alias("n_readings"),
        ],
    )
    return agg.where((F.col("n_nan_temp") > 0) | (F.col("n_nan_wind") > 0)).select(
        wall_clock(F.col("window.start"), zone).alias("window_start"),
        *KEYS, "n_nan_temp", "n_nan_wind", "n_readings",
    )


def sliding_means(messages: DataFrame, length: str = "60 seconds", slide: str = "15 seconds",
                  zone: str = settings.LOCAL_ZONE) -> DataFrame:
    """Smoothed means: windows of ``length`` starting every ``slide``; each
    reading falls in length/slide windows, which must be a whole number.

    Readings are first summed per ``slide``, so that no copy of a reading for each
    of its windows has to be grouped. A place then has one row per slide at most, and
    each row gives the windows in which it comes first, with the sums of the
    rows that follow in them.
    """
    step, size = (timedelta_micros(t) for t in (slide, length))
    if size % step:
        raise ValueError(f"{length} is not a multiple of {slide}")
    measures = {"avg_temp": "temperature", "avg_wind_speed": "wind_speed"}
    counts = [f"n_{m}" for m in measures.values()]
    slides = window_means(window_readings(messages), slide, aggs=[
        *[F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in measures.values()],
        *[F.count(m).alias(n) for m, n in zip(measures.values(), counts)], F.count(F.lit(1)).alias("n_readings")])
    sums = [*measures.values(), *counts, "n_readings"]
    place = Window.partitionBy(*KEYS).orderBy("at")
    rows = slides.select(*KEYS, F.unix_micros("window.start").alias("at"), *sums)
    later = [F.lead(F.struct("at", *sums), k).over(place).alias(f"later_{k}") for k in range(1, size // step)]
    rows = rows.select("*", F.lag("at").over(place).alias("before"), *later)

    def window(back: int) -> Column:
        """The window that starts so long before the row."""
        def total(name: str) -> Column:
            others = [F.col(f"later_{k}") for k in range(1, (size - back) // step)]
            return sum((F.when(o["at"] < F.col("at") - back + size, o[name]).otherwise(0) for o in others), F.col(name))

        return F.struct((F.col("at") - back).alias("start"), *[total(name).alias(name) for name in sums])

    first = rows.select(*KEYS, "before", F.inline(F.array(*[window(back) for back in range(0, size, step)]))).where(
        F.col("before").isNull() | (F.col("start") > F.col("before")))
    return as_stats_rows(first.select(
        *KEYS, F.struct(F.timestamp_micros("start").alias("start"), F.timestamp_micros(F.col("start") + size).alias("end")).alias("window"),
        *[F.when(F.col(n) > 0, F.col(m) / F.col(n)).alias(mean) for (mean, m), n in zip(measures.items(), counts)], "n_readings",
    ), zone, measures=(*measures, "n_readings"))


def hourly_city_means(messages: DataFrame, zone: str = settings.LOCAL_ZONE) -> DataFrame:
    """Hourly means per city and province; hours as local wall clock."""
    r = window_readings(messages)
    return r.groupBy(utc_hour(F.col("event_time")).alias("hour"), *KEYS).agg(
        *mean_temp_wind(),
        F.avg("humidity").alias("avg_humidity"),
        F.count(F.lit(1)).alias("n_readings"),
    ).select(
        wall_clock(F.col("hour"), zone).alias("hour_start"),
        *KEYS, "avg_temp", "avg_wind_speed", "avg_humidity", "n_readings",
    )


def daily_province_means(messages: DataFrame, zone: str = settings.LOCAL_ZONE) -> DataFrame:
    """Daily (local midnight to midnight) means per province, with readings
    and distinct reporting cities."""
    r = window_readings(messages)
    return r.groupBy(local_date(F.col("event_time"), zone).alias("day"), "province").agg(
        *mean_temp_wind(),
        F.count(F.lit(1)).alias("n_readings"),
        F.count_distinct("city").alias("n_cities"),
    )


def _finite_temp() -> Column:
    return F.when(~F.isnan("temperature"), F.col("temperature"))


def city_daily_extremes(messages: DataFrame, zone: str = settings.LOCAL_ZONE) -> DataFrame:
    """Lowest and highest temperature per local day, city and province,
    ignoring null and NaN values."""
    r = window_readings(messages)
    t = _finite_temp()
    return r.groupBy(local_date(F.col("event_time"), zone).alias("day"), *KEYS).agg(
        F.min(t).alias("min_temp"),
        F.max(t).alias("max_temp"),
        F.count(F.lit(1)).alias("n_readings"),
    )


def temperature_quantiles_daily(messages: DataFrame, zone: str = settings.LOCAL_ZONE,
                                accuracy: int = 1000) -> DataFrame:
    """Approximate daily median and 90th percentile per province.

    ``percentile_approx`` keeps a bounded summary per group (rank error at
    most n/accuracy), so a hot province costs no more memory than any other.
    """
    r = window_readings(messages).where(
        F.col("temperature").isNotNull() & ~F.isnan("temperature")
    )
    q = F.percentile_approx("temperature", [0.5, 0.9], accuracy)
    return r.groupBy(local_date(F.col("event_time"), zone).alias("day"), "province").agg(
        F.count(F.lit(1)).alias("n_values"), q.alias("q")
    ).select("day", "province", "n_values", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_distinct_cities_hourly(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC hour: readings (exact) and an estimate of distinct reporting
    (city, province) pairs, from a fixed-size HyperLogLog++ sketch."""
    r = window_readings(messages).where(F.col("city").isNotNull() & F.col("province").isNotNull())
    return r.groupBy(utc_hour(F.col("event_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.approx_count_distinct(F.struct("city", "province"), rsd).alias("approx_places"),
    )
