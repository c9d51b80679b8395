"""Learning from the readings: a next-hour temperature nowcast and climate
zones of places.

Both learn from aggregates (one row per place and hour, or per place), not
from raw readings, so the training sets are bounded by places times hours
in the span whatever the topic's volume. Training runs on Spark ML, whose
solvers aggregate over partitions.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window, functions as F

from gustline import settings
from gustline.functions.timecols import local_date, utc_hour, wall_clock
from gustline.operators.series import plausible_readings
from gustline.workspace import materialize

KEYS = ["city", "province"]


def _hour():
    return F.expr("INTERVAL 1 HOUR")


def hourly_temperatures(messages: DataFrame) -> DataFrame:
    """Mean temperature per place and UTC hour over plausible readings with a
    finite temperature; places with a null key are left out."""
    r = plausible_readings(messages).where(
        F.col("city").isNotNull() & F.col("province").isNotNull()
        & F.col("temperature").isNotNull() & ~F.isnan("temperature")
        & (F.abs("temperature") != F.lit(float("inf")))
    )
    return r.groupBy(*KEYS, utc_hour(F.col("event_time")).alias("hour")).agg(
        F.avg("temperature").alias("temp")
    )


NOWCAST_FEATURES = ["temp", "lag1", "lag2", "lag24", "place_mean", "hod_sin", "hod_cos"]


def nowcast_features(hourly: DataFrame, zone: str = settings.LOCAL_ZONE, known_until=None) -> DataFrame:
    """Per place and hour: the hour's mean and lagged means (1, 2 and 24
    hours earlier, falling back to the current mean when that hour has no
    readings), the place's overall mean (over hours up to ``known_until``, if
    given, so that later ones can be held out), the local hour of the predicted
    hour as a point on the circle, and the next hour's mean as the label
    (null when the next hour has no readings)."""
    place = Window.partitionBy(*KEYS)
    known = F.lit(True) if known_until is None else F.col("hour") <= known_until

    h = hourly
    for k in (1, 2, 24):
        shifted = hourly.select(*KEYS, (F.col("hour") + F.expr(f"INTERVAL {k} HOURS")).alias("hour"),
                                F.col("temp").alias(f"lag{k}"))
        h = h.join(shifted, [*KEYS, "hour"], "left")
    nxt = hourly.select(*KEYS, (F.col("hour") - _hour()).alias("hour"), F.col("temp").alias("label"))
    h = h.join(nxt, [*KEYS, "hour"], "left")
    local_hour = F.hour(wall_clock(F.col("hour") + _hour(), zone))
    angle = F.lit(2 * math.pi / 24) * local_hour
    return h.select(
        *KEYS, "hour", "temp",
        *[F.coalesce(F.col(f"lag{k}"), F.col("temp")).alias(f"lag{k}") for k in (1, 2, 24)],
        F.coalesce(F.avg(F.when(known, F.col("temp"))).over(place), F.col("temp")).alias("place_mean"),
        F.sin(angle).alias("hod_sin"), F.cos(angle).alias("hod_cos"),
        "label",
    )


def _assembler():
    return VectorAssembler(inputCols=NOWCAST_FEATURES, outputCol="features")


def fit_nowcast(train: DataFrame, reg: float = 1e-3):
    """Least-squares fit of the next hour's mean on the features."""
    lr = LinearRegression(featuresCol="features", labelCol="label", regParam=reg,
                          elasticNetParam=0.0, solver="normal")
    return lr.fit(_assembler().transform(train.where(F.col("label").isNotNull())))


def nowcast_holdout(messages: DataFrame, holdout_hours: int = 24, zone: str = settings.LOCAL_ZONE) -> DataFrame:
    """Held-out accuracy: train on all but the last ``holdout_hours`` of the
    span, predict those hours, and compare the root mean squared error with
    persistence (next hour = this hour). One row."""
    hourly = materialize(hourly_temperatures(messages))
    cut = F.lit(hourly.agg(F.max("hour")).first()[0]) - F.expr(f"INTERVAL {holdout_hours} HOURS")
    feats = materialize(nowcast_features(hourly, zone, known_until=cut))
    model = fit_nowcast(feats.where(F.col("hour") + _hour() <= cut))
    test = model.transform(_assembler().transform(
        feats.where((F.col("hour") + _hour() > cut) & F.col("label").isNotNull())))
    return test.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2))).alias("rmse_model"),
        F.sqrt(F.avg(F.pow(F.col("temp") - F.col("label"), 2))).alias("rmse_persistence"),
    )


def temperature_nowcast(messages: DataFrame, zone: str = settings.LOCAL_ZONE) -> DataFrame:
    """Per place: its latest hour with readings and the predicted mean
    temperature of the following hour, from a model trained on every
    (hour, next hour) pair in the topic."""
    feats = materialize(nowcast_features(materialize(hourly_temperatures(messages)), zone))
    model = fit_nowcast(feats)
    latest = Window.partitionBy(*KEYS).orderBy(F.col("hour").desc())
    newest = feats.withColumn("rank", F.row_number().over(latest)).where(F.col("rank") == 1)
    pred = model.transform(_assembler().transform(newest))
    return pred.select(
        *KEYS,
        wall_clock(F.col("hour"), zone).alias("last_hour_start"),
        F.col("temp").alias("last_avg_temp"),
        wall_clock(F.col("hour") + _hour(), zone).alias("predicted_hour_start"),
        F.col("prediction").alias("predicted_avg_temp"),
    )


PROFILE_FEATURES = ["mean_temp", "temp_range", "temp_spread", "mean_wind"]


def daily_profiles(messages: DataFrame, zone: str = settings.LOCAL_ZONE) -> DataFrame:
    """Per place: mean of daily mean temperature, mean daily range, spread of
    daily means and mean daily wind speed, over local days with finite
    temperature and wind readings."""
    r = plausible_readings(messages).where(
        F.col("city").isNotNull() & F.col("province").isNotNull()
        & F.col("temperature").isNotNull() & ~F.isnan("temperature")
        & F.col("wind_speed").isNotNull() & ~F.isnan("wind_speed")
    )
    daily = r.groupBy(*KEYS, local_date(F.col("event_time"), zone).alias("day")).agg(
        F.avg("temperature").alias("t"),
        (F.max("temperature") - F.min("temperature")).alias("rng"),
        F.avg("wind_speed").alias("w"),
    )
    return daily.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("t").alias("mean_temp"),
        F.avg("rng").alias("temp_range"),
        F.coalesce(F.stddev_pop("t"), F.lit(0.0)).alias("temp_spread"),
        F.avg("w").alias("mean_wind"),
    )


def station_climate_clusters(messages: DataFrame, k: int = 4, seed: int = 7,
                             max_iter: int = 100, tol: float = 1e-6,
                             zone: str = settings.LOCAL_ZONE) -> DataFrame:
    """Climate zones: k-means on standardised daily profiles, iterated until
    the zone centres stop moving (``tol``). ``max_iter`` is what is tried first;
    a fit that used all of it is repeated with twice as many."""
    prof = materialize(daily_profiles(messages, zone))
    vec = VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="raw").transform(prof)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    while True:
        fit = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features", predictionCol="zone").fit(scaled)
        if fit.summary.numIter < max_iter:
            break
        max_iter *= 2
    zones = fit.transform(scaled)
    return zones.select(*KEYS, F.col("zone").cast("int").alias("zone"), "n_days", *PROFILE_FEATURES)
