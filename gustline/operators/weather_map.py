"""Temperatures between stations, on a regular grid."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from gustline import settings
from gustline.functions.timecols import utc_hour, wall_clock
from gustline.operators.placement import placed_readings

EARTH_KM = 6371.0


def distance_km(lat: Column, lng: Column, other_lat: Column, other_lng: Column) -> Column:
    """Great-circle distance of two points given in degrees, on a sphere."""
    across = F.pow(F.sin(F.radians(other_lat - lat) / 2), 2) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.pow(
        F.sin(F.radians(other_lng - lng) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(across, F.lit(1.0))))


def points_near(stations: DataFrame, reach_km: float = 100.0) -> DataFrame:
    """The half-degree grid points within ``reach_km`` of each station:
    ``location_id``, ``lat`` and ``lng`` of the point, and ``km``. Stations
    outside the usual ranges of latitude and longitude have none."""
    reach = reach_km / EARTH_KM
    degrees = math.degrees(reach) + 1e-6
    placed = stations.where(F.col("lat").between(-90, 90) & F.col("lng").between(-180, 180)).select(
        "location_id", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"))
    # Towards a pole the reach spans ever more degrees of longitude, and at last all.
    wide = F.degrees(F.asin(F.lit(math.sin(reach)) / F.cos(F.radians("s_lat")))) + 1e-6
    polar = F.abs("s_lat") + degrees >= 90
    west = F.when(polar, -360).otherwise(F.ceil((F.col("s_lng") - wide) * 2).cast("int"))
    east = F.when(polar, 359).otherwise(F.floor((F.col("s_lng") + wide) * 2).cast("int"))
    south = F.greatest(F.ceil((F.col("s_lat") - degrees) * 2).cast("int"), F.lit(-180))
    north = F.least(F.floor((F.col("s_lat") + degrees) * 2).cast("int"), F.lit(180))
    rows = placed.withColumn("row", F.explode(F.sequence(south, north)))
    points = rows.withColumn("column", F.explode(F.sequence(west, east, F.lit(1)))).select(
        "location_id", "s_lat", "s_lng", (F.col("row") / 2).alias("lat"), ((F.pmod(F.col("column") + 360, F.lit(720)) - 360) / 2).alias("lng"))
    km = distance_km(F.col("s_lat"), F.col("s_lng"), F.col("lat"), F.col("lng"))
    return points.select("location_id", "lat", "lng", km.alias("km")).where(F.col("km") <= reach_km)


def hourly_temperature_map(messages: DataFrame, typed: DataFrame, zone: str = settings.LOCAL_ZONE) -> DataFrame:
    """Per hour and grid point near a station: the mean of the stations' hourly
    temperatures, weighted by the inverse square of their distance (1 km at least).

    Each station counts once, however often it reports; only finite temperatures
    of readings placed on a single station count.
    """
    readings = placed_readings(messages, typed).where(F.abs("temperature") < float("inf"))
    hourly = readings.groupBy(utc_hour(F.col("event_time")).alias("hour"), "location_id").agg(F.avg("temperature").alias("value"))
    weight = 1 / F.pow(F.greatest("km", F.lit(1.0)), 2)
    points = hourly.join(points_near(typed), "location_id").groupBy("hour", "lat", "lng").agg(
        F.count(F.lit(1)).alias("n_stations"), (F.sum(F.col("value") * weight) / F.sum(weight)).alias("mean"),
        F.min("value").alias("low"), F.max("value").alias("high"))
    # Rounding must not carry a mean beyond the values it is made of.
    return points.select(wall_clock(F.col("hour"), zone).alias("hour_start"), "lat", "lng", "n_stations",
                         F.greatest("low", F.least("high", "mean")).alias("temperature"))
