"""Learning jobs over the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline.operators import models
from gustline.sources.tables import read_messages


def temperature_nowcast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-hour mean temperature per place."""
    return models.temperature_nowcast(read_messages(spark, data_dir))


def temperature_nowcast_holdout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the nowcast against persistence."""
    return models.nowcast_holdout(read_messages(spark, data_dir))


def station_climate_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climate zones of places from their daily profiles."""
    return models.station_climate_clusters(read_messages(spark, data_dir))
