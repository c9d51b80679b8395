"""Batch statistics over the topic, per-place series and placement on
catalog stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline.operators import placement as P, series as S, windows as W
from gustline.operators.weather_map import hourly_temperature_map
from gustline.plans.catalog_jobs import typed_catalog
from gustline.sources.tables import read_messages


def _m(spark, data_dir):
    return read_messages(spark, data_dir)


def window_stats_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-second window means per city and province over the whole topic."""
    return W.window_stats_batch(_m(spark, data_dir))


def dedup_window_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window means with redelivered payloads counted once."""
    return W.dedup_window_stats(_m(spark, data_dir))


def window_reading_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many readings (and non-null measures) each 15-second window mean covers."""
    return W.window_reading_counts(_m(spark, data_dir))


def nan_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window groups whose means are poisoned by a NaN reading."""
    return W.nan_windows(_m(spark, data_dir))


def sliding_minute_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed means: one-minute windows sliding every 15 seconds."""
    return W.sliding_means(_m(spark, data_dir))


def hourly_city_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly means per city and province, hours as local wall clock."""
    return W.hourly_city_means(_m(spark, data_dir))


def daily_province_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily means per province, days from local midnight."""
    return W.daily_province_means(_m(spark, data_dir))


def city_daily_extremes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily lowest and highest temperature per city and province."""
    return W.city_daily_extremes(_m(spark, data_dir))


def temperature_quantiles_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily median and 90th percentile temperature per province."""
    return W.temperature_quantiles_daily(_m(spark, data_dir))


def approx_distinct_cities_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and an estimate of distinct reporting places per hour."""
    return W.approx_distinct_cities_hourly(_m(spark, data_dir))


def city_silence_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest silence between readings per place, to spot stalled stations."""
    return S.city_silence_gaps(_m(spark, data_dir))


def city_last_seen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reading per place, for a current-conditions view."""
    return S.city_last_seen(_m(spark, data_dir))


def hourly_gap_fill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous hourly series per place, filling silent hours forward."""
    return S.hourly_gap_fill(_m(spark, data_dir))


def enriched_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed readings with the coordinates of their station, for maps."""
    return P.enriched_readings(_m(spark, data_dir), typed_catalog(spark, data_dir))


def grid_cell_daily_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean temperature per one-degree grid cell."""
    return P.grid_cell_daily_means(_m(spark, data_dir), typed_catalog(spark, data_dir))


def hourly_temperature_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly temperatures on a half-degree grid, between the stations too."""
    return hourly_temperature_map(_m(spark, data_dir), typed_catalog(spark, data_dir))


def station_neighbour_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations' daily mean temperatures against those of their neighbours."""
    return P.station_neighbour_check(_m(spark, data_dir), typed_catalog(spark, data_dir))


def silent_locations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable stations that no reading on the topic names."""
    return P.silent_locations(_m(spark, data_dir), typed_catalog(spark, data_dir))


def unmatched_reading_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading keys that match no usable station."""
    return P.unmatched_reading_keys(_m(spark, data_dir), typed_catalog(spark, data_dir))
