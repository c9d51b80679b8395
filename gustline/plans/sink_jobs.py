"""Jobs over the statistics sink: audits, reduction, merge and
reconciliation with the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline.operators import sink as K
from gustline.operators.windows import window_stats_batch
from gustline.sinks.tables import append_stats
from gustline.sources.tables import read_messages, read_stats, read_stats_folder, read_table
from gustline.workspace import materialize


def sink_replay_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sink rows written more than once, as a replayed batch leaves them."""
    return K.sink_replay_duplicates(read_stats(spark, data_dir))


def sink_window_revisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window groups with several sink rows and their distinct means."""
    return K.sink_window_revisions(read_stats(spark, data_dir))


def sink_latest_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sink changelog reduced to the newest revision per window."""
    return K.sink_latest_means(read_table(spark, data_dir, "weather_stats_log"))


def sink_revision_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The revisions of each window in the order they were written."""
    return K.sink_revision_order(read_table(spark, data_dir, "weather_stats_log"))


def sink_daily_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per local day and province: sink rows, windows and cities."""
    return K.sink_daily_coverage(read_stats(spark, data_dir))


def merge_into_table(spark: SparkSession, path: str, fresh: DataFrame, out_path: str) -> DataFrame:
    """Upsert ``fresh`` window means into the statistics table at ``path``,
    writing the merged table as a new table at ``out_path`` (the input table
    is left as it is), and return the merged table."""
    append_stats(K.merge_final(read_stats_folder(spark, path), materialize(fresh)), out_path)
    return read_stats_folder(spark, out_path)


def stats_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sink rows against window means recomputed from the topic."""
    return K.stats_reconcile(read_stats(spark, data_dir), window_stats_batch(read_messages(spark, data_dir)))
