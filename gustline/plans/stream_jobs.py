"""The statistics stream's output over a whole topic, and the reports about
its batches, computed as batch jobs (see ``gustline.streaming.changelog``),
plus a real stop-and-resume run of the streaming job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline.sinks.tables import append_stats
from gustline.sources.tables import read_messages, read_stats_folder
from gustline.streaming.changelog import StreamReplay, watermark_delay_tradeoff
from gustline.workspace import run_folder


def _sink_rows(spark: SparkSession, rows: DataFrame, job: str) -> DataFrame:
    """Append ``rows`` to a fresh statistics table for this run and return the table."""
    path = f"{run_folder(spark, job)}/weather_stats"
    append_stats(rows, path)
    return read_stats_folder(spark, path)


def window_stats_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row the statistics stream appends over the whole topic (update
    mode: each revision of a window), written to the statistics table."""
    rows = StreamReplay(read_messages(spark, data_dir)).appended_rows().drop("batch")
    return _sink_rows(spark, rows, "window_stats_stream")


def stream_dedup_window_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the statistics stream, skipping payloads delivered before."""
    replay = StreamReplay(read_messages(spark, data_dir), skip_redelivered=True)
    return _sink_rows(spark, replay.appended_rows().drop("batch"), "stream_dedup_window_stats")


def window_stats_final_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append-mode variant: each window once, when the watermark closes it."""
    rows = StreamReplay(read_messages(spark, data_dir)).final_rows()
    return _sink_rows(spark, rows, "window_stats_final")


def watermark_by_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch: arrivals, timed readings, late drops, watermark."""
    return StreamReplay(read_messages(spark, data_dir)).batch_report()


def watermark_delay_tradeoff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late drops and appended rows of the statistics stream for several
    candidate watermark delays, to choose the delay."""
    return watermark_delay_tradeoff(read_messages(spark, data_dir))


def late_rows_dropped_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings the statistics stream discards as late."""
    return StreamReplay(read_messages(spark, data_dir)).dropped_rows()


def append_stream_run(spark: SparkSession, messages: DataFrame, sink_path: str) -> DataFrame:
    """Append one run of the statistics stream over ``messages`` (read from
    its first message) to the statistics table at ``sink_path`` and return
    the table as it then stands. Existing rows are never touched."""
    rows = StreamReplay(messages).appended_rows().drop("batch")
    append_stats(rows, sink_path)
    return read_stats_folder(spark, sink_path)


def run_until_caught_up(spark: SparkSession, topic: str, sink_path: str, checkpoint: str) -> None:
    """Start (or restart from ``checkpoint``) the statistics stream on a
    topic folder, process everything published so far, and stop."""
    from gustline.streaming.stats_job import start_statistics_job

    start_statistics_job(spark, topic, sink_path, checkpoint, trigger={"availableNow": True}).awaitTermination()
