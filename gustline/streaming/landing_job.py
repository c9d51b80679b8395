"""Continuous landing of the topic as decoded readings.

Each micro-batch's timed readings are appended to a table partitioned by the
UTC date of their event time, through Spark's file sink: its commit log makes
every batch land exactly once, also across restarts from the checkpoint.
Batch jobs then read only the dates they need and never parse JSON.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from gustline import schemas
from gustline.functions.timecols import utc_date
from gustline.operators.messages import timed_readings
from gustline.sources.topic import read_topic_stream

LANDED_COLUMNS = ["msg_offset", "broker_time", *schemas.READING_FIELDS, "event_time", "event_date"]


def landed_readings(messages: DataFrame) -> DataFrame:
    """Timed readings with their UTC event date (batch or stream)."""
    r = timed_readings(messages, "msg_offset", "broker_time")
    return r.withColumn("event_date", utc_date(F.col("event_time"))).select(*LANDED_COLUMNS)


def start_landing_job(spark: SparkSession, source, path: str, checkpoint: str,
                      trigger: dict | None = None, source_options: dict | None = None) -> StreamingQuery:
    """Land the topic (``KafkaTopic`` or topic folder) at ``path``."""
    rows = landed_readings(read_topic_stream(spark, source, **(source_options or {})))
    w = (
        rows.writeStream.format("parquet").option("path", path)
        .option("checkpointLocation", checkpoint).partitionBy("event_date").outputMode("append")
    )
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def read_landed(spark: SparkSession, path: str, first_day: date | None = None,
                last_day: date | None = None) -> DataFrame:
    """Landed readings, optionally limited to event dates in
    ``[first_day, last_day]``; the date filter prunes partitions, so only
    those folders are listed and read."""
    df = spark.read.parquet(path)
    if first_day is not None:
        df = df.where(F.col("event_date") >= F.lit(first_day))
    if last_day is not None:
        df = df.where(F.col("event_date") <= F.lit(last_day))
    return df.select(*LANDED_COLUMNS)
