"""Producer jobs: from recorded provider calls to published reading
messages, with per-tick delivery counts and provider health reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline import schemas, settings
from gustline.operators import ingest as I
from gustline.operators.windows import window_stats_batch
from gustline.sinks.tables import append_stats
from gustline.sinks.topic import publish
from gustline.sources.tables import read_provider_calls, read_stats_folder
from gustline.sources.topic import read_topic
from gustline.streaming.ingest_job import provider_call_stream, start_ingest_job
from gustline.workspace import run_folder

INGEST_COLUMNS = [
    "request_id", "tick", "location_id", "city", "province",
    "temperature", "humidity", "wind_speed", "timestamp", "payload",
]


def _calls(spark, data_dir):
    return read_provider_calls(spark, data_dir)


def complete_responses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider calls whose answer list is present and as long as the request."""
    return I.complete_responses(_calls(spark, data_dir))


def paired_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each answer of a complete call next to the location it belongs to."""
    return I.paired_readings(_calls(spark, data_dir))


def reading_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers of complete calls that cannot become readings, with the reason."""
    return I.reading_rejects(_calls(spark, data_dir))


def built_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted answers shaped into typed, rounded readings."""
    return I.built_readings(_calls(spark, data_dir))


def encoded_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One unkeyed JSON message body per built reading."""
    return I.encoded_messages(_calls(spark, data_dir))


def delivery_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per poll tick: locations requested, answers received, readings sent."""
    return I.delivery_counts(_calls(spark, data_dir))


def response_failure_rate_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: how provider calls ended."""
    return I.response_failure_rate_hourly(_calls(spark, data_dir))


def request_fetch_latency_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: seconds from poll tick to provider answer."""
    return I.request_fetch_latency_hourly(_calls(spark, data_dir))


def run_producer(calls: DataFrame, topic_target, counts_path: str | None = None,
                 topic: str = settings.TOPIC) -> DataFrame:
    """The whole producer over a batch of recorded calls: build readings
    (checkpointed, since the provider's answers must not be recomputed
    differently for the two writes), publish one unkeyed message per reading
    and record per-tick delivery counts. Returns the published readings."""
    rows = I.ingest_readings(calls).checkpoint(eager=True)
    publish(rows.select("payload"), topic_target, topic)
    if counts_path:
        I.delivery_counts(calls).write.mode("overwrite").parquet(counts_path)
    return rows


def ingest_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded provider calls to published reading messages."""
    run = run_folder(spark, "ingest_readings")
    rows = run_producer(_calls(spark, data_dir), f"{run}/topic/{settings.TOPIC}", f"{run}/delivery_counts")
    return rows.select(*INGEST_COLUMNS)


def ingest_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The producer as a stream over the recorded calls, stopped and resumed
    from its checkpoint; returns the published readings."""
    run = run_folder(spark, "ingest_stream")
    out, ckpt = f"{run}/published", f"{run}/checkpoint"
    for _ in range(2):
        q = start_ingest_job(provider_call_stream(spark, data_dir), out, ckpt, {"availableNow": True})
        q.awaitTermination()
    return spark.read.schema(_ingest_schema(spark, data_dir)).parquet(out).select(*INGEST_COLUMNS)


def _ingest_schema(spark, data_dir):
    return I.ingest_readings(spark.createDataFrame([], schemas.PROVIDER_CALL)).schema


def end_to_end_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both programs in one run: recorded calls become messages on the topic,
    the topic is read back with the declared reading schema and averaged into
    15-second window statistics, which are appended to the statistics table."""
    run = run_folder(spark, "end_to_end_stats")
    topic_dir = f"{run}/topic/{settings.TOPIC}"
    run_producer(_calls(spark, data_dir), topic_dir, f"{run}/delivery_counts")
    stats_path = f"{run}/{settings.STATS_TABLE}"
    append_stats(window_stats_batch(read_topic(spark, topic_dir)), stats_path)
    return read_stats_folder(spark, stats_path)
