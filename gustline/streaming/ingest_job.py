"""The producer job as a Structured Streaming query.

Provider calls arrive as a stream; each micro-batch is turned into reading
messages with the batch operators (the transformation is stateless) and
appended to the published-readings folder through Spark's file sink, whose
commit log makes each batch land exactly once. A restart from the checkpoint
resumes after the last committed batch. With a Kafka target, a crash between
publishing and committing can publish a batch twice; both copies are
byte-identical because the batch is recomputed from the same recorded calls.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from gustline import schemas
from gustline.operators.catalog import catalog_load, request_batches
from gustline.operators.ingest import delivery_counts, ingest_readings
from gustline.sinks.topic import as_kafka_records, KAFKA_WRITER_OPTIONS, publish
from gustline.sources.provider import poll_conditions
from gustline.sources.streams import read_table_stream
from gustline.sources.topic import KafkaTopic


def provider_call_stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return read_table_stream(spark, data_dir, "provider_responses", schemas.PROVIDER_CALL, **options)


def start_ingest_job(calls: DataFrame, target, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Publish readings built from a stream of provider calls to ``target``:
    a ``KafkaTopic`` or a folder for the published readings."""
    # Per-batch delivery counts, reported in the query's progress
    # (``lastProgress["observedMetrics"]["delivery"]``).
    rows = ingest_readings(calls).observe(
        "delivery",
        F.count(F.lit(1)).alias("readings_sent"),
        F.min("tick").alias("first_tick"),
        F.max("tick").alias("last_tick"),
    )
    if isinstance(target, KafkaTopic):
        w = (
            as_kafka_records(rows, target.topic).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", target.servers)
            .options(**KAFKA_WRITER_OPTIONS)
            .options(**target.options)
        )
    else:
        w = rows.writeStream.format("parquet").option("path", target)
    w = w.option("checkpointLocation", checkpoint).outputMode("append")
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def start_live_producer(spark: SparkSession, catalog: DataFrame, target, checkpoint: str,
                        transport=None, on_tick: Callable[[DataFrame, DataFrame, int], None] | None = None,
                        **polling) -> StreamingQuery:
    """Run the live producer until it is stopped: on every tick, poll all
    usable locations of ``catalog``, publish a message for each reading to
    ``target`` (a ``KafkaTopic`` or a topic folder) and hand the readings and
    the tick's delivery counts to ``on_tick(readings, counts, tick)``.

    Calls that fail or come back incomplete publish nothing and the job goes
    on. An empty catalog fails the start. ``polling`` passes through to
    ``poll_conditions``, such as ``interval`` or ``transport_of``.
    """
    requests = request_batches(catalog_load(catalog)).checkpoint(eager=True)

    def publish_tick(calls: DataFrame, tick: int) -> None:
        readings = ingest_readings(calls)
        publish(readings.select("payload"), target)
        if on_tick:
            on_tick(readings, delivery_counts(calls), tick)

    return poll_conditions(spark, requests, transport, publish_tick, checkpoint, **polling)
