"""Publishing reading messages.

A message is unkeyed and carries the JSON body in ``value``. With a Kafka
topic the messages go through Spark's Kafka sink; without a broker they are
appended to a topic folder in the topic-reader layout, which the statistics
job can read in place of Kafka.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gustline.sources.topic import KafkaTopic

# Producer settings: give up on a request after one second.
KAFKA_WRITER_OPTIONS = {"kafka.request.timeout.ms": "1000"}


def as_kafka_records(payloads: DataFrame, topic: str) -> DataFrame:
    return payloads.select(
        F.lit(None).cast("binary").alias("key"), F.col("payload").alias("value"), F.lit(topic).alias("topic")
    )


def as_topic_rows(payloads: DataFrame, topic: str, published_at=None, offsets=None) -> DataFrame:
    """Messages in the topic-reader layout. Offsets are unique and increase
    within each task's range (``monotonically_increasing_id``); the partition
    is the task's partition."""
    return payloads.select(
        (offsets if offsets is not None else F.monotonically_increasing_id()).alias("msg_offset"),
        F.spark_partition_id().alias("msg_partition"),
        F.lit(topic).alias("topic"),
        (published_at if published_at is not None else F.current_timestamp()).alias("broker_time"),
        F.lit(None).cast("binary").alias("msg_key"),
        F.col("payload"),
    )


def publish(payloads: DataFrame, target, topic: str = "weather_data") -> None:
    """Publish a batch of message bodies (column ``payload``) to a
    ``KafkaTopic`` or append them to a topic folder."""
    if isinstance(target, KafkaTopic):
        (
            as_kafka_records(payloads, target.topic).write.format("kafka")
            .option("kafka.bootstrap.servers", target.servers)
            .options(**KAFKA_WRITER_OPTIONS)
            .options(**target.options)
            .save()
        )
    else:
        as_topic_rows(payloads, topic).write.mode("append").parquet(target)
