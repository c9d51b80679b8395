"""The statistics job as a Structured Streaming query.

topic (Kafka or a topic folder) -> payload text -> lenient decode with the
declared reading schema -> event time -> watermark -> window means per city
and province -> ``foreachBatch`` append to the statistics table.

Update mode appends every revision of a window (a changelog); append mode
writes each window once, when the watermark closes it. State, offsets and
the watermark live in the checkpoint, so a restart resumes after the last
committed batch; a batch whose write failed was not committed and is
replayed. The shuffle partition count is part of the checkpointed state and
must be chosen before the first start.
"""

from __future__ import annotations

from contextlib import AbstractContextManager
from typing import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from gustline import settings
from gustline.functions.decode import with_decoded
from gustline.operators.windows import as_stats_rows, distinct_window_means, in_window_range, window_means
from gustline.session import unsorted_writes, with_settings
from gustline.sinks.tables import land_stats_batch
from gustline.sources.topic import read_topic_stream

_IDLE_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
_PARTITIONS = "spark.sql.shuffle.partitions"
_SMALLEST_SPLIT = "spark.sql.files.openCostInBytes"


def small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """A ``with`` block in which streams from a topic folder decode a small file on all cores.

    Spark splits the files of a micro-batch by what the session is set to at that
    moment, not by the settings that the query was started with, so the block has to
    last as long as the query runs."""
    return with_settings(spark, {_SMALLEST_SPLIT: "64k"})


def decoded_stream(messages: DataFrame, delay: str = settings.WATERMARK,
                   skip_redelivered: bool = False, future_horizon: str | None = None,
                   keep_payload: bool = False) -> DataFrame:
    """Timed readings of a message stream under an event-time watermark.

    With ``skip_redelivered``, a payload seen before is dropped by Spark's
    ``dropDuplicatesWithinWatermark``, whose state for a payload expires once
    the watermark has passed it. That operator also drops rows behind the
    watermark by their event time, so a first delivery that is behind the
    watermark while its window is still open is dropped here, although the
    window statistics alone would still count it. ``closed_statistics`` has no
    such gap.

    With ``future_horizon`` (for example ``"1 hour"``), readings stamped more
    than that ahead of their arrival are skipped before the watermark, so a
    clock error (epoch milliseconds read as seconds) cannot push the
    watermark years ahead and make every later reading late.
    """
    cols = ["payload"] if skip_redelivered or keep_payload else []
    if future_horizon:
        cols.append("broker_time")
    d = with_decoded(messages, *cols).where(F.col("event_time").isNotNull() & in_window_range())
    if future_horizon:
        bound = F.col("broker_time") + F.expr(f"INTERVAL {future_horizon}")
        d = d.where(F.col("event_time") <= bound).drop("broker_time")
    d = d.withWatermark("event_time", delay)
    if skip_redelivered:
        d = d.dropDuplicatesWithinWatermark(["payload"])
    return d if keep_payload else d.drop("payload")


def statistics(messages: DataFrame, duration: str = settings.WINDOW,
               delay: str = settings.WATERMARK, zone: str = settings.LOCAL_ZONE,
               skip_redelivered: bool = False, future_horizon: str | None = None) -> DataFrame:
    """Streaming window means in the statistics table layout."""
    readings = decoded_stream(messages, delay, skip_redelivered, future_horizon)
    return as_stats_rows(window_means(readings, duration), zone)


def closed_statistics(messages: DataFrame, duration: str = settings.WINDOW,
                      delay: str = settings.WATERMARK, zone: str = settings.LOCAL_ZONE,
                      future_horizon: str | None = None) -> DataFrame:
    """Streaming window means that count equal payloads once, for append mode.

    A first delivery counts as long as its window is open, and copies are
    recognised however far apart they arrive: once the window is closed, they
    are late.
    """
    readings = decoded_stream(messages, delay, future_horizon=future_horizon, keep_payload=True)
    return as_stats_rows(distinct_window_means(readings, duration), zone)


def batch_writer(write: Callable[..., object], numbered: bool = False) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function: persist the batch for the emptiness check
    and the write, skip empty batches, and let write errors fail the batch.
    A ``numbered`` writer also gets the batch's number.

    The check counts the rows, as that computes all partitions at once; looking for
    a first row would compute them one after the other."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if batch.count():
                write(*((batch, batch_id) if numbered else (batch,)))
        finally:
            batch.unpersist()

    return run


def write_batches(stream: DataFrame, write: Callable[..., object], checkpoint: str,
                  mode: str = "update", trigger: dict | None = None,
                  name: str | None = None, numbered: bool = False, idle_batches: bool = True,
                  partitions: int | None = None, as_is: bool = False) -> StreamingQuery:
    """Start a query that hands each micro-batch to ``write``.

    Once it has caught up, Spark runs a batch without data if that closes
    windows. Without ``idle_batches`` they stay open until more data comes, so stopping a
    query that has caught up changes nothing for the readings that follow.
    ``partitions`` is the number of parts its state has from its first start on.

    With ``as_is``, ``write`` gets every batch and its number as Spark gives them. It has
    to compute a batch just once, and to write nothing for one without rows. That saves
    keeping a copy of the batch and a job to count it.
    """
    w = stream.writeStream.foreachBatch(write if as_is else batch_writer(write, numbered)).outputMode(mode).option(
        "checkpointLocation", checkpoint
    )
    if trigger:
        w = w.trigger(**trigger)
    if name:
        w = w.queryName(name)
    # A query keeps the settings it was started with.
    kept = {_IDLE_BATCHES: str(idle_batches).lower()} | unsorted_writes(1) | ({_PARTITIONS: str(partitions)} if partitions else {})
    with with_settings(stream.sparkSession, kept):
        return w.start()


def start_statistics_job(spark: SparkSession, source, sink, checkpoint: str,
                         mode: str = "update", trigger: dict | None = None,
                         duration: str = settings.WINDOW, delay: str = settings.WATERMARK,
                         zone: str = settings.LOCAL_ZONE, skip_redelivered: bool = False,
                         source_options: dict | None = None,
                         future_horizon: str | None = None, **writing) -> StreamingQuery:
    """Run the statistics job from ``source`` (a ``KafkaTopic`` or topic
    folder) into ``sink``: a statistics table folder, or a batch writer such
    as ``gustline.sinks.tables.jdbc_stats_writer(url)``. In append mode with
    ``skip_redelivered``, rows are those of ``closed_statistics``. ``writing`` passes
    through to ``write_batches``."""
    messages = read_topic_stream(spark, source, **(source_options or {}))
    if skip_redelivered and mode == "append":
        stats = closed_statistics(messages, duration, delay, zone, future_horizon)
    else:
        stats = statistics(messages, duration, delay, zone, skip_redelivered, future_horizon)
    if not callable(sink):
        sink, writing = stats_table_writer(sink), writing | {"as_is": True}
    return write_batches(stats, sink, checkpoint, mode, trigger, **writing)


def stats_table_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A numbered writer for ``write_batches`` that lands each batch once in the statistics
    table at ``path``. It can take the batches as they are."""

    def write(batch: DataFrame, batch_id: int) -> None:
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        land_stats_batch(batch, path, stream, batch_id)

    return write
