"""What the statistics stream appends, computed in one batch job.

The statistics stream reads the topic in micro-batches, keeps running window
means under an event-time watermark and appends every update to the sink.
Re-running it batch by batch to rebuild or audit the sink would take one
micro-batch per broker minute; this module computes the same rows with a
handful of shuffles instead, for backfills, audits and the watermark reports.

Model of a run over a topic that is read from its first message:

* micro-batch ``b`` holds the messages whose ``broker_time`` falls in the
  ``b``-th UTC minute that has messages;
* ``M(b)`` is the latest event time in batches ``0..b``;
* a reading in batch ``b`` is dropped when its window ends at or before
  ``M(b-2) - delay`` (late rows are measured against the watermark of the previous
  batch, so batches 0 and 1 drop nothing);
* for every batch and every group with a kept reading in it, the sink gets
  one row with the means over all kept readings of that group so far.

Scale: the per-minute table has one row per minute of the stream's span,
however much data each minute holds, so numbering batches and running the
maximum over it in one ordered window is cheap; it is joined back after a
size check. The decoded narrow projection of the topic is checkpointed once
to the shared checkpoint folder, because both the per-minute table and the
per-reading pass read it. Cumulative means are a window over one group's
batches, which are few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from gustline import settings
from gustline.functions.decode import with_decoded
from gustline.functions.timecols import utc_minute, wall_clock
from gustline.operators.joins import maybe_broadcast
from gustline.operators.windows import KEYS
from gustline.workspace import materialize, workspace_root


def _decoded(messages: DataFrame, checkpoint: bool) -> DataFrame:
    staged = messages.withColumn("minute", utc_minute(F.col("broker_time")))
    d = with_decoded(staged, "msg_offset", "broker_time", "minute").select(
        "msg_offset", "broker_time", "minute", "city", "province",
        "temperature", "wind_speed", "event_time")
    if checkpoint:
        workspace_root(messages.sparkSession)
        d = d.checkpoint(eager=True)
    return d


def minute_batches(decoded: DataFrame, delay_seconds: int = settings.WATERMARK_SECONDS) -> DataFrame:
    """One row per micro-batch: its minute and number, message counts, the
    running maximum event time ``M``, the watermark in force (``M(b-1)`` minus
    the delay) and the late-row threshold (``M(b-2)`` minus the delay)."""
    per_minute = decoded.groupBy("minute").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count("event_time").alias("n_timed"),
        F.max("event_time").alias("minute_max"),
    )
    # The minute table has one row per minute of the span: one ordered
    # partition is fine here and nowhere else.
    order = Window.orderBy("minute")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    delay = F.expr(f"INTERVAL {delay_seconds} SECONDS")
    with_m = per_minute.select(
        "minute",
        (F.row_number().over(order) - 1).alias("batch"),
        "n_messages",
        "n_timed",
        F.max("minute_max").over(running).alias("M"),
    )
    return with_m.select(
        "*",
        (F.lag("M", 1).over(order) - delay).alias("watermark"),
        (F.lag("M", 2).over(order) - delay).alias("threshold"),
    )


def _classified(decoded: DataFrame, batches: DataFrame, duration: str) -> DataFrame:
    """Timed readings with their batch, window and whether they are kept."""
    b = maybe_broadcast(batches.select("minute", "batch", "threshold"))
    r = decoded.where(F.col("event_time").isNotNull()).join(b, "minute")
    r = r.withColumn("window", F.window("event_time", duration))
    late = F.col("threshold").isNotNull() & (F.col("window.end") <= F.col("threshold"))
    return r.withColumn("kept", ~late)


def _first_copies(decoded_all: DataFrame, messages: DataFrame) -> DataFrame:
    """Messages that are the first delivery of their payload: the smallest
    (minute, msg_offset) among byte-identical payloads. An aggregation on the
    payload, so copies collapse on the map side; null payloads carry no
    reading and are left out."""
    firsts = (
        messages.where(F.col("payload").isNotNull())
        .groupBy("payload")
        .agg(F.min(F.struct(utc_minute(F.col("broker_time")).alias("minute"), F.col("msg_offset"))).alias("f"))
        .select(F.col("f.msg_offset").alias("msg_offset"))
    )
    return decoded_all.join(firsts, "msg_offset", "left_semi")


class StreamReplay:
    """The statistics stream's batches, late rows and appended rows over one
    topic. Build once, then ask for the reports; they share the decoded
    checkpoint."""

    def __init__(self, messages: DataFrame, duration: str = settings.WINDOW,
                 delay_seconds: int = settings.WATERMARK_SECONDS,
                 zone: str = settings.LOCAL_ZONE, skip_redelivered: bool = False,
                 checkpoint: bool = True):
        self.duration = duration
        self.delay_seconds = delay_seconds
        self.zone = zone
        self.decoded = _decoded(messages, checkpoint)
        self.batches = minute_batches(self.decoded, delay_seconds)
        if checkpoint:
            self.batches = materialize(self.batches)
        counted = _first_copies(self.decoded, messages) if skip_redelivered else self.decoded
        self.classified = _classified(counted, self.batches, duration)

    def group_batches(self) -> DataFrame:
        """Per (group, batch) with a kept reading: partial sums and counts.

        The aggregation has a map-side stage, so a place that sends many
        readings into one window crosses the network as one partial row per
        task; the running sums then shuffle only these aggregated rows.
        """
        kept = self.classified.where("kept")
        return kept.groupBy("window", *KEYS, "batch").agg(
            F.sum("temperature").alias("sum_t"),
            F.count("temperature").alias("n_t"),
            F.sum("wind_speed").alias("sum_w"),
            F.count("wind_speed").alias("n_w"),
        )

    def appended_rows(self) -> DataFrame:
        """The rows the stream appends, in the sink's six-column layout, with
        the batch that appended them."""
        g = self.group_batches()
        so_far = Window.partitionBy("window", *KEYS).orderBy("batch").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        cum = g.select(
            "window", *KEYS, "batch",
            F.sum("sum_t").over(so_far).alias("s_t"),
            F.sum("n_t").over(so_far).alias("c_t"),
            F.sum("sum_w").over(so_far).alias("s_w"),
            F.sum("n_w").over(so_far).alias("c_w"),
        )
        return cum.select(
            wall_clock(F.col("window.start"), self.zone).alias("window_start"),
            wall_clock(F.col("window.end"), self.zone).alias("window_end"),
            *KEYS,
            F.when(F.col("c_t") > 0, F.col("s_t") / F.col("c_t")).alias("avg_temp"),
            F.when(F.col("c_w") > 0, F.col("s_w") / F.col("c_w")).alias("avg_wind_speed"),
            "batch",
        )

    def final_rows(self) -> DataFrame:
        """Append-mode output: each group once, when the watermark after the
        last batch (plus one batch without data) has passed its window end."""
        kept = self.classified.where("kept")
        last_m = self.decoded.select(F.max("event_time")).scalar()
        closed = F.col("window.end") <= last_m - F.expr(f"INTERVAL {self.delay_seconds} SECONDS")
        agg = kept.groupBy("window", *KEYS).agg(
            F.avg("temperature").alias("avg_temp"), F.avg("wind_speed").alias("avg_wind_speed")
        ).where(closed)
        return agg.select(
            wall_clock(F.col("window.start"), self.zone).alias("window_start"),
            wall_clock(F.col("window.end"), self.zone).alias("window_end"),
            *KEYS, "avg_temp", "avg_wind_speed",
        )

    def dropped_rows(self) -> DataFrame:
        """Readings discarded as late, with the threshold their window missed."""
        return self.classified.where(~F.col("kept")).select(
            "msg_offset",
            F.col("minute").alias("batch_minute"),
            "event_time",
            F.col("window.start").alias("window_start"),
            "threshold",
        )

    def batch_report(self) -> DataFrame:
        """Per micro-batch: messages, timed readings, late drops, the
        watermark in force and the groups it updated."""
        per_batch = self.classified.groupBy("batch").agg(
            F.count(F.when(~F.col("kept"), True)).alias("n_dropped")
        )
        groups = self.group_batches().groupBy("batch").agg(F.count(F.lit(1)).alias("n_groups_updated"))
        b = self.batches.join(per_batch, "batch", "left").join(groups, "batch", "left")
        return b.select(
            F.col("minute").alias("batch_minute"),
            "n_messages",
            "n_timed",
            F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
            "watermark",
            F.coalesce("n_groups_updated", F.lit(0)).alias("n_groups_updated"),
        )


def watermark_delay_tradeoff(messages: DataFrame, delays_seconds=(0, 15, 30, 60, 300, 3600),
                             duration: str = settings.WINDOW) -> DataFrame:
    """For each candidate watermark delay: how many timed readings the
    statistics stream would drop as late, and how many rows it would append.

    The batches and their running maximum event time do not depend on the
    delay, so they are computed once; each reading is then checked against
    every candidate (a small fixed fan-out per reading), and the counts are
    aggregated per delay.
    """
    decoded = _decoded(messages, True)
    m = materialize(minute_batches(decoded, 0).select("minute", "batch", F.col("threshold").alias("m_prev2")))
    r = decoded.where(F.col("event_time").isNotNull()).join(maybe_broadcast(m), "minute")
    r = r.withColumn("window", F.window("event_time", duration)).withColumn(
        "delay", F.explode(F.array(*[F.lit(int(d)) for d in delays_seconds]))
    )
    threshold = F.col("m_prev2") - F.make_interval(secs=F.col("delay"))
    late = F.col("m_prev2").isNotNull() & (F.col("window.end") <= threshold)
    per_group = r.groupBy("delay", "window", *KEYS, "batch").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(late, True)).alias("n_late")
    )
    return per_group.groupBy("delay").agg(
        F.sum("n").alias("n_timed"),
        F.sum("n_late").alias("n_dropped"),
        F.count(F.when(F.col("n") > F.col("n_late"), True)).alias("n_appended_rows"),
    ).select(
        F.col("delay").cast("long").alias("delay_seconds"), "n_timed", "n_dropped",
        (F.col("n_dropped") / F.col("n_timed")).alias("share_dropped"), "n_appended_rows",
    )
