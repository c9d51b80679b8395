"""The statistics stream, run for real on a scripted topic, and its batch
replay must both give the expected changelog.

The script (made up for the test) has one place, 15 s windows and a 30 s
watermark. Times are seconds after 2024-01-01 00:00:00 UTC; batch b is
published in minute b.
"""

import json
import os
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from gustline import schemas
from gustline.operators.sink import sink_latest_means
from gustline.sources.tables import read_stats_folder
from gustline.streaming.changelog import StreamReplay
from gustline.streaming.stats_job import batch_writer, start_statistics_job

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
SCRIPT = [
    [(0, 10), (14, 20), (15, 30)],
    [(5, 60), (50, 40)],
    [(7, 70), (16, 50)],
    [(8, 80), (17, 70), (100, 10)],
    [(101, 20)],
    [(18, 99), (61, 5)],
]
# (batch, window start second, mean) appended in update mode.
EXPECTED_UPDATES = sorted([
    (0, 0, 15.0), (0, 15, 30.0),
    (1, 0, 30.0), (1, 45, 40.0),
    (2, 0, 40.0), (2, 15, 40.0),
    (3, 15, 50.0), (3, 90, 10.0),
    (4, 90, 15.0),
    (5, 60, 5.0),
])
EXPECTED_FINAL = sorted([(0, 40.0), (15, 50.0), (45, 40.0)])


def _rows(batch):
    offset = batch * 100
    out = []
    for i, (sec, temp) in enumerate(SCRIPT[batch]):
        body = {"city": "Thử Một", "province": "Tỉnh A", "temperature": float(temp),
                "humidity": 80, "wind_speed": 1.0, "timestamp": T0.timestamp() + sec}
        out.append((offset + i, 0, "weather_data", (T0 + timedelta(minutes=batch, seconds=i)).replace(tzinfo=None),
                    None, bytearray(json.dumps(body).encode())))
    return out


def _messages(spark, batches):
    rows = [r for b in batches for r in _rows(b)]
    return spark.createDataFrame(rows, schemas.MESSAGE)


def _as_seconds(df):
    local0 = datetime(2024, 1, 1, 7, 0, 0)
    return [(int((r.window_start - local0).total_seconds()), r.avg_temp) for r in df.collect()]


def test_replay_changelog(spark):
    replay = StreamReplay(_messages(spark, range(6)))
    rows = replay.appended_rows().collect()
    local0 = datetime(2024, 1, 1, 7, 0, 0)
    got = sorted((r.batch, int((r.window_start - local0).total_seconds()), r.avg_temp) for r in rows)
    assert got == EXPECTED_UPDATES
    assert sorted(_as_seconds(replay.final_rows())) == EXPECTED_FINAL
    dropped = sorted((r.event_time - T0.replace(tzinfo=None)).total_seconds() for r in replay.dropped_rows().collect())
    assert dropped == [8.0, 18.0]
    report = {r.batch_minute.minute: r for r in replay.batch_report().collect()}
    assert report[2].watermark == (T0 + timedelta(seconds=20)).replace(tzinfo=None)
    assert report[0].watermark is None
    assert [report[b].n_dropped for b in range(6)] == [0, 0, 0, 1, 0, 1]


def _run_stream(spark, topic, sink, ckpt, mode="update"):
    q = start_statistics_job(spark, topic, sink, ckpt, mode=mode, trigger={"availableNow": True},
                             source_options={"maxFilesPerTrigger": 1})
    q.awaitTermination()


def _publish(spark, topic, batches):
    for b in batches:
        _messages(spark, [b]).coalesce(1).write.mode("append").parquet(topic)


@pytest.mark.parametrize("stop_after", [None, 0, 3])
def test_real_stream_matches_script(spark, stop_after):
    root = tempfile.mkdtemp(prefix="stream-")
    topic, sink, ckpt = (os.path.join(root, n) for n in ("topic", "sink", "ckpt"))
    if stop_after is None:
        _publish(spark, topic, range(6))
        _run_stream(spark, topic, sink, ckpt)
    else:
        _publish(spark, topic, range(stop_after + 1))
        _run_stream(spark, topic, sink, ckpt)
        _publish(spark, topic, range(stop_after + 1, 6))
        _run_stream(spark, topic, sink, ckpt)
    got = read_stats_folder(spark, sink)
    # A restart after batch 0 or 3 resumes offsets, watermark and state, so
    # the appended changelog is the same as without the stop.
    assert sorted(_as_seconds(got)) == sorted((s, m) for _, s, m in EXPECTED_UPDATES)


def test_all_parts_of_a_batch_are_computed_before_the_write(spark):
    def cached():
        return [r.numCachedPartitions() for r in spark.sparkContext._jsc.sc().getRDDStorageInfo()]

    before, seen = cached(), []
    batch_writer(lambda batch: seen.extend(cached()))(spark.range(0, 100, 1, 7), 0)
    assert before.count(7) + 1 == seen.count(7)


def test_a_batch_is_checked_for_rows_just_once(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="stream-")
    topic, sink, ckpt = (os.path.join(root, n) for n in ("topic", "sink", "ckpt"))
    _publish(spark, topic, range(1))
    checks = []
    monkeypatch.setattr(type(spark.range(1)), "isEmpty", lambda self: checks.append(self))
    _run_stream(spark, topic, sink, ckpt)
    assert read_stats_folder(spark, sink).count() and not checks


def test_a_batch_for_the_table_takes_one_job(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    topic, sink, ckpt = (os.path.join(root, n) for n in ("topic", "sink", "ckpt"))
    _publish(spark, topic, range(2))
    q = start_statistics_job(spark, topic, sink, ckpt, trigger={"availableNow": True},
                             source_options={"maxFilesPerTrigger": 1}, idle_batches=False)
    q.awaitTermination()
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(q.runId))) == len(q.recentProgress) == 2
    assert sorted(_as_seconds(read_stats_folder(spark, sink))) == sorted((s, m) for b, s, m in EXPECTED_UPDATES if b < 2)


def test_real_stream_append_mode_writes_closed_windows_once(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    topic, sink, ckpt = (os.path.join(root, n) for n in ("topic", "sink", "ckpt"))
    _publish(spark, topic, range(6))
    _run_stream(spark, topic, sink, ckpt, mode="append")
    assert sorted(_as_seconds(read_stats_folder(spark, sink))) == EXPECTED_FINAL


def test_real_stream_skips_redelivered_payloads(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    topic, sink, ckpt = (os.path.join(root, n) for n in ("topic", "sink", "ckpt"))
    first = _messages(spark, [0])
    # Batch 1 redelivers batch 0's first payload byte for byte.
    copy = first.where("msg_offset = 0").select(
        F.lit(900).cast("long").alias("msg_offset"), "msg_partition", "topic",
        (F.col("broker_time") + F.expr("INTERVAL 1 MINUTE")).alias("broker_time"), "msg_key", "payload")
    first.coalesce(1).write.mode("append").parquet(topic)
    copy.coalesce(1).write.mode("append").parquet(topic)
    q = start_statistics_job(spark, topic, sink, ckpt, trigger={"availableNow": True},
                             source_options={"maxFilesPerTrigger": 1}, skip_redelivered=True)
    q.awaitTermination()
    got = sorted(_as_seconds(read_stats_folder(spark, sink)))
    assert got == [(0, 15.0), (15, 30.0)]
    replay = StreamReplay(first.unionByName(copy), skip_redelivered=True).appended_rows().drop("batch")
    assert sorted(_as_seconds(replay)) == got


def test_closed_windows_count_copies_once_across_a_stop(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    topic, sink, ckpt = (os.path.join(root, n) for n in ("topic", "sink", "ckpt"))
    # Batch 2 begins with a copy of batch 0's first message, whose window is still open.
    copied = _messages(spark, [0]).where("msg_offset = 0").withColumn("msg_offset", F.lit(900).cast("long"))
    for part in ([0, 1], [2, 3, 4, 5]):
        for b in part:
            rows = _messages(spark, [b])
            (copied.unionByName(rows) if b == 2 else rows).coalesce(1).write.mode("append").parquet(topic)
        start_statistics_job(spark, topic, sink, ckpt, mode="append", skip_redelivered=True, trigger={"availableNow": True},
                             source_options={"maxFilesPerTrigger": 1}, idle_batches=part[-1] == 5).awaitTermination()
    assert sorted(_as_seconds(read_stats_folder(spark, sink))) == EXPECTED_FINAL


@pytest.mark.xfail(strict=True, reason="Spark's streaming de-duplication drops rows behind the "
                   "watermark by event time; the batch replay keeps them while their window is open")
def test_real_dedup_stream_keeps_late_rows_of_open_windows(spark):
    # Without copies, skipping redeliveries must change nothing, including
    # the batch-3 reading at 17 s that is behind the watermark while its
    # window is still open.
    root = tempfile.mkdtemp(prefix="stream-")
    topic, sink, ckpt = (os.path.join(root, n) for n in ("topic", "sink", "ckpt"))
    _publish(spark, topic, range(6))
    q = start_statistics_job(spark, topic, sink, ckpt, trigger={"availableNow": True},
                             source_options={"maxFilesPerTrigger": 1}, skip_redelivered=True)
    q.awaitTermination()
    assert sorted(_as_seconds(read_stats_folder(spark, sink))) == sorted((s, m) for _, s, m in EXPECTED_UPDATES)


def test_delay_tradeoff_agrees_with_the_replay(spark, small_dir):
    from gustline.sources.tables import read_messages
    from gustline.streaming.changelog import watermark_delay_tradeoff

    m = read_messages(spark, small_dir)
    rows = {r.delay_seconds: r for r in watermark_delay_tradeoff(m, (0, 30, 3600)).collect()}
    replay = StreamReplay(m)
    assert rows[30].n_dropped == replay.dropped_rows().count()
    assert rows[30].n_appended_rows == replay.appended_rows().count()
    assert rows[0].n_dropped >= rows[30].n_dropped >= rows[3600].n_dropped
    assert len({r.n_timed for r in rows.values()}) == 1


def test_future_horizon_keeps_a_clock_error_from_stalling_the_stream(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    topic = os.path.join(root, "topic")
    # Made-up clock error: batch 0 carries a reading stamped in milliseconds.
    bad = _messages(spark, [0]).limit(1).withColumn("msg_offset", F.lit(999).cast("long")).withColumn(
        "payload", F.lit(bytearray(json.dumps({"city": "Thử Một", "province": "Tỉnh A", "temperature": 1.0,
                                                "humidity": 1, "wind_speed": 1.0,
                                                "timestamp": T0.timestamp() * 1000}).encode())))
    bad.coalesce(1).write.mode("append").parquet(topic)
    _publish(spark, topic, range(6))
    got = {}
    for horizon in (None, "1 hour"):
        sink, ckpt = os.path.join(root, f"sink-{horizon}"), os.path.join(root, f"ckpt-{horizon}")
        q = start_statistics_job(spark, topic, sink, ckpt, trigger={"availableNow": True},
                                 source_options={"maxFilesPerTrigger": 1}, future_horizon=horizon)
        q.awaitTermination()
        got[horizon] = read_stats_folder(spark, sink).where("year(window_start) < 3000")
    # Without the guard, later batches are dropped as late; with it, the
    # scripted changelog is appended as if the bad reading never arrived.
    assert got[None].count() < len(EXPECTED_UPDATES)
    assert sorted(_as_seconds(got["1 hour"])) == sorted((s, m) for _, s, m in EXPECTED_UPDATES)
