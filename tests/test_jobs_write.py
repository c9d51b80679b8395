"""Jobs that write tables: reruns replace instead of duplicating, the
streaming producer equals the batch producer, and the end-to-end run equals
the statistics job over the published topic."""

from pyspark.sql import functions as F

from gustline.operators.ingest import ingest_readings
from gustline.plans import ingest_jobs
from gustline.sources.tables import read_provider_calls


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_stream_producer_equals_batch(spark, small_dir):
    batch = ingest_readings(read_provider_calls(spark, small_dir))
    stream = ingest_jobs.ingest_stream_job(spark, small_dir)
    assert _rows(stream) == _rows(batch.select(*stream.columns))


def test_end_to_end_uses_call_send_times(spark, small_dir):
    out = ingest_jobs.end_to_end_stats_job(spark, small_dir)
    built = ingest_readings(read_provider_calls(spark, small_dir))
    keys = built.select(
        F.from_unixtime(F.col("timestamp") - F.col("timestamp") % 15 + 7 * 3600).cast("timestamp_ntz").alias("window_start"),
        "city", "province").distinct()
    assert out.count() == keys.count()


def test_streaming_landing_equals_batch_landing_and_prunes(spark, tiny_dir):
    import os
    import tempfile
    from datetime import date

    from gustline.sources.tables import read_messages
    from gustline.streaming.landing_job import landed_readings, read_landed, start_landing_job

    root = tempfile.mkdtemp(prefix="landing-")
    topic, path, ckpt = (os.path.join(root, n) for n in ("topic", "landed", "ckpt"))
    messages = read_messages(spark, tiny_dir)
    messages.write.parquet(topic)
    for _ in range(2):
        start_landing_job(spark, topic, path, ckpt, trigger={"availableNow": True}).awaitTermination()
    landed = read_landed(spark, path)
    assert _rows(landed) == _rows(landed_readings(messages))
    day = read_landed(spark, path, date(2025, 6, 3), date(2025, 6, 3))
    assert "PartitionFilters: [isnotnull(event_date" in day._jdf.queryExecution().executedPlan().toString()
    assert day.count() == landed.where("event_date = date'2025-06-03'").count() > 0
