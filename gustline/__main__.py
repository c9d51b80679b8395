"""Run one job from the command line.

    python -m gustline <job> <data_dir> [--out PATH] [--show N]
    spark-submit --py-files gustline.zip gustline/__main__.py <job> <data_dir> [--out PATH]

    python -m gustline follow <topic> --out SINK --checkpoint PATH [--caught-up]

``follow`` runs the statistics stream until it is stopped, and carries on from its
checkpoint when started again: from a topic folder, or from Kafka if ``topic`` is
``kafka:<bootstrap servers>``. With ``--caught-up`` it ends once it has read all
there is. Without ``--out`` the first rows are printed. ``python -m gustline list``
prints the job names.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from gustline.plans.registry import jobs
from gustline.session import tune
from gustline.sources.topic import KafkaTopic
from gustline.streaming.stats_job import small_splits, start_statistics_job


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="gustline")
    p.add_argument("job")
    p.add_argument("data_dir", nargs="?")
    p.add_argument("--out", help="write the result as Parquet here")
    p.add_argument("--show", type=int, default=20)
    p.add_argument("--ui", action="store_true", help="serve the Spark web UI while the job runs")
    p.add_argument("--checkpoint", help="where follow keeps its progress")
    p.add_argument("--caught-up", action="store_true", help="end follow once it has read all there is")
    a = p.parse_args(argv)
    if a.job == "follow" and not (a.data_dir and a.out and a.checkpoint):
        p.error("follow needs a topic, --out and --checkpoint")
    registry = jobs()
    if a.job == "list":
        print("\n".join(sorted(registry)))
        return
    builder = SparkSession.builder.appName(f"gustline-{a.job}").config("spark.ui.enabled", str(a.ui).lower())
    spark = tune(builder.getOrCreate())
    if a.job == "follow":
        source = KafkaTopic(a.data_dir.removeprefix("kafka:")) if a.data_dir.startswith("kafka:") else a.data_dir
        trigger = {"availableNow": True} if a.caught_up else None
        with small_splits(spark):
            start_statistics_job(spark, source, a.out, a.checkpoint, trigger=trigger).awaitTermination()
        return
    df = registry[a.job](spark, a.data_dir)
    if a.out:
        df.write.mode("overwrite").parquet(a.out)
    else:
        df.show(a.show, truncate=False)


if __name__ == "__main__":
    main()
