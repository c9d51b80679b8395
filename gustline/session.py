"""Session settings the jobs are tuned for.

On a cluster the session comes from ``spark-submit``; ``tune`` applies the
SQL settings the jobs rely on without touching resource settings.
"""

from __future__ import annotations

from contextlib import contextmanager
from typing import Iterator

from pyspark.sql import SparkSession

SQL_SETTINGS = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed
    # join partitions and switch joins to broadcast when a side turns out
    # small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Time zone used when rendering instants; results never depend on it,
    # but UTC keeps logs and ad hoc queries readable.
    "spark.sql.session.timeZone": "UTC",
    # Landing tables replace only the partitions a run writes.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Window state of the statistics stream lives in RocksDB, off the JVM
    # heap, so many places times open windows do not pressure the heap. The
    # provider is recorded in a query's checkpoint at its first start.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def tune(spark: SparkSession) -> SparkSession:
    for k, v in SQL_SETTINGS.items():
        spark.conf.set(k, v)
    return spark


@contextmanager
def with_settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """A ``with`` block in which the session has the ``wanted`` settings."""
    before = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def unsorted_writes(partitions: int) -> dict[str, str]:
    """Settings under which a task that writes to so many partitions of a table keeps
    a file open for each, and need not sort its rows by partition."""
    return {"spark.sql.maxConcurrentOutputFileWriters": str(partitions)}


def local_session(cores: int = 8, shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app: str = "gustline") -> SparkSession:
    """A single-machine session for development and tests."""
    b = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in SQL_SETTINGS.items():
        b = b.config(k, v)
    if checkpoint_dir:
        b = b.config("spark.checkpoint.dir", checkpoint_dir)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
