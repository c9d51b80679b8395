"""Readers for the tables the jobs work on: the location catalog, recorded
provider calls, the reading topic and the statistics sink.

All are Parquet tables in one folder, one ``<name>.parquet`` each. Column
pruning and filters reach the Parquet scan through Catalyst, so callers should
select what they need and filter early rather than pre-projecting here.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from gustline import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog as loaded from its JSON array: ``location_id`` (its
    position) and nine text fields."""
    return read_table(spark, data_dir, "locations")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster when it yields fewer splits than the
    cluster has cores.

    Decoding is CPU-bound, so a table stored as a few large row groups would
    leave most cores idle; a round-robin repartition fixes that at the cost
    of one shuffle of the (small) input. A large table already has far more
    splits than cores and is left as it is.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) plan the scan as is.
        return df
    return df.repartition(cores) if splits < cores else df


def read_provider_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded provider calls, one row per request chunk and tick."""
    return spread(read_table(spark, data_dir, "provider_responses"))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reading topic as a topic reader returns it."""
    return spread(read_table(spark, data_dir, "messages"))


def read_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows already in the statistics sink, in the six-column layout."""
    df = read_table(spark, data_dir, "weather_stats")
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.STATS.fields]
    )


def _or_empty(read, schema: T.StructType, spark: SparkSession) -> DataFrame:
    """The table, or no rows where nothing was written yet."""
    try:
        return read()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_stats_folder(spark: SparkSession, path: str) -> DataFrame:
    """A statistics table written by this library, in the six-column layout."""
    return _or_empty(lambda: spark.read.schema(schemas.STATS).option("recursiveFileLookup", "true").parquet(path), schemas.STATS, spark)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Past conditions fetched so far, one row per location and hour."""
    return _or_empty(lambda: spark.read.schema(schemas.HISTORY).parquet(path), schemas.HISTORY, spark)


def read_stats_log(spark: SparkSession, path: str) -> DataFrame:
    """A statistics table written by one stream, with each row's batch and time of writing."""
    columns = [f.name for f in schemas.STATS_LOG.fields]
    return _or_empty(lambda: spark.read.schema(schemas.STATS_LOG).parquet(path).select(*columns), schemas.STATS_LOG, spark)
