"""Tables read as streams.

A table folder holding one ``<name>.parquet`` per table is read as a file
stream of just that table; new files matching the name are picked up as
they arrive, and the stream's checkpoint records which were processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_table_stream(spark: SparkSession, data_dir: str, name: str, schema: T.StructType,
                      **options) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", f"{name}*.parquet")
        .options(**options)
        .parquet(data_dir)
    )
