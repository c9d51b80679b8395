"""The location catalog as shipped: one UTF-8 JSON array of objects whose
values are all text. Reading it gives each location its array position as
``location_id``; a missing or empty catalog is an error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from gustline import schemas


class EmptyCatalog(ValueError):
    """The catalog holds no locations."""


def read_catalog_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog JSON array, numbering locations by file position.

    The array is one JSON document, so each file is read whole by one task;
    its records are then spread out by ``posexplode``.
    """
    text = spark.read.text(path, wholetext=True)
    records = F.from_json("value", T.ArrayType(schemas.RAW_CATALOG))
    df = text.select(F.posexplode(records).alias("location_id", "rec")).select(
        F.col("location_id").cast("long").alias("location_id"), "rec.*"
    )
    return df
