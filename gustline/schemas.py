"""Declared schemas. Every reader applies one of these; nothing is inferred."""

from pyspark.sql import types as T

# One reading as the producer writes it and the statistics job reads it.
READING = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.IntegerType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("timestamp", T.DoubleType()),
    ]
)

READING_FIELDS = [f.name for f in READING.fields]

# The raw catalog: a JSON array of objects whose values are all text.
CATALOG_FIELDS = [
    "city",
    "lat",
    "lng",
    "country",
    "iso2",
    "admin_name",
    "capital",
    "population",
    "population_proper",
]
RAW_CATALOG = T.StructType([T.StructField(n, T.StringType()) for n in CATALOG_FIELDS])

# One requested location inside a provider request.
REQUEST_LOCATION = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("admin_name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
    ]
)

# A recorded provider call: the request chunk at one poll tick and its answers.
PROVIDER_CALL = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("tick", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("locations", T.ArrayType(REQUEST_LOCATION)),
        T.StructField("responses", T.ArrayType(T.ArrayType(T.DoubleType()))),
    ]
)

# Topic messages as a topic reader returns them.
MESSAGE = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("topic", T.StringType()),
        T.StructField("broker_time", T.TimestampType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

# Rows of the statistics sink.
STATS = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("city", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField("avg_temp", T.DoubleType()),
        T.StructField("avg_wind_speed", T.DoubleType()),
    ]
)

STATS_COLUMNS = [f.name for f in STATS.fields]

# The same rows with the micro-batch that wrote each, and when.
STATS_LOG = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("written_at", T.TimestampType()), *STATS.fields]
)

# Past conditions, one row per location and hour; ``attempts`` is how many times
# the provider was asked before it answered.
HISTORY = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.IntegerType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("attempts", T.IntegerType()),
    ]
)
