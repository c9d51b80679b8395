"""Defaults shared by the jobs.

These are the production settings of the statistics and producer programs;
every function that uses one takes it as a parameter with this default.
"""

# Topic the producer publishes readings to and the statistics job reads from.
TOPIC = "weather_data"

# Name of the statistics table in the sink.
STATS_TABLE = "weather_stats"

# Tumbling window length and event-time lateness of the statistics job.
WINDOW = "15 seconds"
WINDOW_SECONDS = 15
WATERMARK = "30 seconds"
WATERMARK_SECONDS = 30

# Sink timestamps are wall clock in this zone. The deployment zone,
# Asia/Ho_Chi_Minh, has been a fixed UTC+7 without daylight saving since
# 1975, so the fixed offset gives identical results and no zone-database
# dependence.
LOCAL_ZONE = "+07:00"

# Variables requested from the provider, in answer order.
VARIABLES = ("temperature_2m", "relative_humidity_2m", "wind_speed_10m")

# Locations per provider request; one request for a catalog of this size.
CHUNK_SIZE = 56

# Poll tick t happens TICK_SECONDS * t seconds after TICK_EPOCH (UTC).
TICK_EPOCH = "2025-06-02 00:00:00"
TICK_SECONDS = 30

# A provider call may take so long, within a tick; a task makes so many at a time.
CALL_SECONDS = 20.0
CALLS_AT_ONCE = 8

# How often a call for past conditions is made before it is given up.
HISTORY_ATTEMPTS = 3

# Decimal places kept for temperature and wind speed in a reading.
MEASURE_SCALE = 2

# Readings whose event time lies more than this far ahead of their arrival
# are treated as clock errors by the operational reports.
FUTURE_HORIZON = "1 hour"

# How long before its arrival a reading may start a gap-free hourly series.
OLDEST_IN_SERIES = "200 YEARS"
