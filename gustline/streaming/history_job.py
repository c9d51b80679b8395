"""Past hourly conditions for the whole catalog, so that charts have a history
from before the topic began.

The table of what was fetched tells what is missing, so a run that was stopped, or
follows a change of the catalog, asks only for the rest.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from typing import Callable, Sequence

from pyspark.sql import DataFrame, functions as F

from gustline import settings
from gustline.operators.catalog import catalog_load, request_batches
from gustline.operators.ingest import answer_reject_reason, paired_readings, shape_reading
from gustline.sources.provider import fetch_calls
from gustline.sources.tables import read_history
from gustline.workspace import materialize

#: ``(lats, lngs, variables, day)`` to, for each location, the values of the
#: variables for each hour of that UTC day.
HistoryTransport = Callable[[Sequence[float], Sequence[float], Sequence[str], date], Sequence[Sequence[Sequence[float]]]]

DAY, HOUR = 86_400, 3_600


def hourly_readings(calls: DataFrame, attempt: int, n_variables: int = len(settings.VARIABLES)) -> DataFrame:
    """The readings of complete calls whose tick is a day since 1970 and whose
    answers hold the values of its hours one after another."""
    last = F.floor(F.size("answer") / F.lit(n_variables)).cast("int") - 1
    hours = paired_readings(calls).where(last >= 0).withColumn("hour", F.explode(F.sequence(F.lit(0), last)))
    hours = hours.withColumn("answer", F.slice("answer", F.col("hour") * n_variables + 1, n_variables))
    return hours.where(answer_reject_reason(F.col("answer")).isNull()).select(
        "location_id", "city", F.col("admin_name").alias("province"), *shape_reading(F.col("answer")),
        (F.col("tick") * DAY + F.col("hour") * HOUR).alias("timestamp"), F.lit(attempt).alias("attempts"),
    )


def missing_requests(typed: DataFrame, history: DataFrame, first: date, last: date) -> DataFrame:
    """One request per day and chunk of locations that have no reading of that day."""
    ends = [F.lit((day - date(1970, 1, 1)).days).cast("long") for day in (first, last)]
    wanted = typed.withColumn("tick", F.explode(F.sequence(*ends, F.lit(1).cast("long"))))
    fetched = history.select("location_id", F.floor(F.col("timestamp") / DAY).alias("tick")).distinct()
    return request_batches(wanted.join(fetched, ["location_id", "tick"], "left_anti"), settings.CHUNK_SIZE, "tick")


def backfill_history(catalog: DataFrame, transport_of: Callable[[int], HistoryTransport], path: str, first: date, last: date,
                     attempts: int = settings.HISTORY_ATTEMPTS, seconds: float = settings.CALL_SECONDS,
                     at_once: int = settings.CALLS_AT_ONCE, variables: Sequence[str] = settings.VARIABLES) -> DataFrame:
    """Fetch the hourly conditions of the UTC days ``first`` to ``last`` into the
    table ``path/readings`` and return it.

    ``transport_of(attempt)`` gives the provider for each attempt, from 1. One call
    asks for one request of locations and one day. A call that fails, takes over
    ``seconds``, or answers for too few or too many locations is repeated, up to
    ``attempts`` in all; what is then still missing is recorded in
    ``path/given_up``, and asked for again by the next run. A location without one
    usable hour counts as missing. An empty catalog is an error.
    """
    spark, variables = catalog.sparkSession, list(variables)
    typed, table = catalog_load(catalog), f"{path}/readings"

    def asking(transport):
        def ask(lats, lngs, day):
            answers = transport(lats, lngs, variables, date.fromordinal(date(1970, 1, 1).toordinal() + day))
            return [[value for hour in place for value in hour] for place in answers]
        return ask

    for attempt in range(1, attempts + 1):
        requests = materialize(missing_requests(typed, read_history(spark, table), first, last))
        if requests.isEmpty():
            return read_history(spark, table)
        # Calls are spread over the cluster: waiting, not computing, takes the time.
        calls = fetch_calls(requests.repartition(spark.sparkContext.defaultParallelism), asking(transport_of(attempt)),
                            at_once=at_once, seconds=seconds)
        hourly_readings(calls, attempt, len(variables)).write.mode("append").parquet(table)
    missing = missing_requests(typed, read_history(spark, table), first, last)
    missing.select(
        "request_id", F.date_from_unix_date(F.col("tick").cast("int")).alias("day"), F.transform("locations", lambda place: place["location_id"]).alias("location_ids"),
        F.lit(attempts).alias("attempts"), F.lit(datetime.now(timezone.utc)).alias("given_up_at"),
    ).write.mode("append").parquet(f"{path}/given_up")
    return read_history(spark, table)
