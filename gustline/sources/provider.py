"""Current-conditions lookups against a weather provider.

A request is one chunk of catalog locations at one poll tick. The lookup
runs on executors with ``mapInArrow``: each task sends its requests through
an injected ``transport`` and returns the answers next to the request, NaN
kept (Arrow carries NaN as a value, unlike a pandas round trip, which would
turn it into null). Any transport error, or a missing answer list, leaves
``responses`` null for that call; the call is recorded all the same.

``transport(lats, lngs, variables)`` must return one answer per location,
each a list of the requested variables' values in order. It is pickled to
the executors, so it must be self-contained.
"""

from __future__ import annotations

from datetime import datetime, timezone
from typing import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from gustline import schemas, settings

Transport = Callable[[Sequence[float], Sequence[float], Sequence[str]], Sequence[Sequence[float]]]


def _calls_in_time():
    """A function that makes several calls at once and waits for each only so
    long. It is made here so that it travels with the tasks."""
    import queue
    import threading
    import time

    def answers(ask, calls: list, at_once: int, seconds: float, clock) -> list:
        """``(answer, time of the answer)`` for each call, in their order; the
        answer is None for a call that fails or takes over ``seconds``."""
        ended, out, deadlines, waiting = queue.Queue(), [None] * len(calls), {}, iter(range(len(calls)))

        def call(i):
            try:
                answer = ask(*calls[i])
            except Exception:
                answer = None
            ended.put((i, answer, clock()))

        while True:
            while len(deadlines) < at_once and (i := next(waiting, None)) is not None:
                deadlines[i] = time.monotonic() + seconds
                threading.Thread(target=call, args=(i,), daemon=True).start()
            if not deadlines:
                return out
            try:
                i, answer, at = ended.get(timeout=max(0.0, min(deadlines.values()) - time.monotonic()))
                if deadlines.pop(i, None) is not None:  # else it came too late
                    out[i] = answer, at
            except queue.Empty:
                now = time.monotonic()
                for i in [i for i, end in deadlines.items() if end <= now]:
                    del deadlines[i]
                    out[i] = None, clock()

    return answers


def fetch_conditions(requests: DataFrame, transport: Transport,
                     variables: Sequence[str] = settings.VARIABLES,
                     clock: Callable[[], datetime] | None = None,
                     at_once: int = settings.CALLS_AT_ONCE, seconds: float = settings.CALL_SECONDS) -> DataFrame:
    """Look up every request (``request_id, tick, locations``); returns
    provider calls: the request plus ``fetched_at`` and ``responses``.
    ``clock`` (default: the executor's UTC clock) stamps each answer.

    Each task makes up to ``at_once`` calls at a time, from several threads. A
    call that takes over ``seconds`` has failed; it makes room for the next one,
    and an answer that still comes is ignored.
    """
    variables = list(variables)
    return fetch_calls(requests, lambda lats, lngs, tick: transport(lats, lngs, variables), clock, at_once, seconds)


def fetch_calls(requests: DataFrame, ask: Callable[[list, list, int], Sequence[Sequence[float]] | None],
                clock: Callable[[], datetime] | None = None,
                at_once: int = settings.CALLS_AT_ONCE, seconds: float = settings.CALL_SECONDS) -> DataFrame:
    """``fetch_conditions`` with a provider that is also told the request's tick.

    Everything the tasks run is defined here or passed in, so it travels
    with the task and executors need not have this package installed.
    """
    out_schema = schemas.PROVIDER_CALL
    answers_type = pa.list_(pa.list_(pa.float64()))
    in_time = _calls_in_time()
    if clock is None:
        def clock() -> datetime:
            return datetime.now(timezone.utc)

    def numbers(locations, tick):
        got = ask([float(place["lat"]) for place in locations], [float(place["lng"]) for place in locations], tick)
        return None if got is None else [[float(v) for v in a] for a in got]

    def lookup(batches):
        for batch in batches:
            calls = list(zip(batch.column("locations").to_pylist(), batch.column("tick").to_pylist()))
            got = in_time(numbers, calls, at_once, seconds, clock)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("request_id"),
                    batch.column("tick"),
                    pa.array([at for _, at in got], type=pa.timestamp("us", tz="UTC")),
                    batch.column("locations"),
                    pa.array([answer for answer, _ in got], type=answers_type),
                ],
                names=out_schema.fieldNames(),
            )

    req = requests.select(
        F.col("request_id").cast("long"), F.col("tick").cast("long"),
        F.col("locations").cast(out_schema["locations"].dataType),
    )
    return req.mapInArrow(lookup, out_schema)


def poll_ticks(spark):
    """A ticker stream: one row per micro-batch whose ``value`` is the tick
    number, continuing across restarts from the checkpoint. The query's
    trigger sets the pace."""
    return spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()


def poll_conditions(spark, requests: DataFrame, transport: Transport | None,
                    on_calls: Callable[[DataFrame, int], None], checkpoint: str,
                    interval: str = f"{settings.TICK_SECONDS} seconds",
                    variables: Sequence[str] = settings.VARIABLES,
                    clock: Callable[[], datetime] | None = None,
                    transport_of: Callable[[int], Transport] | None = None,
                    last_tick: int | None = None) -> StreamingQuery:
    """Poll the provider for every request on a fixed-rate trigger.

    ``transport_of(tick)`` makes a transport for each tick, in place of the
    one ``transport`` for all (None). After ``last_tick`` nothing is polled.

    Each tick looks up all requests once and hands the recorded calls to
    ``on_calls(calls, tick)``; the calls are checkpointed first because the
    provider only answers with current values and cannot be asked again.
    A failed tick is skipped, not retried: its calls carry null responses.
    """

    def tick_batch(ticker: DataFrame, batch_id: int) -> None:
        row = ticker.agg(F.max("value").alias("tick")).first()
        if row is None or row.tick is None or (last_tick is not None and row.tick > last_tick):
            return
        ask = transport_of(int(row.tick)) if transport_of else transport
        calls = fetch_conditions(requests.withColumn("tick", F.lit(row.tick).cast("long")),
                                 ask, variables, clock).checkpoint(eager=True)
        on_calls(calls, int(row.tick))

    return (
        poll_ticks(spark).writeStream.foreachBatch(tick_batch)
        .option("checkpointLocation", checkpoint).trigger(processingTime=interval).start()
    )
