"""Sink merge, reconciliation and latest-revision reduction; the rows are
made up for the test."""

import os
import tempfile
from datetime import datetime

from gustline import schemas
from gustline.operators.sink import sink_latest_means, sink_revision_order, stats_reconcile

W = datetime(2025, 6, 2, 7, 0, 0)
W2 = datetime(2025, 6, 2, 7, 0, 15)
W3 = datetime(2025, 6, 2, 7, 0, 30)
NAN = float("nan")


def stats(spark, rows):
    return spark.createDataFrame(rows, schemas.STATS)


def test_reconcile_statuses(spark):
    sink = stats(spark, [
        (W, W2, "A", "P", 1.0, 1.0), (W, W2, "A", "P", 2.0, 2.0),
        (W2, W3, "B", "P", NAN, None), (W2, W3, "C", "P", 4.0, 4.0), (W3, W3, "D", "P", 1.0, 1.0),
    ])
    comp = stats(spark, [
        (W, W2, "A", "P", 2.0 * (1 + 1e-12), 2.0), (W2, W3, "B", "P", NAN, None),
        (W2, W3, "C", "P", 4.5, 4.0), (W2, W3, "E", "P", 1.0, 1.0), (W3, W3, None, "P", 1.0, 1.0),
    ])
    got = {(r.window_start, r.city): (r.n_sink_rows, r.status) for r in stats_reconcile(sink, comp).collect()}
    assert got == {
        (W, "A"): (2, "match"), (W2, "B"): (1, "match"), (W2, "C"): (1, "differ"),
        (W2, "E"): (0, "missing_in_sink"), (W3, "D"): (1, "extra_in_sink"), (W3, None): (0, "missing_in_sink"),
    }


def test_revisions_follow_batches_not_clocks(spark):
    early, late = W, W3
    log = spark.createDataFrame([
        (1, late, W, W2, "A", None, 1.0, 1.0), (1, early, W, W2, "A", None, 9.0, 9.0),
        (2, early, W, W2, "A", None, NAN, None), (2, early, W, W2, "A", None, 5.0, 7.0),
        (4, early, W2, W3, "B", "P", None, 5.0),
    ], "batch_id long, written_at timestamp, window_start timestamp_ntz, window_end timestamp_ntz, city string,"
       " province string, avg_temp double, avg_wind_speed double")
    got = {(r.city, r.batch_id): (r.revision, r.newest, r.n_writes, str(r.avg_temp), r.avg_wind_speed)
           for r in sink_revision_order(log).collect()}
    assert got == {("A", 1): (1, False, 2, "1.0", 1.0), ("A", 2): (2, True, 2, "nan", None), ("B", 4): (1, True, 1, "None", 5.0)}
    latest = {r.city: (str(r.avg_temp), r.avg_wind_speed) for r in sink_latest_means(log).collect()}
    assert latest == {"A": ("nan", None), "B": ("None", 5.0)}
