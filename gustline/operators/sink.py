"""The statistics sink: a keyless changelog of window means.

The statistics job appends every revision of a window's means, and a
replayed batch appends its rows again, so a window can have several rows and
no column says which is newest. These operators audit, reduce, merge and
reconcile that table. Grouping in Spark treats null as equal to null and NaN
as equal to NaN, which is the row equality these reports need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from gustline import schemas
from gustline.operators.joins import null_safe_join
from gustline.workspace import materialize

WINDOW_KEY = ["window_start", "window_end", "city", "province"]
MERGE_KEY = ["window_start", "city", "province"]


def sink_replay_duplicates(stats: DataFrame) -> DataFrame:
    """Rows present two or more times, with their number of copies."""
    return (
        stats.groupBy(*schemas.STATS_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def sink_window_revisions(stats: DataFrame) -> DataFrame:
    """Window groups with two or more rows: rows and distinct mean pairs
    (a struct keeps null-containing pairs countable)."""
    return (
        stats.groupBy(*WINDOW_KEY)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.struct("avg_temp", "avg_wind_speed")).alias("n_distinct"),
        )
        .where(F.col("n_rows") >= 2)
    )


def sink_latest_means(log: DataFrame) -> DataFrame:
    """One row per window group of a sink that records its batches: the means
    of the newest row.

    A later batch is newer; the writers' clocks only decide between the rows of
    one batch. Both means come from one row, since a whole struct is compared,
    in which null is lowest and NaN highest.
    """
    newest = F.max(F.struct("batch_id", "written_at", "avg_temp", "avg_wind_speed")).alias("newest")
    return log.groupBy(*WINDOW_KEY).agg(newest).select(*WINDOW_KEY, "newest.avg_temp", "newest.avg_wind_speed")


def sink_revision_order(log: DataFrame) -> DataFrame:
    """Each window group's revisions, numbered from 1 in the order of their
    batches; rows that a replayed batch wrote again are one revision."""
    revisions = log.groupBy(*WINDOW_KEY, "batch_id").agg(
        F.count(F.lit(1)).alias("n_writes"),
        F.max(F.struct("written_at", "avg_temp", "avg_wind_speed")).alias("last"),
    )
    order = Window.partitionBy(*WINDOW_KEY).orderBy("batch_id")
    return revisions.select(
        *WINDOW_KEY, "batch_id",
        F.row_number().over(order).cast("long").alias("revision"),
        F.lead("batch_id").over(order).isNull().alias("newest"),
        "n_writes", "last.avg_temp", "last.avg_wind_speed",
    )


def sink_daily_coverage(stats: DataFrame) -> DataFrame:
    """Per local day (the sink already stores wall clock) and province:
    rows, distinct (window, city) pairs and distinct non-null cities."""
    return stats.groupBy(F.to_date("window_start").alias("day"), "province").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct("window_start", "city")).alias("n_windows"),
        F.count_distinct("city").alias("n_cities"),
    )


def merge_final(existing: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upsert: every fresh row, plus the existing rows whose
    (window_start, city, province) has no fresh row, repeats included.
    Keys compare null equal to null. Merging twice gives the same rows."""
    kept = null_safe_join(existing, fresh.select(*MERGE_KEY), MERGE_KEY, "left_anti")
    return fresh.select(*schemas.STATS_COLUMNS).unionByName(kept.select(*schemas.STATS_COLUMNS))


def _same(a, b, rel: float):
    both_null = a.isNull() & b.isNull()
    both_nan = F.isnan(a) & F.isnan(b)
    # Spark orders NaN above all numbers and takes it as equal to itself, so
    # only finite values are compared within the tolerance.
    finite = (F.abs(a) < float("inf")) & (F.abs(b) < float("inf"))
    close = finite & (F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b)))
    return F.coalesce(both_null | both_nan | (a == b) | close, F.lit(False))


def stats_reconcile(stats: DataFrame, computed: DataFrame, rel: float = 1e-9) -> DataFrame:
    """Compare sink rows with recomputed window means over the time both
    cover: ``missing_in_sink``, ``extra_in_sink``, ``match`` or ``differ``.

    The recomputed means are checkpointed once (they are an aggregate, far
    smaller than the topic) because the covered range and the comparison
    both read them. The comparison is one null-safe full outer join of sink
    rows with the computed rows.
    """
    computed = materialize(computed)
    lo = F.greatest(
        stats.select(F.min("window_start")).scalar(), computed.select(F.min("window_start")).scalar()
    )
    hi = F.least(
        stats.select(F.max("window_start")).scalar(), computed.select(F.max("window_start")).scalar()
    )
    in_range = F.col("window_start").between(lo, hi)
    s = stats.where(in_range).select(
        *MERGE_KEY, F.col("avg_temp").alias("s_temp"), F.col("avg_wind_speed").alias("s_wind"),
        F.lit(1).alias("s_row"),
    )
    c = computed.where(in_range).select(
        *MERGE_KEY, F.col("avg_temp").alias("c_temp"), F.col("avg_wind_speed").alias("c_wind"),
        F.lit(True).alias("c_row"),
    )
    j = null_safe_join(s, c, MERGE_KEY, "full")
    row_match = _same(F.col("s_temp"), F.col("c_temp"), rel) & _same(F.col("s_wind"), F.col("c_wind"), rel)
    agg = j.groupBy(*MERGE_KEY).agg(
        F.count("s_row").alias("n_sink_rows"),
        F.max("c_row").alias("has_computed"),
        F.first("c_temp", ignorenulls=True).alias("computed_avg_temp"),
        F.max(F.when(F.col("s_row").isNotNull() & F.col("c_row").isNotNull(), row_match)).alias("any_match"),
    )
    status = (
        F.when(F.col("n_sink_rows") == 0, "missing_in_sink")
        .when(F.col("has_computed").isNull(), "extra_in_sink")
        .when(F.col("any_match"), "match")
        .otherwise("differ")
    )
    return agg.select(
        *MERGE_KEY, "n_sink_rows",
        F.when(F.col("has_computed"), F.col("computed_avg_temp")).alias("computed_avg_temp"),
        status.alias("status"),
    )
