"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gustline.workspace import materialize


def _with_least(links: DataFrame) -> DataFrame:
    """Each link (a, b) with the least of a and all its b."""
    least = materialize(links.groupBy("a").agg(F.least("a", F.min("b")).alias("least")))
    return links.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """Name the component of every node that has a link.

    ``links`` has two columns of one ordered type; links with a null or from a
    node to itself are ignored. Returns ``node`` and ``root``, the least node of
    its component, one row per node. Large and small stars alternate: every node
    hands its neighbours on to the least of them, until each component is one
    star. A node's neighbours are never gathered: only their least is, which
    Spark takes in part before it shuffles.
    """
    a, b = (F.col(c) for c in links.columns)
    links = materialize(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                        .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        large = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _with_least(materialize(large))
        links = materialize(
            small.select("a", F.col("least").alias("b"))
            .union(small.select(F.col("b").alias("a"), F.col("least").alias("b")))
            .where("a != b").distinct()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
    return (links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .union(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))
