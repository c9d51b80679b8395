"""Shards of near-equal size from documents of which equal texts stay together.

Karmarkar-Karp differencing: every group of equal texts starts as a partial
partition of its own (its bytes in one slot, nothing in the others). The two
partial partitions with the largest spread are combined again and again, the
fullest slots of one with the emptiest of the other, until one is left. Groups
are dealt to many tasks by hash, each task differences its own, and what the
tasks return (one sum for each slot) is differenced in the same way, over as
many levels as it takes.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from gustline.workspace import materialize

#: Bytes that a document takes in a shard besides its text.
ROW_OVERHEAD = 16


def difference(parts: np.ndarray) -> np.ndarray:
    """Combine partial partitions into one with near-equal slots.

    ``parts[i, j]`` is the size that partial partition ``i`` has in its slot
    ``j``. Returns, in the same shape, the final slot that each of them goes to.
    """
    n, k = parts.shape
    first = np.argsort(-parts, axis=1, kind="stable")
    sums = dict(enumerate(np.take_along_axis(parts, first, 1).astype(float)))
    heap = [(-(s[0] - s[-1]), i) for i, s in sums.items()]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        _, a = heapq.heappop(heap)
        _, b = heapq.heappop(heap)
        both = sums.pop(a) + sums.pop(b)[::-1]
        order = np.argsort(-both, kind="stable")
        both = both[order]
        sums[n + len(merges)] = both
        heapq.heappush(heap, (float(both[-1] - both[0]), n + len(merges)))
        merges.append((a, b, order))
    slots = np.empty((n + len(merges), k), dtype=np.int32)
    if n:
        slots[-1] = np.arange(k)
    for i in range(len(merges) - 1, -1, -1):
        a, b, order = merges[i]
        slots[a][order] = slots[n + i]
        slots[b][k - 1 - order] = slots[n + i]
    out = np.empty((n, k), dtype=np.int32)
    np.put_along_axis(out, first, slots[:n], 1)
    return out


def _balanced(groups: DataFrame, shards: int, fan_in: int) -> DataFrame:
    """``groups`` (key columns, bytes) with the shard of each group."""

    def items(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["group_a", "group_b"], ignore_index=True)
        sizes = np.zeros((len(part), shards))
        sizes[:, 0] = part["bytes"]
        return part.assign(slot=difference(sizes)[:, 0])

    def nodes(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("node", ignore_index=True)
        sizes = np.stack(part["sums"].to_numpy())
        slots = difference(sizes)
        total = np.bincount(slots.ravel(), sizes.ravel(), shards)
        return pd.DataFrame({"node": part["node"], "up": key[0], "slots": list(slots), "sums": [total] * len(part)})

    buckets = max(1, -(-groups.count() // fan_in))
    dealt = materialize(
        groups.withColumn("node", F.pmod("group_a", F.lit(buckets)))
        .groupBy("node").applyInPandas(items, "group_a long, group_b long, bytes long, node long, slot int")
    )
    slot_sums = [F.coalesce(F.sum(F.when(F.col("slot") == j, F.col("bytes"))), F.lit(0)).cast("double") for j in range(shards)]
    level = dealt.groupBy("node").agg(F.array(*slot_sums).alias("sums"))
    # place: which slot of the level above (and at last which shard) each slot of a task's result goes to
    place = None
    while True:
        buckets = -(-buckets // fan_in)
        level = materialize(
            level.withColumn("up", F.pmod("node", F.lit(buckets)))
            .groupBy("up").applyInPandas(nodes, "node long, up long, slots array<int>, sums array<double>")
        )
        step = level.select(F.col("node").alias("via"), "up", F.col("slots").alias("then"))
        place = step.select(F.col("via").alias("node"), F.col("up").alias("top"), F.col("then").alias("slots")) if place is None else (
            place.join(step, F.col("top") == F.col("via"))
            .select("node", F.col("up").alias("top"), F.transform("slots", lambda s: F.get("then", s)).alias("slots"))
        )
        if buckets == 1:
            break
        level = level.groupBy(F.col("up").alias("node")).agg(F.first("sums").alias("sums"))
    return dealt.join(place, "node").select("group_a", "group_b", F.get("slots", F.col("slot")).alias("shard"))


def shard_by_bytes(docs: DataFrame, shards: int = 40, fan_in: int = 10_000,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal documents into ``shards`` shards of near-equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16),
    ``text_crc32``, ``shard`` and ``slot`` (0, 1, ... within the shard) for each
    row. Equal texts share a shard; a null text counts as an empty one. Null and
    repeated ids are rows like any other, other columns play no part, and an
    empty table gives no rows. ``fan_in`` bounds what one task differences.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = materialize(docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group_a"),
        F.xxhash64(F.lit(1), text).alias("group_b"),
    ))
    groups = rows.groupBy("group_a", "group_b").agg(F.sum("size").alias("bytes"))
    placed = materialize(
        rows.join(_balanced(groups, shards, fan_in), ["group_a", "group_b"])
        .select("doc_id", "size", "text_crc32", "shard", F.spark_partition_id().alias("part"))
    )
    # Slots: each partition numbers its own rows of a shard, after those of the partitions before it.
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "part").agg(F.count("*").alias("n")).select(
        "shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")
    return (
        placed.withColumn("at", F.row_number().over(within) - 1).join(starts, ["shard", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("at")).alias("slot"))
    )
