"""Near-duplicate documents by SimHash and tiled exact comparison.

A document's 64-bit fingerprint takes the majority of each bit over the hashes
of its word shingles. Two fingerprints within ``radius`` bits agree in at least
one of ``radius + 1`` sections, so each section's value deals them to tiles;
inside a tile all fingerprints are compared with exclusive-or and bit counts,
block by block, skipping blocks whose own bit counts differ by more than the
radius. Crowded tiles are split into pairs of parts, compared by separate tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from gustline.llm.components import components
from gustline.workspace import materialize

SEED = 42


def fingerprint(text: str, shingle: int = 4) -> int:
    """The fingerprint of a whole text, as a signed 64-bit number.

    Words are what ASCII white space separates, with A-Z in lower case. A text of
    fewer words than a shingle has is one shingle; one without words gives 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle:
        hashes = [xxhash.xxh64_intdigest(line, SEED)]
    else:
        ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)
        starts = np.concatenate(([0], ends[:-shingle])).tolist()
        digest = xxhash.xxh64_intdigest
        hashes = [digest(line[a:b], SEED) for a, b in zip(starts, (ends[shingle - 1:] - 1).tolist())]
    hashes = np.array(hashes, dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle: int = 4) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(F.coalesce(text.cast("string"), F.lit("")))


def close_pairs_forest(prints: np.ndarray, radius: int, block: int = 1024) -> np.ndarray:
    """For each fingerprint, the place of the first of those it is connected to
    by pairs within ``radius`` bits."""
    ones = np.bitwise_count(prints)
    order = np.argsort(ones, kind="stable")
    prints, ones = prints[order], ones[order].astype(int)
    root = np.arange(len(prints))
    for i in range(0, len(prints), block):
        for j in range(i, len(prints), block):
            if ones[j] - ones[min(i + block, len(prints)) - 1] > radius:
                break
            near = np.bitwise_count(prints[i:i + block, None] ^ prints[None, j:j + block]) <= radius
            a, b = np.nonzero(near)
            a, b = root[a + i], root[b + j]
            for pair in np.unique((np.minimum(a, b) * len(prints) + np.maximum(a, b))[a != b]).tolist():
                a, b = divmod(pair, len(prints))
                while root[a] != a:
                    a = root[a]
                while root[b] != b:
                    b = root[b]
                root[max(a, b)] = min(a, b)
            while (root != root[root]).any():
                root = root[root]
    out = np.empty_like(root)
    out[order] = order[root]
    return out


def near_links(prints: DataFrame, radius: int = 4, tile: int = 4096) -> DataFrame:
    """Links between different fingerprints (a ``fingerprint`` column, no value
    twice) within ``radius`` bits: not all pairs, but enough that connected
    fingerprints stay connected."""
    sections = radius + 1
    edges = [64 * i // sections for i in range(sections + 1)]
    values = [F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:])]
    rows = materialize(prints.select("fingerprint", F.posexplode(F.array(*values)).alias("section", "value")))
    crowds = rows.groupBy("section", "value").agg(F.count("*").alias("n"))
    split = materialize(crowds.where(F.col("n") > tile).select("section", "value", F.ceil(F.col("n") / tile).cast("int").alias("parts")))
    total = rows.count()
    # Quiet values share a task, about one tile's rows together.
    tasks = F.lit(max(1, total // tile))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    dealt = (
        rows.join(split, ["section", "value"], "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", part)
        .select("fingerprint", "section", "value", "parts", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .withColumn("task", F.when(F.col("parts") == 1, F.pmod(F.xxhash64("section", "value"), tasks))
                    .otherwise(F.xxhash64("section", "value", F.least("part", "other"), F.greatest("part", "other"))))
        .select("task", "section", "value", "fingerprint")
    )

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        part = part.drop_duplicates().sort_values(["section", "value", "fingerprint"])
        prints = part["fingerprint"].to_numpy()
        value = part["section"].to_numpy() * (1 << 62 // sections) + part["value"].to_numpy()
        cuts = np.flatnonzero(np.diff(value)) + 1
        a, b = [], []
        for lo, hi in zip([0, *cuts.tolist()], [*cuts.tolist(), len(prints)]):
            if hi - lo > 1:
                own = prints[lo:hi]
                first = own[close_pairs_forest(own.view(np.uint64), radius)]
                a.append(own[first != own])
                b.append(first[first != own])
        none = [np.empty(0, dtype=np.int64)]
        return pd.DataFrame({"a": np.concatenate(a or none), "b": np.concatenate(b or none)})

    return dealt.groupBy("task").applyInPandas(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, radius: int = 4,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id``, ``fingerprint`` (a signed long) and ``component_id``, the
    smallest id of the group, for every row. Null texts count as empty, and all
    texts without words are linked. Rows may repeat; ids may be null (a group of
    null ids alone has a null component). An empty table gives no rows.
    """
    rows = materialize(docs.select(F.col(id_col).alias("doc_id"), fingerprint_column(F.col(text_col), shingle).alias("fingerprint")))
    prints = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    found = components(near_links(prints.select("fingerprint"), radius))
    rooted = materialize(
        prints.join(found, prints["fingerprint"] == found["node"], "left")
        .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    least = materialize(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")))
    named = materialize(rooted.join(least, "root").select("fingerprint", "component_id"))
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle: int = 4, radius: int = 4,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop near-duplicates, keeping of each group the document with the smallest
    id, with all its columns.

    Rows that share an id are kept or dropped together, and of rows that repeat
    both id and text one stays. Rows without an id can't be told apart, so they
    all stay.
    """
    groups = near_duplicate_groups(docs.where(F.col(id_col).isNotNull()), shingle, radius, id_col, text_col)
    kept = materialize(groups.where("doc_id = component_id").select(F.col("doc_id").alias(id_col)).distinct())
    return (docs.join(kept, id_col, "left_semi").select(docs.columns).dropDuplicates([id_col, text_col])
            .union(docs.where(F.col(id_col).isNull())))
