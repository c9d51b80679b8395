"""Nearest neighbours by inner product along shifted space-filling curves.

The directions of vectors are projected several times to a few dimensions,
shifted, and ordered along a Hilbert curve, so near directions tend to have near
keys. Each ordering is cut into key ranges; a query is compared with all vectors
of its own range and the two beside it, and what the orderings find is merged and
ranked by exact inner products. Long vectors have large products at wider angles,
so vectors are split into bands of similar length, each with ranges of its own,
and a query searches them all. Bands of few vectors are compared as a whole.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from gustline.workspace import materialize

#: Dimensions of a curve and bits for each of them.
DIMENSIONS, BITS = 8, 7
#: Lengths are told apart by this factor, and make up so many bands at most.
LENGTH_STEP, BANDS = 1.1, 5


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places along the Hilbert curve of rows of cell numbers below ``2**bits``,
    by Skilling's transform."""
    x = cells.astype(np.int64).copy()
    n = x.shape[1]
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(n):
            high = (x[:, i] & q) > 0
            swap = np.where(high, 0, (x[:, 0] ^ x[:, i]) & (q - 1))
            x[:, 0] ^= np.where(high, q - 1, swap)
            x[:, i] ^= swap
    for i in range(1, n):
        x[:, i] ^= x[:, i - 1]
    turn = np.zeros(len(x), dtype=np.int64)
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where((x[:, -1] & q) > 0, q - 1, 0)
    x ^= turn[:, None]
    key = np.zeros(len(x), dtype=np.int64)
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | x[:, i] >> b & 1
    return key


def length_bands(counts: dict[int, int]) -> list[int]:
    """The lowest length step of each band, from the vectors counted at each step.

    Neighbours whose union spreads the fewest vectors least are joined first."""
    bands = [(step, step, n) for step, n in sorted(counts.items())]
    while len(bands) > 1:
        joined = [(a[0], b[1], a[2] + b[2]) for a, b in zip(bands, bands[1:])]
        i = min(range(len(joined)), key=lambda i: (joined[i][1] - joined[i][0]) * joined[i][2])
        if len(bands) <= BANDS and joined[i][1] - joined[i][0] > 1:
            break
        bands[i:i + 2] = [joined[i]]
    return [b[0] for b in bands]


class Curves:
    """Several shifted Hilbert orderings of directions, fitted to a sample of
    vectors, with key ranges for each band."""

    def __init__(self, sample: np.ndarray, band: np.ndarray, bands: int, curves: int, ranges: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        sample = self._directions(sample)
        d = sample.shape[1]
        self.m = min(DIMENSIONS, d)
        self.planes = [np.linalg.qr(rng.normal(size=(d, d)))[0][:, :self.m] for _ in range(curves)]
        self.shifts = rng.random((curves, self.m))
        ends = [np.quantile(sample @ p, [0.001, 0.999], axis=0) for p in self.planes]
        self.low = [e[0] for e in ends]
        self.width = [np.maximum(e[1] - e[0], 1e-12) for e in ends]
        keys = self._keys(sample)
        # A band with too few sampled vectors is cut like all of them together.
        own = [keys[band == b] if (band == b).sum() >= ranges else keys for b in range(bands)]
        self.cuts = [[np.quantile(k, np.arange(1, ranges) / ranges) for k in some.T] for some in own]

    @staticmethod
    def _directions(x: np.ndarray) -> np.ndarray:
        x = x / np.abs(x).max(axis=1, keepdims=True)
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    def _keys(self, directions: np.ndarray) -> np.ndarray:
        out = []
        for plane, shift, low, width in zip(self.planes, self.shifts, self.low, self.width):
            at = np.clip((directions @ plane - low) / width, 0, 1) / 2 + shift / 2
            out.append(hilbert_keys(np.minimum((at * (1 << BITS)).astype(int), (1 << BITS) - 1)))
        return np.column_stack(out)

    def ranges(self, x: np.ndarray, band: np.ndarray) -> np.ndarray:
        """The key range of each row on each curve, in the row's band."""
        keys = self._keys(self._directions(x))
        out = np.empty(keys.shape, dtype=np.int32)
        for b in np.unique(band):
            own = band == b
            out[own] = np.column_stack([np.searchsorted(c, k, side="right") for c, k in zip(self.cuts[b], keys[own].T)])
        return out


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (double) of rows that have an id and a vector of the
    table's usual length, not zero, without null or non-finite components."""
    v = F.col(vector_col)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), v.cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & v.isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual["n"] if usual else 0))


def _length_step(vector: Column) -> Column:
    """The length of a vector, not zero, in whole steps of ``LENGTH_STEP``."""

    @F.pandas_udf("int")
    def of(rows: pd.Series) -> pd.Series:
        if not len(rows):
            return pd.Series([], dtype="int32")
        x = np.stack(rows.to_numpy())
        largest = np.abs(x).max(axis=1)
        length = np.log(largest) + np.log(np.linalg.norm(x / largest[:, None], axis=1))
        return pd.Series(np.round(length / np.log(LENGTH_STEP)).astype("int32"))

    return of(vector)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, curves: int = 20, ranges: int = 50, sample: int = 10_000,
            chunk: int = 20_000, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest found in ``vectors`` for each row of ``queries``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the inner
    product in double precision), nearest first, ties to the smaller id. A row is
    no neighbour of its own id. Unusable vectors (see ``usable_vectors``) take no
    part; an id that repeats counts once in a result. The curves are fitted to
    ``sample`` vectors chosen by hash, and every vector is indexed. A larger part
    of the table is compared with more ``curves`` or fewer ``ranges``. Bands of up
    to ``k`` vectors a range are compared with every query, and a query that finds
    fewer than ``k`` neighbours is compared with all vectors. No task
    gets more than ``chunk`` vectors and as many queries, or about that.
    """
    spark = vectors.sparkSession
    result = "query_id long, vec_id long, score double"
    usable = usable_vectors(vectors, id_col, vector_col)
    # Of equal vectors only the k + 1 smallest ids can be in a result.
    copies = Window.partitionBy(F.xxhash64("vector"), F.xxhash64(F.lit(1), F.col("vector"))).orderBy("id")
    members = materialize(usable.dropDuplicates(["id", "vector"]).withColumn("copy", F.row_number().over(copies))
                          .where(F.col("copy") <= k + 1).drop("copy").withColumn("step", _length_step(F.col("vector"))))
    chosen = members.orderBy(F.xxhash64("id"), "id").limit(sample).toPandas()
    asked = usable_vectors(queries, id_col, vector_col)
    if chosen.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    asked = materialize(asked.where(F.size("vector") == len(chosen["vector"][0])))
    steps = {r["step"]: r["count"] for r in members.groupBy("step").count().collect()}
    lowest = length_bands(steps)
    sizes = np.zeros(len(lowest), dtype=np.int64)
    for step, n in steps.items():
        sizes[np.searchsorted(lowest, step, side="right") - 1] += n
    large = [b for b, n in enumerate(sizes.tolist()) if n > min(ranges * k, chunk)]
    band = F.lit(-1) + sum((F.col("step") >= low).cast("int") for low in lowest)
    members = members.withColumn("band", band)
    in_band = np.searchsorted(lowest, chosen["step"].to_numpy(), side="right") - 1
    index = spark.sparkContext.broadcast(Curves(np.stack(chosen["vector"].to_numpy()), in_band, len(lowest), curves, ranges))

    @F.pandas_udf("array<int>")
    def place(rows: pd.Series, bands: pd.Series) -> pd.Series:
        return pd.Series(list(index.value.ranges(np.stack(rows.to_numpy()), bands.to_numpy())) if len(rows) else [], dtype=object)

    def on_curves(rows: DataFrame, query: bool) -> DataFrame:
        """Rows in each key range that they are compared in."""
        at = rows.select("id", "vector", "band", F.posexplode(place("vector", "band")).alias("curve", "range"))
        return at.withColumn("range", F.explode(F.array(F.col("range") - 1, F.col("range"), F.col("range") + 1))) if query else at

    def everywhere(rows: DataFrame) -> DataFrame:
        return rows.select("id", "vector", F.lit(-1).alias("band"), F.lit(-1).alias("curve"), F.lit(0).alias("range"))

    def dealt(at: DataFrame, query: bool, parts: int, query_parts: int) -> DataFrame:
        own, other = (query_parts, parts) if query else (parts, query_parts)
        mine, theirs = F.pmod(F.xxhash64("id"), F.lit(own)), F.explode(F.sequence(F.lit(0), F.lit(other - 1)))
        at = at.withColumn("mine", mine.cast("int")).withColumn("theirs", theirs)
        return at.select("band", "curve", "range", *[F.col(c).alias(n) for c, n in zip(("theirs", "mine") if query else ("mine", "theirs"), ("part", "query_part"))],
                         "id", "vector", F.lit(query).alias("query"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        q, m = rows[rows["query"]].sort_values("id"), rows[~rows["query"]].sort_values("id")
        if q.empty or m.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, x = m["id"].to_numpy(), np.stack(m["vector"].to_numpy())
        found = []
        most, longest = min(len(ids), 2 * k + 2), np.linalg.norm(x, axis=1).max()
        for a in range(0, len(q), 256):
            own, y = q["id"].to_numpy()[a:a + 256], np.stack(q["vector"].to_numpy()[a:a + 256])
            rough = y @ x.T
            rough[own[:, None] == ids] = -np.inf
            best = np.argpartition(-rough, most - 1, axis=1)[:, :most]
            # Where more vectors than that tie with the k-th, those of the smallest ids are taken.
            kth = -np.sort(-np.take_along_axis(rough, best, 1), axis=1)[:, min(k, most) - 1]
            least = kth - 1e-12 * np.linalg.norm(y, axis=1) * longest
            for i in np.flatnonzero((rough >= least[:, None]).sum(axis=1) > most):
                tied = np.flatnonzero(rough[i] >= least[i])
                best[i] = tied[np.lexsort((ids[tied], -(x[tied] * y[i]).sum(axis=1)))[:most]]
            # The same sum for the same vectors everywhere, so that ties are ties.
            exact = np.stack([(x[b] * v).sum(axis=1) for b, v in zip(best, y)])
            exact[np.take_along_axis(rough, best, 1) == -np.inf] = -np.inf
            order = np.lexsort((ids[best], -exact), axis=1)[:, :k]
            score = np.take_along_axis(exact, order, 1)
            near = np.take_along_axis(ids[best], order, 1)
            real = score > -np.inf
            found.append((np.repeat(own, real.sum(axis=1)), near[real], score[real]))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    def compared(rows: DataFrame, others: DataFrame, parts: int, query_parts: int) -> DataFrame:
        return (dealt(rows, False, parts, query_parts).union(dealt(others, True, parts, query_parts))
                .groupBy("band", "curve", "range", "part", "query_part").applyInPandas(compare, result))

    def blocks(n: int, size: int) -> int:
        return max(1, -(-n // size))

    def ranked(pairs: DataFrame) -> DataFrame:
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
                .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
                .select("query_id", "rank", "vec_id", "score"))

    n, queries_n = int(sizes.sum()), asked.count()
    if not large:
        return ranked(compared(everywhere(members), everywhere(asked), blocks(n, chunk), blocks(queries_n, chunk)))
    in_large = F.col("band").isin(large)
    searched = asked.withColumn("band", F.explode(F.array(*[F.lit(b) for b in large])))
    pairs = compared(on_curves(members.where(in_large), False), on_curves(searched, True), blocks(n, ranges * chunk), blocks(3 * queries_n, ranges * chunk))
    if len(large) < len(lowest):
        few = members.where(~in_large)
        pairs = pairs.union(compared(everywhere(few), everywhere(asked), blocks(n - int(sizes[large].sum()), chunk), blocks(queries_n, chunk)))
    found = materialize(ranked(pairs))
    short = materialize(asked.join(found.where(F.col("rank") == k).select(F.col("query_id").alias("id")), "id", "left_anti"))
    short_n = short.count()
    if not short_n:
        return found
    rest = ranked(compared(everywhere(members), everywhere(short), blocks(n, chunk), blocks(short_n, chunk)))
    return found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").union(rest)
