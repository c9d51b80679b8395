"""Drawing documents that resemble a target collection.

Texts are compared by how often runs of one to three words fall into each of a
fixed number of buckets. Documents whose buckets are commoner in the target than
in the corpus weigh more, and a sample without replacement is drawn by weight
(a Gumbel variate, made from the id, is added and the highest sums win).

A bucket is the CRC-32 of a run's bytes, modulo the number of buckets. Few words
make up most of a corpus, so every task gets the CRC states of the frequent words
and of pairs of the most frequent ones; runs of such words only take a few table
lookups for many documents at once. A run that holds a rarer word takes the CRC
of its own bytes. Both ways give the same numbers, so totals are exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from gustline.workspace import materialize

#: What words are made of, digits and letters and all beyond ASCII; A to Z become a to z, the rest spaces.
LETTERS = bytes(b | 32 if chr(b).isupper() and b < 128 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Longest run counted, in words.
RUN = 3
#: Words looked up at a time.
AT_ONCE = 500_000
#: Words longer than this count as rare.
LONGEST = 60


def word_lists(text: bytes | None, most: int = 1 << 22) -> Iterator[tuple[int, list[bytes]]]:
    """The words of a text, in lists of about ``most`` bytes, so that a text of any
    length fits. Each list begins with the last words of the one before; the number
    of those comes with it."""
    clean, start, before = (text or b"").translate(LETTERS), 0, []
    while start < len(clean):
        end = clean.find(b" ", start + most)
        end = len(clean) if end < 0 else end
        words = before + clean[start:end].split()
        yield len(before), words
        start, before = end, words[1 - RUN:]


def batches_of_words(texts: Iterable[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """Words of many texts at a time: for each word its text's number, and the length
    of the longest run that may end with it (0: it was counted before)."""
    words, numbers, lengths, known = [], [], [], []

    def batch():
        place = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        longest = np.where(place >= np.repeat(known, lengths), np.minimum(place + 1, RUN), 0)
        return np.repeat(numbers, lengths), longest, words

    for number, text in enumerate(texts):
        for repeated, some in word_lists(text):
            words += some
            numbers.append(number)
            lengths.append(len(some))
            known.append(repeated)
            if len(words) >= AT_ONCE:
                yield batch()
                words, numbers, lengths, known = [], [], [], []
    if words:
        yield batch()


class Runs:
    """Buckets of runs of words, by the states of frequent words."""

    def __init__(self, frequent: list[bytes], buckets: int, paired: int = 1000):
        self.buckets = buckets
        self._ids = {w: i for i, w in enumerate(frequent)}
        self._alone = np.array([crc32(w) for w in frequent] + [0], dtype=np.uint32)
        self._spaced = np.array([crc32(b" " + w) for w in frequent] + [0], dtype=np.uint32)
        self._room = np.array([len(w) + 1 for w in frequent] + [0]) << 10
        #: What each of a state's four bytes becomes when that many bytes follow.
        longest = max(map(len, frequent), default=0) + 2
        self._shifted = np.array([crc32(bytes(n), b << 8 * k) ^ crc32(bytes(n)) for n in range(longest)
                                  for k in range(4) for b in range(256)], dtype=np.uint32)
        self._paired = min(paired, len(frequent))
        first = np.arange(self._paired)
        self._pairs = self._followed(np.repeat(self._alone[first], len(first)), np.tile(first, len(first)))

    def _followed(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """States after a space and one more word each."""
        table, at = self._shifted, self._room[words]
        out = self._spaced[words] ^ table[at + (states & 255)]
        for k in (1, 2, 3):
            out ^= table[at + (k << 8) + (states >> 8 * k & 255)]
        return out

    def ending_at(self, longest: np.ndarray, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For runs of one word, of two and so on: the places of their last words, and their buckets."""
        ids = np.fromiter(map(self._ids.get, words, [-1] * len(words)), np.int64, len(words))
        states, frequent = self._alone[ids], ids >= 0
        for length in range(1, RUN + 1):
            if length == 2:
                both = (ids[:-1] < self._paired) & (ids[1:] < self._paired) & frequent[:-1] & frequent[1:]
                known = self._pairs[(ids[:-1] * self._paired + ids[1:])[both]]
            if length > 1:
                states = self._followed(states[:-1], ids[length - 1:])
                frequent = frequent[:-1] & (ids[length - 1:] >= 0)
            if length == 2:
                states[both] = known
            ends = longest[length - 1:] >= length
            rare = np.flatnonzero(ends & ~frequent)
            states[rare] = [crc32(b" ".join(words[i:i + length])) for i in rare.tolist()]
            yield np.flatnonzero(ends) + length - 1, states[ends] % self.buckets


def _texts(docs: DataFrame, text_col: str, *more: Column) -> DataFrame:
    return docs.select(F.col(text_col).cast("string").cast("binary").alias("text"), *more)


def frequent_words(docs: DataFrame, most: int = 65_536, text_col: str = "text") -> list[bytes]:
    """The commonest words of all documents, commonest first.

    A task reports the words that make up at least one in ``2 * most`` of its own, and
    on the way forgets words that it has hardly seen, so neither its memory nor what it sends
    grows with its texts. A word missed for that reason costs time, not accuracy.
    """
    def count(batches):
        counts, total = Counter(), 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for repeated, words in word_lists(text):
                    counts.update(words[repeated:] if repeated else words)
                    total += len(words) - repeated
            if len(counts) > 16 * most:
                counts = Counter({w: n for w, n in counts.items() if n > total // (16 * most)})
        kept = [(w, n) for w, n in counts.items() if 2 * n * most >= total and len(w) <= LONGEST]
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.binary()), pa.array([n for _, n in kept], pa.int64())],
                                         names=["word", "n"])

    found = _texts(docs, text_col).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [bytes(r.word) for r in found.orderBy(F.desc("n"), "word").limit(most).collect()]


def bucket_totals(docs: DataFrame, frequent, buckets: int, text_col: str = "text") -> np.ndarray:
    """How many runs of words each bucket holds, over all documents. ``frequent`` is
    a broadcast list of words."""
    def count(batches):
        runs, totals = Runs(frequent.value, buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for _, longest, words in batches_of_words(batch.column(0).to_pylist()):
                for _, found in runs.ending_at(longest, words):
                    totals += np.bincount(found, minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(totals)], names=["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    for r in _texts(docs, text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[r.bucket] = r.n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much commoner each bucket is in the
    target than in the corpus, with one run added to every bucket."""
    s, t, n = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((b + 1) * (s + n) / ((a + 1) * (t + n)))) for a, b in zip(corpus.tolist(), target.tolist())])


def weigh(docs: DataFrame, frequent, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's number of words (``n_words``) and of runs (``n_features``), and the sum of its runs' gains (``weight``)."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weights(batches):
        gains = shared.value
        runs = Runs(frequent.value, len(gains))
        for batch in batches:
            sums = np.zeros((3, batch.num_rows), np.int64)
            for number, longest, words in batches_of_words(batch.column(0).to_pylist()):
                sums[0] += np.bincount(number[longest > 0], minlength=batch.num_rows)
                for ends, found in runs.ending_at(longest, words):
                    sums[1] += np.bincount(number[ends], minlength=batch.num_rows)
                    # Sums of whole numbers this small are exact in doubles.
                    sums[2] += np.bincount(number[ends], gains[found], batch.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(1), *map(pa.array, sums)], names=["doc_id", "n_words", "n_features", "weight"])

    rows = _texts(docs, text_col, F.col(id_col).alias("doc_id"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(weights, f"doc_id {kind}, n_words long, n_features long, weight long")


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """Rows with their ``place`` in an order, from 1. Each sorted partition counts its
    own rows; only the partitions' sizes are put in one order."""
    placed = materialize(rows.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()))
    part, within = F.shiftright("_at", 33), F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("n"))
    before = sizes.select("_part", (F.sum("n").over(Window.orderBy("_part")) - F.col("n")).alias("_before"))
    return (placed.withColumn("_part", part).join(before, "_part")
            .withColumn("place", F.col("_before") + within + 1).drop("_at", "_part", "_before"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, buckets: int = 10_000, least_words: int = 20,
             seed: int = 42, frequent: int = 65_536, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents of at least ``least_words`` words, preferring
    those that resemble the ``target`` texts (a table with the same text column).

    Returns every document's ``doc_id``, ``n_features``, ``weight``, ``score`` and
    ``rank`` (1 for the first drawn; null: not drawn). A null or empty text has no
    words. Rows with equal ids are documents of their own. A null id counts as an
    empty one in the random part. Ties go to the smaller id. An empty table gives no
    rows; with an empty target, common runs weigh less than rare ones.
    """
    words = docs.sparkSession.sparkContext.broadcast(frequent_words(docs, frequent, text_col))
    gains = bucket_gains(bucket_totals(docs, words, buckets, text_col), bucket_totals(target, words, buckets, text_col))
    weighed = weigh(docs, words, gains, id_col, text_col)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    part = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(part))))
    able = F.col("n_words") >= least_words
    ordered = numbered(scored, F.desc(able), F.desc("score"), F.asc("doc_id"))
    drawn = ordered.agg(F.count_if(able)).first()[0] * percent // 100
    return ordered.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
