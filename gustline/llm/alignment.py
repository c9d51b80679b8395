"""Aligning the tokens of two vocabularies over a corpus.

A byte-level BPE vocabulary (A) and a piece vocabulary with byte fallback (B) cut the
same text at different places. Where tokens of both end together, the last two are
linked; how often two ids are linked in the corpus tells which belong together.

Counting works outside memory: tasks write records of pairs and documents as
compressed runs, sorted by the id of B, then of A, and parted by the id of B. A heap merges
the runs of a part and counts each pair; as all pairs of an id of B come one after
another, so does its highest count. Then every run is read once more, and each document gets
what its pairs contribute.
"""

from __future__ import annotations

import hashlib
import os
import re
from functools import lru_cache
from heapq import merge
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gustline.llm.bpe import byte_letters, vocabulary_source
from gustline.workspace import materialize, run_folder

#: Before a space after anything but white space, tokens of both vocabularies always end.
WORD = re.compile(r"(?<=\S)(?= )")
PAIR = np.dtype([("pair", "<i8"), ("n", "<i8")])
COUNTED = np.dtype([("pair", "<i8"), ("n", "<i8"), ("best", "<i8")])
#: Words that end a chunk, for which records are sorted in memory, and words cut at a time.
CHUNK, AT_ONCE = 1_000_000, 200_000
#: Bytes of compressed counts up to which every task gets them all.
LITTLE = 64 << 20


def words_of(text: str, most: int = 1 << 20):
    """Words of a text with the space before each, in lists of bounded size. A space is put before the text."""
    text, start = " " + text, 0
    while start < len(text):
        cut = WORD.search(text, start + most)
        end = cut.start() if cut else len(text)
        yield WORD.split(text[start:end])
        start = end


class Aligner:
    """Aligned tokens of words, each found once and remembered by number."""

    def __init__(self, byte_level: str, pieces: bytes, remembered: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._a = Tokenizer.from_str(byte_level)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=pieces)
        letters = {c: b for b, c in enumerate(byte_letters())}
        vocabulary = self._a.get_vocab(with_added_tokens=False)
        self._bytes_a = {i: bytes(letters[c] for c in s) for s, i in vocabulary.items() if letters.keys() >= set(s)}
        b = self._b
        names = [b.id_to_piece(i) for i in range(b.get_piece_size())]
        self._bytes_b = {i: bytes([int(s[3:5], 16)]) if b.is_byte(i) else s.replace("▁", " ").encode() for i, s in enumerate(names)}
        self._space = b.piece_to_id("▁")
        most = 1 + max(*self._bytes_a, *self._bytes_b)
        self._sizes_a, self._sizes_b = (np.array([len(of.get(i, b"")) for i in range(most)]) for of in (self._bytes_a, self._bytes_b))
        #: Each id as text: within a side of a group, at the end of the side of A, and at the end of the group.
        self._texts = [b"%d%s" % (i, mark) for i in range(most) for mark in (b",", b"|", b";")]
        self._text_sizes = np.array(list(map(len, self._texts)))
        self._most = remembered
        self.forget()

    def forget(self):
        self.numbers: dict[str, int] = {}
        self.groups: list[bytes] = []
        #: For each word: tokens of A and of B and links; -1 tokens: it doesn't come back whole.
        self.counts = np.zeros((0, 3), np.int64)
        self.pairs = np.zeros(0, np.int64)

    def full(self) -> bool:
        return len(self.groups) > self._most

    def read(self, texts):
        """Learn the words of texts, many at a time."""
        new: set[str] = set()
        for text in texts:
            for words in words_of(text):
                new.update(words)
                if len(new) > AT_ONCE:
                    self.learn(new)
                    new = set()
        self.learn(new)

    def learn(self, words: set[str]):
        """Encode and align words not met before."""
        new = [w for w in words if w not in self.numbers]
        if not new:
            return
        self.numbers.update(zip(new, range(len(self.groups), len(self.groups) + len(new))))
        a = [e.ids for e in self._a.encode_batch_fast(new, add_special_tokens=False)]
        # The vocabulary of pieces puts a space before what it encodes, but not before nothing.
        b = [ids or [self._space] for ids in self._b.encode([w[1:] for w in new], num_threads=1)]
        whole = np.array([self._same(w, x, y) for w, x, y in zip(new, a, b)])
        a, b = ([ids if ok else [] for ids, ok in zip(side, whole.tolist())] for side in (a, b))
        groups, pairs, links = self._align(a, b)
        self.groups += groups
        self.pairs = np.concatenate([self.pairs, pairs])
        counts = np.array([[len(x), len(y), 0] for x, y in zip(a, b)], np.int64)
        counts[:, 2] = links
        counts[~whole] = [-1, 0, 0]
        self.counts = np.concatenate([self.counts, counts])

    def _same(self, word: str, a: list[int], b: list[int]) -> bool:
        text = word.encode("utf-8", "replace")
        return b"".join(map(self._bytes_a.get, a)) == text == b"".join(map(self._bytes_b.get, b))

    def _align(self, a: list[list[int]], b: list[list[int]]):
        """Groups of each word as text, all links as pairs of ids, and the number of links of each word.

        Both sides of a word have the same bytes, so all words are aligned at once, as one long text.
        """
        ids_a, ids_b = (np.fromiter(chain.from_iterable(side), np.int64) for side in (a, b))
        ends_a, ends_b = np.cumsum(self._sizes_a[ids_a]), np.cumsum(self._sizes_b[ids_b])
        _, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        until_a, until_b = (np.cumsum([0, *map(len, side)]) for side in (a, b))
        links = np.diff(np.searchsorted(last_a, until_a))
        # Each group's tokens of A stand before its tokens of B.
        before_b = np.concatenate([[0], last_b + 1])
        place_a, place_b = np.arange(len(ids_a)), np.arange(len(ids_b))
        texts = np.empty(len(ids_a) + len(ids_b), np.int64)
        texts[place_a + before_b[np.searchsorted(last_a, place_a)]] = 3 * ids_a + np.isin(place_a, last_a)
        texts[place_b + last_a[np.searchsorted(last_b, place_b)] + 1] = 3 * ids_b + 2 * np.isin(place_b, last_b)
        text = b"".join(map(self._texts.__getitem__, texts.tolist()))
        cuts = np.concatenate([[0], np.cumsum(self._text_sizes[texts])])[until_a + until_b].tolist()
        groups = [text[start:max(start, end - 1)] for start, end in zip(cuts, cuts[1:])]
        return groups, ids_b[last_b] << 32 | ids_a[last_a], links


@lru_cache(maxsize=1)
def _loaded(byte_level: str, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of several spans, one after another."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


class Chunk:
    """Documents of a task whose records are sorted together."""

    def __init__(self, aligner: Aligner):
        self._aligner = aligner
        #: Id, tokens of A and of B, links and the groups' digest.
        self.documents: list[tuple] = []
        self._words: list[np.ndarray] = []
        self.size = 0

    def add(self, doc_id, text: str):
        """Add a document whose words were learnt."""
        known = self._aligner
        parts = [np.fromiter(map(known.numbers.__getitem__, words), np.int64, len(words)) for words in words_of(text)]
        words = np.concatenate(parts) if text else np.zeros(0, np.int64)
        counts = known.counts[words]
        if (counts[:, 0] < 0).any():
            words, counts = words[:0], counts[:0]
        digest = hashlib.sha256()
        for start in range(0, len(words), AT_ONCE):
            digest.update(b";" * (start > 0) + b";".join([known.groups[w] for w in words[start:start + AT_ONCE].tolist()]))
        n_a, n_b, links = counts.sum(axis=0).tolist()
        self.documents.append((doc_id, n_a, n_b, links, digest.hexdigest() if n_a else ""))
        self._words.append(words)
        self.size += len(words)

    def runs(self, parts: int):
        """For each part: its number and, compressed, its pairs with their counts here, how
        many documents hold each pair, and those documents with the pair's count in each."""
        known = self._aligner
        if not self.size:
            return
        words = np.concatenate(self._words)
        lengths = known.counts[words, 2]
        ends = np.cumsum(known.counts[:, 2])
        pairs = known.pairs[_spans((ends - known.counts[:, 2])[words], lengths)]
        documents = np.repeat(np.repeat(np.arange(len(self._words)), [len(w) for w in self._words]), lengths)
        different, number = np.unique(pairs, return_inverse=True)
        records, times = np.unique(number * len(self._words) + documents, return_counts=True)
        pairs, documents = different[records // len(self._words)], records % len(self._words)
        part_of = (pairs >> 32) % parts
        for part in np.unique(part_of).tolist():
            mine = part_of == part
            keys, first, holding = np.unique(pairs[mine], return_index=True, return_counts=True)
            run = np.empty(len(keys), PAIR)
            run["pair"], run["n"] = keys, np.add.reduceat(times[mine], first)
            yield part, *(zstandard.compress(a.tobytes()) for a in (run, *(c.astype(np.uint32) for c in (holding, documents[mine], times[mine]))))


def read_run(run: bytes, kind: np.dtype, at_once: int = 1024):
    """Records of a compressed run, a few at a time."""
    with zstandard.ZstdDecompressor().stream_reader(run) as reader:
        while block := reader.read(at_once * kind.itemsize):
            yield from np.frombuffer(block, kind).tolist()


def merged(runs: list[bytes]):
    """Pairs of several sorted runs in order, each once with its whole count."""
    for pair, records in groupby(merge(*[read_run(r, PAIR) for r in runs]), itemgetter(0)):
        yield pair, sum(n for _, n in records)


def with_best(pairs):
    """Counted pairs with the highest count of their id of B."""
    for _, same in groupby(pairs, lambda p: p[0] >> 32):
        same = list(same)
        best = max(n for _, n in same)
        yield from ((pair, n, best) for pair, n in same)


def _written(records, kind: np.dtype, at_once: int = 8192) -> bytes:
    """Records as a compressed run."""
    press, out, block = zstandard.ZstdCompressor().compressobj(), [], []
    for record in records:
        block.append(record)
        if len(block) == at_once:
            out.append(press.compress(np.array(block, kind).tobytes()))
            block = []
    return b"".join([*out, press.compress(np.array(block, kind).tobytes()), press.flush()])


def count_pairs(runs: DataFrame, fan_in: int = 256) -> DataFrame:
    """Merge the runs of each ``part`` into one: its pairs, their counts and the highest
    count of their id of B. About ``fan_in`` runs at most meet in a task."""
    def merge_runs(last: bool):
        def merge_group(key, group: pd.DataFrame) -> pd.DataFrame:
            pairs = merged(group["run"].tolist())
            run = _written(with_best(pairs), COUNTED) if last else _written(pairs, PAIR)
            return pd.DataFrame({"part": [key[0]], "chunk": [key[1]], "run": [run]})
        return merge_group

    while True:
        most = runs.groupBy("part").count().agg(F.max("count")).first()[0] or 0
        groups = -(-most // fan_in) or 1
        grouped = runs.withColumn("chunk", F.pmod(F.xxhash64("chunk"), F.lit(groups))).groupBy("part", "chunk")
        runs = materialize(grouped.applyInPandas(merge_runs(groups == 1), "part int, chunk long, run binary"))
        if groups == 1:
            return runs.select("part", F.col("run").alias("counts"))


def _contributions(batches):
    """For each run and document in it: links with the highest count of their id of B, and the sum of counts."""
    for batch in batches:
        for chunk, holding, documents, times, run, counts in zip(*(c.to_pylist() for c in batch.columns)):
            pairs = np.frombuffer(zstandard.decompress(run), PAIR)["pair"]
            known = np.frombuffer(zstandard.ZstdDecompressor().decompressobj().decompress(counts), COUNTED)
            holding, documents, times = (np.frombuffer(zstandard.decompress(c), np.uint32).astype(np.int64) for c in (holding, documents, times))
            found = np.repeat(known[np.searchsorted(known["pair"], pairs)], holding)
            order = np.argsort(documents, kind="stable")
            held, first = np.unique(documents[order], return_index=True)
            best = np.add.reduceat((times * (found["n"] == found["best"]))[order], first)
            total = np.add.reduceat((times * found["n"])[order], first)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(held), chunk)), *map(pa.array, (held, best, total))],
                                             names=["chunk", "place", "n_best", "count_sum"])


def align_documents(docs: DataFrame, byte_level: str, pieces: str, parts: int = 16, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Align the tokens of whole texts by two vocabulary files, and rate the links.

    Returns for each document: ``doc_id``, its tokens ``n_a`` and ``n_b``, groups of tokens between common
    ends (``n_groups``) and links (``n_links``), ``n_best`` (links whose pair of ids is linked as often in the corpus as
    any with the same id of B), ``count_sum`` (how often the links' pairs are linked in the corpus, summed) and
    ``groups_sha256`` (of the groups' ids as text). A text that is null or empty, or that a vocabulary doesn't
    give back byte for byte, has no tokens: zeros and an empty string. Each row gives one row, so ids may be null or
    repeat; an empty table gives no rows.
    """
    spark = docs.sparkSession
    with open(pieces, "rb") as f:
        sources = spark.sparkContext.broadcast((vocabulary_source(byte_level), f.read()))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    about_documents = f"doc_id {kind}, place long, n_a long, n_b long, n_links long, groups_sha256 string"
    schema = f"chunk long, {about_documents}, part int, run binary, holding binary, documents binary, times binary"
    names = [c.split()[0] for c in schema.split(", ")]

    def align(batches):
        aligner = _loaded(*sources.value)
        number, chunk = TaskContext.get().partitionId() << 32, Chunk(aligner)

        def closed():
            about = pd.DataFrame(chunk.documents, columns=["doc_id", "n_a", "n_b", "n_links", "groups_sha256"])
            runs = pd.DataFrame(chunk.runs(parts), columns=["part", "run", "holding", "documents", "times"])
            for part in (about.assign(place=range(len(about))), runs):
                full = part.assign(chunk=number).reindex(columns=names).astype(object)
                yield full.where(full.notna(), None)

        for batch in batches:
            ids = batch["doc_id"].astype(object)
            aligner.read(batch["text"])
            for doc_id, text in zip(ids.where(ids.notna(), None), batch["text"]):
                chunk.add(doc_id, text)
                if chunk.size >= CHUNK:
                    yield from closed()
                    number, chunk = number + 1, Chunk(aligner)
            if aligner.full():
                # Numbers of words end here, so the chunk that uses them does too.
                yield from closed()
                aligner.forget()
                number, chunk = number + 1, Chunk(aligner)
        yield from closed()

    path = f"{run_folder(spark, 'alignment')}/runs"
    rows.mapInPandas(align, schema).write.parquet(path)
    written = spark.read.parquet(path)
    runs = written.where("part is not null")
    counts = count_pairs(runs.select("part", "chunk", "run"))
    size = counts.agg(F.sum(F.octet_length("counts"))).first()[0] or 0
    counts = F.broadcast(counts) if size < LITTLE else counts
    # Each run comes with the counts of its part; Spark bounds the bytes handed over at once.
    met = runs.join(counts, "part").select("chunk", "holding", "documents", "times", "run", "counts")
    found = met.mapInArrow(_contributions, "chunk long, place long, n_best long, count_sum long")
    found = found.groupBy("chunk", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return written.where("part is null").join(found, ["chunk", "place"], "left").select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")], "groups_sha256")
