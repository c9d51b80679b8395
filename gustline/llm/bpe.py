"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into pieces by the vocabulary's split pattern. Within a piece the
symbols form a doubly linked list; a priority queue holds the merge rank of each
neighbouring pair, and entries whose symbols have changed since are skipped.
Decoding concatenates the byte strings of the ids. Pieces repeat a lot, so each
worker remembers what it has encoded.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, functions as F

SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


#: White space before a space.
SPACED = regex.compile(r"\p{White_Space} ")


class Remembered(dict):
    """Values by key, each made when first asked for."""

    def __init__(self, make):
        self._make = make

    def __missing__(self, key):
        value = self[key] = self._make(key)
        return value


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable
    Latin-1 characters for themselves, the others from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class ByteBPE:
    """A vocabulary in the JSON form of the tokenizers library."""

    def __init__(self, source: str, remembered: int = 700_000):
        config = json.loads(source)
        vocabulary, merges = config["model"]["vocab"], config["model"]["merges"]
        letters = byte_letters()
        values = {c: b for b, c in enumerate(letters)}
        self.strings = {i: bytes(values[c] for c in s) for s, i in vocabulary.items()}
        self.bytes = [vocabulary[c] for c in letters]
        #: Rank of each pair of neighbours (by both ids in one number), and the id that each rank merges to.
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, pair in enumerate(merges):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[vocabulary[a] << 20 | vocabulary[b]] = rank
            self.merged.append(vocabulary[a + b])
        self.special = {t["content"]: t["id"] for t in config.get("added_tokens", [])}
        self.strings.update({i: s.encode() for s, i in self.special.items()})
        self._between = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self._pieces = Remembered(lambda p: array("I", self.merge(p.encode("utf-8", "replace"))).tobytes())
        self._words = Remembered(lambda w: b"".join([self._pieces[p] for p in SPLIT.findall(" " + w)]))
        self._most = remembered

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece."""
        letters, rank_of, merged_to = self.bytes, self.ranks.get, self.merged
        ids = [letters[b] for b in piece]
        end = len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        # Rank of the pair that starts at each symbol; -1: none, or the symbol is gone.
        ranks = [rank_of(a << 20 | b, -1) for a, b in zip(ids, ids[1:])]
        # An entry is a rank and a place, in one number.
        shift = end.bit_length()
        place = (1 << shift) - 1
        queue = [rank << shift | i for i, rank in enumerate(ranks) if rank >= 0]
        ranks.append(-1)
        heapify(queue)
        while queue:
            entry = heappop(queue)
            i = entry & place
            rank = entry >> shift
            if ranks[i] != rank:
                continue  # stale
            j = after[i]
            ids[i] = merged = merged_to[rank]
            ids[j] = ranks[j] = ranks[i] = -1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                ranks[i] = rank = rank_of(merged << 20 | ids[k], -1)
                if rank >= 0:
                    heappush(queue, rank << shift | i)
            if i and (h := before[i]) >= 0:
                ranks[h] = rank = rank_of(ids[h] << 20 | merged, -1)
                if rank >= 0:
                    heappush(queue, rank << shift | h)
        return [i for i in ids if i >= 0]

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as little-endian unsigned 32-bit integers."""
        if self._between and any(s in text for s in self.special):
            parts = self._between.split(text)
            return b"".join(self.special[p].to_bytes(4, "little") if p in self.special else self._plain(p) for p in parts if p)
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        if len(self._pieces) > self._most:
            self._pieces.clear()
        if len(self._words) > self._most:
            self._words.clear()
        if SPACED.search(text):
            return b"".join(map(self._pieces.__getitem__, SPLIT.findall(text)))
        # A space after anything but white space always starts a piece, so words can be looked up whole.
        first, *words = text.split(" ")
        words = [self._words[w] for w in words]
        return b"".join([*map(self._pieces.__getitem__, SPLIT.findall(first)), *words])

    def decode(self, ids: bytes) -> str:
        """Text of little-endian ids; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _loaded(source: str) -> ByteBPE:
    return ByteBPE(source)


def vocabulary_source(path: str) -> str:
    """Read a vocabulary file here, so that tasks get its text and need no file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                     ids: bool = True, digests: bool = False) -> DataFrame:
    """Encode and decode every whole text with the vocabulary file at ``vocabulary``.

    Returns ``doc_id`` and ``n_tokens``; with ``ids`` also the token ids and the
    decoded text; with ``digests`` the SHA-256 of the ids (little-endian unsigned
    32-bit) and of the decoded text. A null text counts as empty; each row gives
    one row, so ids may be null or repeat.
    """
    source = docs.sparkSession.sparkContext.broadcast(vocabulary_source(vocabulary))

    def encode(batches):
        model = _loaded(source.value)
        for batch in batches:
            coded = [model.encode(t) for t in batch["text"]]
            decoded = [model.decode(c) for c in coded]
            out = {"doc_id": batch["doc_id"], "n_tokens": [len(c) // 4 for c in coded]}
            if ids:
                out |= {"ids": [np.frombuffer(c, "<i4") for c in coded], "decoded": decoded}
            if digests:
                out |= {"ids_sha256": [hashlib.sha256(c).hexdigest() for c in coded],
                        "decoded_sha256": [hashlib.sha256(t.encode("utf-8", "replace")).hexdigest() for t in decoded]}
            yield pd.DataFrame(out)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long"
    schema += ", ids array<int>, decoded string" * ids + ", ids_sha256 string, decoded_sha256 string" * digests
    return rows.mapInPandas(encode, schema)
