"""Packing tokenised documents into windows of a fixed length.

Bounded-space online packing: each partition keeps a fixed number of windows
open. A document (or what is left of it after whole windows) goes to the window
it fits best; when it fits none, the fullest is topped up with its beginning and
closed. What stays open at a partition's end is packed again with that of other
partitions, until one task is left, so padding doesn't grow with their number.
"""

from __future__ import annotations

import json
import re
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer, pre_tokenizers

from gustline.llm.bpe import vocabulary_source
from gustline.workspace import materialize


#: Rules by which a vocabulary composes letters, ignores case and cuts texts into pieces.
NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Latin, Cyrillic and Chinese characters for which Python's lower() and ``COMMON_PIECES`` do the same.
COMMON = r"\t\n\r -~¡-¬®-įı-ňŊ-ſЀ-џ‐-‧€一-龥"
LOWER, NUMBERS = "a-zªµºß-öø-ſа-џ一-龥", "0-9²³¹¼-¾"
UNCOMMON = re.compile(f"[^{COMMON}]")
COMMON_PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LOWER}]+|[{NUMBERS}]|[^\\s{LOWER}{NUMBERS}]+")


def _cuts_by_rule(config: dict) -> bool:
    """Whether a vocabulary has these rules, and marks the last id of each piece."""
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    return ((config["normalizer"] or {}).get("normalizers") == NORMALIZERS and [s["type"] for s in steps] == ["Split", "ByteLevel"]
            and steps[0] == {"type": "Split", "pattern": {"Regex": PIECES}, "behavior": "Removed", "invert": True}
            and not steps[1]["add_prefix_space"] and not steps[1]["use_regex"] and config["model"].get("end_of_word_suffix") == "</w>")


class WordEncoder:
    """Ids of whole texts by a vocabulary that never joins words across spaces
    or line ends, so that each word is encoded once and remembered.

    If the vocabulary also cuts words by the rules above, texts of common characters are
    cut here and their pieces remembered: there are far fewer than words, as these
    differ in case and punctuation too, and they only need the vocabulary's merges."""

    def __init__(self, source: str, remembered: int = 1_000_000):
        self._tokenizer = Tokenizer.from_str(source)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added = {t.content: i for i, t in self._tokenizer.get_added_tokens_decoder().items()}
        self._mark_id, self._mark = max((i, s) for s, i in added.items())
        self._known: dict[str, bytes] = {}
        self._pieces: dict[str, bytes] = {}
        self._remembered = remembered
        self._special = list(added)
        self._merges = None
        if _cuts_by_rule(json.loads(source)):
            self._merges = Tokenizer(self._tokenizer.model)
            self._merges.pre_tokenizer = pre_tokenizers.Sequence(
                [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
            vocabulary = self._tokenizer.get_vocab()
            self._last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
            self._last[[i for s, i in vocabulary.items() if s.endswith("</w>")]] = True

    def encode(self, text: str) -> bytes:
        if self._merges and (text.isascii() or not UNCOMMON.search(text)) and not any(s in text for s in self._special):
            return self._by_pieces(text)
        words = text.replace("\n", " ").split(" ")
        known = self._known
        if len(known) > self._remembered:
            known.clear()
        if new := set(words).difference(known):
            odd = {w for w in new if self._mark in w}
            new = list(new - odd)
            # One call for all new words: the mark between them has an id of its own.
            ids = np.array(self._tokenizer.encode(self._mark.join(new), add_special_tokens=False).ids, dtype="<u4")
            cuts = [-1, *np.flatnonzero(ids == self._mark_id).tolist(), len(ids)]
            raw = ids.tobytes()
            known.update((w, raw[4 * a + 4:4 * b]) for w, a, b in zip(new, cuts, cuts[1:]))
            for w in odd:
                known[w] = np.array(self._tokenizer.encode(w, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return b"".join([known[w] for w in words])

    def _by_pieces(self, text: str) -> bytes:
        pieces, known = COMMON_PIECES.findall(text.lower()), self._pieces
        if len(known) > self._remembered:
            known.clear()
        if new := [p for p in set(pieces) if p not in known]:
            ids = np.array(self._merges.encode(" ".join(new), add_special_tokens=False).ids, dtype="<u4")
            cuts = [0, *(4 * np.flatnonzero(self._last[ids]) + 4).tolist()]
            raw = ids.tobytes()
            known.update((p, raw[a:b]) for p, a, b in zip(new, cuts, cuts[1:]))
        return b"".join([known[p] for p in pieces])


@lru_cache(maxsize=2)
def _loaded(source: str) -> WordEncoder:
    return WordEncoder(source)


class Packer:
    """Open windows of one task. A piece is (doc_id, start, ids, doc_tokens)."""

    def __init__(self, length: int, open_windows: int):
        self.length, self.most = length, open_windows
        self.open: list[tuple[int, list]] = []  # free tokens, pieces

    def add(self, piece):
        """Place a piece; yields the windows that this closes."""
        doc, start, ids, total = piece
        while len(ids) >= 4 * self.length:
            yield [(doc, start, ids[:4 * self.length], total)]
            start, ids = start + self.length, ids[4 * self.length:]
        while ids:
            n = len(ids) // 4
            fits = [i for i, (free, _) in enumerate(self.open) if free >= n]
            if fits:
                i = min(fits, key=lambda i: self.open[i][0])
            elif len(self.open) < self.most:
                self.open.append((self.length, []))
                i = len(self.open) - 1
            else:
                i = min(range(len(self.open)), key=lambda i: self.open[i][0])
            free, pieces = self.open[i]
            taken = min(free, n)
            pieces.append((doc, start, ids[:4 * taken], total))
            start, ids = start + taken, ids[4 * taken:]
            if taken == free:
                yield pieces
                del self.open[i]
            else:
                self.open[i] = (free - taken, pieces)


def pack_documents(docs: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 1, open_windows: int = 16,
                   keep_ids: bool = True, fan_in: int = 64, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise whole texts with the vocabulary file and pack them into sequences.

    Each document is followed by ``end_id``. Returns a row for each piece:
    ``doc_id``, ``start`` (its document's tokens before it), ``length``,
    ``ids_crc32`` (of little-endian unsigned 32-bit ids), ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence and, with ``keep_ids``, ``ids``.
    Every token is in one piece, and only the last sequence of all is not full.
    A null text counts as empty and is its end id alone; ids may be null or
    repeat; an empty table gives no rows.
    """
    source = docs.sparkSession.sparkContext.broadcast(vocabulary_source(vocabulary))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
              "sequence_id long, offset long, task long, ids binary")
    end = int(end_id).to_bytes(4, "little")

    def frame(windows, first: int, task: int, closed: bool) -> pd.DataFrame:
        """Rows of closed windows, or of those to be packed again (no sequence yet)."""
        out = []
        for k, pieces in enumerate(windows):
            at = 0
            for doc, start, ids, total in pieces:
                out.append((doc, start, len(ids) // 4, zlib.crc32(ids), total, first + k if closed else None, at, task,
                            ids if keep_ids or not closed else None))
                at += len(ids) // 4
        table = pd.DataFrame(out, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "task", "ids"])
        return table.astype({"sequence_id": "Int64"})

    def first_pass(batches):
        encoder, packer = _loaded(source.value), Packer(length, open_windows)
        task = TaskContext.get().partitionId()
        count = task << 36
        for batch in batches:
            closed = []
            for doc, text in zip(batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None), batch["text"]):
                ids = encoder.encode(text) + end
                closed += packer.add((doc, 0, ids, len(ids) // 4))
            yield frame(closed, count, task, True)
            count += len(closed)
        yield frame([p for _, p in packer.open], 0, task, False)

    def next_pass(level: int, last: bool):
        def pack(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
            packer, closed = Packer(length, 1 if last else open_windows), []
            part = part.sort_values(["task", "doc_id", "start", "ids_crc32"])
            for doc, start, ids, total in zip(part["doc_id"].astype(object).where(part["doc_id"].notna(), None), part["start"], part["ids"], part["doc_tokens"]):
                closed += packer.add((doc, start, ids, total))
            task, rest = int(key[0]), [p for _, p in packer.open]
            first = (level << 60) | (task << 36)
            if last:
                return frame(closed + rest, first, task, True)
            return pd.concat([frame(closed, first, task, True), frame(rest, 0, task, False)])
        return pack

    packed = materialize(rows.mapInPandas(first_pass, schema))
    done, level = packed.where(F.col("sequence_id").isNotNull()), 1
    while True:
        rest = packed.where(F.col("sequence_id").isNull()).withColumn("task", F.floor(F.col("task") / fan_in))
        last = (rest.agg(F.max("task")).first()[0] or 0) == 0
        packed = materialize(rest.groupBy("task").applyInPandas(next_pass(level, last), schema))
        done, level = done.union(packed.where(F.col("sequence_id").isNotNull())), level + 1
        if last:
            break
    done = done.drop("task")
    return done.withColumn("ids", F.col("ids")) if keep_ids else done.drop("ids")
