"""Removal of lines that repeat earlier ones, exactly or nearly.

An exact set-similarity join. A line is the set of its word shingles, ordered by
how rare they are in the corpus. Two lines can only reach the wanted Jaccard
similarity if they share one of their rarest shingles (prefix filter), if that
one stands early enough in both (positional filter) and if the lines are of
similar length; pairs that pass are verified on the whole sets. A line goes if
an earlier one, by document id and place, is similar enough. Lines too short for
a shingle go if an earlier one has the same words.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from gustline.workspace import materialize

#: Shingles are counted in this many groups by hash; a line's order goes by its shingles' groups.
RARITY_GROUPS = 1 << 16
#: Bits of the filters that tell which texts may hold a line to verify.
FILTER_BITS = 1 << 22
#: Postings meet in buckets, chosen by a token's upper half; its lower half tells
#: tokens of one bucket apart. Tokens mistaken for each other only add a pair to verify.
POSTING = np.dtype([("token", "<u4"), ("line", "<i8"), ("size", "<u2"), ("place", "<u2")])


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


#: A random number for each value of each of a word's first bytes; a word's hash is
#: the sum of its own. Longer words are hashed by themselves.
BYTES = 128
NUMBERS = np.random.RandomState(1).randint(0, 1 << 64, BYTES * 256, dtype=np.uint64)


def _word_hashes(lines: list[str]) -> np.ndarray:
    """Hashes of the words of lines, which single spaces part."""
    if not lines:
        return np.empty(0, dtype=np.uint64)
    text = "\n".join(lines).encode()
    codes = np.frombuffer(text, dtype=np.uint8)
    ends = np.append(np.flatnonzero((codes == 32) | (codes == 10)), len(codes))
    starts = np.append(0, ends[:-1] + 1)
    # The space behind a word adds nothing to it.
    index = np.arange(len(codes), dtype=np.int32)
    index -= np.repeat(starts.astype(np.int32), np.diff(np.append(starts, len(codes))))
    np.minimum(index, BYTES - 1, out=index)
    index <<= 8
    index |= codes
    numbers = NUMBERS[index]
    numbers[ends[:-1]] = 0
    hashes = np.add.reduceat(numbers, starts)
    for i in np.flatnonzero(ends - starts > BYTES):
        hashes[i] = xxhash.xxh64_intdigest(text[starts[i]:ends[i]])
    return hashes


def shingled(texts: list[str], width: int) -> tuple[np.ndarray, ...]:
    """Lines that are not blank: the text and place of each, its hash, and for all
    their shingles together the line's number and the shingle's hash. Lines of
    fewer than ``width`` words have no shingle."""
    owner, place, counts, lines = [], [], [], []
    for i, text in enumerate(texts):
        for j, line in enumerate(text.split("\n")):
            own = line.split()
            if own:
                owner.append(i)
                place.append(j)
                counts.append(len(own))
                lines.append(" ".join(own))
    counts = np.array(counts, dtype=np.int64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, lines), dtype=np.uint64, count=len(lines))
    # Few lines at a time stay in the processor's cache.
    h = np.concatenate([_word_hashes(lines[i:i + 256]) for i in range(0, max(1, len(lines)), 256)])
    n = max(0, len(h) - width + 1)
    tokens = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        tokens = _mix(tokens + h[k:k + n])
    line = np.repeat(np.arange(len(counts)), counts)
    inside = line[:n] == line[width - 1:width - 1 + n]
    return (np.array(owner, dtype=np.int64), np.array(place, dtype=np.int32), hashes.view(np.int64), line[:n][inside], tokens[inside])


def _slices(batches, chars: int = 4_000_000):
    """Rows in order, about ``chars`` characters of text at a time (a longer text
    comes alone), since a text's words take many times its own memory."""
    for batch in batches:
        if len(batch):
            for _, some in batch.groupby(batch["text"].str.len().cumsum() // chars):
                yield some


def _by_rarity(line: np.ndarray, tokens: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, ...]:
    """Different tokens of each line, rarest first: line, token, place in the line, size of the line.

    ``rank`` orders the groups of tokens; one number holds all that is sorted by.
    """
    key = (line.astype(np.uint64) << np.uint64(42)) | (rank[tokens % np.uint64(len(rank))] << np.uint64(26)) | (tokens >> np.uint64(38))
    order = np.argsort(key)
    line, tokens = line[order], tokens[order]
    new = np.ones(len(line), dtype=bool)
    new[1:] = (line[1:] != line[:-1]) | (tokens[1:] != tokens[:-1])
    line, tokens = line[new], tokens[new]
    sizes = np.bincount(line) if len(line) else np.zeros(0, dtype=np.int64)
    place = np.arange(len(line)) - (np.cumsum(sizes) - sizes)[line]
    return line, tokens, place, sizes[line]


def _bits(keys: DataFrame) -> np.ndarray:
    """A filter of fixed size over a table's one column of longs."""
    on = keys.select(F.pmod(keys[0], F.lit(FILTER_BITS)).cast("int").alias("bit")).distinct()
    words = on.groupBy(F.floor(F.col("bit") / 32).cast("int").alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit") % 32)).alias("bits")).toPandas()
    out = np.zeros(FILTER_BITS // 32, dtype="<u4")
    out[words["word"].to_numpy(dtype=int)] = words["bits"].to_numpy(dtype="u8")
    return np.unpackbits(out.view(np.uint8), bitorder="little").astype(bool)


def _candidates(postings: np.ndarray, similarity: float, crowd: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of lines that share a posted token and pass the filters, and the
    lines that share one with ``crowd`` or more."""
    token = np.sort(postings["token"])
    shared = np.unique(token[1:][token[1:] == token[:-1]])
    at = np.minimum(np.searchsorted(shared, postings["token"]), max(0, len(shared) - 1))
    postings = np.unique(postings[shared[at] == postings["token"]] if len(shared) else postings[:0])
    token = postings["token"]
    starts = np.flatnonzero(np.concatenate((np.ones(min(1, len(token)), dtype=bool), token[1:] != token[:-1])))
    sizes = np.diff(np.append(starts, len(token)))
    crowded = np.repeat(sizes > crowd, sizes)
    rows = postings[np.repeat((sizes > 1) & (sizes <= crowd), sizes)]
    found = [np.empty((0, 2), dtype=np.int64)]
    for apart in range(1, crowd):
        a, b = rows[:-apart], rows[apart:]
        same = a["token"] == b["token"]
        if not same.any():
            break
        a, b = a[same], b[same]
        x, y = a["size"].astype(int), b["size"].astype(int)
        needed = similarity / (1 + similarity) * (x + y) - 1e-9
        rest = np.minimum(x - a["place"], y - b["place"])
        good = (rest >= needed) & (np.minimum(x, y) >= similarity * np.maximum(x, y) - 1e-9)
        found.append(np.column_stack([a["line"][good], b["line"][good]]))
    return np.unique(np.concatenate(found), axis=0), np.unique(postings["line"][crowded])


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The later line of each pair (a, b) whose sets are similar enough."""
    one, other = (sets.select(F.col("line").alias(c), F.col("tokens").alias(f"{c}_tokens"), F.col("at").alias(f"{c}_at")) for c in "ab")
    common = F.size(F.array_intersect("a_tokens", "b_tokens"))
    return (pairs.join(one, "a").join(other, "b")
            .where(common >= similarity * (F.size("a_tokens") + F.size("b_tokens") - common) - F.lit(1e-9))
            .select(F.when(F.col("a_at") > F.col("b_at"), F.col("a")).otherwise(F.col("b")).alias("line")).distinct())


def _from_crowds(sets: DataFrame, similarity: float) -> DataFrame:
    """Later lines among those that share a token with many others.

    Their tokens are ordered anew by how many of these lines hold them, which
    leaves in each prefix only what is rare even here. Each line is compared with
    the earliest that shares a token of its prefix; only those that this leaves
    are compared with all earlier ones.
    """
    tokens = sets.select("line", "at", F.size("tokens").alias("size"), F.explode("tokens").alias("token"))
    shared = materialize(tokens.groupBy("token").agg(F.count("*").alias("held_by")).where("held_by > 1"))
    # Tokens that no other line holds come first in the order, and need no row.
    rarest = Window.partitionBy("line").orderBy("held_by", "token")
    placed = (tokens.join(shared, "token")
              .withColumn("place", F.row_number().over(rarest) + F.col("size") - F.count("*").over(Window.partitionBy("line"))))
    members = materialize(placed.where(F.col("place") <= F.col("size") - F.ceil(F.lit(similarity) * F.col("size") - F.lit(1e-9)) + 1)
                          .select("token", "line", "at", "size", "place"))

    def fits(a: str, b: str) -> Column:
        """Similar length, and enough tokens from this shared one on."""
        size, place, other_size, other_place = (F.col(c) for c in (f"{a}size", f"{a}place", f"{b}size", f"{b}place"))
        return ((F.least(size, other_size) >= F.lit(similarity) * F.greatest(size, other_size) - F.lit(1e-9))
                & (F.least(size - place, other_size - other_place) + 1 >= F.lit(similarity / (1 + similarity)) * (size + other_size) - F.lit(1e-9)))

    first = materialize(members.groupBy("token").agg(F.min(F.struct("at", "line", "size", "place")).alias("first")))
    pairs = (members.join(first, "token").where((F.col("line") != F.col("first.line")) & fits("", "first."))
             .select(F.col("line").alias("a"), F.col("first.line").alias("b")).distinct())
    later = materialize(_verified(materialize(pairs), sets, similarity))
    left = members.join(later, "line", "left_anti").join(first, "token").where(F.col("first.line") != F.col("line"))
    left = materialize(left.select("token", *[F.col(c).alias(f"a_{c}") for c in ("line", "at", "size", "place")]))
    others = members.select("token", *[F.col(c).alias(f"b_{c}") for c in ("line", "at", "size", "place")])
    rest = (left.join(others, "token").where((F.col("b_at") < F.col("a_at")) & fits("a_", "b_"))
            .select(F.col("a_line").alias("a"), F.col("b_line").alias("b")).distinct())
    return later.union(_verified(rest, sets, similarity))


def repeated_lines(docs: DataFrame, similarity: float = 0.8, width: int = 5, crowd: int = 64, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lines that repeat an earlier one: ``doc_id`` and ``lines``, their places in
    the text from 0. Lines of fewer than ``width`` words have no shingle and repeat
    only lines of the same words; blank lines never repeat. Of a shingle that more
    than ``crowd`` different lines share, not all pairs are formed (see
    ``_from_crowds``); the result is the same. Documents need ids, and rows that
    share an id are told apart by nothing: their lines count as one document's."""
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).where("doc_id is not null and text is not null")

    def survey(batches):
        counts = np.zeros(RARITY_GROUPS, dtype=np.int64)
        for batch in _slices(batches):
            owner, place, hashes, _, tokens = shingled(batch["text"].tolist(), width)
            counts += np.bincount((tokens % np.uint64(RARITY_GROUPS)).astype(np.int64), minlength=RARITY_GROUPS)
            yield pd.DataFrame({"part": [-1], "counts": [None], "line": [hashes], "doc_id": [batch["doc_id"].to_numpy()[owner]], "place": [place]})
        for part, some in enumerate(np.split(counts, 256)):
            yield pd.DataFrame({"part": [part], "counts": [some], "line": [None], "doc_id": [None], "place": [None]})

    surveyed = materialize(rows.mapInPandas(survey, "part int, counts array<long>, line array<long>, doc_id array<long>, place array<int>"))
    per_part = RARITY_GROUPS // 256
    counted = (surveyed.where("part >= 0").groupBy("part")
               .agg(F.array(*[F.sum(F.get("counts", F.lit(i))) for i in range(per_part)]).alias("counts")).toPandas())
    rarity = np.zeros((256, per_part), dtype=np.int64)
    for part, counts in zip(counted["part"], counted["counts"]):
        rarity[part] = counts
    rank = np.empty(RARITY_GROUPS, dtype=np.uint64)
    rank[np.argsort(rarity.ravel(), kind="stable")] = np.arange(RARITY_GROUPS, dtype=np.uint64)
    rank = spark.sparkContext.broadcast(rank)
    lines = surveyed.where("part < 0").select(F.inline(F.arrays_zip("line", "doc_id", "place")))
    at = F.struct("doc_id", "place").alias("at")
    firsts = materialize(lines.groupBy("line").agg(F.min(at).alias("at")))
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def post(batches):
        held, places, n, seen = [], [], 0, np.empty(0, dtype=np.int64)

        def flush():
            bucket = np.concatenate(places)
            order = np.argsort(bucket, kind="stable")
            postings = np.concatenate(held)[order]
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            full = [b for b in range(buckets) if cuts[b] < cuts[b + 1]]
            return pd.DataFrame({"bucket": full, "postings": [postings[cuts[b]:cuts[b + 1]].tobytes() for b in full]})

        for batch in _slices(batches):
            _, _, hashes, line, tokens = shingled(batch["text"].tolist(), width)
            # Copies of a line need no postings of their own.
            fresh = np.zeros(len(hashes), dtype=bool)
            fresh[np.unique(hashes, return_index=True)[1]] = True
            fresh &= ~np.isin(hashes, seen)
            seen = np.concatenate([seen, hashes[fresh]])
            line, tokens, place, size = _by_rarity(line[fresh[line]], tokens[fresh[line]], rank.value)
            prefix = place <= size - np.ceil(similarity * size - 1e-9)
            some = np.empty(int(prefix.sum()), dtype=POSTING)
            tokens = tokens[prefix]
            some["token"], some["line"] = tokens & np.uint64(0xFFFFFFFF), hashes[line[prefix]]
            some["size"], some["place"] = np.minimum(size[prefix], 65535), np.minimum(place[prefix], 65535)
            held.append(some)
            # Few buckets fit in 16 bits, which sort much faster.
            places.append(((tokens >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.uint16 if buckets < 1 << 16 else np.uint32))
            n += len(some)
            if n > 1_000_000:
                yield flush()
                held, places, n, seen = [], [], 0, seen[:0]
        if held:
            yield flush()

    def meet(part: pd.DataFrame) -> pd.DataFrame:
        pairs, crowded = _candidates(np.frombuffer(b"".join(part["postings"]), dtype=POSTING), similarity, crowd)
        return pd.DataFrame({"a": np.concatenate([pairs[:, 0], crowded]), "b": np.concatenate([pairs[:, 1], crowded]),
                             "crowd": np.repeat([False, True], [len(pairs), len(crowded)])})

    met = materialize(rows.mapInPandas(post, "bucket int, postings binary").groupBy("bucket").applyInPandas(meet, "a long, b long, crowd boolean"))
    pairs, crowds = met.where("not crowd").select("a", "b").distinct(), met.where("crowd").select(F.col("a").alias("line")).distinct()
    wanted = materialize(pairs.select(F.col("a").alias("line")).union(pairs.select("b")).union(crowds.select("line")).distinct().join(firsts, "line"))
    docs_on = spark.sparkContext.broadcast(_bits(wanted.select("at.doc_id")))
    lines_on = spark.sparkContext.broadcast(_bits(wanted.select("line")))

    def collect_sets(batches):
        for batch in _slices(batches):
            batch = batch[docs_on.value[batch["doc_id"].to_numpy() % FILTER_BITS]]
            _, _, hashes, line, tokens = shingled(batch["text"].tolist(), width)
            keep = lines_on.value[hashes % FILTER_BITS]
            keep[np.setdiff1d(np.arange(len(hashes)), np.unique(hashes, return_index=True)[1])] = False
            line, tokens, _, _ = _by_rarity(line[keep[line]], tokens[keep[line]], rank.value)
            keep = np.flatnonzero(keep)
            if not len(keep):
                continue
            starts, ends = np.searchsorted(line, keep), np.searchsorted(line, keep, side="right")
            yield pd.DataFrame({"line": hashes[keep], "tokens": [tokens[a:b].view(np.int64) for a, b in zip(starts, ends)]})

    found = rows.mapInPandas(collect_sets, "line long, tokens array<long>").join(wanted, "line")
    sets = materialize(found.groupBy("line").agg(F.first("tokens").alias("tokens"), F.first("at").alias("at")))
    later = _verified(pairs, sets, similarity).union(_from_crowds(materialize(sets.join(crowds, "line", "left_semi")), similarity)).distinct()
    verdicts = materialize(firsts.join(later.withColumn("later", F.lit(True)), "line", "left"))
    return (lines.join(verdicts, "line").where(F.col("later") | (F.struct("doc_id", "place") != F.col("at")))
            .groupBy("doc_id").agg(F.sort_array(F.collect_set("place")).alias("lines")))


def without_lines(text: Column, places: Column) -> Column:
    """A text without the lines at some places; null places leave it as it is."""

    @F.pandas_udf("string")
    def of(texts: pd.Series, gone: pd.Series) -> pd.Series:
        out = []
        for t, g in zip(texts, gone):
            if g is not None and t is not None:
                g = set(g.tolist())
                t = "\n".join([line for i, line in enumerate(t.split("\n")) if i not in g])
            out.append(t)
        return pd.Series(out, dtype=object)

    return F.when(places.isNull(), text).otherwise(of(text, places))


def remove_repeated_lines(docs: DataFrame, similarity: float = 0.8, width: int = 5, crowd: int = 64,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, with each line gone from the texts that an
    earlier line is at least ``similarity`` alike, and a last column
    ``removed_lines`` with their places (null: none), in place of a column of that
    name if there is one. Null texts stay null; rows without an id stay as they are."""
    gone = repeated_lines(docs, similarity, width, crowd, id_col, text_col).select(F.col("doc_id").alias("_lines_of"), F.col("lines").alias("_lines"))
    joined = docs.join(gone, docs[id_col] == gone["_lines_of"], "left")
    columns = [without_lines(docs[c], gone["_lines"]).alias(c) if c == text_col else docs[c] for c in docs.columns if c.lower() != "removed_lines"]
    return joined.select(*columns, gone["_lines"].alias("removed_lines"))
