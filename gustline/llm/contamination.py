"""Passages of a benchmark inside a training corpus, by a positional index.

The index holds, for each word that a search needs, every document and position where it
stands. Of a phrase only the rarest words are looked up: their positions, each
less the word's place in the phrase, must meet at one start. What remains is compared
with the text, so hash collisions and the phrase's other words are settled exactly.
The same index tells where an item's rarest words stand close together in any order, as
in reworded copies. Everything is SQL expressions, joins and aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from gustline.operators.joins import maybe_broadcast
from gustline.workspace import materialize

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: All of ASCII but digits and letters parts words.
_BETWEEN = r"[\x00-/:-@\[-`{-\x7f]+"
#: Tells documents apart: rows that agree in both have the same passages.
_DOC = ["doc_id", "own"]


def _lower(text: Column) -> Column:
    """Text with A to Z, and no other letters, in lower case."""
    return F.translate(text, _UPPER, _UPPER.lower())


def word_list(text: Column) -> Column:
    """Words of a text in lower case; the first and the last may be empty."""
    return F.split(_lower(text), _BETWEEN)


def _read(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("own"), text.alias("text"))


def _same_document(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join two tables on the columns that tell documents apart; a null id equals a null id."""
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("own") == F.col("_own"))
    return left.join(right.withColumnsRenamed({"doc_id": "_id", "own": "_own"}), same, how).drop("_id", "_own")


def _term(word: Column) -> Column:
    # Most words are plain ASCII, for which lower() is the same and much faster.
    return F.xxhash64(F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(_lower(word)))


def word_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each of some ``term`` hashes stands in the documents."""
    words = docs.select(F.explode(F.split("text", _BETWEEN)).alias("word")).select(_term(F.col("word")).alias("term"))
    return words.join(maybe_broadcast(terms), "term").groupBy("term").agg(F.count("*").alias("n"))


def positional_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings of some ``term`` hashes: document, term and position, written once."""
    words = docs.select(*_DOC, F.posexplode(F.split("text", _BETWEEN)).alias("at", "word"))
    return materialize(words.select(*_DOC, "at", _term(F.col("word")).alias("term")).join(maybe_broadcast(terms), "term"))


def phrases(items: DataFrame, length: int, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Every run of ``length`` words of every item (``phrase``, joined by spaces, with
    its number of words ``n``); an item of fewer words is one phrase."""
    words = items.select(F.col(id_col).cast("string").alias("item_id"), F.array_remove(word_list(F.col(text_col)), "").alias("words"))
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1))))
    return (words.where(F.size("words") > 0).select("item_id", "words", starts.alias("start"))
            .select("item_id", F.slice("words", F.col("start"), length).alias("words"))
            .select("item_id", F.array_join("words", " ").alias("phrase"), F.size("words").alias("n")))


def _rarest(terms: DataFrame, counts: DataFrame, of: str, most: int) -> DataFrame:
    """The ``most`` rarest terms of each phrase or item, numbered from 0, and how many they are."""
    order = Window.partitionBy(of).orderBy("n", "place", "term")
    known = terms.join(counts, "term", "left").fillna(0, ["n"]).withColumn("number", F.row_number().over(order) - 1)
    return (known.where(F.col("number") < most)
            .withColumn("needed", F.count("*").over(Window.partitionBy(of))).select(of, "term", "place", "number", "needed"))


def phrase_matches(docs: DataFrame, index: DataFrame, rarest: DataFrame, wanted: DataFrame) -> DataFrame:
    """Where phrases stand: document, ``phrase``, ``start`` and number of words ``n``."""
    met = (index.join(maybe_broadcast(rarest), "term").select(*_DOC, "key", (F.col("at") - F.col("place")).alias("start"), "number", "needed")
           .where("start >= 0").groupBy(*_DOC, "key", "start", "needed").agg(F.bit_or(F.expr("shiftleft(1, number)")).alias("seen")))
    maybe = materialize(met.where(F.bit_count("seen") == F.col("needed")).join(maybe_broadcast(wanted), "key").select(*_DOC, "start", "phrase", "n"))
    # Only texts that may hold a phrase are cut into words, and only once each.
    texts = _same_document(docs, maybe_broadcast(maybe.select(*_DOC).distinct()), "left_semi")
    texts = texts.dropDuplicates(_DOC).select(*_DOC, word_list(F.col("text")).alias("words"))
    there = F.array_join(F.slice("words", F.col("start") + 1, F.col("n")), " ")
    return _same_document(texts, maybe_broadcast(maybe), "inner").where(there == F.col("phrase")).select(*_DOC, "phrase", "start", "n")


def near_matches(index: DataFrame, rarest: DataFrame, most: int, span: int) -> DataFrame:
    """Documents and items whose rarest words all stand within ``span`` words there."""
    so_far = Window.partitionBy(*_DOC, "item_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    last = [F.when(F.col("needed") <= k, F.col("at")).otherwise(F.max(F.when(F.col("number") == k, F.col("at"))).over(so_far)) for k in range(most)]
    # A word not met yet leaves a null, which no comparison holds for.
    oldest = reduce(lambda a, b: F.when(a.isNotNull() & b.isNotNull(), F.least(a, b)), last)
    found = index.join(maybe_broadcast(rarest), "term").withColumn("oldest", oldest)
    return found.where(F.col("at") - F.col("oldest") < span).select(*_DOC, "item_id").distinct()


def find_contamination(docs: DataFrame, items: DataFrame, length: int = 10, lists: int = 2, near_words: int = 5, near_span: int = 60,
                       id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Documents, phrase matches and near matches.

    The first table has a row for each row of ``docs`` (``doc_id``, ``own``, a hash of its text, and
    ``n_words``). Matches name documents by the same two columns; phrases are ``length`` words of an item,
    found by their ``lists`` rarest words; near matches are items whose ``near_words`` rarest words stand
    within ``near_span`` words.
    """
    read = _read(docs, id_col, text_col)
    wanted = materialize(phrases(items, length, item_col).distinct())
    unique = wanted.select(F.xxhash64("phrase").alias("key"), "phrase", "n").distinct()
    in_phrases = unique.select("key", F.posexplode(F.split("phrase", " ")).alias("place", "word")).select("key", "place", F.xxhash64("word").alias("term"))
    in_items = (wanted.select("item_id", F.explode(F.split("phrase", " ")).alias("word")).where("item_id is not null")
                .select("item_id", F.xxhash64("word").alias("term"), F.lit(0).alias("place")).distinct())
    counts = materialize(word_counts(read, materialize(in_phrases.select("term").distinct())))
    by_phrase = materialize(_rarest(in_phrases, counts, "key", lists))
    by_item = materialize(_rarest(in_items, counts, "item_id", near_words))
    index = positional_index(read, by_phrase.select("term").union(by_item.select("term")).distinct())
    exact = phrase_matches(read, index, by_phrase, unique)
    exact = exact.join(maybe_broadcast(wanted.select("item_id", "phrase")), "phrase")
    return (read.select(*_DOC, F.size(F.array_remove(F.split("text", _BETWEEN), "")).cast("long").alias("n_words")),
            exact.select(*_DOC, "item_id", "start", "n"), near_matches(index, by_item, near_words, near_span))


def contaminated_documents(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """How much of each document a benchmark's items cover.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurrence of a phrase), ``n_items`` and
    ``items_sha256`` (items with such phrases: their ids, sorted as strings and joined by commas),
    ``contaminated``, and ``n_near`` (items whose rarest words stand close together). ``options`` are those of
    ``find_contamination``. Each row gives one row, so ids may be null or repeat; a null text has no words. Items without
    words are nowhere; rows that share an item id are one item, and an item without an id covers words but isn't
    listed. Without documents there are no rows.
    """
    base, exact, near = find_contamination(docs, items, **options)
    places = (exact.select(*_DOC, "item_id", "start", (F.col("start") + F.col("n")).alias("end"), F.lit(False).alias("near"))
              .union(near.select(*_DOC, "item_id", F.lit(0), F.lit(0), F.lit(True))))
    before = F.max("end").over(Window.partitionBy(*_DOC).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    # Words that no earlier occurrence covers.
    new = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(before, F.lit(0))))
    found = places.withColumn("new", new).groupBy(*_DOC).agg(
        F.sum("new").alias("n_hit"), F.array_sort(F.collect_set(F.when(~F.col("near"), F.col("item_id")))).alias("items"),
        F.count_if("near").alias("n_near"))
    hit = F.coalesce("n_hit", F.lit(0))
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    return _same_document(base, found, "left").select(
        "doc_id", "n_words", hit.cast("long").alias("n_hit"), F.size(items_found).cast("long").alias("n_items"),
        F.sha2(F.array_join(items_found, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"))
