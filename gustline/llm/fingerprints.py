"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often they occur. For each of a
number of samples every weighted word gets a value drawn from gamma
distributions by its hash, and the word with the least value is the sample. Two
texts agree in a sample with a chance equal to their generalised Jaccard
similarity: the sum of the smaller weights over the sum of the larger ones.
Everything is SQL expressions and aggregates.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from gustline.workspace import materialize

#: Stands for a null id, which joins would lose.
NO_ID = -(1 << 63)


def _uniform(bits: Column, shift: int, width: int) -> Column:
    """A number between 0 and 1, neither included, from some bits of a hash."""
    return (F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit((1 << width) - 1)) + F.lit(0.5)) * F.lit(2.0 ** -width)


def weighted_samples(term: Column, log_weights: list[Column], number: int) -> list[Column]:
    """Value and identity of a weighted term in one sample, for each of several
    weights, as longs of which the least over a text's terms is its sample.

    The upper bits hold the logarithm of the value, the lower 31 a hash of the
    term and its quantised weight. A weight may be null: the term is absent.
    """
    one, two = F.xxhash64(term, F.lit(2 * number)), F.xxhash64(term, F.lit(2 * number + 1))
    r = -F.ln(_uniform(one, 0, 21) * _uniform(one, 21, 21))
    log_c = F.ln(-F.ln(_uniform(two, 0, 32) * _uniform(two, 32, 32)))
    beta = _uniform(one, 42, 22)
    out = []
    for log_weight in log_weights:
        t = F.floor(log_weight / r + beta)
        # Values lie well within 100 of zero; 24 bits after the point keep their order.
        value = (log_c - r * (t - beta + F.lit(1.0)) + F.lit(128.0)) * F.lit(float(1 << 24))
        identity = F.xxhash64(term, t).bitwiseAND(F.lit(0x7FFFFFFF))
        out.append(F.when(log_weight.isNotNull(), F.shiftleft(value.cast("long"), 31).bitwiseOR(identity)))
    return out


def sketch_pairs(texts: DataFrame, keys: list[str], samples: int) -> DataFrame:
    """Samples of two texts that begin alike.

    ``texts`` has ``keys``, which tell rows apart, and ``common``, ``rest`` and
    ``other``: the texts are ``common + rest`` and ``common + other``, and
    ``common`` ends with a word. Words are what spaces, tabs and line ends
    separate; empty words count for nothing, and all samples of a text without
    words are zero. Returns ``keys`` and the samples a0, a1, ... and b0, b1, ...
    """
    parts = F.posexplode(F.array("common", "rest", "other")).alias("part", "text")
    words = F.explode(F.split("text", " ", -1)).alias("word")
    counted = (
        texts.select(*keys, parts).select(*keys, "part", words).select(*keys, "part", F.xxhash64("word").alias("term"))
        .groupBy(*keys, "term").agg(F.count_if(F.col("part") != 2).alias("a"), F.count_if(F.col("part") != 1).alias("b"))
        # The logarithm of zero is null. The empty word's row stays, so that no text is lost.
        .select(*keys, "term", *[F.when(F.col("term") != F.xxhash64(F.lit("")), F.ln(side)).alias(side) for side in "ab"])
    )
    values = []
    for i in range(samples):
        a, b = weighted_samples(F.col("term"), [F.col("a"), F.col("b")], i)
        values += [F.coalesce(F.min(value).bitwiseAND(F.lit(0x7FFFFFFF)), F.lit(0)).alias(f"{side}{i}") for side, value in (("a", a), ("b", b))]
    return counted.groupBy(*keys).agg(*values)


def _likeness(one: str, other: str, samples: int) -> Column:
    same = [F.when(F.col(f"{one}{i}") == F.col(f"{other}{i}"), 1).otherwise(0) for i in range(samples)]
    return sum(same[1:], same[0]) / F.lit(float(samples))


def _hex(side: str, samples: int) -> Column:
    return F.lower(F.concat(*[F.lpad(F.hex(F.col(f"{side}{i}")), 8, "0") for i in range(samples)]))


@contextmanager
def small_methods(spark):
    """Have Spark split generated code that the JVM would find too long to
    compile (over 8000 bytes), as the many columns of a sketch make it."""
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, "8000")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def successors(ids: DataFrame) -> DataFrame:
    """Each ``key`` of a table of different keys with the one after it, and the
    last with the first (``next_key``); other columns are kept.

    Keys are sorted by range; each partition looks ahead in itself, and only the
    partitions' first keys are put in one order.
    """
    ordered = materialize(ids.orderBy("key").withColumn("part", F.spark_partition_id()))
    firsts = ordered.groupBy("part").agg(F.min("key").alias("first"))
    overall = Window.orderBy("part")
    everything = overall.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = firsts.select("part", F.coalesce(F.lead("first").over(overall), F.min("first").over(everything)).alias("then"))
    ahead = F.lead("key").over(Window.partitionBy("part").orderBy("key"))
    return (ordered.withColumn("ahead", ahead).join(after, "part")
            .withColumn("next_key", F.coalesce("ahead", "then")).drop("part", "ahead", "then"))


def fingerprint_edits(docs: DataFrame, samples: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every whole text, and the text after a made edit, to show how
    likeness of fingerprints follows likeness of texts.

    The edit replaces the last quarter of a text (rounded down to code points)
    by the beginning of the next document's, by ascending id; the last document
    is followed by the first. Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``
    (share of samples in which the fingerprint agrees with that of the edited
    text, and of the next document). Ids are integers. A null text counts as
    empty, a null id comes first, and of texts that share an id the least is the
    "next" one of the document before. Each row gives one row.
    """
    least = F.lit(NO_ID)
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), least).alias("key"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    ids = rows.groupBy("key").agg(F.max(F.length("text")).alias("most"))
    links = materialize(successors(ids))
    heads = (rows.join(links.select(F.col("key").alias("before"), "next_key", "most"), F.col("key") == F.col("next_key"))
             .select(F.col("before").alias("key"), F.substring("text", F.lit(1), F.floor(F.col("most") / 4).cast("int")).alias("head"))
             .groupBy("key").agg(F.min("head").alias("head")))
    cut = F.floor(F.length("text") / 4).cast("int")
    edited = rows.join(heads, "key").select(
        "key", F.xxhash64("text").alias("own"), "text", F.substring("text", F.lit(1), F.length("text") - cut).alias("kept"),
        F.substring("head", F.lit(1), cut).alias("head"))
    # What the result tells of a text travels with its words, so that whole texts are shuffled once.
    facts = ["key", "own", "copies", "n_chars", "edited_sha256"]
    different = edited.groupBy("key", "own").agg(F.count("*").alias("copies"), *[F.first(c).alias(c) for c in ("text", "kept", "head")])
    spaced = [F.translate(c, "\n\r\t", "   ").alias(c) for c in ("text", "kept", "head")]
    # The word that the cut goes through belongs to neither side of it.
    whole = F.length("kept") - F.length(F.substring_index("kept", " ", -1))
    pairs = different.select(
        "key", "own", "copies", F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.concat("kept", "head"), 256).alias("edited_sha256"), *spaced,
    ).select(
        *facts, F.substring("text", F.lit(1), whole - 1).alias("common"),
        F.substring("text", whole + 1, F.length("text")).alias("rest"),
        F.concat(F.substring("kept", whole + 1, F.length("kept")), "head").alias("other"))
    with small_methods(docs.sparkSession):
        marks = materialize(sketch_pairs(pairs, facts, samples))
    # Of several texts with one id the first by hash stands for the id.
    following = marks.join(marks.groupBy("key").agg(F.min("own").alias("own")), ["key", "own"])
    following = following.select(F.col("key").alias("next_key"), *[F.col(f"a{i}").alias(f"c{i}") for i in range(samples)])
    return (
        marks.join(links.select("key", "next_key"), "key").join(following, "next_key")
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
        .select(F.when(F.col("key") != least, F.col("key")).alias("doc_id"), "n_chars", "edited_sha256",
                _hex("a", samples).alias("fingerprint"), _hex("b", samples).alias("edited_fingerprint"),
                _likeness("a", "b", samples).alias("near_edited"), _likeness("a", "c", samples).alias("near_next"))
    )
