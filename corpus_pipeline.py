"""From raw documents to packed training sequences.

Five stages, each a function of (spark, docs, data_dir) that works on what the
one before it kept: poor documents go, repeated lines go, one document of each
group of near-duplicates stays, secrets are blanked out, and the texts are
tokenised and packed. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gustline.llm import lines, packing, quality, secret_scan, simhash
from gustline.llm.jobs import GOOD, learn_quality, vocabulary
from gustline.sources.tables import read_table
from gustline.workspace import run_folder


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the length of the changed texts."""
    columns = [F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns]
    return changed.select(*columns)


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the labelled ones, finds good."""
    measured = docs.select("doc_id", quality.statistics_column(F.col("text")).alias("statistics"))
    model = learn_quality(spark, data_dir, measured)
    return docs.where(model.score_text(F.col("text")) >= GOOD)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that repeat earlier ones."""
    return _with_text(docs, lines.remove_repeated_lines(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, with the smallest id, of each group of near-duplicates."""
    return simhash.keep_one_of_each_group(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their secrets replaced by a mark."""
    return _with_text(docs, docs.withColumn("text", secret_scan.redact_column(F.col("text"))))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the texts' token ids, placed in sequences of 2048."""
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json"), length=2048)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_repeated_lines),
    ("SimHash near-dedup", without_near_duplicates),
    ("secret scans", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, each written and read again."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
