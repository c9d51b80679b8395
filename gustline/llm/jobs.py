"""The corpus operations applied to a folder of tables.

Each job takes a session and the folder that holds ``documents.parquet``,
``labels.parquet``, ``embeddings.parquet`` and ``benchmark.parquet``. Vocabulary files are looked up in
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from gustline.llm import (alignment, bpe, contamination, fingerprints, lines, neighbours, packing, quality, resampling, secret_scan,
                          sharding, simhash, toxicity)
from gustline.sources.tables import read_table
from gustline.workspace import materialize

#: Documents scored at least this are good, or toxic.
GOOD, TOXIC = 0.3, 0.7


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: Column, folds: int) -> Column:
    """The part of the documents that a row falls in, by its id."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def sharded_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into 40 shards of near-equal bytes, equal texts together."""
    placed = sharding.shard_by_bytes(read_table(spark, data_dir, "documents"), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def learn_quality(spark: SparkSession, data_dir: str, measured: DataFrame | None = None) -> quality.QualityModel:
    """Fit the quality model on labelled documents outside the held-out fold."""
    if measured is None:
        docs = read_table(spark, data_dir, "documents")
        measured = docs.select("doc_id", quality.statistics_column(F.col("text")).alias("statistics"))
    labels = read_table(spark, data_dir, "labels").where(fold(F.col("doc_id"), 5) != 0)
    return quality.fit_quality(measured.join(labels, "doc_id").select("statistics", "quality"))


def document_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality; a fifth of the labels is held out to test it."""
    docs = read_table(spark, data_dir, "documents")
    measured = materialize(docs.select("doc_id", quality.statistics_column(F.col("text")).alias("statistics")))
    model = learn_quality(spark, data_dir, measured)
    return (measured.select("doc_id", F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(True)).alias("held_out"),
                            model.score_statistics(F.col("statistics")).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))


def deduplicated_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that repeat earlier ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return lines.remove_repeated_lines(docs)


def document_toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity; a third of the labels is held out to test it."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(fold(F.col("doc_id"), 3) != 1)
    model = toxicity.fit_toxicity(docs, labels)
    return (docs.select("doc_id", F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(True)).alias("held_out"),
                        model.score_text(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC).cast("int")))


def near_duplicate_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name each document's group of near-duplicates by its smallest id."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the 20 nearest vectors for every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def packed_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents' tokens into sequences of 2048."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json"), length=2048, keep_ids=False)


def encoded_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents; digests tell whether both came out right."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode_documents(docs, vocabulary("byte_bpe_50k.json"), ids=False, digests=True)


def document_fingerprints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint all documents and an edited form of each."""
    return fingerprints.fingerprint_edits(read_table(spark, data_dir, "documents"))


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the secrets in all documents."""
    return secret_scan.scan_documents(read_table(spark, data_dir, "documents")).drop("found")


def resampled_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a twentieth of the documents, preferring those that resemble the benchmark."""
    return resampling.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), percent=5)


def contaminated_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark's passages in all documents."""
    return contamination.contaminated_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def aligned_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all documents' tokens by two vocabularies."""
    docs = read_table(spark, data_dir, "documents")
    return alignment.align_documents(docs, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
