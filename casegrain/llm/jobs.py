"""One job per operator over a folder of tables, each returning one row per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrain.llm import (chat_format, checksums, decontamination, language_model, manifest, nearest_vectors,
                           packing, quality_classifier, quality_rules, repeated_text, simhash_dedup, token_files, toxicity, whitening)
from casegrain.session import fresh_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints differ in at most 3 bits."""
    return simhash_dedup.near_duplicate_groups(_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read each one's place, length and checksum back."""
    path = fresh_work_dir(spark, "tokens")
    token_files.write_token_files(_table(spark, folder, "documents"), path, tokenizer_file())
    return checksums.with_ids_crc32(token_files.read_token_files(spark, path))


def leaked_benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """List the documents that contain passages of the benchmark."""
    return decontamination.contaminated_documents(_table(spark, folder, "documents"),
                                                  _table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents by the quality rules."""
    return quality_rules.judge_quality(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences and list each piece with its checksum."""
    packed = packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file())
    return checksums.with_ids_crc32(packed).selectExpr(
        "doc_id", "start", "cast(length as long) length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Write ``turns`` as chat training text and read the digests of each conversation back."""
    path = fresh_work_dir(turns.sparkSession, "chats")
    chat_format.format_conversations(turns).write.option("compression", "zstd").parquet(path)
    return chat_format.conversation_digests(turns.sparkSession.read.parquet(path))


def scored_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with the co-trained quality classifiers."""
    return quality_classifier.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def scored_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity with the classifier chain."""
    return toxicity.score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a language model learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return language_model.score_texts(_table(spark, folder, "documents"), held_out)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 200 bytes or more that repeat anywhere from all documents, and report what went."""
    return repeated_text.remove_repeated_text(_table(spark, folder, "documents")).drop("kept", "carried")


def checked_against_manifest(docs: DataFrame) -> DataFrame:
    """Build the manifest of ``docs`` and check each document, as received, against it.

    ``docs`` holds the columns doc_id, source, lang, n_chars and text, and ``received``, the text
    that someone claims to be the document's.
    """
    rest = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("doc_id", "source", manifest.row_digest(*rest, F.col("text")).alias("leaf"),
                         manifest.row_digest(*rest, F.col("received")).alias("received"))
    built = manifest.build_manifest(leaves)
    return manifest.prove(built, built.leaves).select(
        "row.doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(built.root).alias("root"),
        manifest.siblings_digest(F.col("path")).alias("proof_sha256"),
        manifest.folded(F.col("row.received"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Project all embeddings on their 16 leading principal components."""
    return whitening.whiten(_table(spark, folder, "embeddings"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest embeddings of every one whose id is divisible by 20."""
    rows = _table(spark, folder, "embeddings")
    return nearest_vectors.nearest_vectors(rows, rows.where("vec_id % 20 = 0"))
