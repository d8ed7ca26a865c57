"""From raw documents to training sequences, in five stages that each write a table.

Every stage takes all documents that the one before it kept. All but the last return the
columns doc_id, text, lang, source and n_chars. Rows with a NULL id can't be told apart, so no
stage removes them whole but as repeats of one text; others that share an id stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrain.llm import decontamination, packing, quality_classifier, repeated_text, simhash_dedup
from casegrain.llm.jobs import tokenizer_file
from casegrain.llm.work import saved

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.select(COLUMNS).join(rejected.select("doc_id").distinct(), "doc_id", "left_anti")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the co-trained quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return _without(docs, quality_classifier.score_quality(docs, labels).where("not kept"))


def _without_repeated_rows(docs: DataFrame) -> DataFrame:
    """Keep one row of each id and text. Only rows that share their id are compared."""
    ids = docs.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("shared"))
    same = F.col("doc_id").eqNullSafe(F.col("shared"))
    return docs.join(ids, same, "left_anti").union(docs.join(ids, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group with similar fingerprints, once."""
    docs = _without_repeated_rows(docs.select(COLUMNS))
    return _without(docs, simhash_dedup.near_duplicate_groups(docs).where("doc_id != component_id"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one copy of each repeated passage; documents with nothing left go."""
    cut = repeated_text.remove_repeated_text(docs, carried=("lang", "source"), keep_first=True)
    return cut.where("n_removed = 0 or kept != ''").select(
        "doc_id", F.col("kept").alias("text"), "carried.lang", "carried.source",
        F.length("kept").cast("long").alias("n_chars"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain benchmark passages."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, decontamination.contaminated_documents(docs, benchmark))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the remaining documents into training sequences of token ids."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each reads what the one before it wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
