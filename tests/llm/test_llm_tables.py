"""Classifiers on held-out labels, the language model on held-out texts, and the pipeline, over the test tables."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from casegrain.llm import jobs, quality_classifier, toxicity


def _split(spark, folder, column):
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", column)
    return labels.where("pmod(hash(doc_id), 4) != 0"), labels.where("pmod(hash(doc_id), 4) = 0")


def test_quality_of_unseen_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    seen, unseen = _split(spark, folder, "quality")
    scored = quality_classifier.score_quality(spark.read.parquet(f"{folder}/documents.parquet"), seen)
    rows = scored.join(unseen, "doc_id").collect()
    assert sum(r.kept == (r.quality == 1) for r in rows) > 0.97 * len(rows)


def test_all_documents_without_a_label_take_part_in_co_training(spark, data_root, monkeypatch):
    folder, pools, surest = f"{data_root}/sf0.1", [], quality_classifier._surest
    monkeypatch.setattr(quality_classifier, "_surest", lambda pool, *rest: pools.append(pool) or surest(pool, *rest))
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    quality_classifier.score_quality(docs, labels)
    without = docs.join(labels.where("quality is not null"), "doc_id", "left_anti")
    assert sorted(r.doc_id for r in pools[0].select("doc_id").collect()) == sorted(r.doc_id for r in without.select("doc_id").collect())


def test_toxicity_of_unseen_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    seen, unseen = _split(spark, folder, "toxic")
    scored = toxicity.score_toxicity(spark.read.parquet(f"{folder}/documents.parquet"), seen).withColumnRenamed("toxic", "found")
    rows = scored.join(unseen, "doc_id").collect()
    assert sum(r.found and not r.toxic for r in rows) < 0.01 * len(rows)
    assert sum(r.found and r.toxic for r in rows) > 0.7 * sum(r.toxic for r in rows)


def test_toxic_texts_of_every_language_have_a_kind(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    rows = docs.join(labels, "doc_id").where("toxic is not null").select("text", "lang", "toxic").collect()
    kinds = toxicity.toxic_kinds(toxicity.word_sets([(r.text or "").encode() for r in rows]), np.array([r.toxic for r in rows]))
    for lang in ("en", "de", "fr", "es"):
        own = [any(k) for r, k in zip(rows, kinds) if r.toxic and r.lang == lang]
        assert sum(own) > 0.5 * len(own), (lang, sum(own), len(own))


def test_classifiers_without_labels_or_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").limit(9)
    labels = spark.read.parquet(f"{data_root}/sf0.001/labels.parquet").limit(0)
    assert all(r.kept for r in quality_classifier.score_quality(docs, labels).collect())
    assert not any(r.toxic for r in toxicity.score_toxicity(docs, labels).collect())
    assert quality_classifier.score_quality(docs.limit(0), labels).count() == 0


def test_language_model_beats_word_counts_on_unseen_texts(spark, data_root):
    rows = jobs.language_model_scores(spark, f"{data_root}/sf0.01").where("held_out").collect()
    assert sum(r.score for r in rows) > 0.97 * sum(r.base_score for r in rows)


def test_pipeline_stages_keep_the_columns_and_shrink_the_corpus(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.saved(stage(spark, docs, folder), "stage")
        assert after.columns == corpus_pipeline.COLUMNS and 0 < after.count() <= docs.count()
        docs = after
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()
