"""Keeping a search index and paid model results in step with the corpus.

A delivery sends all documents and reports what became of each. A refresh compares digests of
the documents that two states of the corpus yield, and sends requests for those that differ.
Model results are stored by their text's digest, so a text is paid for once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casegrain.operators import enrich as E
from casegrain.operators import search as X
from casegrain.plans import index as IX
from casegrain.session import saved_table, stored_runs

LINE = ("kind", "doc_id", "opinion_id", "text_id", "action", "body")
RESULTS = "text_key string, generated_summary string, outbound_citations array<string>"


def _opinion_lines(documents: DataFrame) -> DataFrame:
    """Request lines of parent documents (``doc_id``, ``body``)."""
    return documents.select(F.lit("opinion").alias("kind"), "doc_id", F.col("doc_id").alias("opinion_id"),
                            F.lit(None).cast("string").alias("text_id"), X.action_line(F.col("doc_id")).alias("action"), "body")


def _passage_lines(documents: DataFrame) -> DataFrame:
    return documents.select(F.lit("passage").alias("kind"), *LINE[1:])


def _in_requests(*lines: DataFrame) -> DataFrame:
    """All lines with their bulk request's number; opinions and passages go in separate requests."""
    batched = [X.assign_batches(part, kind) for part, kind in zip(lines, ("opinion", "passage"))]
    return batched[0].unionByName(batched[1])


def deliver_search_index(corpus: DataFrame, transport, make_model: Callable | None = None) -> DataFrame:
    """Send every opinion and passage document of ``corpus`` and report what became of each.

    One row per document: ``kind``, ``opinion_id``, ``text_id`` (NULL for an opinion), ``outcome``
    (indexed, once the service has confirmed it, or rejected) and ``error``, the reason.
    Passages whose vector has the wrong length are rejected here. The transport saves the rows.
    """
    opinions = X.search_document_json(X.opinion_search_documents(corpus))
    passages, unfit = IX.index_passages(corpus, make_model)
    transport.ensure_index(corpus.sparkSession)
    sent = transport.deliver(_in_requests(_opinion_lines(opinions), _passage_lines(passages)))
    unsent = unfit.where(F.array_contains("reasons", "bad_vector")).select(
        F.lit("passage").alias("kind"), "opinion_id", "text_id", F.lit("bad_vector").alias("error"))
    outcome = F.when(F.col("error").isNull(), "indexed").otherwise("rejected").alias("outcome")
    return sent.select("kind", "opinion_id", "text_id", "error").union(unsent).select(
        "kind", "opinion_id", "text_id", outcome, "error")


def _indexed(corpus: DataFrame) -> DataFrame:
    """The opinions that the index accepts as parents."""
    return corpus.where((F.size(X.reject_reasons(corpus)) == 0) & X.is_int64_text("opinion_id"))


def index_digests(corpus: DataFrame) -> DataFrame:
    """``kind``, ``opinion_id``, ``text_id`` and a ``digest`` of every document that the corpus yields.

    A passage's digest covers its text and fields; equal texts have equal vectors.
    """
    opinions = _opinion_lines(X.index_opinions(corpus)).select(*LINE[:1], *LINE[2:4], F.md5("body").alias("digest"))
    fields = F.to_json(F.struct("text_id", *IX.PASSAGE_FIELDS))
    return opinions.union(IX.distinct_passages(_indexed(corpus)).select(
        F.lit("passage"), "opinion_id", "text_id", F.md5(fields)))


def index_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The requests that turn the index of the ``old`` corpus into that of the ``new`` one.

    One row per document to write or remove: ``kind``, ``opinion_id``, ``text_id`` and
    ``operation`` (index or delete).
    """
    place = ["kind", "opinion_id", F.coalesce("text_id", F.lit("")).alias("text_id")]
    before = index_digests(old).select(*place, F.col("digest").alias("before"))
    both = index_digests(new).select(*place, "digest").join(before, ["kind", "opinion_id", "text_id"], "full")
    operation = F.when(F.col("digest").isNull(), "delete").when(~F.col("digest").eqNullSafe(F.col("before")), "index")
    return both.select("kind", "opinion_id", F.nullif("text_id", F.lit("")).alias("text_id"),
                       operation.alias("operation")).where("operation is not null")


def passage_vectors(corpus: DataFrame, make_model: Callable | None = None) -> DataFrame:
    """``text_id`` and ``embedding``, as JSON, of each distinct passage text, as an index of ``corpus`` holds them."""
    return _vectors(IX.distinct_passages(_indexed(corpus), carry=()), make_model)


def _vectors(passages: DataFrame, make_model: Callable | None) -> DataFrame:
    texts = passages.select("text_id", "text").dropDuplicates(["text_id"])
    return X.embed_as_text(texts, make_model).select("text_id", "embedding")


def refresh_search_index(old: DataFrame, new: DataFrame, transport, vectors: DataFrame | None = None,
                         make_model: Callable | None = None) -> DataFrame:
    """Send what :func:`index_changes` lists, and return it.

    ``vectors`` are those that the index holds already, as :func:`passage_vectors` gives them; only texts
    without one are embedded, each once.
    """
    changes = saved_table(index_changes(old, new), "index-changes")
    written, gone = changes.where("operation = 'index'"), changes.where("operation = 'delete'")
    opinions = X.index_opinions(new).join(written.where("kind = 'opinion'").select(F.col("opinion_id").alias("doc_id")),
                                          "doc_id", "left_semi")
    passages = saved_table(IX.distinct_passages(_indexed(new)).join(
        written.where("kind = 'passage'"), ["opinion_id", "text_id"], "left_semi"), "changed-passages")
    if vectors is None:
        vectors = new.sparkSession.createDataFrame([], "text_id string, embedding string")
    embedded = _vectors(passages.join(vectors, "text_id", "left_anti"), make_model)
    held = vectors.select("text_id", "embedding").join(passages.select("text_id").distinct(), "text_id", "left_semi")
    documents = X.passage_search_documents(passages.join(embedded.union(held), "text_id"), ("text_id",))
    doc_id = F.when(F.col("kind") == "opinion", F.col("opinion_id")).otherwise(X.passage_doc_id(F.col("opinion_id"), F.col("text_id")))
    removed = gone.select("kind", doc_id.alias("doc_id"), "opinion_id", "text_id",
                          X.delete_line(doc_id, F.col("opinion_id")).alias("action"), F.lit(None).cast("string").alias("body"))
    transport.ensure_index(new.sparkSession)
    transport.send(_in_requests(
        _opinion_lines(opinions).union(removed.where("kind = 'opinion'")),
        _passage_lines(X.index_passage_documents(documents)).union(removed.where("kind = 'passage'"))), 0)
    return changes


def enrich_from_store(corpus: DataFrame, store: str, summary_model: Callable | None = None,
                      citation_model: Callable | None = None, citations: DataFrame | None = None,
                      failures=None, policy: E.RetryPolicy = E.SUMMARY_RETRY) -> DataFrame:
    """Give each row of ``corpus`` its text's summary and outbound citations, paying only for new texts.

    ``store`` is a folder of earlier results, which need not exist yet. Each distinct text that it
    lacks goes to each model once, and the results join the store before anything is returned. The
    column ``reused`` says whether the text was there before. Models fail as in
    :func:`casegrain.operators.enrich.summarize` and ``outbound_citations``.
    """
    spark = corpus.sparkSession
    known = stored_runs(spark, RESULTS, store)
    rows = corpus.drop("generated_summary", "outbound_citations").withColumn(
        "text_key", F.sha2(F.coalesce("plain_text", F.lit("")), 256))
    texts = (rows.select("text_key", "plain_text").join(known.select("text_key"), "text_key", "left_anti")
             .dropDuplicates(["text_key"]))
    summarized = E.summarize(texts, True, summary_model, policy)
    answered = E.outbound_citations(summarized, citations, citation_model, policy, failures)
    run = f"{store}/run={uuid.uuid4().hex[:12]}"
    answered.select("text_key", "generated_summary", "outbound_citations").write.parquet(run)
    results = (known.withColumn("reused", F.lit(True))
               .union(spark.read.schema(RESULTS).parquet(run).withColumn("reused", F.lit(False))))
    return rows.join(results, "text_key").drop("text_key")
