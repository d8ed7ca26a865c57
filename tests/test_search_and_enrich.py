"""Search documents, bulk batching and transports, and the model enrichment policies,
with in-process fake models and a fake bulk endpoint (no server is started)."""

from __future__ import annotations

import json
import os
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from casegrain import schemas
from casegrain.operators import enrich as E

# The fake models below live in this test module, which Python workers cannot import.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _corpus(spark, rows):
    names = schemas.CORPUS_COLUMNS
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.CORPUS)


TEXT = "First sentence here. Second one follows. Third is last. Fourth starts anew."


@pytest.fixture()
def corpus(spark):
    return _corpus(spark, [
        {"opinion_id": "11", "court_id": "c", "plain_text": 'Line "one"\nback\\slash é. ' + TEXT,
         "citations": [], "ltree": ["a", "a/b"], "outbound_citations": [],
         "date_filed": "2001-02-03", "citation_count": "4", "case_name_short": "hidden"},
        {"opinion_id": "12", "plain_text": TEXT, "date_filed": "1999-02-30",
         "citation_count": "12.0", "outbound_citations": []},
        {"opinion_id": "x13", "plain_text": TEXT, "citation_count": "2147483648",
         "outbound_citations": []},
    ])


def test_retry_policy_fibonacci():
    assert E.RetryPolicy(6, 0.5).delays() == [0.5, 0.5, 1.0, 1.5, 2.5]
    waits, attempts = [], []

    def flaky():
        attempts.append(1)
        if len(attempts) < 3:
            raise IOError("transient")
        return "ok"

    assert E.call_with_retry(flaky, E.RetryPolicy(5, 1.0), waits.append) == "ok"
    assert waits == [1.0, 1.0]
    with pytest.raises(E.RetriesExhausted):
        E.call_with_retry(lambda: 1 / 0, E.RetryPolicy(3, 0.0), waits.append)


class FailingCitations:
    """A made-up citation model that fails on texts mentioning 'boom'."""

    def citations(self, text):
        if "boom" in text:
            raise IOError("model down")
        return [w for w in text.split() if w.isdigit()]


def test_outbound_model_failures_default_to_empty_and_are_counted(spark):
    df = spark.createDataFrame([("1", "cite 12 and 34"), ("2", "boom"), ("3", None)],
                               "opinion_id string, plain_text string")
    failures = spark.sparkContext.accumulator(0)
    out = E.outbound_citations(df, make_model=FailingCitations,
                               policy=E.RetryPolicy(2, 0.0), failures=failures)
    got = {r.opinion_id: r.outbound_citations for r in out.collect()}
    assert got == {"1": ["12", "34"], "2": [], "3": []}
    assert failures.value == 1


class BrokenSummary:
    def summarize(self, text):
        raise IOError("always down")


def test_summary_failure_fails_the_job(spark):
    df = spark.createDataFrame([("1", "text")], "opinion_id string, plain_text string")
    with pytest.raises(Exception):
        E.summarize(df, True, BrokenSummary, policy=E.RetryPolicy(2, 0.0)).collect()
    off = E.summarize(df, False).first()
    assert off.generated_summary is None


class RecordingEmbedder:
    """A made-up embedding model that records its batch sizes in a file."""

    def __init__(self, log):
        self.log = log

    def embed(self, texts):
        with open(self.log, "a") as fh:
            fh.write(f"{len(texts)}\n")
        return [[1.0] * E.EMBEDDING_DIM for _ in texts]


def test_embedding_batches_at_most_96(spark, scratch):
    log = f"{scratch}/batches.txt"
    passages = spark.range(97).select(F.col("id").cast("string").alias("text")).coalesce(1)
    out = E.embed_passages(passages, lambda: RecordingEmbedder(log))
    assert out.count() == 97
    sizes = sorted(int(x) for x in open(log).read().split())
    assert sizes == [1, 96]


def test_offline_vectors_take_eight_bytes_a_number():
    """Lists would take a Python object for each number, for thousands of vectors at once."""
    vector, = E.HashingEmbedder().embed(["one text"])
    assert len(vector) == E.EMBEDDING_DIM and vector.itemsize == 8


def test_wrong_vector_length_fails(spark):
    class Short:
        def embed(self, texts):
            return [[0.0] * 3 for _ in texts]

    passages = spark.createDataFrame([("a",)], "text string")
    with pytest.raises(Exception):
        E.embed_passages(passages, Short).collect()


def test_generic_enricher_keeps_rows(spark):
    df = spark.createDataFrame([(str(i), f"t{i}") for i in range(25)], "k string, v string")
    out = E.enrich_in_batches(df, "v", "up", lambda: None,
                              lambda m, vs: [v.upper() for v in vs], StringType(), batch_size=4)
    assert sorted(r.up for r in out.collect()) == sorted(f"T{i}" for i in range(25))
