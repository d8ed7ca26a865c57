"""Document quality by co-training two classifiers that see different things.

One classifier sees the text's content, the other the page's metadata. In each round both are
fitted, and each hands the unlabelled documents it is surest about to the other as if they were
labelled. All documents without a label take part: tasks score them, and only the surest few
come to the fit. In the end both are calibrated on labelled documents that neither was fitted on,
and their evidence is added up.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casegrain.llm.linear import Logistic, logit
from casegrain.llm.quality_rules import CAPITALS, MARKS, text_counts
from casegrain.llm.samples import first_by_hash
from casegrain.llm.words import text_blocks
from casegrain.llm.work import saved
from casegrain.session import ship_package

#: Labelled rows the classifiers are fitted on; all documents are scored.
LABELLED_ROWS = 6000
ROUNDS, HANDED_OVER, CONFIDENT = 4, 200, 0.95
SOURCE_BUCKETS, LANG_BUCKETS = 32, 16
FEATURES = "row long, doc_id long, content array<double>, source int, lang int, n_chars long"


def content_features(texts: list[bytes]) -> np.ndarray:
    """Per text: length, word length, symbols, repeated lines and words, capitals, marks, digits."""
    counts = text_counts(texts)
    words = np.maximum(counts["n_words"], 1)
    chars = np.maximum(counts["word_chars"], 1)
    of = lambda bytes_in: np.array([len(t) - len(t.translate(None, bytes_in)) for t in texts])
    return np.column_stack([
        np.log1p(counts["n_words"]), chars / words, np.minimum(counts["n_symbols"] / words, 1),
        np.log1p(counts["n_dup_lines"]), counts["n_repeat_words"] / words,
        of(CAPITALS) / chars, np.minimum(of(MARKS) / words, 1), of(b"0123456789") / chars])


def metadata_features(sources: list, langs: list, n_chars: list) -> np.ndarray:
    """Hashed source and language and the stated length; a missing value has no bucket."""
    rows = np.zeros((len(sources), SOURCE_BUCKETS + LANG_BUCKETS + 2))
    for k, (source, lang, chars) in enumerate(zip(sources, langs, n_chars)):
        if source is not None:
            rows[k, source % SOURCE_BUCKETS] = 1
        if lang is not None:
            rows[k, SOURCE_BUCKETS + lang % LANG_BUCKETS] = 1
        rows[k, -2:] = (np.log1p(max(chars, 0)), 0) if chars is not None else (0, 1)
    return rows


Surest = Callable[[list[Logistic], list[int]], list[tuple[np.ndarray, list[np.ndarray], np.ndarray]]]


class CoTrained:
    """The two calibrated classifiers, and the share of good documents as common ground.

    ``surest`` takes the two models and the rows handed over so far. It returns for each model the
    unlabelled documents it is surest about, best first: their rows, both views and probabilities.
    """

    def __init__(self, views: list[np.ndarray], labels: np.ndarray, surest: Surest):
        held = np.arange(len(labels)) % 4 == 3
        self.prior = (labels.sum() + 0.5) / (len(labels) + 1)
        own = [(view[~held], labels[~held]) for view in views]
        taken: list[int] = []
        for _ in range(ROUNDS):
            models = [Logistic().fit(x, y) for x, y in own]
            for taker, (rows, found, p) in zip((1, 0), surest(models, taken)):
                free = np.flatnonzero(~np.isin(rows, taken))[:HANDED_OVER]
                taken += rows[free].tolist()
                x, y = own[taker]
                own[taker] = np.vstack([x, found[taker][free]]), np.concatenate([y, p[free] > 0.5])
        self.models = [Logistic().fit(x, y) for x, y in own]
        self.scales = [Logistic().fit(logit(m.predict(view[held]))[:, None], labels[held])
                       for m, view in zip(self.models, views)]

    def score(self, views: list[np.ndarray]) -> np.ndarray:
        """The probability that a document is good: both views' evidence beyond the prior."""
        evidence = sum(logit(scale.predict(logit(model.predict(view))[:, None])) - logit(self.prior)
                       for model, scale, view in zip(self.models, self.scales, views))
        return 1 / (1 + np.exp(-np.clip(evidence + logit(self.prior), -30, 30)))


def _features(docs: DataFrame) -> DataFrame:
    """The content features of all documents, next to their metadata."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_blocks(batch.column(2)):
                own = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), own.column(1), pa.array(content_features(texts).tolist(), pa.list_(pa.float64())),
                     *(own.column(k) for k in (3, 4, 5))], ["row", "doc_id", "content", "source", "lang", "n_chars"])

    return docs.select("row", "doc_id", "text", "source", "lang", "n_chars").mapInArrow(features, FEATURES)


def _views(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Both views of rows with the columns of FEATURES."""
    content, *metadata = (batch.column(k).to_pylist() for k in (2, 3, 4, 5))
    return [np.array(content, np.float64).reshape(-1, 8), metadata_features(*metadata)]


def _surest(unlabelled: DataFrame, models: list[Logistic], taken: list[int]
            ) -> list[tuple[np.ndarray, list[np.ndarray], np.ndarray]]:
    """For each model the documents it is surest about, enough for both to hand over different ones."""
    most = 2 * HANDED_OVER
    shared = unlabelled.sparkSession.sparkContext.broadcast((models, np.array(taken, np.int64)))

    def best(rows: np.ndarray, views: list[np.ndarray], p: np.ndarray) -> tuple:
        order = np.lexsort((rows, -np.abs(p - 0.5)))[:most]
        return rows[order], [view[order] for view in views], p[order]

    def merged(a: list[tuple], b: list[tuple]) -> list[tuple]:
        return [best(np.concatenate([x[0], y[0]]), [np.vstack(pair) for pair in zip(x[1], y[1])],
                     np.concatenate([x[2], y[2]])) for x, y in zip(a, b)]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted, gone = shared.value
        found = None
        for batch in batches:
            rows, views = batch.column(0).to_numpy(), _views(batch)
            own = []
            for model, view in zip(fitted, views):
                p = model.predict(view)
                sure = (np.abs(p - 0.5) >= CONFIDENT - 0.5) & ~np.isin(rows, gone)
                own.append(best(rows[sure], [v[sure] for v in views], p[sure]))
            found = own if found is None else merged(found, own)
        if found is not None:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(found)], pa.binary())], ["found"])

    nothing = [(np.empty(0, np.int64), [np.empty((0, 8)), np.empty((0, SOURCE_BUCKETS + LANG_BUCKETS + 2))],
                np.empty(0))] * 2
    return (unlabelled.mapInArrow(find, "found binary").rdd.map(lambda row: pickle.loads(row.found))
            .treeAggregate(nothing, merged, merged, depth=2))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` (probability of good quality) and ``kept``.

    ``docs`` has doc_id, text, source, lang and n_chars; ``labels`` has doc_id and quality
    (1 good, 0 bad). The classifiers are fitted on at most LABELLED_ROWS labelled documents and on
    the surest of all others. NULL texts count as empty and NULL metadata as missing;
    without labels all documents score one half and are kept; repeated rows are scored each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.pmod(F.hash("source"), F.lit(1 << 20)).alias("source_hash"), "source",
                       F.pmod(F.hash("lang"), F.lit(1 << 20)).alias("lang_hash"), "lang", "n_chars")
    docs = docs.select("doc_id", "text", F.expr("if(source is null, null, source_hash)").alias("source"),
                       F.expr("if(lang is null, null, lang_hash)").alias("lang"),
                       F.col("n_chars").cast("long").alias("n_chars"))
    features = saved(_features(docs.withColumn("row", F.monotonically_increasing_id())), "quality-features")
    labels = labels.select("doc_id", "quality").where("quality is not null").dropDuplicates(["doc_id"])
    chosen = features.join(F.broadcast(first_by_hash(labels, "doc_id", LABELLED_ROWS)), "doc_id")
    fitted_on = chosen.select(*features.columns, F.col("quality").cast("double")).orderBy("row").toArrow().combine_chunks()
    views = _views(fitted_on)
    unlabelled = saved(features.join(labels, "doc_id", "left_anti").select(features.columns), "unlabelled")
    shared = spark.sparkContext.broadcast(CoTrained(
        views, fitted_on.column(6).to_numpy(), lambda models, taken: _surest(unlabelled, models, taken)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.score(_views(batch))
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(scores), pa.array(scores >= threshold)],
                                             ["doc_id", "score", "kept"])

    return features.mapInArrow(score, "doc_id long, score double, kept boolean")
