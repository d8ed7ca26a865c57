"""Toxicity categories by a chain of linear classifiers.

Each category's model sees which telling words a text has and what the earlier models said of
it. For fitting, the earlier models' answers come from models that have not seen the text, as
they will when new texts are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casegrain.llm.linear import Logistic, logit, out_of_fold
from casegrain.llm.samples import labelled_sample
from casegrain.llm.words import IS_PUNCTUATION_OR_SPACE, text_blocks, words_of
from casegrain.session import ship_package

#: Labelled rows the chain is fitted on; all documents are scored.
LABELLED_ROWS = 5000
#: Words per category that the models look for, and documents a word must occur in.
TELLING_WORDS, LEAST_DOCUMENTS = 200, 4


def word_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The distinct word hashes of each text, without regard to ASCII case and punctuation."""
    words = words_of(texts, lower=True, separators=IS_PUNCTUATION_OR_SPACE)
    return [np.unique(x) for x in np.split(words.hashes, np.cumsum(words.per_text())[:-1])]


def telling_words(sets: list[np.ndarray], y: np.ndarray, most: int = TELLING_WORDS) -> np.ndarray:
    """The words whose presence tells most about ``y``, by how far their share of documents differs."""
    hashes, word = np.unique(np.concatenate(sets), return_inverse=True)
    ones = np.bincount(word, np.repeat(y, [len(s) for s in sets]), len(hashes))
    seen = np.bincount(word, minlength=len(hashes))
    n, positive = len(y), y.sum()
    shares, other = ones / max(positive, 1), (seen - ones) / max(n - positive, 1)
    strength = (shares - other) / np.sqrt(seen / n * (1 - seen / n) + 1 / n)
    strength[seen < LEAST_DOCUMENTS] = 0
    best = np.argsort(-np.abs(strength), kind="stable")[:most]
    return hashes[best[strength[best] != 0]]


class Chain:
    """One model per category, in order."""

    def __init__(self, sets: list[np.ndarray], labels: np.ndarray):
        chosen = [telling_words(sets, labels[:, k]) for k in range(labels.shape[1])] if sets else []
        self.words = np.unique(np.concatenate([np.empty(0, np.uint64), *chosen]))
        x = self.presence(sets)
        self.models = []
        for k in range(labels.shape[1]):
            self.models.append(Logistic(penalty=10).fit(x, labels[:, k]))
            x = np.column_stack([x, logit(out_of_fold(x, labels[:, k], penalty=10))])

    def presence(self, sets: list[np.ndarray]) -> np.ndarray:
        found = np.zeros((len(sets), len(self.words)))
        for k, own in enumerate(sets):
            found[k] = np.isin(self.words, own, assume_unique=True)
        return found

    def score(self, texts: list[bytes]) -> np.ndarray:
        words = words_of(texts, lower=True, separators=IS_PUNCTUATION_OR_SPACE)
        x = np.zeros((len(texts), len(self.words)))
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, words.hashes), len(self.words) - 1)
            hit = self.words[at] == words.hashes
            x[words.text_of[hit], at[hit]] = 1
        for model in self.models:
            x = np.column_stack([x, logit(model.predict(x))])
        return 1 / (1 + np.exp(-x[:, len(self.words):]))


def toxic_kinds(sets: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Which of two kinds of toxic text each text is, by the telling words it has.

    The words come from the labelled texts of all languages. Those that occur together form a
    kind; a toxic text can be of both kinds, or of none if it has no telling word.
    """
    kinds = np.zeros((len(sets), 2))
    words = np.sort(telling_words(sets, toxic)) if sets else np.empty(0, np.uint64)
    found = np.array([np.isin(words, own, assume_unique=True) for own in sets], float).reshape(len(sets), len(words))
    ones = toxic == 1
    if not ones.any() or ones.all():
        return kinds
    found = found[:, found[ones].mean(axis=0) > found[~ones].mean(axis=0)]
    if found.shape[1] < 2:
        return kinds
    together = found[ones].T @ found[ones] + 1 / ones.sum()
    size = np.sqrt(together.sum(axis=0))
    side = np.linalg.eigh(together / np.outer(size, size))[1][:, -2] / size
    side *= np.sign(side[np.argmax(np.abs(side))])
    for k, group in enumerate((side > 0, side <= 0)):
        kinds[:, k] = ones & (found[:, group].sum(axis=1) > 0)
    return kinds


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row per document: ``doc_id``, a probability per category and ``toxic``.

    ``labels`` has doc_id and toxic (0 or 1). The chain goes from two kinds of toxic text,
    which the labelled texts' own words define, to the overall verdict and is fitted on at most LABELLED_ROWS documents. NULL texts have no
    words; without labels every probability is one half and nothing is called toxic;
    repeated rows are scored each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    names = ["kind_1", "kind_2", "toxic"]

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_blocks(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([s.view(np.int64) for s in word_sets(texts)], pa.list_(pa.int64())),
                     batch.column(2).slice(first, len(texts))], ["words", "toxic"])

    chosen = labelled_sample(docs, labels.select("doc_id", "toxic").where("toxic is not null"), LABELLED_ROWS)
    rows = (chosen.select("doc_id", "text", F.col("toxic").cast("double"))
            .mapInArrow(sets, "words array<long>, toxic double").toPandas())
    own, toxic = [np.asarray(w, np.int64).view(np.uint64) for w in rows["words"]], rows["toxic"].to_numpy(float)
    chain = Chain(own, np.column_stack([toxic_kinds(own, toxic), toxic]))
    shared = spark.sparkContext.broadcast(chain)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_blocks(batch.column(1)):
                p = shared.value.score(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), *(pa.array(p[:, k]) for k in range(3)),
                     pa.array(p[:, 2] > threshold)], ["doc_id", *(f"{n}_score" for n in names), "toxic"])

    return docs.mapInArrow(score, "doc_id long, kind_1_score double, kind_2_score double, "
                                  "toxic_score double, toxic boolean")
