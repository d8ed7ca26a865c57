"""Log-probabilities of texts by a hashed maximum-entropy language model.

A word's probability is that of its class given the words before it, times its share of the
class. The class comes from a softmax over hashed features of the history: the word before,
the kinds of the two words before, and two features that skip the nearest word. Classes are
the most frequent words, one each, and groups of all others by their last two bytes.

Word counts come from the whole training part. Frequent words' counts are broadcast up to a
fixed number; all others are joined. Weights are trained on the whole training part too: each
task runs gradient updates over its documents from the same start, and the results are
averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casegrain.llm.words import mixed, text_blocks, words_of
from casegrain.llm.work import saved
from casegrain.session import ship_package

END_WORD, BEFORE_TEXT = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
#: Classes: so many single words, then so many groups of words.
SINGLES, GROUPS = 31, 33
CLASSES = SINGLES + GROUPS
FEATURE_ROWS = 1 << 14
#: Counts of at most this many frequent words are broadcast.
BROADCAST_WORDS = 500_000
BATCH, STEP = 8192, 0.5


@dataclass
class Tokens:
    """The tokens of a block of texts: each word, then an end, text after text."""

    hashes: np.ndarray
    groups: np.ndarray
    text_of: np.ndarray


def tokens_of(texts: list[bytes]) -> Tokens:
    words = words_of(texts, lower=True)
    last = words.data[words.ends - 1].astype(np.uint64) << np.uint64(8) | words.data[np.maximum(words.ends - 2, 0)]
    groups = (mixed(last) % np.uint64(GROUPS - 1)).astype(np.int16)
    ends = np.cumsum(words.per_text())
    return Tokens(np.insert(words.hashes, ends, END_WORD), np.insert(groups, ends, GROUPS - 1),
                  np.insert(words.text_of, ends, np.arange(len(texts))))


def _texts(batch: pa.RecordBatch, column: int = 1) -> Iterator[tuple[int, list[bytes]]]:
    return text_blocks(batch.column(column))


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (hash), ``word_group`` and ``n`` over all texts; each task counts before the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def merged() -> tuple[np.ndarray, ...]:
            words, groups, n = (np.concatenate(x) for x in zip(*held))
            distinct, first, where = np.unique(words, return_index=True, return_inverse=True)
            return distinct, groups[first], np.bincount(where, n, len(distinct)).astype(np.int64)

        for batch in batches:
            for _, texts in _texts(batch):
                tokens = tokens_of(texts)
                held.append((tokens.hashes, tokens.groups, np.ones(len(tokens.hashes), np.int64)))
                if sum(len(h[0]) for h in held) > 3_000_000:
                    held = [merged()]
                    if len(held[0][0]) > 1_500_000:
                        yield from counted(*held.pop())
        if held:
            yield from counted(*merged())

    def counted(words: np.ndarray, groups: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        for a in range(0, len(words), 100_000):
            part = slice(a, a + 100_000)
            yield pa.RecordBatch.from_arrays([pa.array(words[part].view(np.int64)), pa.array(groups[part]),
                                              pa.array(n[part])], ["word", "word_group", "n"])

    return (docs.mapInArrow(count, "word long, word_group short, n long")
            .groupBy("word").agg(F.first("word_group").alias("word_group"), F.sum("n").alias("n")))


class Vocabulary:
    """Totals over all words and the counts of the frequent ones."""

    def __init__(self, counts: DataFrame):
        sizes = counts.groupBy("n").count().orderBy(F.desc("n")).toPandas()
        self.tokens, self.words = int((sizes["n"] * sizes["count"]).sum()), int(sizes["count"].sum())
        fits = sizes[sizes["count"].cumsum() <= BROADCAST_WORDS]["n"]
        # All words of a count or none: the broadcast part is the same on every run.
        head = counts.where(F.col("n") >= int(fits.min() if len(fits) else 2 ** 62)).toPandas()
        head = head.sort_values(["n", "word"], ascending=[False, True])
        self.singles = np.sort(head["word"].to_numpy()[:SINGLES].astype(np.int64).view(np.uint64))
        in_groups = counts.where(~F.col("word").isin(self.singles.view(np.int64).tolist()))
        totals = in_groups.groupBy("word_group").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
        self.group_tokens, self.group_words = np.zeros(GROUPS), np.zeros(GROUPS)
        self.group_tokens[totals["word_group"]], self.group_words[totals["word_group"]] = totals["n"], totals["words"]
        words = head["word"].to_numpy().astype(np.int64).view(np.uint64)
        order = np.argsort(words)
        self.frequent, self.counts = words[order], head["n"].to_numpy()[order]
        class_tokens = np.concatenate([self.count_of(self.singles), np.zeros(SINGLES - len(self.singles)), self.group_tokens])
        self.prior = np.log((class_tokens + 1) / (class_tokens + 1).sum()).astype(np.float32)

    def count_of(self, words: np.ndarray) -> np.ndarray:
        """Counts of frequent words, -1 for all others."""
        if not len(self.frequent):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.frequent, words), len(self.frequent) - 1)
        return np.where(self.frequent[at] == words, self.counts[at], -1)

    def classes(self, tokens: Tokens) -> np.ndarray:
        classes = tokens.groups.astype(np.int64) + SINGLES
        if len(self.singles):
            at = np.minimum(np.searchsorted(self.singles, tokens.hashes), len(self.singles) - 1)
            classes = np.where(self.singles[at] == tokens.hashes, at, classes)
        return classes


def history_features(tokens: Tokens, classes: np.ndarray) -> np.ndarray:
    """Rows of the weight table, four per token."""
    def before(values: np.ndarray, distance: int, nothing: int) -> np.ndarray:
        shifted = np.full(len(values), nothing, values.dtype)
        same = tokens.text_of[distance:] == tokens.text_of[:-distance or None]
        shifted[distance:][same] = values[:-distance][same]
        return shifted

    kinds = classes.astype(np.uint64)
    one, two, three = (before(kinds, k, CLASSES) for k in (1, 2, 3))
    base = np.uint64(CLASSES + 1)
    keys = (before(tokens.hashes, 1, BEFORE_TEXT), one * base + two,
            before(tokens.hashes, 2, BEFORE_TEXT), two * base + three)
    return np.stack([mixed(key + np.uint64(k << 40)) % np.uint64(FEATURE_ROWS) for k, key in enumerate(keys)]
                    ).astype(np.uint16)


def class_probabilities(weights: np.ndarray, prior: np.ndarray, features: np.ndarray) -> np.ndarray:
    scores = prior + sum(weights[rows] for rows in features)
    np.exp(scores - scores.max(axis=1, keepdims=True), out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def update(weights: np.ndarray, sizes: np.ndarray, prior: np.ndarray, features: np.ndarray, classes: np.ndarray) -> None:
    """One gradient step on a batch; ``sizes`` holds squared gradients, which slow down busy rows."""
    wrong = class_probabilities(weights, prior, features)
    wrong[np.arange(len(classes)), classes] -= 1
    for rows in features:
        order = np.argsort(rows, kind="stable")  # a radix sort for 16-bit numbers
        ordered = rows[order]
        starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
        distinct, slope = ordered[starts], np.add.reduceat(wrong[order], starts)
        sizes[distinct] += slope * slope
        weights[distinct] -= STEP * slope / np.sqrt(sizes[distinct] + 1)


def trained_weights(docs: DataFrame, vocabulary: "Vocabulary", rounds: int) -> np.ndarray:
    """Weights after ``rounds`` passes over all of ``docs``, averaged over tasks after each."""
    context = docs.sparkSession.sparkContext
    weights = np.zeros((FEATURE_ROWS, CLASSES), np.float32)
    for _ in range(rounds):
        start = context.broadcast((vocabulary, weights))

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, first = start.value
            own, sizes, seen = first.copy(), np.zeros_like(first), 0
            for batch in batches:
                for _, texts in _texts(batch):
                    tokens = tokens_of(texts)
                    classes = known.classes(tokens)
                    features = history_features(tokens, classes)
                    for a in range(0, len(classes), BATCH):
                        update(own, sizes, known.prior, features[:, a:a + BATCH], classes[a:a + BATCH])
                    seen += len(classes)
            if seen:
                yield pa.RecordBatch.from_arrays([pa.array([((own - first) * seen).tobytes()], pa.binary()),
                                                  pa.array([seen])], ["change", "seen"])

        def added(a: tuple, b: tuple) -> tuple:
            return a[0] + b[0], a[1] + b[1]

        changes = docs.mapInArrow(train, "change binary, seen long").rdd.map(
            lambda row: (np.frombuffer(row.change, np.float32), row.seen))
        change, seen = changes.treeAggregate((np.zeros(weights.size, np.float32), 0), added, added, depth=2)
        weights = weights + change.reshape(weights.shape) / max(seen, 1)
    return weights


def score_texts(docs: DataFrame, held_out: Column, rounds: int = 1, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One row per input row with its log10 probability, learned from rows where ``held_out`` is false.

    Columns: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (word counts alone, each plus one) and
    ``score`` (the model). NULL texts are just an end; rows with a NULL id count as held out;
    repeated rows are scored each; with nothing to learn from all words are equally unknown.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.coalesce(held_out, F.lit(True)).alias("held_out"))
    training = docs.where(~F.col("held_out"))
    counts = saved(word_counts(training), "word-counts")
    vocabulary = Vocabulary(counts)
    model = spark.sparkContext.broadcast((vocabulary, trained_weights(training, vocabulary, rounds)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights = model.value
        for batch in batches:
            for first, texts in _texts(batch):
                tokens = tokens_of(texts)
                classes = known.classes(tokens)
                features = history_features(tokens, classes)
                logs = np.concatenate([np.log10(class_probabilities(weights, known.prior, features[:, a:a + BATCH])[
                    np.arange(len(classes[a:a + BATCH])), classes[a:a + BATCH]]) for a in range(0, len(classes), BATCH)])
                counted = known.count_of(tokens.hashes)
                plus_one = np.log10(np.maximum(counted, 0) + 1.0)
                # A group keeps room for one more word, which all unknown ones share.
                group = np.maximum(classes - SINGLES, 0)
                share = plus_one - np.log10(known.group_tokens + known.group_words + 1)[group]
                logs = logs + np.where(classes >= SINGLES, share, 0)
                total = lambda values: np.bincount(tokens.text_of, values, len(texts))
                rare = np.flatnonzero(counted < 0)
                rare_ends = np.searchsorted(tokens.text_of[rare], np.arange(len(texts) + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), batch.column(2).slice(first, len(texts)),
                     pa.array(total(None)), pa.array(total(counted > 0).astype(np.int64)),
                     pa.array(total(plus_one)), pa.array(total(logs)),
                     pa.ListArray.from_arrays(pa.array(rare_ends, pa.int32()),
                                              pa.array(tokens.hashes[rare].view(np.int64)))],
                    ["doc_id", "held_out", "n_tokens", "n_known", "base", "score", "rare"])

    scored = saved(docs.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, base double, "
                                          "score double, rare array<long>")
                   .withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
            .groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_log")))
    nothing = F.lit(0)
    whole = np.log10(vocabulary.tokens + vocabulary.words + 1.0)
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", nothing)).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_log", nothing) - F.col("n_tokens") * F.lit(float(whole))).alias("base_score"),
        (F.col("score") + F.coalesce("rare_log", nothing)).alias("score"))
