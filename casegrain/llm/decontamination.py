"""Training documents that contain benchmark passages, found by spaced-seed hashing.

A seed is a fixed pattern of six words among at most ten consecutive ones. However the words
that a passage may differ in are spread over it, at least one seed avoids them all. Seeds of the benchmark's texts are looked up among
the seeds of the documents; around each hit the two texts are compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casegrain.llm.words import text_blocks, window_hashes, words_of
from casegrain.session import ship_package

#: Compared word positions of each seed. Together they hit every passage that SHARE allows.
SEEDS = ((0, 1, 2, 4, 8, 9), (0, 1, 2, 3, 4, 5), (0, 1, 3, 5, 8, 9), (0, 1, 3, 4, 6, 7), (0, 1, 2, 5, 6, 7))
#: A passage counts if this share of the words agrees over this many words (or all of a
#: shorter benchmark text).
SHARE, STRETCH = 0.8, 20
#: The benchmark is broadcast in parts of about this many characters.
PART_CHARS = 20_000_000
SCHEMA = "doc_id long, item_id long, first_word int, n_words int"
FILTER_BITS = 22


class Benchmark:
    """The seeds of benchmark texts, ready for lookup."""

    def __init__(self, item_ids: list[int], texts: list[str]):
        self.item_ids = item_ids
        words = words_of([t.encode() for t in texts], lower=True)
        self.hashes = np.split(words.hashes, np.cumsum(words.per_text())[:-1])
        firsts = np.concatenate(([0], np.cumsum(words.per_text())))
        found = []
        for number, seed in enumerate(SEEDS):
            at, hashes = window_hashes(words, seed)
            found.append((hashes + np.uint64(number), words.text_of[at], at - firsts[words.text_of[at]]))
        seeds, items, positions = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.items, self.positions = seeds[order], items[order], positions[order]
        self.present = np.zeros(1 << FILTER_BITS, bool)
        self.present[self.seeds >> np.uint64(64 - FILTER_BITS)] = True

    def alignments(self, texts: list[bytes]) -> Iterator[tuple[int, int, int, int]]:
        """Passages as (text, item, first word, number of words)."""
        words = words_of(texts, lower=True)
        firsts = np.concatenate(([0], np.cumsum(words.per_text())))
        lines = set()
        for number, seed in enumerate(SEEDS):
            at, hashes = window_hashes(words, seed)
            hashes = hashes + np.uint64(number)
            likely = np.flatnonzero(self.present[hashes >> np.uint64(64 - FILTER_BITS)])
            low = np.searchsorted(self.seeds, hashes[likely], "left")
            high = np.searchsorted(self.seeds, hashes[likely], "right")
            for k, a, b in zip(at[likely].tolist(), low.tolist(), high.tolist()):
                text = int(words.text_of[k])
                lines.update((text, int(self.items[j]), k - int(firsts[text]) - int(self.positions[j]))
                             for j in range(a, b))
        for text, item, shift in sorted(lines):
            own = words.hashes[firsts[text]:firsts[text + 1]]
            other = self.hashes[item]
            start, end = max(shift, 0), min(shift + len(other), len(own))
            same = own[start:end] == other[start - shift:end - shift]
            stretch = min(STRETCH, len(other))
            sums = np.concatenate(([0], np.cumsum(same)))
            good = np.flatnonzero(sums[stretch:] - sums[:-stretch] >= SHARE * stretch)
            if len(good):
                yield text, item, start + int(good[0]), int(good[-1] - good[0]) + stretch


def _passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    rows = items.toPandas()
    if rows.empty:
        return docs.sparkSession.createDataFrame([], SCHEMA)
    shared = docs.sparkSession.sparkContext.broadcast((rows["item_id"].tolist(), rows["text"].tolist()))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = Benchmark(*shared.value)
        for batch in batches:
            found = defaultdict(list)
            doc_ids = batch.column(0).to_pylist()
            for first, texts in text_blocks(batch.column(1)):
                for text, item, start, length in benchmark.alignments(texts):
                    for name, value in (("doc_id", doc_ids[first + text]), ("item_id", benchmark.item_ids[item]),
                                        ("first_word", start), ("n_words", length)):
                        found[name].append(value)
            if found:
                yield pa.RecordBatch.from_pydict(found, pa.schema(
                    [("doc_id", pa.int64()), ("item_id", pa.int64()),
                     ("first_word", pa.int32()), ("n_words", pa.int32())]))

    return docs.mapInArrow(find, SCHEMA)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text") -> DataFrame:
    """One row per benchmark passage in a document.

    Columns ``doc_id``, ``item_id``, ``first_word`` (counted from 0) and ``n_words``. Words are
    compared without regard to A-Z case. Benchmark texts of fewer than ten words are too
    short to tell a leak from chance and match nothing, as do NULL texts. The benchmark is
    broadcast in parts of bounded size, each compared with all documents; repeated rows give
    repeated results.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).cast("long").alias("item_id"),
                             F.col(item_text_col).alias("text")).where("text is not null")
    parts = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // PART_CHARS + 1
    chosen = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    return reduce(DataFrame.union, (_passages(docs, items.where(chosen == k)) for k in range(parts)))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, **columns: str) -> DataFrame:
    """One row per document with a benchmark passage: ``doc_id``, sorted ``item_ids`` and ``n_passages``."""
    return (benchmark_passages(docs, benchmark, **columns).groupBy("doc_id")
            .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.count("*").alias("n_passages")))
