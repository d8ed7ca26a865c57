"""Text quality rules as a short-circuit cascade.

Every text gets five counts and a base test. The rules after that only ever see texts that all
earlier rules let pass, so they are ordered by how many texts each rejects per second of work,
as measured on a sample. The order changes the cost, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casegrain.llm.words import IS_SPACE, text_blocks, window_hashes, words_of
from casegrain.session import ship_package

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
CAPITALS = bytes(range(65, 91))
SMALL_LETTERS = bytes(range(97, 123))
MARKS = b"!?"
WINDOW = 8
#: First rows of each partition that the rules' cost and selectivity are measured on.
SAMPLE_ROWS = 250
SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, base_failed boolean, kept boolean")


def _count(text: bytes, chars: bytes) -> int:
    return len(text) - len(text.translate(None, chars))


def many_symbols(text: bytes) -> bool:
    """More than one symbol for every five words."""
    return 5 * _count(text, SYMBOLS) > len(text.split())


def shouting(text: bytes) -> bool:
    """Over half of the ASCII letters are capitals."""
    return _count(text, CAPITALS) > _count(text, SMALL_LETTERS)


def many_marks(text: bytes) -> bool:
    """An exclamation or question mark for every third word or more."""
    return 3 * _count(text, MARKS) > len(text.split())


def repeated_lines(text: bytes) -> bool:
    """Over 30 % of the lines with words repeat an earlier line."""
    return 10 * duplicate_lines(text) > 3 * sum(not line.isspace() and line != b"" for line in text.split(b"\n"))


def odd_word_length(text: bytes) -> bool:
    """Words have under 2 or over 15 characters on average."""
    words, chars = len(text.split()), len(text.decode()) - _count(text, SPACES)
    return not 2 * words <= chars <= 15 * words


Rule = Callable[[bytes], bool]
RULES: tuple[Rule, ...] = (many_symbols, shouting, many_marks, repeated_lines, odd_word_length)


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.translate(None, SPACES)]
    return len(lines) - len(set(lines))


def ordered_rules(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> tuple[Rule, ...]:
    """The rules by rejected texts per second, best first; ``texts`` has one column and stays in its tasks."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejected = [0.0] * len(rules), [0] * len(rules)
        for batch in batches:
            for text in batch.column(0):
                data = text.as_py().encode()
                for k, rule in enumerate(rules):
                    began = time.perf_counter()
                    rejected[k] += bool(rule(data))
                    seconds[k] += time.perf_counter() - began
        yield pa.RecordBatch.from_arrays([pa.array(range(len(rules)), pa.int32()), pa.array(seconds, pa.float64()),
                                          pa.array(rejected, pa.int64())], ["rule", "seconds", "rejected"])

    measured = (texts.mapInArrow(measure, "rule int, seconds double, rejected long")
                .groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")).collect())
    gain = {row.rule: row.rejected / max(row.seconds, 1e-9) for row in measured}
    return tuple(rules[k] for k in sorted(range(len(rules)), key=lambda k: -gain.get(k, 0)))


def text_counts(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The five counts of each text, from the whole text."""
    words = words_of(texts)
    n_words = words.per_text()
    in_word = ~IS_SPACE[words.data] & ((words.data & 0xC0) != 0x80)
    first, hashes = window_hashes(words, tuple(range(WINDOW)))
    keys = hashes ^ (words.text_of[first].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    _, group, sizes = np.unique(keys, return_inverse=True, return_counts=True)
    repeats = first[sizes[group] > 1]
    steps = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(steps, repeats, 1)
    np.add.at(steps, repeats + WINDOW, -1)
    repeated = np.cumsum(steps[:-1]) > 0
    return {"n_words": n_words, "word_chars": np.add.reduceat(in_word, words.text_starts[:-1], dtype=np.int64),
            "n_symbols": np.array([_count(t, SYMBOLS) for t in texts]),
            "n_dup_lines": np.array([duplicate_lines(t) for t in texts]),
            "n_repeat_words": np.bincount(words.text_of[repeated], minlength=len(texts))}


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per input row with its counts, ``base_failed`` and ``kept``.

    The base test fails texts of fewer than 20 words and those with over 30 % of their words
    in repeated windows of eight. ``kept`` is true if the base test and all rules pass. NULL
    texts have no words and fail; repeated rows are judged each.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    in_partition = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    cascade = ordered_rules(docs.select("text").where(in_partition < SAMPLE_ROWS).where("text is not null"), rules)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_blocks(batch.column(1)):
                counts = text_counts(texts)
                failed = (counts["n_words"] < 20) | (100 * counts["n_repeat_words"] > 30 * counts["n_words"])
                kept = [not bad and not any(rule(text) for rule in cascade) for text, bad in zip(texts, failed)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), *map(pa.array, counts.values()),
                     pa.array(failed), pa.array(kept)],
                    ["doc_id", *counts, "base_failed", "kept"])

    return docs.mapInArrow(judge, SCHEMA)
