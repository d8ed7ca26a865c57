"""Removal of long byte strings that occur more than once in a corpus.

Sorting a suffix for every byte would cost many times the corpus, so positions are sampled as
in a difference cover: two equal strings of LENGTH bytes always have a sampled position at the
same offset. Here that is the place of the string's smallest 80-byte hash, which depends on
nothing but the string. Sampled positions are named by those 80 bytes and sorted by name and
surroundings. Neighbours whose whole surroundings agree are repeats throughout; where only the
names agree, the remaining positions around them are compared string by string.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casegrain.llm.words import BASE, BYTE_VALUES, _powers, blocks, mixed, text_blocks
from casegrain.llm.work import saved
from casegrain.session import ship_package

LENGTH = 200
NAME_BYTES = 80
PLACE_BITS = 26
#: Longer texts are handled in overlapping parts, to bound memory and places.
PART_BYTES = 1 << 23


class Hasher:
    """Hashes of any byte ranges of one block, from running sums."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * _powers(BASE, len(data)), out=self.sums[1:])
        self.back = _powers(pow(BASE, -1, 2 ** 64), len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))


def _smallest_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """The minimum of every ``reach`` consecutive values."""
    span, smallest = 1, values
    while 2 * span <= reach:
        smallest = np.minimum(smallest[:-span], smallest[span:])
        span *= 2
    count = len(values) - reach + 1
    return np.minimum(smallest[:count], smallest[reach - span:reach - span + count])


def sampled_positions(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The stretches of strings that share a sampled position.

    Returns, per stretch, its text's number, the first string's ``start`` in the text, the number
    of ``strings``, the ``name`` of the position and the hash of all ``surroundings``.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    limits = np.concatenate(([0], np.cumsum([len(t) for t in texts], dtype=np.int64)))
    lengths = np.maximum(np.diff(limits) - LENGTH + 1, 0)
    text_of = np.repeat(np.arange(len(texts)), lengths)
    if not len(text_of):
        return {k: np.empty(0, np.int64) for k in ("text", "start", "strings", "name", "surroundings")}
    starts = np.arange(len(text_of)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + limits[text_of]
    hashed = Hasher(data)
    places = np.arange(len(data) - NAME_BYTES + 1)
    names = hashed(places, places + NAME_BYTES)
    low = np.uint64((1 << PLACE_BITS) - 1)
    ranked = _smallest_in_reach((names & ~low) | places.astype(np.uint64), LENGTH - NAME_BYTES + 1)
    place = (ranked[starts] & low).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], (place[1:] != place[:-1]) | (text_of[1:] != text_of[:-1]))))
    strings = np.diff(np.append(first, len(starts)))
    begin = starts[first]
    return {"text": text_of[first], "start": begin - limits[text_of[first]], "strings": strings,
            "name": names[place[first]].view(np.int64),
            "surroundings": hashed(begin, begin + strings - 1 + LENGTH).view(np.int64)}


def _parts(text: bytes, longest: int) -> Iterator[tuple[int, bytes]]:
    """Parts of a text with their starts; each string of LENGTH bytes starts in exactly one part."""
    for start in range(0, max(len(text) - LENGTH + 1, 1), longest - LENGTH + 1):
        yield start, text[start:start + longest]


def _pieces(texts: list[bytes], longest: int = PART_BYTES) -> Iterator[tuple[int, int, list[bytes]]]:
    """Blocks of at most about ``longest`` bytes: the first text's number, its start and the texts."""
    for first, block in blocks(texts):
        if sum(map(len, block)) <= longest:
            yield first, 0, block
        else:
            for k, text in enumerate(block):
                for start, part in _parts(text, longest):
                    yield first + k, start, [part]


def _positions(docs: DataFrame) -> DataFrame:
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, first, offset, texts in ((at, *piece) for at, block in text_blocks(batch.column(2)) for piece in _pieces(block)):
                found = sampled_positions(texts)
                rows = pa.array(at + first + found["text"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(offset + found["start"], pa.int32()),
                     pa.array(found["strings"], pa.int32()), pa.array(found["name"]), pa.array(found["surroundings"])],
                    ["key", "doc_id", "start", "strings", "name", "surroundings"])

    return docs.where(F.octet_length("text") >= LENGTH).mapInArrow(
        sample, "key long, doc_id long, start int, strings int, name long, surroundings long")


def _compared_strings(suspects: DataFrame, keep_first: bool) -> DataFrame:
    """Starts of strings to remove where only the names agreed: ``key``, ``doc_id``, ``starts``."""
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, doc_id, text, marks in zip(*(c.to_pylist() for c in batch.columns)):
                compared = [m for m in marks if m["compared"]]
                if not compared:
                    continue
                starts = np.concatenate([np.arange(m["start"], m["start"] + m["strings"]) for m in compared])
                whole = np.repeat([m["whole"] for m in compared], [m["strings"] for m in compared])
                for offset, part in _parts(text.encode(), PART_BYTES):
                    here = (starts >= offset) & (starts <= offset + len(part) - LENGTH)
                    own = starts[here]
                    if not len(own):
                        continue
                    hashes = Hasher(np.frombuffer(part, np.uint8))(own - offset, own - offset + LENGTH)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([key] * len(own), pa.int64()), pa.array([doc_id] * len(own), pa.int64()),
                         pa.array(own, pa.int32()), pa.array(whole[here]), pa.array(hashes.view(np.int64))],
                        ["key", "doc_id", "start", "whole", "string"])

    same = Window.partitionBy("string")
    repeated = (F.row_number().over(same.orderBy("key", "start")) > 1 if keep_first
                else (F.count("*").over(same) > 1) & ~F.col("whole"))
    return (suspects.select("key", "doc_id", "text", "marks")
            .mapInArrow(strings, "key long, doc_id long, start int, whole boolean, string long")
            .withColumn("repeated", repeated).where("repeated")
            .groupBy("key", "doc_id").agg(F.collect_list("start").alias("starts")))


def _same_row(a: DataFrame, b: DataFrame) -> Column:
    return (a["key"] == b["key"]) & a["doc_id"].eqNullSafe(b["doc_id"])


def _cut(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The bytes outside all spans, and the number of separate stretches removed."""
    steps = np.zeros(len(text) + 1, np.int32)
    for start, end in spans:
        steps[start] += 1
        steps[end] -= 1
    removed = np.cumsum(steps[:-1]) > 0
    stretches = int(np.count_nonzero(removed[1:] & ~removed[:-1]) + removed[:1].sum())
    return np.frombuffer(text, np.uint8)[~removed].tobytes(), stretches


CUT_SCHEMA = "n_removed long, n_spans long, kept_sha256 string, kept string"


def _cut_text(text: str, marks: list, starts: list | None) -> tuple[int, int, str, str | None]:
    data = text.encode()
    spans = [(m["start"], m["start"] + m["strings"] - 1 + LENGTH) for m in marks if m["removed"]]
    kept, stretches = _cut(data, spans + [(s, s + LENGTH) for s in starts or ()])
    return len(data) - len(kept), stretches, sha256(kept).hexdigest(), kept.decode(errors="ignore") if stretches else None


def remove_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         carried: tuple[str, ...] = (), keep_first: bool = False) -> DataFrame:
    """Remove every byte covered by a string of LENGTH bytes that also starts anywhere else.

    One row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (separate stretches
    removed), ``kept_sha256``, ``kept`` (the remaining text, which loses characters cut in half)
    and ``carried``, a struct of the input columns named so. All copies go, strings may overlap,
    and none crosses documents. NULL texts count as empty; repeated rows are copies of each
    other; an empty table gives an empty result.

    With ``keep_first`` one copy of each string stays, all those that two documents share in the
    same one. Rows must then differ in id or text, and text that overlaps its own copy still
    goes, such as a long run of one character.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       (F.struct(*carried) if carried else F.lit(None).cast("int")).alias("carried"))
    docs = docs.select(F.xxhash64("doc_id", "text").alias("key"), "*")
    by_name, by_all = Window.partitionBy("name"), Window.partitionBy("name", "surroundings")
    shared = (_positions(docs.select("key", "doc_id", "text"))
              .withColumn("named", F.count("*").over(by_name)).where("named > 1")
              .withColumn("agreeing", F.count("*").over(by_all))
              .withColumn("turn", F.row_number().over(by_all.orderBy("key", "start"))))
    # One of each group of agreeing surroundings is compared with the others of its name.
    marks = shared.select("key", "doc_id", F.struct(
        "start", "strings", (F.col("agreeing") > 1).alias("whole"),
        F.expr("agreeing > 1 and turn > 1" if keep_first else "agreeing > 1").alias("removed"),
        F.expr("named > agreeing and turn = 1").alias("compared")).alias("mark"))
    marks = (marks.where("mark.whole or mark.compared").groupBy("key", "doc_id")
             .agg(F.collect_list("mark").alias("marks")))
    rows = saved(docs.join(marks, _same_row(docs, marks), "left").select(
        docs["key"], docs["doc_id"], "text", "carried", "marks"), "suspects")
    suspects = rows.where("marks is not null")
    starts = _compared_strings(suspects, keep_first)
    cut = F.udf(_cut_text, CUT_SCHEMA, useArrow=True)
    changed = (suspects.join(starts, _same_row(suspects, starts), "left")
               .select(suspects["doc_id"], "text", "carried", cut("text", "marks", "starts").alias("cut")))
    none, whole = F.lit(0).cast("long"), F.col("text")
    unchanged = rows.where("marks is null").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"),
        F.sha2("text", 256).alias("kept_sha256"), whole.alias("kept"), "carried")
    return unchanged.union(changed.select(
        "doc_id", F.octet_length("text").cast("long"), "cut.n_removed", "cut.n_spans", "cut.kept_sha256",
        F.coalesce("cut.kept", "text"), "carried"))
