"""Approximate nearest neighbours by inner product, for many queries at once.

A forest of random-projection trees, fitted on a bounded sample, sends every vector to one leaf
in each tree and every query to the leaves worth searching. Leaves meet their queries in blocks
of bounded size, where inner products are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from casegrain.llm.projection_forest import Forest
from casegrain.llm.vectors import finite_vectors, usual_length
from casegrain.llm.work import saved
from casegrain.session import ship_package

TREES = 4
#: Leaves are split until they hold about this many vectors, as far as the sample can tell.
LEAF_ROWS = 256
SAMPLED_PER_LEAF = 16
#: The sample has this many numbers at most: 16,384 vectors of 64.
SAMPLE_NUMBERS = 1 << 20
#: Larger leaves are dealt out over several blocks of this many vectors.
BLOCK_ROWS = 8192
#: How much of the sample's own neighbours a search must find.
RECALL = 0.96
QUERIES_AT_ONCE = 256
BLOCK_SCHEMA = "block long, asking boolean, key long, least double, ids array<long>, vector binary"


def _usable(rows: DataFrame, id_col: str, vector_col: str, length: int) -> DataFrame:
    """``id``, ``vector`` (in the column's own precision) and its ``norm``, without vectors that can't take part."""
    kind = rows.schema[vector_col].dataType
    stored = "<f4" if isinstance(kind, ArrayType) and isinstance(kind.elementType, FloatType) else "<f8"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, matrix = finite_vectors(batch.column(1), length)
            used = matrix.any(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(places[used])), pa.array([v.tobytes() for v in matrix[used].astype(stored)], pa.binary()),
                 pa.array(np.linalg.norm(matrix[used], axis=1))], ["id", "vector", "norm"])

    return (rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>"))
            .where("id is not null").mapInArrow(pack, "id long, vector binary, norm double"))


def _matrix(vectors: pa.Array, length: int) -> np.ndarray:
    raw = b"".join(vectors.to_pylist())
    width = len(raw) // max(len(vectors) * length, 1)
    return np.frombuffer(raw, f"<f{width or 8}").reshape(len(vectors), length).astype(np.float64)


def _reached(scores: np.ndarray, most: int) -> np.ndarray:
    """The score that the ``most`` best of each row reach."""
    if scores.shape[1] < most:
        return np.full(len(scores), -np.inf)
    return np.partition(scores, scores.shape[1] - most, axis=1)[:, scores.shape[1] - most]


def _bounds(queries: np.ndarray, visits: list[list[int]], sample: np.ndarray, forest: Forest, most: int) -> np.ndarray:
    """A score that at least ``most`` vectors reach in the leaves that each query visits."""
    open_leaves = np.zeros((len(queries), len(forest.share)), bool)
    for row, leaves in zip(open_leaves, visits):
        row[leaves] = True
    seen = np.logical_or.reduce([open_leaves[:, leaves] for leaves in forest.sampled.T])
    return _reached(np.where(seen, queries @ sample.T, -np.inf), most)


def _hits(queries: np.ndarray, least: np.ndarray, vectors: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """Pairs of query and vector that can be among the query's ``most`` best, with their scores."""
    scores = queries @ vectors.T
    full = np.flatnonzero((scores >= least[:, None]).sum(axis=1) > most)
    if len(full):
        least = least.copy()
        least[full] = _reached(scores[full], most)
    # Matrix products round differently from place to place, so near ties stay in.
    slack = 1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    asked, found = np.nonzero(scores >= (least - slack)[:, None])
    return asked, found, (queries[asked] * vectors[found]).sum(axis=1)


def nearest_vectors(rows: DataFrame, queries: DataFrame, neighbours: int = 20, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """Find the ``neighbours`` rows with the largest inner products for each of ``queries``.

    Both tables have ``id_col`` and ``vector_col``; a row never is its own query's neighbour. The
    result has ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, which is exact. Equal
    scores rank by id. Some true neighbours may be missing, others then follow in their place;
    tables of up to 2 * LEAF_ROWS distinct vectors are searched whole.

    Vectors that are NULL, zero, of another length than most, or that hold NULL or non-finite
    entries take no part, nor do rows without an id. Repeated rows count once. Copies of one
    vector are searched as one: only the smallest ids of each can be among the results.
    """
    spark = rows.sparkSession
    ship_package(spark)
    most, length = neighbours + 1, usual_length(rows, vector_col)
    copies = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    vectors = saved(_usable(rows, id_col, vector_col, length).withColumn("copy", copies).where(F.col("copy") <= most)
                    .groupBy("vector").agg(F.max("norm").alias("norm"), F.sort_array(F.collect_set("id")).alias("ids")), "vectors")
    asked = _usable(queries, id_col, vector_col, length).select("id", "vector").distinct()
    distinct = saved(asked.select("vector").distinct().withColumn("key", F.monotonically_increasing_id()), "queries")

    count, longest = vectors.agg(F.count("*"), F.coalesce(F.max("norm"), F.lit(0.0))).first()
    wanted = SAMPLE_NUMBERS // max(length, 1)
    sample = _matrix(vectors.where(F.pmod(F.xxhash64("vector"), F.lit(1 << 40)) <= (1 << 40) * wanted / max(count, 1))
                     .select("vector").limit(wanted).toArrow().column(0), length)
    leaves = max(min(count // LEAF_ROWS, len(sample) // SAMPLED_PER_LEAF), 1)
    forest = Forest(sample, longest, TREES, leaves.bit_length() - 1)
    if forest.depth:
        forest.learn_reach(sample, neighbours, RECALL)
    blocks = np.maximum(np.ceil(forest.share * count / BLOCK_ROWS), 1).astype(np.int64)
    first_block = np.cumsum(blocks) - blocks

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector once per tree, in one of its leaf's blocks."""
        for batch in batches:
            leaf = forest.leaves_of(_matrix(batch.column(0), length))
            spread = np.arange(len(leaf))[:, None] % blocks[leaf]
            row = pa.array(np.repeat(np.arange(len(leaf)), forest.trees))
            none = pa.nulls(len(row))
            yield pa.RecordBatch.from_arrays(
                [pa.array((first_block[leaf] + spread).ravel()), pa.array(np.zeros(len(row), bool)), none.cast(pa.int64()),
                 none.cast(pa.float64()), batch.column(1).take(row), batch.column(0).take(row)],
                ["block", "asking", "key", "least", "ids", "vector"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query once per block that it searches."""
        for batch in batches:
            for start in range(0, batch.num_rows, QUERIES_AT_ONCE):
                part = batch.slice(start, QUERIES_AT_ONCE)
                matrix = _matrix(part.column(0), length)
                leaves = forest.visited(matrix)
                least = _bounds(matrix, leaves, sample, forest, most)
                visits = [np.concatenate([np.arange(first_block[x], first_block[x] + blocks[x]) for x in own]) for own in leaves]
                row = pa.array(np.repeat(np.arange(len(visits)), [len(v) for v in visits]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(visits)), pa.array(np.ones(len(row), bool)), part.column(1).take(row),
                     pa.array(least).take(row), pa.nulls(len(row), pa.list_(pa.int64())),
                     part.column(0).take(row)], ["block", "asking", "key", "least", "ids", "vector"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hold one block's vectors at a time and score the queries that follow them."""
        block, held, ids, ready = None, [], [], None
        for batch in batches:
            place, asking = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            edges = np.flatnonzero((place[1:] != place[:-1]) | (asking[1:] != asking[:-1])) + 1
            for start, end in zip([0, *edges], [*edges, len(place)]):
                part = batch.slice(start, end - start)
                if place[start] != block:
                    block, held, ids, ready = place[start], [], [], None
                if not asking[start]:
                    held.append(_matrix(part.column(5), length))
                    ids.append(part.column(4))
                    continue
                if not held:
                    continue
                ready = ready or (np.concatenate(held), pa.concat_arrays(ids))
                for at in range(0, part.num_rows, QUERIES_AT_ONCE):
                    some = part.slice(at, QUERIES_AT_ONCE)
                    query, vector, scores = _hits(_matrix(some.column(5), length), some.column(3).to_numpy(), ready[0], most)
                    found = ready[1].take(pa.array(vector))
                    owner = pa.array(np.repeat(np.arange(len(found)), np.diff(found.offsets.to_numpy())))
                    yield pa.RecordBatch.from_arrays(
                        [some.column(2).take(pa.array(query)).take(owner), found.flatten(), pa.array(scores).take(owner)],
                        ["key", "vec_id", "score"])

    met = (vectors.select("vector", "ids").mapInArrow(place, BLOCK_SCHEMA)
           .union(distinct.select("vector", "key").mapInArrow(ask, BLOCK_SCHEMA))
           .repartition("block").sortWithinPartitions("block", "asking"))
    # A pair found in several trees has the same score and id each time, hence the same rank.
    order = F.dense_rank().over(Window.partitionBy("key").orderBy(F.desc("score"), "vec_id"))
    best = (met.mapInArrow(match, "key long, vec_id long, score double").withColumn("order", order)
            .where(F.col("order") <= most).groupBy("key")
            .agg(F.sort_array(F.collect_set(F.struct("order", "vec_id", "score"))).alias("best")))
    others = F.filter("best", lambda hit: hit["vec_id"] != F.col("id"))
    return (asked.join(distinct, "vector").join(best, "key")
            .select(F.col("id").alias("query_id"), F.posexplode(F.slice(others, 1, neighbours)).alias("rank", "hit"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score"))
