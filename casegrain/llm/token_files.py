"""Token ids of a corpus as sorted Parquet files with list columns.

Each file holds one range of document ids in ascending order. Token lists are dictionary
encoded (two bytes an id or less), ids and positions delta encoded, and Parquet's page indexes
let a reader fetch the metadata, or the tokens of a few documents, without the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casegrain.llm.token_ids import encoder
from casegrain.llm.words import text_blocks
from casegrain.session import ship_package

SCHEMA = "doc_id long, shard int, shard_start long, n_tokens long, tokens array<int>"
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#tokens.list.element": "true",
}


def token_lists(ids: list[bytes]) -> pa.ListArray:
    """Little-endian 32-bit ids as an Arrow list column."""
    offsets = np.concatenate(([0], np.cumsum([len(x) // 4 for x in ids]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def encoded_blocks(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int) -> Iterator[tuple[list, list[bytes]]]:
    """Document ids and token ids, ``end_id`` last, of batches with columns doc_id and text."""
    end = np.array([end_id], "<u4").tobytes()
    for batch in batches:
        doc_ids = batch.column(0).to_pylist()
        for first, texts in text_blocks(batch.column(1)):
            ids = encoder(tokenizer_file).encode([text.decode() for text in texts])
            yield doc_ids[first:first + len(texts)], [x + end for x in ids]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts, add ``end_id`` to each, and write them in ascending id order.

    A NULL text counts as empty, so every row has at least its end id. Repeated rows stay,
    next to each other; an empty table gives an empty folder of files.
    """
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        for doc_ids, ids in encoded_blocks(batches, tokenizer_file, end_id):
            counts = np.array([len(x) // 4 for x in ids])
            ends = start + np.cumsum(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(np.full(len(ids), shard, np.int32)),
                 pa.array(ends - counts), pa.array(counts), token_lists(ids)],
                ["doc_id", "shard", "shard_start", "n_tokens", "tokens"])
            start = int(ends[-1])

    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, SCHEMA).write.options(**PARQUET_OPTIONS).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The files' documents: ``doc_id``, ``start``, ``n_tokens`` and ``tokens``.

    ``start`` counts the ids of all documents before this one. Columns and filters on
    ``doc_id`` reach the files, so metadata alone never reads tokens.
    """
    files = spark.read.schema(SCHEMA).parquet(path)
    totals = files.groupBy("shard").agg(F.max(F.expr("shard_start + n_tokens")).alias("total"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file: the number of files bounds what is broadcast.
    before = totals.select("shard", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    return files.join(F.broadcast(before), "shard").select(
        "doc_id", F.expr("before + shard_start").alias("start"), "n_tokens", "tokens")
