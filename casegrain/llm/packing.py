"""Training sequences that never cross documents, by power-of-two decomposition.

A document's token count is a sum of powers of two, the largest being the sequence length.
Each such piece is a sequence of its own, so nothing is padded, and pieces of equal length lie
in one folder, so every batch drawn from it is a full rectangle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casegrain.llm.token_files import encoded_blocks, token_lists
from casegrain.session import fresh_work_dir, ship_package

SCHEMA = "doc_id long, start long, doc_tokens long, length int, tokens array<int>"


def binary_lengths(n_tokens: int, longest: int) -> list[int]:
    """Full sequences, then the powers of two of the rest, largest first."""
    full, rest = divmod(n_tokens, longest)
    return [longest] * full + [1 << bit for bit in reversed(range(longest.bit_length())) if rest >> bit & 1]


def pack_documents(docs: DataFrame, tokenizer_file: str, path: str | None = None, longest: int = 2048,
                   end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write and return one row per sequence, which is one piece of one document.

    Columns: ``doc_id``, ``start`` (the document's ids before the piece), ``doc_tokens``,
    ``length`` (a power of two up to ``longest``, which must be one), ``tokens``,
    ``sequence_id`` and ``offset`` (always 0). ``end_id`` closes each document. The files go
    to ``path``, by default a new folder in the work folder, in one subfolder per length. A
    NULL text counts as empty and packs as its end id; repeated rows are packed each; an
    empty table gives no sequences.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids in encoded_blocks(batches, tokenizer_file, end_id):
            owners, starts, lengths, pieces = [], [], [], []
            for k, raw in enumerate(ids):
                at = 0
                for length in binary_lengths(len(raw) // 4, longest):
                    owners.append(k)
                    starts.append(at)
                    lengths.append(length)
                    pieces.append(raw[4 * at:4 * (at + length)])
                    at += length
            totals = np.array([len(raw) // 4 for raw in ids])[owners]
            yield pa.RecordBatch.from_arrays(
                [pa.array([doc_ids[k] for k in owners], pa.int64()), pa.array(starts, pa.int64()),
                 pa.array(totals), pa.array(lengths, pa.int32()), token_lists(pieces)],
                ["doc_id", "start", "doc_tokens", "length", "tokens"])

    path = path or fresh_work_dir(spark, "sequences")
    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
     .mapInArrow(pack, SCHEMA).write.option("compression", "zstd").partitionBy("length").parquet(path))
    return (spark.read.schema(SCHEMA).parquet(path)
            .withColumn("sequence_id", F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("long")))
