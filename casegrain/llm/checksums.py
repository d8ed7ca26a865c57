"""Checksums of token lists."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructType

from casegrain.session import ship_package


def with_ids_crc32(df: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Replace a column of token lists by ``ids_crc32``.

    This is the unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    ship_package(df.sparkSession)
    kept = [c for c in df.columns if c != tokens_col]

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(len(kept))
            ids, offsets = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_pylist()
            sums = pa.array([crc32(ids[a:b]) for a, b in zip(offsets, offsets[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], sums], [*kept, "ids_crc32"])

    schema = StructType([df.schema[c] for c in kept]).add("ids_crc32", LongType())
    return df.select(*kept, tokens_col).mapInArrow(checksums, schema)
