"""Parquet sinks: the corpus partitioned by region, from a batch or a stream.

Files hold at most 30,000 rows. A batch is gathered by region before writing, with large
regions split by size, so the number of files follows the data and not the number of tasks.
``files_per_region`` fixes the number instead, by a hash of the opinion id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

MAX_ROWS_PER_FILE = 30_000
PARTITION_COLUMN = "region_partition"


def _bucketed(df: DataFrame, files_per_region: int | None, key: str) -> DataFrame:
    if not files_per_region:
        return df.hint("rebalance", F.col(PARTITION_COLUMN))
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(files_per_region))
    return df.repartition(F.col(PARTITION_COLUMN), bucket)


def write_corpus(corpus: DataFrame, path: str, mode: str = "errorifexists",
                 files_per_region: int | None = None, key: str = "opinion_id") -> None:
    """Write a batch corpus partitioned by ``region_partition``; a NULL region goes to
    the default-partition folder and reads back as NULL."""
    (_bucketed(corpus, files_per_region, key).write
     .mode(mode)
     .option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
     .partitionBy(PARTITION_COLUMN)
     .parquet(path))


def write_partitioned(df: DataFrame, path: str, checkpoint: str | None = None,
                      partition_by: list[str] | None = None, available_now: bool = True,
                      query_name: str | None = None) -> StreamingQuery | None:
    """Append a batch or a stream to Parquet, optionally partitioned.

    A stream needs its own explicit ``checkpoint`` folder, so a restart resumes exactly
    where it stopped; with ``available_now`` it drains the available input in bounded
    micro-batches and stops. A partitioned stream gathers each micro-batch by partition, since
    otherwise every task would leave a small file in every partition.
    """
    if not df.isStreaming:
        writer = df.write.mode("append").option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return None
    if checkpoint is None:
        raise ValueError("a streaming write needs an explicit checkpoint folder")
    if partition_by:
        df = df.repartition(*partition_by)
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint)
              .option("maxRecordsPerFile", MAX_ROWS_PER_FILE))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path)
