"""Readers of the raw court exports, always with their declared all-string schemas.

Parquet is the production format and JSON Lines the format of small test exports; the
format is an argument, never derived from an environment name. Opinions and scraped
case pages can also be read as append-only file streams, bounded per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from casegrain import schemas

FORMATS = ("parquet", "json")


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Path of a raw table named ``name`` inside a folder of exports."""
    suffix = {"parquet": ".parquet", "json": ".jsonl"}[fmt]
    return f"{root.rstrip('/')}/{name}{suffix}"


def scan_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
               stream: bool = False, max_files_per_trigger: int = 10,
               multi_line: bool = False) -> DataFrame:
    """Read one table with a declared schema, as a batch or as a file stream."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; expected one of {FORMATS}")
    if stream:
        reader = (spark.readStream.schema(schema)
                  .option("maxFilesPerTrigger", max_files_per_trigger))
    else:
        reader = spark.read.schema(schema)
    if fmt == "json":
        reader = reader.option("multiLine", multi_line).option("mode", "PERMISSIVE")
    return reader.format(fmt).load(path)


def scan_courts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return scan_table(spark, path, schemas.COURTS, fmt)


def scan_dockets(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return scan_table(spark, path, schemas.DOCKETS, fmt)


def scan_clusters(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return scan_table(spark, path, schemas.CLUSTERS, fmt)


def scan_citations(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Citations with ``type`` renamed to ``citation_type``."""
    return (scan_table(spark, path, schemas.CITATIONS, fmt)
            .withColumnRenamed("type", "citation_type"))


def scan_opinions(spark: SparkSession, path: str, fmt: str = "parquet", stream: bool = False,
                  max_files_per_trigger: int = 10, partitions: int | None = None) -> DataFrame:
    """Opinions as a batch or as a file stream of at most ``max_files_per_trigger`` files.

    ``partitions`` spreads each read over that many tasks (512 in production), since a
    few large files of long texts would otherwise leave most cores idle.
    """
    df = scan_table(spark, path, schemas.OPINIONS, fmt, stream, max_files_per_trigger)
    if partitions:
        df = df.repartition(partitions)
    return df


def spread_if_undersplit(df: DataFrame, factor: int = 2) -> DataFrame:
    """Round-robin ``df`` over ``factor`` times the default parallelism when its scan
    yields fewer tasks than cores (a few large files with single row groups); a large
    input that already splits into many tasks is left as it is."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target * factor)
    return df


def scan_court_registry(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """The public court registry, a JSON array spanning many lines; ``type`` becomes
    ``court_type``. Nested ``dates`` objects arrive as JSON text."""
    return (scan_table(spark, path, schemas.COURT_REGISTRY, fmt, multi_line=(fmt == "json"))
            .withColumnRenamed("type", "court_type"))


def scan_scraped_cases(spark: SparkSession, path: str, fmt: str = "parquet",
                       stream: bool = False, max_files_per_trigger: int = 10) -> DataFrame:
    return scan_table(spark, path, schemas.SCRAPED_CASES, fmt, stream, max_files_per_trigger)


def scan_processed(spark: SparkSession, path: str, stream: bool = False,
                   max_files_per_trigger: int = 10) -> DataFrame:
    """The corpus folder written by the process job, partitioned by ``region_partition``.

    Partition discovery restores ``region_partition``; the declared schema keeps it a
    string, and a NULL region (the default-partition folder) reads back as NULL.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.schema(schemas.CORPUS)
    if stream:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(path)
    return df.select(*schemas.CORPUS_COLUMNS)
