"""Versioned tables and dated folders.

A published table lives under ``root/v0``, ``root/v1``, ...; ``root/_latest`` names the
newest complete version. Publishing writes the next version with ``errorifexists`` and
only then moves the pointer, so readers never see a half-written version. Dated folders
follow a path template with ``{yyyy}``, ``{MM}`` and ``{dd}``; one read covers every
listed date whose folder exists.
"""

from __future__ import annotations

import datetime as dt
import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LATEST = "_latest"
#: So many folders are looked up at the same time, since a store may take long to answer.
LOOKUPS_AT_ONCE = 16
_VERSION = re.compile(r"^v(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_versions(spark: SparkSession, root: str) -> list[str]:
    """Version folder names under ``root``, in numeric order (v9 before v10)."""
    fs, hpath, _ = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
    versions = [n for n in names if _VERSION.match(n)]
    return sorted(versions, key=lambda n: int(_VERSION.match(n).group(1)))


def latest_version(spark: SparkSession, root: str) -> str | None:
    pointer = f"{root.rstrip('/')}/{LATEST}"
    if not path_exists(spark, pointer):
        return None
    return spark.read.text(pointer).first()[0].strip()


def publish_version(df: DataFrame, root: str, version: str | None = None) -> str:
    """Write ``df`` as the next version (or as ``version``), then point latest at it.

    An explicit version that already exists is refused and nothing changes.
    """
    spark = df.sparkSession
    root = root.rstrip("/")
    if version is None:
        existing = list_versions(spark, root)
        version = f"v{int(_VERSION.match(existing[-1]).group(1)) + 1}" if existing else "v0"
    elif not _VERSION.match(version):
        raise ValueError(f"version names look like v0, v1, ...; got {version!r}")
    target = f"{root}/{version}"
    if path_exists(spark, target):
        raise FileExistsError(f"version {version} already exists under {root}")
    df.write.mode("errorifexists").parquet(target)
    pointer = spark.createDataFrame([(version,)], "value string").coalesce(1)
    pointer.write.mode("overwrite").text(f"{root}/{LATEST}")
    return version


def read_version(spark: SparkSession, root: str, version: str | None = None,
                 schema: StructType | None = None) -> DataFrame:
    """Rows of ``version``, or of the latest version when none is given."""
    root = root.rstrip("/")
    if version is None:
        version = latest_version(spark, root)
        if version is None:
            raise FileNotFoundError(f"no published version under {root}")
    if version not in list_versions(spark, root):
        raise FileNotFoundError(f"unknown version {version!r} under {root}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{root}/{version}")


def dated_path(template: str, day: dt.date) -> str:
    return (template.replace("{yyyy}", f"{day.year:04d}").replace("{MM}", f"{day.month:02d}")
            .replace("{dd}", f"{day.day:02d}"))


@dataclass
class DatedScan:
    frame: DataFrame
    missing_dates: int
    read_paths: list[str]


def scan_dated(spark: SparkSession, template: str, dates, schema: StructType,
               fmt: str = "parquet") -> DatedScan:
    """Read the folders a template names for ``dates`` in one scan; dates whose folder
    does not exist are skipped and counted (each distinct date once)."""
    wanted = [dated_path(template, day) for day in sorted(set(dates))]
    with ThreadPoolExecutor(LOOKUPS_AT_ONCE) as pool:
        found = list(pool.map(lambda path: path_exists(spark, path), wanted))
    paths = [path for path, exists in zip(wanted, found) if exists]
    missing = len(wanted) - len(paths)
    if not paths:
        return DatedScan(spark.createDataFrame([], schema), missing, [])
    frame = spark.read.schema(schema).format(fmt).load(paths)
    return DatedScan(frame, missing, paths)
