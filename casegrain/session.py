"""Spark session settings for the corpus jobs, and the shared work folder.

The jobs are written for a large cluster: adaptive query execution re-plans joins and
coalesces partitions from runtime statistics, skew-join splitting handles the hot keys
(one court can hold a large share of all dockets, a few dockets many decisions), and
Spark's own size-checked broadcast picks broadcast joins for small dimensions.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

CLUSTER_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.files.maxRecordsPerFile": "30000",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
    # Rows with a vector take kilobytes each, and a reader holds a whole batch of them.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "casegrain",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings above.

    ``shuffle_partitions`` should be sized so one partition of the largest shuffle fits
    an executor's memory; AQE coalesces small ones at runtime.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(CLUSTER_DEFAULTS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage. Only a local-mode session with no
    setting gets a fresh private folder, as in tests.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="casegrain-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the checkpoint root for one run's output."""
    root = checkpoint_root(spark)
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def saved_table(df, purpose: str):
    """Write ``df`` once under the work folder and read it back, so later uses don't repeat it."""
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_runs(spark: SparkSession, schema: str, store: str):
    """What earlier runs left in the folders ``run=*`` of ``store``, which need not exist yet."""
    try:
        return spark.read.schema(schema).parquet(f"{store}/run=*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code running on the driver can use the path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.normpath(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executors' Python workers (once per context).

    Operators that run Python inside tasks call this; it zips the installed package and
    adds it with ``addPyFile``, as ``--py-files`` would at submit time.
    """
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="casegrain-pyfiles-"), "casegrain.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(key)
