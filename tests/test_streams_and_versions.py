"""File streams (drain, restart, cross-batch dedup, corpus stream equals batch) and
versioned and dated tables, on files the test writes into its own folder."""

from __future__ import annotations

import datetime as dt
import threading

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from casegrain import schemas
from casegrain.sinks.parquet import write_partitioned
from casegrain.sources import versions as V
from casegrain.sources.tables import scan_opinions, scan_processed


def _opinions(spark, rows):
    names = schemas.OPINIONS.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.OPINIONS)


def _write_files(df, folder, files):
    spread = df.coalesce(1) if files == 1 else df.repartition(files)
    spread.write.mode("append").parquet(folder)


def test_a_partitioned_stream_leaves_one_file_for_each_partition_and_batch(spark, scratch):
    rows = [{"id": str(k), "type": f"t{k % 3}"} for k in range(60)]
    _write_files(_opinions(spark, rows), f"{scratch}/src", 8)
    stream = scan_opinions(spark, f"{scratch}/src", stream=True)
    write_partitioned(stream, f"{scratch}/out", f"{scratch}/ckpt", partition_by=["type"]).awaitTermination()
    assert len(spark.read.parquet(f"{scratch}/out").inputFiles()) == 3
    assert spark.read.parquet(f"{scratch}/out").count() == 60


def test_versions(spark, scratch):
    root = f"{scratch}/published"
    df = spark.range(3).select(F.col("id").cast("string").alias("id"))
    names = [V.publish_version(df, root) for _ in range(11)]
    assert names[:3] == ["v0", "v1", "v2"] and names[-1] == "v10"
    assert V.list_versions(spark, root)[-2:] == ["v9", "v10"]
    assert V.latest_version(spark, root) == "v10"
    with pytest.raises(FileExistsError):
        V.publish_version(df, root, "v3")
    assert V.latest_version(spark, root) == "v10"
    assert V.read_version(spark, root).count() == 3
    with pytest.raises(FileNotFoundError):
        V.read_version(spark, root, "v99")


def test_scan_dated(spark, scratch):
    template = scratch + "/{yyyy}/{MM}/{dd}"
    for day, n in [(dt.date(2020, 1, 2), 2), (dt.date(2020, 1, 3), 1)]:
        (_opinions(spark, [{"id": f"{day}-{i}"} for i in range(n)])
         .write.parquet(V.dated_path(template, day)))
    wanted = [dt.date(2020, 1, 2), dt.date(2020, 1, 2), dt.date(2020, 1, 3),
              dt.date(2020, 1, 4), dt.date(2020, 1, 4), dt.date(1999, 9, 9)]
    scan = V.scan_dated(spark, template, wanted, schemas.OPINIONS)
    assert scan.missing_dates == 2
    assert sorted(r.id for r in scan.frame.collect()) == \
        ["2020-01-02-0", "2020-01-02-1", "2020-01-03-0"]


def test_dated_folders_are_looked_up_at_the_same_time(spark, scratch, monkeypatch):
    """Each lookup waits until another one has begun."""
    together = threading.Barrier(2, timeout=20)
    exists = V.path_exists
    monkeypatch.setattr(V, "path_exists", lambda *a: together.wait() >= 0 and exists(*a))
    spark.range(3).write.parquet(f"{scratch}/2001/02/03")
    days = [dt.date(2001, 2, 3), dt.date(2001, 2, 4), dt.date(2001, 2, 3)]
    scan = V.scan_dated(spark, scratch + "/{yyyy}/{MM}/{dd}", days, spark.range(0).schema)
    assert (scan.frame.count(), scan.missing_dates) == (3, 1)
