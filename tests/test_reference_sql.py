"""Jobs whose result SQL states exactly, compared with that SQL run by DuckDB over the
same tables (the regular scale and the copy with nulls, repeats and repeated keys)."""

from __future__ import annotations

import collections
import datetime as dt
import glob
import os

import duckdb
import pytest

from casegrain.operators import assemble, clean, courts, filters, quality
from casegrain.plans import corpus, jobs

CASES = {
    "clean_courts": (jobs.clean_courts, clean.CLEAN_COURTS_SQL),
    "clean_dockets": (jobs.clean_dockets, clean.CLEAN_DOCKETS_SQL),
    "clean_clusters": (jobs.clean_clusters, clean.CLEAN_CLUSTERS_SQL),
    "clean_opinions": (jobs.clean_opinions, clean.CLEAN_OPINIONS_SQL),
    "clean_citations": (jobs.clean_citations, clean.CLEAN_CITATIONS_SQL),
    "null_sentinels": (jobs.null_sentinels, jobs.NULL_SENTINELS_DOCKETS_SQL),
    "format_citations": (jobs.format_citations, assemble.FORMAT_CITATIONS_SQL),
    "cluster_citations": (jobs.cluster_citations, assemble.CLUSTER_CITATIONS_SQL),
    "court_regions": (jobs.court_regions, courts.COURT_REGIONS_SQL),
    "court_region_partition": (jobs.court_region_partition, courts.COURT_REGION_PARTITION_SQL),
    "court_dockets": (jobs.court_dockets, corpus.COURT_DOCKETS_SQL),
    "docket_clusters": (jobs.docket_clusters, corpus.DOCKET_CLUSTERS_SQL),
    "filter_courts_federal": (jobs.filter_courts_federal, filters.FILTER_COURTS_FEDERAL_SQL),
    "filter_courts_by_id": (jobs.filter_courts_by_id, jobs.FLORIDA_COURTS_BY_ID_SQL),
    "filter_courts_by_region": (jobs.filter_courts_by_region,
                                jobs.FLORIDA_VIRGINIA_KANSAS_OR_FEDERAL_COURTS_SQL),
    "select_courts": (jobs.select_courts, jobs.FLORIDA_OR_FEDERAL_COURTS_SQL),
    "normalize_registry_jurisdiction": (jobs.normalize_registry_jurisdiction,
                                        courts.NORMALIZE_REGISTRY_JURISDICTION_SQL),
    "registry_dates": (jobs.registry_dates, courts.REGISTRY_DATES_SQL),
    "validate_raw_rows": (jobs.validate_raw_rows, quality.VALIDATE_RAW_ROWS_SQL),
    "orphan_report": (jobs.orphan_report, quality.ORPHAN_REPORT_SQL),
    "scan_citations": (jobs.scan_citations, jobs.SCAN_CITATIONS_SQL),
    "scan_court_registry": (jobs.scan_court_registry, jobs.SCAN_COURT_REGISTRY_SQL),
}


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    return v


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, scale, name):
    job, sql = CASES[name]
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    df = job(spark, folder)
    cols, expected = _duck(folder, sql)
    assert cols == df.columns
    got = collections.Counter(tuple(_norm(r[c]) for c in df.columns) for r in df.collect())
    want = collections.Counter(tuple(_norm(x) for x in row) for row in expected)
    assert got == want
