"""Sentinel cleaning and column selection of the raw tables.

Only the columns the corpus needs survive, and only chosen columns have their
missing-value texts (``nan``, empty, ``<absent>``) turned into NULL: a passed-through
column keeps a literal ``nan``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casegrain.functions.values import null_if_missing


def null_sentinels(df: DataFrame, columns: list[str]) -> DataFrame:
    """Turn missing-value texts into NULL in ``columns``; other columns are untouched."""
    return df.withColumns({c: null_if_missing(c) for c in columns})


def _keep(df: DataFrame, passed: list[str], cleaned: list[str], order: list[str]) -> DataFrame:
    exprs = {c: F.col(c) for c in passed}
    exprs.update({c: null_if_missing(c).alias(c) for c in cleaned})
    return df.select(*[exprs[c].alias(c) for c in order])


COURT_PASSED = ["id", "jurisdiction"]
COURT_CLEANED = ["citation_string", "short_name", "full_name"]

DOCKET_PASSED = ["id", "case_name", "slug", "court_id"]
DOCKET_CLEANED = ["case_name_short", "case_name_full", "docket_number", "docket_number_core"]

CLUSTER_PASSED = ["id", "date_filed"]
CLUSTER_CLEANED = ["scdb_id", "headnotes", "summary", "citation_count",
                   "precedential_status", "docket_id"]

OPINION_PASSED = ["id"]
OPINION_CLEANED = ["plain_text", "html", "html_anon_2020", "xml_harvard",
                   "html_with_citations", "cluster_id"]


def clean_courts(courts: DataFrame) -> DataFrame:
    return _keep(courts, COURT_PASSED, COURT_CLEANED, COURT_PASSED + COURT_CLEANED)


def clean_dockets(dockets: DataFrame) -> DataFrame:
    return _keep(dockets, DOCKET_PASSED, DOCKET_CLEANED, DOCKET_PASSED + DOCKET_CLEANED)


def clean_clusters(clusters: DataFrame) -> DataFrame:
    return _keep(clusters, CLUSTER_PASSED, CLUSTER_CLEANED, CLUSTER_PASSED + CLUSTER_CLEANED)


def clean_opinions(opinions: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``carry`` names further columns to keep as they are."""
    passed = OPINION_PASSED + list(carry)
    return _keep(opinions, passed, OPINION_CLEANED, passed + OPINION_CLEANED)


def clean_citations(citations: DataFrame) -> DataFrame:
    """The six citation columns unchanged, with the type column named ``cite_type``.

    Accepts the raw column name ``type`` or the reader's ``citation_type``.
    """
    kind = "citation_type" if "citation_type" in citations.columns else "type"
    return citations.select("id", "volume", "reporter", "page",
                            F.col(kind).alias("cite_type"), "cluster_id")


def _sql_missing(c: str) -> str:
    return f"CASE WHEN {c} IN ('nan', '', '<absent>') THEN NULL ELSE {c} END AS {c}"


def _sql_keep(table: str, passed: list[str], cleaned: list[str]) -> str:
    cols = ", ".join(passed + [_sql_missing(c) for c in cleaned])
    return f"SELECT {cols} FROM {table}"


# Reference SQL (DuckDB, over the raw tables as views) of the cleaning steps.
CLEAN_COURTS_SQL = _sql_keep("courts", COURT_PASSED, COURT_CLEANED)
CLEAN_DOCKETS_SQL = _sql_keep("dockets", DOCKET_PASSED, DOCKET_CLEANED)
CLEAN_CLUSTERS_SQL = _sql_keep("opinion_clusters", CLUSTER_PASSED, CLUSTER_CLEANED)
CLEAN_OPINIONS_SQL = _sql_keep("opinions", OPINION_PASSED, OPINION_CLEANED)
CLEAN_CITATIONS_SQL = ("SELECT id, volume, reporter, page, type AS cite_type, cluster_id "
                       "FROM case_citations")


def null_sentinels_sql(table: str, columns: list[str], keep: list[str]) -> str:
    """Reference SQL of ``null_sentinels`` over ``table``: ``columns`` cleaned, all
    columns in ``keep`` order."""
    parts = [_sql_missing(c) if c in columns else c for c in keep]
    return f"SELECT {', '.join(parts)} FROM {table}"
