"""Data-quality reports on the raw exports and the corpus: quarantined rows with
reasons, orphaned links, repeated opinion ids, exact and near duplicate texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casegrain.functions.text import trim_whitespace
from casegrain.functions.values import is_calendar_date, is_digits, is_missing

_TEXT_SOURCES = ["plain_text", "html", "html_anon_2020", "html_with_citations", "xml_harvard"]


def _reasons(df: DataFrame, table: str, checks: list[tuple[str, F.Column]]) -> DataFrame:
    arr = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                   lambda r: r.isNotNull())
    return (df.select(F.lit(table).alias("source_table"), "id", arr.alias("r"),
                      F.to_json(F.struct(*df.columns)).alias("raw_row"))
            .filter(F.size("r") > 0))


def raw_row_reasons(dockets: DataFrame, clusters: DataFrame, opinions: DataFrame,
                    citations: DataFrame) -> DataFrame:
    """One row per raw row with at least one reason it cannot join the corpus, with the
    whole row as JSON in ``raw_row``."""
    count = F.col("citation_count")
    present_count = ~is_missing(count)
    volume, page = F.col("volume"), F.col("page")
    parts = [
        _reasons(dockets, "dockets", [("missing_court", is_missing("court_id"))]),
        _reasons(clusters, "opinion_clusters", [
            ("missing_docket", is_missing("docket_id")),
            ("bad_date", ~is_calendar_date("date_filed")),
            ("bad_count", present_count & ~F.coalesce(count.rlike(r"^-?[0-9]+\z"), F.lit(False))),
        ]),
        _reasons(opinions, "opinions", [
            ("missing_cluster", is_missing("cluster_id")),
            ("no_text", _all_missing(_TEXT_SOURCES)),
        ]),
        _reasons(citations, "case_citations", [
            ("missing_cluster", is_missing("cluster_id")),
            ("bad_volume", ~is_missing(volume) & ~is_digits(volume)),
            ("bad_page", ~is_missing(page) & ~is_digits(page)),
            ("missing_reporter", is_missing("reporter")),
        ]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _all_missing(columns: list[str]) -> F.Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & is_missing(c)
    return cond


def validate_raw_rows(dockets: DataFrame, clusters: DataFrame, opinions: DataFrame,
                      citations: DataFrame) -> DataFrame:
    """``source_table, id, reasons``: the sorted distinct reasons over all rows of an id."""
    rows = raw_row_reasons(dockets, clusters, opinions, citations)
    return (rows.select("source_table", "id", F.explode("r").alias("reason"))
            .groupBy("source_table", "id")
            .agg(F.array_sort(F.collect_set("reason")).alias("reasons")))


def _link(child: DataFrame, child_name: str, key: str, parent: DataFrame) -> DataFrame:
    ids = parent.select(F.col("id").alias("_parent")).distinct()
    missing = is_missing(key)
    joined = child.select(key).join(ids, F.col(key) == F.col("_parent"), "left")
    unknown = ~missing & F.col("_parent").isNull()
    return joined.agg(
        F.lit(child_name).alias("child_table"),
        F.count("*").alias("total_rows"),
        F.sum(F.when(missing, 1).otherwise(0)).cast("bigint").alias("missing_key"),
        F.sum(F.when(unknown, 1).otherwise(0)).cast("bigint").alias("unknown_key"),
    ).withColumn("orphan_rows", F.col("missing_key") + F.col("unknown_key"))


def orphan_report(courts: DataFrame, dockets: DataFrame, clusters: DataFrame,
                  opinions: DataFrame, citations: DataFrame) -> DataFrame:
    """Rows per link whose parent key is missing or names no parent."""
    links = [
        _link(dockets, "dockets", "court_id", courts),
        _link(clusters, "opinion_clusters", "docket_id", dockets),
        _link(opinions, "opinions", "cluster_id", clusters),
        _link(citations, "case_citations", "cluster_id", clusters),
    ]
    out = links[0]
    for link in links[1:]:
        out = out.unionByName(link)
    return out.select("child_table", "total_rows", "missing_key", "unknown_key", "orphan_rows")


def duplicate_opinion_report(opinions: DataFrame) -> DataFrame:
    """Opinion ids with more than one row, how many distinct versions, latest change.

    Repeated ids are found on the id column alone; only their rows are then compared
    in full, so the wide comparison touches a small share of the table.
    """
    repeated = (opinions.groupBy("id").agg(F.count("*").alias("row_count"))
                .filter(F.col("row_count") > 1))
    rows = opinions.join(repeated.select("id"), "id", "left_semi")
    whole = F.struct(*[F.col(c) for c in opinions.columns])
    versions = (rows.groupBy("id")
                .agg(F.countDistinct(whole).alias("versions"),
                     F.max("date_modified").alias("latest_modified")))
    return repeated.join(versions, "id").select("id", "row_count", "versions",
                                                "latest_modified")


def exact_duplicate_texts(corpus: DataFrame) -> DataFrame:
    """Texts (ends trimmed) carried by two or more distinct opinion ids, grouped by the
    MD5 of the text so the shuffle moves hashes, not texts."""
    keyed = (corpus.filter(F.col("plain_text").isNotNull())
             .select(F.md5(trim_whitespace("plain_text")).alias("text_md5"), "opinion_id")
             .distinct())
    return (keyed.groupBy("text_md5")
            .agg(F.array_sort(F.collect_list("opinion_id")).alias("opinion_ids"),
                 F.count("*").alias("copies"))
            .filter(F.col("copies") >= 2))


# Reference SQL (DuckDB, raw tables as views) of the quality reports.
_MISSING = "({c} IS NULL OR {c} IN ('nan', '', '<absent>'))"
_DATE_OK = ("coalesce(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            "AND substr({c}, 1, 4) <> '0000' AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL, false)")


def _m(c: str) -> str:
    return _MISSING.format(c=c)


VALIDATE_RAW_ROWS_SQL = f"""
WITH r AS (
  SELECT 'dockets' AS source_table, id, 'missing_court' AS reason FROM dockets WHERE {_m('court_id')}
  UNION ALL SELECT 'opinion_clusters', id, 'missing_docket' FROM opinion_clusters WHERE {_m('docket_id')}
  UNION ALL SELECT 'opinion_clusters', id, 'bad_date' FROM opinion_clusters
    WHERE NOT {_DATE_OK.format(c='date_filed')}
  UNION ALL SELECT 'opinion_clusters', id, 'bad_count' FROM opinion_clusters
    WHERE NOT {_m('citation_count')} AND NOT regexp_full_match(citation_count, '-?[0-9]+')
  UNION ALL SELECT 'opinions', id, 'missing_cluster' FROM opinions WHERE {_m('cluster_id')}
  UNION ALL SELECT 'opinions', id, 'no_text' FROM opinions
    WHERE {_m('plain_text')} AND {_m('html')} AND {_m('html_anon_2020')}
      AND {_m('html_with_citations')} AND {_m('xml_harvard')}
  UNION ALL SELECT 'case_citations', id, 'missing_cluster' FROM case_citations WHERE {_m('cluster_id')}
  UNION ALL SELECT 'case_citations', id, 'bad_volume' FROM case_citations
    WHERE NOT {_m('volume')} AND NOT regexp_full_match(volume, '[0-9]+')
  UNION ALL SELECT 'case_citations', id, 'bad_page' FROM case_citations
    WHERE NOT {_m('page')} AND NOT regexp_full_match(page, '[0-9]+')
  UNION ALL SELECT 'case_citations', id, 'missing_reporter' FROM case_citations WHERE {_m('reporter')}
)
SELECT source_table, id, list_sort(list(DISTINCT reason)) AS reasons FROM r GROUP BY source_table, id
"""


def _orphan_link_sql(child: str, key: str, parent: str) -> str:
    return f"""
  SELECT '{child}' AS child_table, count(*) AS total_rows,
         sum(CASE WHEN {_m('c.' + key)} THEN 1 ELSE 0 END) AS missing_key,
         sum(CASE WHEN NOT {_m('c.' + key)} AND p.id IS NULL THEN 1 ELSE 0 END) AS unknown_key
  FROM {child} c LEFT JOIN (SELECT DISTINCT id FROM {parent}) p ON c.{key} = p.id"""


ORPHAN_REPORT_SQL = (
    "WITH l AS (" + " UNION ALL ".join([
        _orphan_link_sql("dockets", "court_id", "courts"),
        _orphan_link_sql("opinion_clusters", "docket_id", "dockets"),
        _orphan_link_sql("opinions", "cluster_id", "opinion_clusters"),
        _orphan_link_sql("case_citations", "cluster_id", "opinion_clusters"),
    ]) + ") SELECT child_table, total_rows, missing_key, unknown_key, "
    "missing_key + unknown_key AS orphan_rows FROM l"
)
