"""Joins that assemble one row per opinion from courts, dockets, decisions, opinions
and citations, plus citation formatting and collection and key-based dedup.

Join plan at scale: the selected courts are a small dimension and are broadcast (after
a row-count check); dockets join decisions and decisions join opinions as shuffle joins
on their keys, which AQE may turn into broadcasts or split when a hot docket or decision
is skewed. Citations are aggregated to one row per decision before the left join, so the
left join cannot add rows, and it reuses the decision-id partitioning of the join before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COURT_DOCKET_COLUMNS = [
    "court_id", "court_citation_string", "court_short_name", "court_full_name", "docket_id",
    "docket_number", "docket_number_core", "case_name_short", "case_name", "case_name_full",
    "slug", "region_partition",
]
DOCKET_CLUSTER_COLUMNS = COURT_DOCKET_COLUMNS + [
    "cluster_id", "date_filed", "scdb_id", "headnotes", "summary", "citation_count",
    "precedential_status",
]
CLUSTER_OPINION_COLUMNS = DOCKET_CLUSTER_COLUMNS + ["opinion_id", "plain_text"]
OPINION_CITATION_COLUMNS = CLUSTER_OPINION_COLUMNS + ["citations"]

# Largest courts dimension broadcast to every task; beyond it the join shuffles.
MAX_BROADCAST_COURTS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after checking it has at most ``max_rows`` rows; a larger
    one is left to a shuffle join."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def join_courts_dockets(courts: DataFrame, dockets: DataFrame,
                        carry: tuple[str, ...] = ()) -> DataFrame:
    """Dockets of the given courts, with the court's names and partition value.

    ``courts`` holds cleaned courts with ``region_partition`` (and any ``carry``
    columns); ``dockets`` holds cleaned dockets. Unknown or NULL court ids drop out.
    """
    c = courts.select(
        F.col("id").alias("court_id"),
        F.col("citation_string").alias("court_citation_string"),
        F.col("short_name").alias("court_short_name"),
        F.col("full_name").alias("court_full_name"),
        "region_partition", *carry)
    c = broadcast_if_small(c, MAX_BROADCAST_COURTS)
    d = dockets.select(
        "court_id", F.col("id").alias("docket_id"), "docket_number", "docket_number_core",
        "case_name_short", "case_name", "case_name_full", "slug")
    return d.join(c, "court_id").select(*COURT_DOCKET_COLUMNS, *carry)


def join_dockets_clusters(court_dockets: DataFrame, clusters: DataFrame,
                          carry: tuple[str, ...] = ()) -> DataFrame:
    """Decisions with their docket and court; names and slug stay the docket's."""
    k = clusters.select(
        F.col("id").alias("cluster_id"), "docket_id", "date_filed", "scdb_id", "headnotes",
        "summary", "citation_count", "precedential_status")
    return court_dockets.join(k, "docket_id").select(*DOCKET_CLUSTER_COLUMNS, *carry)


def join_clusters_opinions(docket_clusters: DataFrame, opinions: DataFrame,
                           carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per matching opinion row: its decision, docket and court, its id and text."""
    o = opinions.withColumnRenamed("id", "opinion_id")
    return docket_clusters.join(o, "cluster_id").select(*CLUSTER_OPINION_COLUMNS, *carry)


def format_citations(citations: DataFrame) -> DataFrame:
    """``volume reporter page`` from the non-NULL parts, NULL when all are NULL."""
    parts = [F.col("volume"), F.col("reporter"), F.col("page")]
    text = F.when(F.coalesce(*parts).isNotNull(), F.concat_ws(" ", *parts))
    return citations.select("id", text.alias("citation"), "cluster_id")


def collect_citations(formatted: DataFrame) -> DataFrame:
    """One sorted array of citation strings per decision, duplicates kept.

    ``collect_list`` aggregates partially on the map side before the shuffle.
    """
    kept = formatted.filter(F.col("cluster_id").isNotNull() & F.col("citation").isNotNull())
    return kept.groupBy("cluster_id").agg(
        F.array_sort(F.collect_list("citation")).alias("citations"))


def join_opinions_citations(cluster_opinions: DataFrame, collected: DataFrame,
                            carry: tuple[str, ...] = ()) -> DataFrame:
    """Each opinion with its decision's citations, NULL (not empty) when it has none."""
    return (cluster_opinions.join(collected, "cluster_id", "left")
            .select(*OPINION_CITATION_COLUMNS, *carry))


def dedup_opinions(df: DataFrame, key: str = "opinion_id", tie_break: str | None = None) -> DataFrame:
    """One row per key, by key rather than by content.

    Without a tie-break any row survives (a partial-aggregation dedup). With a
    tie-break column, a row with its greatest value as a timestamp survives, the text
    compared when it does not parse.
    """
    if tie_break is None:
        return df.dropDuplicates([key])
    from pyspark.sql.window import Window

    as_ts = F.try_to_timestamp(F.col(tie_break))
    w = Window.partitionBy(key).orderBy(as_ts.desc_nulls_last(), F.col(tie_break).desc_nulls_last())
    return (df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank"))


# Reference SQL (DuckDB) of the assembly steps over the raw tables.
COURTS_CLEAN_CTE = """courts_c AS (
  SELECT id, jurisdiction,
    CASE WHEN citation_string IN ('nan','','<absent>') THEN NULL ELSE citation_string END AS citation_string,
    CASE WHEN short_name IN ('nan','','<absent>') THEN NULL ELSE short_name END AS short_name,
    CASE WHEN full_name IN ('nan','','<absent>') THEN NULL ELSE full_name END AS full_name
  FROM courts)"""

DOCKETS_CLEAN_CTE = """dockets_c AS (
  SELECT id, case_name, slug, court_id,
    CASE WHEN case_name_short IN ('nan','','<absent>') THEN NULL ELSE case_name_short END AS case_name_short,
    CASE WHEN case_name_full IN ('nan','','<absent>') THEN NULL ELSE case_name_full END AS case_name_full,
    CASE WHEN docket_number IN ('nan','','<absent>') THEN NULL ELSE docket_number END AS docket_number,
    CASE WHEN docket_number_core IN ('nan','','<absent>') THEN NULL ELSE docket_number_core END AS docket_number_core
  FROM dockets)"""

CLUSTERS_CLEAN_CTE = """clusters_c AS (
  SELECT id, date_filed,
    CASE WHEN scdb_id IN ('nan','','<absent>') THEN NULL ELSE scdb_id END AS scdb_id,
    CASE WHEN headnotes IN ('nan','','<absent>') THEN NULL ELSE headnotes END AS headnotes,
    CASE WHEN summary IN ('nan','','<absent>') THEN NULL ELSE summary END AS summary,
    CASE WHEN citation_count IN ('nan','','<absent>') THEN NULL ELSE citation_count END AS citation_count,
    CASE WHEN precedential_status IN ('nan','','<absent>') THEN NULL ELSE precedential_status END AS precedential_status,
    CASE WHEN docket_id IN ('nan','','<absent>') THEN NULL ELSE docket_id END AS docket_id
  FROM opinion_clusters)"""

FORMAT_CITATIONS_SQL = """
SELECT id,
  CASE WHEN coalesce(volume, reporter, page) IS NULL THEN NULL
       ELSE concat_ws(' ', volume, reporter, page) END AS citation,
  cluster_id
FROM case_citations
"""

CLUSTER_CITATIONS_SQL = """
WITH f AS (""" + FORMAT_CITATIONS_SQL + """)
SELECT cluster_id, list_sort(list(citation)) AS citations
FROM f WHERE cluster_id IS NOT NULL AND citation IS NOT NULL
GROUP BY cluster_id
"""


def court_dockets_sql(partition_sql: str) -> str:
    """Reference SQL of the court-docket join, given the region-partition SQL."""
    return ("WITH " + COURTS_CLEAN_CTE + ", " + DOCKETS_CLEAN_CTE + f", rp AS ({partition_sql}) "
            "SELECT c.id AS court_id, c.citation_string AS court_citation_string, "
            "c.short_name AS court_short_name, c.full_name AS court_full_name, "
            "d.id AS docket_id, d.docket_number, d.docket_number_core, d.case_name_short, "
            "d.case_name, d.case_name_full, d.slug, rp.region_partition "
            "FROM dockets_c d JOIN courts_c c ON d.court_id = c.id "
            "JOIN rp ON rp.id = c.id")


def docket_clusters_sql(partition_sql: str) -> str:
    """Reference SQL of the decision join on top of the court-docket join."""
    return ("WITH cd AS (" + court_dockets_sql(partition_sql) + "), " + CLUSTERS_CLEAN_CTE +
            " SELECT cd.*, k.id AS cluster_id, k.date_filed, k.scdb_id, k.headnotes, k.summary, "
            "k.citation_count, k.precedential_status "
            "FROM cd JOIN clusters_c k ON k.docket_id = cd.docket_id")
