"""Corpus statistics: per-region summaries, opinions per court and year, courts that
contribute nothing, and approximate length quantiles for sizing passages and requests.

All are single aggregations with map-side partial aggregation; the quantiles use
Spark's mergeable quantile sketch rather than sorting each group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casegrain.functions.values import calendar_date

QUANTILE_ACCURACY = 10_000


def corpus_stats_by_region(corpus: DataFrame) -> DataFrame:
    return corpus.groupBy("region_partition").agg(
        F.count("*").alias("opinions"),
        F.countDistinct("court_id").alias("courts"),
        F.countDistinct("docket_id").alias("dockets"),
        F.coalesce(F.sum(F.length("plain_text")), F.lit(0)).cast("bigint").alias("text_chars"),
        F.count("citations").alias("with_citations"),
    )


def opinions_per_court_year(corpus: DataFrame) -> DataFrame:
    year = F.year(calendar_date("date_filed")).cast("int")
    return (corpus.groupBy("court_id", year.alias("year"))
            .agg(F.count("*").alias("opinions")))


def courts_without_opinions(selected: DataFrame, dockets: DataFrame, corpus: DataFrame) -> DataFrame:
    """Selected courts that are no corpus court, with their docket-row counts."""
    used = corpus.select(F.col("court_id").alias("id")).distinct()
    idle = selected.join(used, "id", "left_anti").select("id", "full_name")
    counts = (dockets.groupBy(F.col("court_id").alias("id")).agg(F.count("*").alias("dockets")))
    return (idle.join(counts, "id", "left")
            .select("id", "full_name", F.coalesce("dockets", F.lit(0)).cast("bigint")
                    .alias("dockets")))


def opinion_length_quantiles(corpus: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    length = F.length("plain_text")
    q = F.percentile_approx(length, [0.5, 0.9, 0.99], accuracy)
    return (corpus.groupBy("region_partition")
            .agg(F.count("*").alias("opinions"), q.alias("q"))
            .select("region_partition", "opinions",
                    F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"),
                    F.col("q")[2].cast("bigint").alias("p99")))


# Reference SQL (DuckDB) of the corpus statistics, over a corpus registered as ``corpus``.
CORPUS_STATS_BY_REGION_SQL = """
SELECT region_partition, count(*) AS opinions, count(DISTINCT court_id) AS courts,
       count(DISTINCT docket_id) AS dockets, coalesce(sum(length(plain_text)), 0) AS text_chars,
       count(citations) AS with_citations
FROM corpus GROUP BY region_partition
"""

OPINIONS_PER_COURT_YEAR_SQL = """
SELECT court_id,
       CASE WHEN regexp_full_match(date_filed, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND substr(date_filed, 1, 4) <> '0000'
                 AND try_strptime(date_filed, '%Y-%m-%d') IS NOT NULL
            THEN CAST(substr(date_filed, 1, 4) AS INTEGER) END AS year,
       count(*) AS opinions
FROM corpus GROUP BY ALL
"""
