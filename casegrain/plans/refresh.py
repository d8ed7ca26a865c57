"""Merging a later delivery of opinions into the corpus."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from casegrain.plans.corpus import CorpusOptions, RawTables, build_corpus
from casegrain.session import fresh_work_dir
from casegrain.sinks.parquet import write_corpus
from casegrain.sources.tables import scan_processed

REPORTED = ("cluster_id", "court_id", "date_filed", "plain_text")


def modification_time(c: Column) -> Column:
    """``date_modified`` as a time; its zone is written with hours only."""
    return F.regexp_replace(F.trim(c), r"([+-][0-9]{2})$", "$1:00").try_cast("timestamp")


def newest_opinions(*deliveries: DataFrame) -> DataFrame:
    """Each opinion id's row with the latest ``date_modified``; a missing time is oldest.

    At equal times the later delivery wins.
    """
    rows = deliveries[0].withColumn("_delivery", F.lit(0))
    for number, delivery in enumerate(deliveries[1:], 1):
        rows = rows.unionByName(delivery.withColumn("_delivery", F.lit(number)))
    newest = Window.partitionBy("id").orderBy(
        modification_time(F.col("date_modified")).desc_nulls_last(), F.desc("_delivery"))
    return (rows.withColumn("_turn", F.row_number().over(newest)).where("_turn = 1")
            .drop("_turn", "_delivery"))


def write_refreshed_corpus(raw: RawTables, updates: DataFrame, out: str | None = None,
                           options: CorpusOptions | None = None) -> DataFrame:
    """Write the corpus of the newest rows of both deliveries to ``out``, by default a new
    folder in the work folder, and return what was written."""
    out = out or fresh_work_dir(updates.sparkSession, "refreshed-corpus")
    merged = replace(raw, opinions=newest_opinions(raw.opinions, updates))
    write_corpus(build_corpus(merged, options or CorpusOptions()), out)
    return scan_processed(updates.sparkSession, out)


def refresh_corpus(raw: RawTables, updates: DataFrame, out: str | None = None,
                   options: CorpusOptions | None = None) -> DataFrame:
    """Write the corpus with ``updates`` merged in and report what became of each opinion.

    The new corpus is written as ``write_refreshed_corpus`` does; the old one is only read. One row per opinion in either: ``opinion_id``, ``change`` (added, removed,
    changed in text or decision, or unchanged) and its current decision, court, date and text,
    or the last ones of a removed opinion.
    """
    options = options or CorpusOptions()
    before = build_corpus(replace(raw, opinions=newest_opinions(raw.opinions)), replace(options, summarize=False))
    columns = ["opinion_id", *REPORTED]
    old = before.select(*(F.col(c).alias(f"old_{c}") for c in columns))
    new = write_refreshed_corpus(raw, updates, out, options).select(*columns)
    same = F.col("plain_text").eqNullSafe(F.col("old_plain_text")) & F.col("cluster_id").eqNullSafe(F.col("old_cluster_id"))
    gone = F.col("opinion_id").isNull()
    change = (F.when(gone, "removed").when(F.col("old_opinion_id").isNull(), "added")
              .when(same, "unchanged").otherwise("changed"))
    return new.join(old, new.opinion_id == old.old_opinion_id, "full").select(
        F.coalesce("opinion_id", "old_opinion_id").alias("opinion_id"), change.alias("change"),
        *(F.when(gone, F.col(f"old_{c}")).otherwise(F.col(c)).alias(c) for c in REPORTED))
