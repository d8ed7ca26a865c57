"""Merging crawled case pages into the corpus.

A page shows a decision when at least three of court, date, case name and citation agree. Each
choice of three or four of them is a key. Decisions are reduced to one row a key before pages
meet them, so names and dates that many cases share never multiply pages with decisions.
"""

from __future__ import annotations

import uuid
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casegrain.functions import text as T
from casegrain.functions.values import calendar_date, null_if_missing
from casegrain.operators import assemble as A
from casegrain.operators import clean as K
from casegrain.operators import courts as CT
from casegrain.operators import filters as FL
from casegrain.plans.corpus import CorpusOptions, RawTables, decisions_with_citations, docket_clusters, enrich_corpus, selected_courts
from casegrain.session import saved_table, stored_runs
from casegrain.sinks.parquet import write_corpus
from casegrain.sources.tables import scan_processed

COMPARED = ("court_id", "date_filed", "title", "citation")
IDS = "text_key string, opinion_id string"
# Ids of added opinions start here, far above those of the exports.
FIRST_ID = 2**62


def _comparable(c: str) -> Column:
    """A text for comparison, NULL when it says nothing."""
    return null_if_missing(F.lower(T.trim_whitespace(T.collapse_whitespace(c))))


def _with_keys(rows: DataFrame, *kept: str) -> DataFrame:
    """``kept`` with a row for each ``key`` that ``rows`` can agree on, and its number of ``parts``."""
    choices = [names for n in (3, 4) for names in combinations(COMPARED, n)]
    keys = F.array(*(F.when(F.forall(F.array(*names), lambda v: v.isNotNull()), F.struct(
        F.lit(len(names)).alias("parts"), F.to_json(F.struct(*names)).alias("key"))) for names in choices))
    return rows.select(*kept, F.inline(F.array_compact(keys)))


def shown_decisions(pages: DataFrame, decisions: DataFrame, citations: DataFrame) -> DataFrame:
    """``pages`` with ``cluster_id``, the decision that each shows, and ``tied``, true if several
    agree equally well.

    ``decisions`` has ``cluster_id``, ``court_id``, ``date_filed`` and ``case_name``; ``citations`` a
    ``cluster_id`` and ``citation`` a row. Whitespace runs, ends and case don't matter, and missing
    values agree with nothing.
    """
    known = (decisions.select("cluster_id", "court_id", calendar_date("date_filed").cast("string").alias("date_filed"),
                              _comparable("case_name").alias("title"))
             .join(citations.select("cluster_id", _comparable("citation").alias("citation")).distinct(), "cluster_id", "left"))
    by_key = _with_keys(known, "cluster_id").groupBy("parts", "key").agg(
        F.min("cluster_id").alias("first"), F.max("cluster_id").alias("last"))
    seen = F.to_json(F.struct("court_id", F.col("date_filed").cast("string").alias("date_filed"),
                              _comparable("title").alias("title"), _comparable("citation").alias("citation")))
    pages = pages.withColumn("seen", seen)
    values = pages.select("seen").distinct().select("seen", F.from_json("seen", ", ".join(f"{c} string" for c in COMPARED)).alias("v"))
    found = _with_keys(values.select("seen", "v.*"), "seen").join(by_key, ["parts", "key"])

    def best(end, column):
        return F.coalesce(*(end(F.when(F.col("parts") == n, F.col(column))) for n in (4, 3)))

    shown = found.groupBy("seen").agg(best(F.min, "first").alias("first"), best(F.max, "last").alias("last"))
    tied = F.coalesce(F.col("first") != F.col("last"), F.lit(False))
    return pages.join(shown, "seen", "left").select(
        *pages.drop("seen").columns, F.when(~tied, F.col("first")).alias("cluster_id"), tied.alias("tied"))


def page_outcomes(shown: DataFrame, corpus: DataFrame) -> DataFrame:
    """What becomes of each page: ambiguous, present (the corpus has an opinion of its
    decision), rejected (its text is short or trivial) or added."""
    held = corpus.select("cluster_id").distinct().withColumn("held", F.lit(True))
    text = F.col("text")
    kept = F.coalesce(FL.long_enough(text) & ~FL.is_trivial(text), F.lit(False))
    outcome = (F.when(F.col("tied"), "ambiguous").when(F.col("held"), "present")
               .when(kept, "added").otherwise("rejected"))
    return shown.join(held, "cluster_id", "left").withColumn("outcome", outcome).drop("tied", "held")


def lasting_ids(keys: DataFrame, taken: DataFrame, store: str) -> DataFrame:
    """``text_key`` and ``opinion_id`` for all ``keys``: the ids in ``store``, and new ones, which join it.

    A new id is a number made from the key. The few that are ``taken`` already, or that two keys
    share, are made anew until every key has its own.
    """
    spark = keys.sparkSession
    for attempt in range(100):
        known = stored_runs(spark, IDS, store)
        waiting = keys.join(known, "text_key", "left_anti")
        if waiting.isEmpty():
            return known.join(keys, "text_key", "left_semi")
        number = F.lit(FIRST_ID) + F.shiftrightunsigned(F.xxhash64("text_key", F.lit(attempt)), 2)
        free = (waiting.select("text_key", number.cast("string").alias("opinion_id"))
                .join(taken.select("opinion_id").union(known.select("opinion_id")), "opinion_id", "left_anti")
                .groupBy("opinion_id").agg(F.min("text_key").alias("text_key")))
        free.select("text_key", "opinion_id").write.parquet(f"{store}/run={uuid.uuid4().hex[:12]}")
    raise RuntimeError("no free ids found")


def _added_opinions(added: DataFrame, raw: RawTables, options: CorpusOptions) -> DataFrame:
    """Corpus rows of added pages: with their decision's columns, or what the page itself says."""
    known = added.where("cluster_id is not null").select("opinion_id", "cluster_id", F.col("text").alias("plain_text"))
    courts = CT.court_dimension(selected_courts(raw, CorpusOptions())).select(
        F.col("id").alias("court_id"), F.col("citation_string").alias("court_citation_string"),
        F.col("short_name").alias("court_short_name"), F.col("full_name").alias("court_full_name"), "region_partition", "ltree")
    new = (added.where("cluster_id is null").drop("region_partition")
           .join(A.broadcast_if_small(courts, A.MAX_BROADCAST_COURTS), "court_id", "left")
           .select(*courts.columns, "opinion_id", F.col("text").alias("plain_text"), F.col("title").alias("case_name"),
                   F.col("date_filed").cast("string").alias("date_filed"),
                   F.when(F.col("citation").isNotNull(), F.array("citation")).alias("citations")))
    rows = known.join(decisions_with_citations(raw, options), "cluster_id").unionByName(new, allowMissingColumns=True)
    return enrich_corpus(rows, raw.citations, options)


def merge_scraped_cases(pages: DataFrame, raw: RawTables, corpus: str, ids: str,
                        options: CorpusOptions | None = None) -> DataFrame:
    """Add the opinions that ``pages`` show and the corpus lacks to the folder ``corpus``.

    ``pages`` are records of :func:`casegrain.operators.registry.scraped_case_records`. Returns one
    row per page: ``url``, ``text``, ``cluster_id`` and ``outcome``. Added pages with equal text and
    decision become one opinion. Its id stays the same in later runs that name the same folder
    ``ids``, and a run that is repeated adds nothing twice.
    """
    options = options or CorpusOptions()
    held = scan_processed(pages.sparkSession, corpus)
    citations = A.format_citations(K.clean_citations(raw.citations))
    shown = shown_decisions(pages, docket_clusters(raw, options), citations)
    outcomes = saved_table(page_outcomes(shown, held), "page-outcomes")
    key = F.sha2(F.to_json(F.struct("text", "cluster_id")), 256)
    page = ["url", *COMPARED]
    added = saved_table(
        outcomes.where("outcome = 'added'").groupBy(key.alias("text_key"), "cluster_id")
        .agg(F.min(F.struct(*page)).alias("page"), F.first("text").alias("text"))
        .select("text_key", "cluster_id", "text", "page.*"), "added-pages")
    numbered = added.join(lasting_ids(added.select("text_key"), held, ids), "text_key").join(
        held.select("opinion_id"), "opinion_id", "left_anti")
    write_corpus(saved_table(_added_opinions(numbered, raw, options), "added-opinions"), corpus, mode="append")
    return outcomes.select("url", "text", "cluster_id", "outcome")
