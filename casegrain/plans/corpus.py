"""The process job: five raw court tables to the 25-column opinion corpus.

Plan, in order: select and place courts once (small, broadcast); join dockets and then
decisions; extract, length-filter and triviality-filter opinion texts on the map side,
so only the short extracted text is shuffled; join them to decisions; left-join each
decision's collected citations (aggregated first, co-partitioned on the decision id);
keep one row per opinion id; then add summaries and outbound citations, so paid model
calls never see a duplicate.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from casegrain import schemas
from casegrain.operators import assemble as A
from casegrain.operators import clean as K
from casegrain.operators import courts as CT
from casegrain.operators import enrich as E
from casegrain.operators import filters as FL
from casegrain.operators import texts as TX
from casegrain.sources import tables as S


@dataclass
class RawTables:
    courts: DataFrame
    dockets: DataFrame
    clusters: DataFrame
    opinions: DataFrame
    citations: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str, fmt: str = "parquet") -> "RawTables":
        """The five raw exports of a folder, each with its declared schema.

        Opinion texts carry almost all the work; when their files give fewer read
        tasks than the cluster has cores, the rows are spread round-robin first.
        """
        opinions = S.scan_opinions(spark, S.table_path(root, "opinions", fmt), fmt)
        return cls(
            courts=S.scan_courts(spark, S.table_path(root, "courts", fmt), fmt),
            dockets=S.scan_dockets(spark, S.table_path(root, "dockets", fmt), fmt),
            clusters=S.scan_clusters(spark, S.table_path(root, "opinion_clusters", fmt), fmt),
            opinions=S.spread_if_undersplit(opinions),
            citations=S.scan_citations(spark, S.table_path(root, "case_citations", fmt), fmt),
        )


@dataclass
class CorpusOptions:
    """Which courts to cover and how to enrich. Ids override regions and the federal
    flag; with no criteria every court is covered. Models are zero-argument factories
    that build a backend inside each task, or None for the offline defaults."""

    court_ids: tuple[str, ...] = ()
    states: tuple[str, ...] = ()
    include_federal: bool = False
    summarize: bool = True
    summary_model: object | None = None
    citation_model: object | None = None
    citation_failures: object | None = None


def selected_courts(raw: RawTables, options: CorpusOptions) -> DataFrame:
    courts = K.clean_courts(raw.courts)
    return FL.select_courts(courts, options.court_ids, options.states, options.include_federal)


def court_dockets(raw: RawTables, options: CorpusOptions, carry_ltree: bool = False) -> DataFrame:
    dim = CT.court_dimension(selected_courts(raw, options))
    carry = ("ltree",) if carry_ltree else ()
    return A.join_courts_dockets(dim, K.clean_dockets(raw.dockets), carry)


def docket_clusters(raw: RawTables, options: CorpusOptions, carry_ltree: bool = False) -> DataFrame:
    carry = ("ltree",) if carry_ltree else ()
    return A.join_dockets_clusters(court_dockets(raw, options, carry_ltree),
                                   K.clean_clusters(raw.clusters), carry)


def kept_texts(opinions: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Extracted opinion texts that pass the length and triviality filters."""
    texts = TX.extract_opinion_text(K.clean_opinions(opinions, carry), carry=carry)
    return FL.filter_kept_texts(texts)


def cluster_opinions(raw: RawTables, options: CorpusOptions, carry_ltree: bool = False) -> DataFrame:
    carry = ("ltree",) if carry_ltree else ()
    return A.join_clusters_opinions(docket_clusters(raw, options, carry_ltree),
                                    kept_texts(raw.opinions), carry)


def cluster_citations(citations: DataFrame) -> DataFrame:
    return A.collect_citations(A.format_citations(K.clean_citations(citations)))


def opinions_with_citations(raw: RawTables, options: CorpusOptions,
                            carry_ltree: bool = False) -> DataFrame:
    carry = ("ltree",) if carry_ltree else ()
    return A.join_opinions_citations(cluster_opinions(raw, options, carry_ltree),
                                     cluster_citations(raw.citations), carry)


def decisions_with_citations(raw: RawTables, options: CorpusOptions) -> DataFrame:
    """Each decision of a selected court with its docket, court and citations."""
    return docket_clusters(raw, options, carry_ltree=True).join(
        cluster_citations(raw.citations), "cluster_id", "left")


def build_corpus(raw: RawTables, options: CorpusOptions | None = None,
                 opinions: DataFrame | None = None, dedup: bool = True) -> DataFrame:
    """The corpus as a DataFrame (batch, or streaming when ``opinions`` is a stream)."""
    options = options or CorpusOptions()
    if opinions is not None:
        raw = RawTables(raw.courts, raw.dockets, raw.clusters, opinions, raw.citations)
    rows = opinions_with_citations(raw, options, carry_ltree=True)
    if dedup:
        rows = A.dedup_opinions(rows, "opinion_id")
    return enrich_corpus(rows, raw.citations, options)


def enrich_corpus(rows: DataFrame, citations: DataFrame, options: CorpusOptions) -> DataFrame:
    """Add the model columns to assembled, deduplicated rows and fix the column order."""
    summarized = E.summarize(rows, options.summarize, options.summary_model)
    cited = E.outbound_citations(summarized, K.clean_citations(citations),
                                 options.citation_model, failures=options.citation_failures)
    return cited.select(*schemas.CORPUS_COLUMNS)


def process_opinions(spark: SparkSession, tables: str, out: str | None = None,
                     court_ids=(), states=(), include_federal: bool = False,
                     summarize: bool = True, fmt: str = "parquet",
                     files_per_region: int | None = None,
                     report_counts: bool = False, summary_model=None, citation_model=None,
                     citation_failures=None) -> DataFrame:
    """Build the corpus from the raw exports in ``tables``; when ``out`` is given, write
    it as Parquet partitioned by ``region_partition`` and return what was written.

    ``summary_model`` and ``citation_model`` replace the offline defaults, and the accumulator
    ``citation_failures`` counts texts whose citations a model failed to give (see
    :class:`CorpusOptions`). With ``report_counts`` the rows entering and leaving each join and filter are
    logged first (one small aggregate job per stage).
    """
    from casegrain.sinks.parquet import write_corpus

    options = CorpusOptions(tuple(court_ids), tuple(states), include_federal, summarize,
                            summary_model, citation_model, citation_failures)
    raw = RawTables.read(spark, tables, fmt)
    if report_counts:
        for stage, rows in stage_counts(raw, options).items():
            logging.getLogger(__name__).info("corpus stage %s: %d rows", stage, rows)
    corpus = build_corpus(raw, options)
    if out is None:
        return corpus
    write_corpus(corpus, out, files_per_region=files_per_region)
    return S.scan_processed(spark, out)


def stage_counts(raw: RawTables, options: CorpusOptions | None = None) -> dict[str, int]:
    """Rows entering and leaving each join and filter of the corpus build, for the
    job's log. Each number is one aggregate job."""
    options = options or CorpusOptions()
    cleaned = TX.extract_opinion_text(K.clean_opinions(raw.opinions))
    long_enough = FL.filter_min_length(cleaned)
    counts = {
        "courts": raw.courts.count(),
        "selected_courts": selected_courts(raw, options).count(),
        "dockets": raw.dockets.count(),
        "court_dockets": court_dockets(raw, options).count(),
        "clusters": raw.clusters.count(),
        "docket_clusters": docket_clusters(raw, options).count(),
        "opinions": raw.opinions.count(),
        "long_enough": long_enough.count(),
        "not_trivial": FL.filter_trivial(long_enough).count(),
        "cluster_opinions": cluster_opinions(raw, options).count(),
    }
    counts["corpus"] = build_corpus(raw, CorpusOptions(options.court_ids, options.states,
                                                       options.include_federal, False)).count()
    return counts


def corpus_of(spark: SparkSession, tables: str, summarize: bool = False) -> DataFrame:
    """The corpus of a folder of raw exports with default court selection."""
    return build_corpus(RawTables.read(spark, tables), CorpusOptions(summarize=summarize))


def _reference_sql():
    from casegrain.operators.assemble import court_dockets_sql, docket_clusters_sql
    from casegrain.operators.courts import COURT_REGION_PARTITION_SQL

    return (court_dockets_sql(COURT_REGION_PARTITION_SQL),
            docket_clusters_sql(COURT_REGION_PARTITION_SQL))


# Reference SQL (DuckDB, raw tables as views) of the court-docket and decision joins.
COURT_DOCKETS_SQL, DOCKET_CLUSTERS_SQL = _reference_sql()
