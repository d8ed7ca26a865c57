"""Table-level jobs: each function takes a session and a folder of raw exports and
returns the DataFrame of one report or processing step over the whole tables.

They are the entry points a scheduler or a notebook calls; the operators they compose
live in ``casegrain.operators``. Jobs that write (the corpus, the index files, the
quarantine) put their output in a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from casegrain import schemas
from casegrain.operators import assemble as A
from casegrain.operators import citations as CI
from casegrain.operators import clean as K
from casegrain.operators import courts as CT
from casegrain.operators import enrich as E
from casegrain.operators import filters as FL
from casegrain.operators import quality as Q
from casegrain.operators import registry as RG
from casegrain.operators import related
from casegrain.operators import search as X
from casegrain.operators import similarity as SIM
from casegrain.operators import stats as ST
from casegrain.operators import texts as TX
from casegrain.plans import corpus as P
from casegrain.plans import crawl as CR
from casegrain.plans import history as H
from casegrain.plans import index as IX
from casegrain.plans import refresh as R
from casegrain.plans import upkeep as U
from casegrain.session import fresh_work_dir, saved_table
from casegrain.sinks.bulk import FileTransport
from casegrain.sinks.parquet import write_corpus
from casegrain.sources import tables as S


def _raw(spark: SparkSession, tables: str) -> P.RawTables:
    return P.RawTables.read(spark, tables)


def _corpus(spark: SparkSession, tables: str, summarize: bool = True) -> DataFrame:
    return P.build_corpus(_raw(spark, tables), P.CorpusOptions(summarize=summarize))


def _path(tables: str, name: str) -> str:
    return S.table_path(tables, name)


# ---------------------------------------------------------------------------------
# Readers
# ---------------------------------------------------------------------------------

def scan_courts(spark, tables):
    return S.scan_courts(spark, _path(tables, "courts"))


def scan_dockets(spark, tables):
    return S.scan_dockets(spark, _path(tables, "dockets"))


def scan_clusters(spark, tables):
    return S.scan_clusters(spark, _path(tables, "opinion_clusters"))


def scan_opinions(spark, tables):
    return S.scan_opinions(spark, _path(tables, "opinions"))


def scan_citations(spark, tables):
    return S.scan_citations(spark, _path(tables, "case_citations"))


def scan_court_registry(spark, tables):
    return S.scan_court_registry(spark, _path(tables, "court_registry"), fmt="parquet")


def scan_scraped_cases(spark, tables):
    return S.scan_scraped_cases(spark, _path(tables, "scraped_cases"))


# ---------------------------------------------------------------------------------
# Cleaning and validation
# ---------------------------------------------------------------------------------

def null_sentinels(spark, tables):
    dockets = scan_dockets(spark, tables)
    return K.null_sentinels(dockets, [c for c in schemas.DOCKET_COLUMNS if c != "id"])


def clean_courts(spark, tables):
    return K.clean_courts(scan_courts(spark, tables))


def clean_dockets(spark, tables):
    return K.clean_dockets(scan_dockets(spark, tables))


def clean_clusters(spark, tables):
    return K.clean_clusters(scan_clusters(spark, tables))


def clean_opinions(spark, tables):
    return K.clean_opinions(S.spread_if_undersplit(scan_opinions(spark, tables)))


def clean_citations(spark, tables):
    return K.clean_citations(scan_citations(spark, tables))


def validate_raw_rows(spark, tables):
    """Reasons per raw row id; the rows themselves are first written, with their
    reasons, to a quarantine folder. The corpus build reads the raw tables unchanged."""
    quarantine_raw_rows(spark, tables)
    raw = _raw(spark, tables)
    return Q.validate_raw_rows(raw.dockets, raw.clusters, raw.opinions, raw.citations)


def quarantine_raw_rows(spark, tables, out: str | None = None) -> str:
    """Write every raw row with at least one reason, and its reasons, to ``out``."""
    raw = _raw(spark, tables)
    out = out or fresh_work_dir(spark, "quarantine")
    (Q.raw_row_reasons(raw.dockets, raw.clusters, raw.opinions, raw.citations)
     .withColumnRenamed("r", "reasons")
     .write.mode("errorifexists").partitionBy("source_table").parquet(out))
    return out


def orphan_report(spark, tables):
    raw = _raw(spark, tables)
    return Q.orphan_report(raw.courts, raw.dockets, raw.clusters, raw.opinions, raw.citations)


def duplicate_opinion_report(spark, tables):
    return Q.duplicate_opinion_report(scan_opinions(spark, tables))


def dedup_opinions(spark, tables):
    return A.dedup_opinions(scan_opinions(spark, tables), "id", tie_break="date_modified")


# ---------------------------------------------------------------------------------
# Courts and registry
# ---------------------------------------------------------------------------------

def court_regions(spark, tables):
    return CT.court_regions(clean_courts(spark, tables))


def court_region_partition(spark, tables):
    return CT.court_region_partition(clean_courts(spark, tables))


def court_name_features(spark, tables):
    return CT.court_name_features(clean_courts(spark, tables))


def classify_courts(spark, tables):
    return CT.classify_courts(clean_courts(spark, tables))


def federal_circuit_lookup(spark, tables):
    return CT.federal_circuit_lookup(clean_courts(spark, tables))


def circuit_members(spark, tables):
    return CT.circuit_members(clean_courts(spark, tables))


def historic_circuit_lookup(spark, tables):
    return CT.historic_circuit_lookup(clean_courts(spark, tables))


def florida_court_chain(spark, tables):
    return CT.florida_court_chain(clean_courts(spark, tables))


def normalize_registry_jurisdiction(spark, tables):
    return CT.normalize_registry_jurisdiction(scan_court_registry(spark, tables))


def registry_dates(spark, tables):
    return CT.registry_dates(scan_court_registry(spark, tables))


def registry_court_match(spark, tables):
    return RG.registry_court_match(scan_scraped_cases(spark, tables),
                                   scan_court_registry(spark, tables))


def _case_records(spark, tables, pages: str):
    regions = CT.court_region_partition(clean_courts(spark, tables))
    return RG.scraped_case_records(S.scan_scraped_cases(spark, _path(tables, pages)), scan_court_registry(spark, tables), regions)


def partition_scraped_cases(spark, tables):
    """Scraped pages as case records with a known court and date, written by region."""
    records = _case_records(spark, tables, "scraped_cases")
    path = fresh_work_dir(spark, "scraped-cases")
    write_corpus(records, path)
    return spark.read.schema(records.schema).parquet(path).select(*records.columns)


def _florida_ids(spark, tables) -> list[str]:
    """Ids of the courts that name Florida, plus an unknown id and a repeat: a realistic
    id list for a state build."""
    courts = clean_courts(spark, tables)
    ids = [r.id for r in FL.filter_courts_by_region(courts, ["Florida"]).select("id").collect()]
    return ids + ids[:1] + ["no-such-court"]


def filter_courts_by_id(spark, tables):
    return FL.filter_courts_by_id(clean_courts(spark, tables), _florida_ids(spark, tables))


def filter_courts_federal(spark, tables):
    return FL.filter_courts_federal(clean_courts(spark, tables))


def filter_courts_by_region(spark, tables):
    return FL.filter_courts_by_region(clean_courts(spark, tables),
                                      ["Florida", "Virginia", "Kansas"], include_federal=True)


def select_courts(spark, tables):
    return FL.select_courts(clean_courts(spark, tables), (), ["Florida"], True)


# ---------------------------------------------------------------------------------
# Opinion texts
# ---------------------------------------------------------------------------------

def extract_opinion_text(spark, tables):
    return TX.extract_opinion_text(clean_opinions(spark, tables))


def markup_to_text(spark, tables):
    return TX.markup_sources(clean_opinions(spark, tables))


def collapse_whitespace(spark, tables):
    return TX.collapse_whitespace(clean_opinions(spark, tables))


def tokenize_opinions(spark, tables):
    return TX.tokenize_opinions(extract_opinion_text(spark, tables))


def lemmatize_opinions(spark, tables):
    return TX.lemmatize_opinions(tokenize_opinions(spark, tables))


def filter_min_length(spark, tables):
    return FL.filter_min_length(extract_opinion_text(spark, tables))


def filter_trivial(spark, tables):
    return FL.filter_kept_texts(extract_opinion_text(spark, tables))


def trivial_opinion_stats(spark, tables):
    return FL.trivial_opinion_stats(filter_min_length(spark, tables))


def scraped_case_text(spark, tables):
    return TX.scraped_case_text(scan_scraped_cases(spark, tables))


# ---------------------------------------------------------------------------------
# Joins and the corpus
# ---------------------------------------------------------------------------------

def court_dockets(spark, tables):
    return P.court_dockets(_raw(spark, tables), P.CorpusOptions())


def docket_clusters(spark, tables):
    return P.docket_clusters(_raw(spark, tables), P.CorpusOptions())


def cluster_opinions(spark, tables):
    return P.cluster_opinions(_raw(spark, tables), P.CorpusOptions())


def format_citations(spark, tables):
    return A.format_citations(clean_citations(spark, tables))


def cluster_citations(spark, tables):
    return P.cluster_citations(scan_citations(spark, tables))


def opinions_with_citations(spark, tables):
    return P.opinions_with_citations(_raw(spark, tables), P.CorpusOptions())


def court_hierarchy_ancestors(spark, tables):
    return _corpus(spark, tables, False).select("opinion_id", "court_id", "ltree")


def process_opinions(spark, tables):
    """The corpus written as Parquet partitioned by region, read back."""
    return P.process_opinions(spark, tables, out=fresh_work_dir(spark, "corpus"))


def write_corpus_parquet(spark, tables):
    out = fresh_work_dir(spark, "corpus")
    write_corpus(_corpus(spark, tables, summarize=False), out)
    return S.scan_processed(spark, out)


def corpus_preview(spark, tables, n: int = 100):
    return FL.cap_rows(_corpus(spark, tables), n)


def corpus_stats_by_region(spark, tables):
    return ST.corpus_stats_by_region(_corpus(spark, tables, False))


def opinions_per_court_year(spark, tables):
    return ST.opinions_per_court_year(_corpus(spark, tables, False))


def courts_without_opinions(spark, tables):
    raw = _raw(spark, tables)
    selected = P.selected_courts(raw, P.CorpusOptions())
    return ST.courts_without_opinions(selected, K.clean_dockets(raw.dockets),
                                      P.build_corpus(raw, P.CorpusOptions(summarize=False)))


def opinion_length_quantiles(spark, tables):
    return ST.opinion_length_quantiles(_corpus(spark, tables, False))


def exact_duplicate_texts(spark, tables):
    return Q.exact_duplicate_texts(_corpus(spark, tables, False))


def near_duplicate_opinions(spark, tables):
    return SIM.near_duplicate_opinions(_corpus(spark, tables, False))


# ---------------------------------------------------------------------------------
# Enrichment and citations
# ---------------------------------------------------------------------------------

def summarize_opinions(spark, tables):
    return _corpus(spark, tables, True).select("opinion_id", "generated_summary")


def outbound_citations(spark, tables):
    return _corpus(spark, tables, False).select("opinion_id", "outbound_citations")


def extract_case_citations(spark, tables):
    raw = _raw(spark, tables)
    corpus = P.build_corpus(raw, P.CorpusOptions(summarize=False))
    return CI.extract_case_citations(corpus, K.clean_citations(raw.citations))


def statute_index(spark, tables):
    """Federal statute sections with the opinions and courts that cite them."""
    raw = _raw(spark, tables)
    corpus = saved_table(P.build_corpus(raw, P.CorpusOptions(summarize=False)), "corpus")
    return CI.statute_index(corpus, CI.extract_case_citations(corpus, K.clean_citations(raw.citations)))


def refresh_corpus(spark, tables):
    """Merge the folder's ``opinion_updates`` into the corpus and report each opinion's change."""
    return R.refresh_corpus(_raw(spark, tables), S.scan_opinions(spark, _path(tables, "opinion_updates")))


def merge_scraped_cases(spark, tables):
    """Write the corpus, add the opinions that only the pages of ``scraped_updates`` show, and
    report what became of each page."""
    work, options = fresh_work_dir(spark, "crawl"), P.CorpusOptions(summarize=False)
    raw = _raw(spark, tables)
    write_corpus(P.build_corpus(raw, options), f"{work}/corpus")
    pages = saved_table(_case_records(spark, tables, "scraped_updates"), "case-records")
    return CR.merge_scraped_cases(pages, raw, f"{work}/corpus", f"{work}/ids", options)


def opinion_history(spark, tables):
    """Every version of every opinion over both deliveries, with the time it was valid."""
    return H.opinion_history(*(S.scan_opinions(spark, _path(tables, name)) for name in ("opinions", "opinion_updates")))


def _refreshed_corpus(spark, tables):
    """The written corpus with ``opinion_updates`` merged in, and the cleaned citations."""
    raw, updates = _raw(spark, tables), S.scan_opinions(spark, _path(tables, "opinion_updates"))
    return (R.write_refreshed_corpus(raw, updates, options=P.CorpusOptions(summarize=False)),
            K.clean_citations(raw.citations))


def citing_references(spark, tables):
    """The passages that cite each decision, from the corpus with ``opinion_updates`` merged in."""
    return CI.citing_references(*_refreshed_corpus(spark, tables))


def citation_treatment(spark, tables):
    """How many opinions overrule, limit or only cite each decision, in the refreshed corpus."""
    return CI.citation_treatment(*_refreshed_corpus(spark, tables))


def related_decisions(spark, tables):
    """The ten decisions that share most citing opinions with each decision, in the refreshed corpus."""
    corpus, citations = _refreshed_corpus(spark, tables)
    return related.related_decisions(CI.resolve_outbound_citations(CI.extract_case_citations(corpus, citations), citations))


def enrich_in_batches(spark, tables):
    """Document vectors of whole opinion texts through the generic batched enricher,
    using the offline hashing model in batches of 32 texts."""
    corpus = _corpus(spark, tables, False).select("opinion_id", "plain_text")
    return E.enrich_in_batches(
        corpus, "plain_text", "embedding", lambda: E.HashingEmbedder(),
        lambda m, texts: m.embed(texts), ArrayType(DoubleType()), batch_size=32,
        policy=E.EMBEDDING_RETRY, null_input="").select("opinion_id", "embedding")


def _resolved(spark, tables):
    raw = _raw(spark, tables)
    # Written once, so that every use sees the same copy of a repeated opinion.
    corpus = saved_table(P.build_corpus(raw, P.CorpusOptions(summarize=False)), "corpus")
    extracted = CI.extract_case_citations(corpus, K.clean_citations(raw.citations))
    return raw, corpus, CI.resolve_outbound_citations(extracted, K.clean_citations(raw.citations))


def resolve_outbound_citations(spark, tables):
    return _resolved(spark, tables)[2]


def inbound_citation_counts(spark, tables):
    return CI.inbound_citation_counts(_resolved(spark, tables)[2])


def top_cited_clusters(spark, tables):
    raw, _, resolved = _resolved(spark, tables)
    return CI.top_cited_clusters(CI.inbound_citation_counts(resolved),
                                 P.docket_clusters(raw, P.CorpusOptions()))


def citation_authority_rank(spark, tables):
    _, corpus, resolved = _resolved(spark, tables)
    return CI.citation_authority_rank(resolved, corpus)


def court_citation_reach(spark, tables):
    _, corpus, resolved = _resolved(spark, tables)
    return CI.court_citation_reach(resolved, corpus)


# ---------------------------------------------------------------------------------
# Sentences, passages and embeddings
# ---------------------------------------------------------------------------------

def split_sentences(spark, tables):
    return TX.split_sentences(_corpus(spark, tables, False))


def opinion_passages(spark, tables):
    return TX.opinion_passages(_corpus(spark, tables, False))


def shared_passages(spark, tables):
    return TX.shared_passages(opinion_passages(spark, tables))


def embed_passages(spark, tables):
    return IX.embed_corpus_passages(_corpus(spark, tables, False))


def nearest_passages(spark, tables, k: int = 10):
    """Top-``k`` passages by cosine similarity for query vectors made from the case
    names of all decisions of the corpus whose id is divisible by 100."""
    from casegrain.operators.nearest import nearest_passages as nearest

    corpus = saved_table(_corpus(spark, tables, False), "corpus")
    query_texts = (corpus.where("case_name is not null and cast(cluster_id as long) % 100 = 0")
                   .groupBy(F.col("cluster_id").alias("query_id")).agg(F.min("case_name").alias("text")))
    passages = IX.embed_corpus_passages(corpus)
    return nearest(passages, query_texts, k)


# ---------------------------------------------------------------------------------
# Search documents
# ---------------------------------------------------------------------------------

def opinion_search_documents(spark, tables):
    return X.opinion_search_documents(_corpus(spark, tables))


def search_document_json(spark, tables):
    return X.search_document_json(X.opinion_search_documents(_corpus(spark, tables)))


def index_type_rejects(spark, tables):
    return X.index_type_rejects(_corpus(spark, tables, False))


def index_opinions(spark, tables):
    """Parent documents sent as bulk files, with rejects saved alongside; returns the
    documents as written. The corpus is computed once for both outputs."""
    corpus = _corpus(spark, tables, False).persist()
    try:
        docs = X.index_opinions(corpus)
        transport = FileTransport(fresh_work_dir(spark, "index"))
        lines = X.assign_batches(docs.select(F.lit("opinion").alias("kind"), "doc_id",
                                             "action", "body"), "opinion")
        IX.send_documents(lines, transport, 0)
        X.index_type_rejects(corpus).write.mode("errorifexists").parquet(
            f"{transport.root}/rejects")
    finally:
        corpus.unpersist()
    return transport.read_documents(spark)


def passage_search_documents(spark, tables):
    return X.passage_search_documents(embed_passages(spark, tables))


def index_passages(spark, tables):
    """Child documents sent as bulk files, with the rejected passages saved alongside."""
    docs, rejects = IX.index_passages(_corpus(spark, tables, False))
    transport = FileTransport(fresh_work_dir(spark, "passage-index"))
    lines = X.assign_batches(docs.select(F.lit("passage").alias("kind"), "doc_id", "action", "body"), "passage")
    IX.send_documents(lines, transport, 0)
    rejects.write.parquet(f"{transport.root}/rejects")
    return docs


def bulk_action_lines(spark, tables):
    """Every parent and child document in bulk requests, which are also written as files."""
    corpus = saved_table(_corpus(spark, tables), "corpus")
    parents = X.search_document_json(X.opinion_search_documents(corpus)).withColumn(
        "action", X.action_line(F.col("doc_id")))
    children, _ = IX.index_passages(corpus)
    # Both uses number the rows of the same saved tables, so the bodies need not be saved as well.
    lines = X.bulk_action_lines(parents, children)
    IX.send_documents(lines, FileTransport(fresh_work_dir(spark, "bulk")), 0)
    return lines.select("kind", "doc_id", "batch", "action")


def build_search_index(spark, tables):
    """The whole index: the corpus is written first, then parents and children are
    built from what was written and sent as bulk files, with rejects saved."""
    root = fresh_work_dir(spark, "search-index")
    written = P.process_opinions(spark, tables, out=f"{root}/corpus", summarize=False)
    parents = X.index_opinions(written)
    children, rejects = IX.index_passages(IX.accepted_parents(written))
    transport = FileTransport(f"{root}/bulk")
    IX.send_documents(X.bulk_action_lines(parents, children), transport, 0)
    X.index_type_rejects(written).write.parquet(f"{root}/rejects/opinions")
    rejects.write.parquet(f"{root}/rejects/passages")
    return IX.index_entries(parents, children)


def deliver_search_index(spark, tables, transport):
    """Send all documents of the corpus through ``transport`` and report what became of each."""
    corpus = saved_table(_corpus(spark, tables, False), "corpus")
    return U.deliver_search_index(corpus, transport).drop("error")


def _old_and_new_corpus(spark, tables):
    """The corpus before and after the later delivery of opinions, both written."""
    raw, options = _raw(spark, tables), P.CorpusOptions(summarize=False)
    first = replace(raw, opinions=R.newest_opinions(raw.opinions))
    updates = S.scan_opinions(spark, _path(tables, "opinion_updates"))
    return (saved_table(P.build_corpus(first, options), "old-corpus"),
            R.write_refreshed_corpus(raw, updates, options=options), raw)


def refresh_search_index(spark, tables):
    """Bring the index of the old corpus up to date after a later delivery, as bulk files."""
    old, new, _ = _old_and_new_corpus(spark, tables)
    vectors = saved_table(U.passage_vectors(old), "passage-vectors")
    return U.refresh_search_index(old, new, FileTransport(fresh_work_dir(spark, "index-refresh")), vectors)


def enrich_new_opinions(spark, tables, summary_model=None, citation_model=None):
    """Add model results to the refreshed corpus; the old corpus has filled the store."""
    old, new, raw = _old_and_new_corpus(spark, tables)
    store, citations = fresh_work_dir(spark, "model-results"), K.clean_citations(raw.citations)
    U.enrich_from_store(old, store, summary_model, citation_model, citations)
    return U.enrich_from_store(new, store, summary_model, citation_model, citations).select(
        "opinion_id", "generated_summary", "outbound_citations", "reused")


# Reference SQL (DuckDB, raw tables as views) of the jobs above whose result SQL can
# state exactly, built from the operators' own SQL where they have it.
def _scan_sql(table: str, columns: list[str], renames: dict[str, str] | None = None) -> str:
    renames = renames or {}
    cols = ", ".join(f"{c} AS {renames[c]}" if c in renames else c for c in columns)
    return f"SELECT {cols} FROM {table}"


SCAN_COURTS_SQL = _scan_sql("courts", schemas.COURT_COLUMNS)
SCAN_DOCKETS_SQL = _scan_sql("dockets", schemas.DOCKET_COLUMNS)
SCAN_CLUSTERS_SQL = _scan_sql("opinion_clusters", schemas.CLUSTER_COLUMNS)
SCAN_OPINIONS_SQL = _scan_sql("opinions", schemas.OPINION_COLUMNS)
SCAN_CITATIONS_SQL = _scan_sql("case_citations", schemas.CITATION_COLUMNS, {"type": "citation_type"})
SCAN_SCRAPED_CASES_SQL = _scan_sql("scraped_cases", schemas.SCRAPED_CASE_COLUMNS)
SCAN_COURT_REGISTRY_SQL = _scan_sql("court_registry", schemas.COURT_REGISTRY.fieldNames(),
                                    {"type": "court_type"})
NULL_SENTINELS_DOCKETS_SQL = K.null_sentinels_sql(
    "dockets", [c for c in schemas.DOCKET_COLUMNS if c != "id"], schemas.DOCKET_COLUMNS)
FLORIDA_COURTS_BY_ID_SQL = FL._CLEAN_COURTS_CTE + (
    "SELECT * FROM c WHERE id IN (SELECT id FROM c WHERE "
    "coalesce(contains(replace(lower(full_name), ' ', '_'), 'florida'), false) OR "
    "coalesce(contains(replace(lower(short_name), ' ', '_'), 'florida'), false))")
FLORIDA_VIRGINIA_KANSAS_OR_FEDERAL_COURTS_SQL = FL.filter_courts_by_region_sql(
    ["Florida", "Virginia", "Kansas"], True)
FLORIDA_OR_FEDERAL_COURTS_SQL = FL.filter_courts_by_region_sql(["Florida"], True)
