"""Declared schemas of the raw court exports and of the tables the jobs produce.

Every raw column is a nullable string: ids, dates, counts and flags included. The
readers never infer a schema, so a file that lacks a column reads it as NULL and a
file with extra columns has them ignored.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)


def string_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


COURT_COLUMNS = [
    "id", "pacer_court_id", "pacer_has_rss_feed", "pacer_rss_entry_types", "fjc_court_id",
    "date_modified", "in_use", "has_opinion_scraper", "has_oral_argument_scraper", "position",
    "citation_string", "short_name", "full_name", "url", "start_date", "end_date",
    "jurisdiction", "notes",
]

DOCKET_COLUMNS = [
    "id", "date_created", "date_modified", "source", "appeal_from_str", "assigned_to_str",
    "referred_to_str", "panel_str", "date_last_index", "date_cert_granted", "date_cert_denied",
    "date_argued", "date_reargued", "date_reargument_denied", "date_filed", "date_terminated",
    "date_last_filing", "case_name_short", "case_name", "case_name_full", "slug",
    "docket_number", "docket_number_core", "pacer_case_id", "cause", "nature_of_suit",
    "jury_demand", "jurisdiction_type", "appellate_fee_status",
    "appellate_case_type_information", "mdl_status", "filepath_local", "filepath_ia",
    "filepath_ia_json", "ia_upload_failure_count", "ia_needs_upload", "ia_date_first_change",
    "view_count", "date_blocked", "blocked", "appeal_from_id", "assigned_to_id", "court_id",
    "idb_data_id", "originating_court_information_id", "referred_to_id",
]

CLUSTER_COLUMNS = [
    "id", "date_created", "date_modified", "judges", "date_filed", "date_filed_is_approximate",
    "slug", "case_name_short", "case_name", "case_name_full", "scdb_id",
    "scdb_decision_direction", "scdb_votes_majority", "scdb_votes_minority", "source",
    "procedural_history", "attorneys", "nature_of_suit", "posture", "syllabus", "headnotes",
    "summary", "disposition", "history", "other_dates", "cross_reference", "correction",
    "citation_count", "precedential_status", "date_blocked", "blocked",
    "filepath_json_harvard", "docket_id", "arguments", "headmatter",
]

OPINION_COLUMNS = [
    "id", "date_created", "date_modified", "author_str", "per_curiam", "joined_by_str", "type",
    "sha1", "page_count", "download_url", "local_path", "plain_text", "html", "html_lawbox",
    "html_columbia", "html_anon_2020", "xml_harvard", "html_with_citations",
    "extracted_by_ocr", "author_id", "cluster_id",
]

CITATION_COLUMNS = ["id", "volume", "reporter", "page", "type", "cluster_id"]

SCRAPED_CASE_COLUMNS = ["type", "document", "title", "court", "date", "citation", "url"]

COURTS = string_schema(COURT_COLUMNS)
DOCKETS = string_schema(DOCKET_COLUMNS)
CLUSTERS = string_schema(CLUSTER_COLUMNS)
OPINIONS = string_schema(OPINION_COLUMNS)
CITATIONS = string_schema(CITATION_COLUMNS)
SCRAPED_CASES = string_schema(SCRAPED_CASE_COLUMNS)

_STRINGS = ArrayType(StringType(), True)

COURT_REGISTRY = StructType([
    StructField("id", StringType(), True),
    StructField("case_types", _STRINGS, True),
    StructField("citation_string", StringType(), True),
    StructField("court_url", StringType(), True),
    StructField("dates", _STRINGS, True),
    StructField("examples", _STRINGS, True),
    StructField("jurisdiction", StringType(), True),
    StructField("level", StringType(), True),
    StructField("location", StringType(), True),
    StructField("locations", IntegerType(), True),
    StructField("name", StringType(), True),
    StructField("name_abbreviation", StringType(), True),
    StructField("regex", _STRINGS, True),
    StructField("system", StringType(), True),
    StructField("type", StringType(), True),
])

# The 25 columns of the processed opinion corpus, in the order the joins add them.
CORPUS_COLUMNS = [
    "court_id", "court_citation_string", "court_short_name", "court_full_name", "docket_id",
    "docket_number", "docket_number_core", "case_name_short", "case_name", "case_name_full",
    "slug", "region_partition", "cluster_id", "date_filed", "scdb_id", "headnotes", "summary",
    "citation_count", "precedential_status", "opinion_id", "plain_text", "citations", "ltree",
    "generated_summary", "outbound_citations",
]

_CORPUS_ARRAYS = {"citations", "ltree", "outbound_citations"}

CORPUS = StructType([
    StructField(c, _STRINGS if c in _CORPUS_ARRAYS else StringType(), True)
    for c in CORPUS_COLUMNS
])

EMBEDDED_PASSAGE = StructType([
    StructField("opinion_id", StringType(), True),
    StructField("position", IntegerType(), True),
    StructField("text", StringType(), True),
    StructField("text_id", StringType(), True),
    StructField("date_filed", StringType(), True),
    StructField("citation_count", StringType(), True),
    StructField("precedential_status", StringType(), True),
    StructField("ltree", _STRINGS, True),
    StructField("embedding", ArrayType(DoubleType(), True), True),
])

RAW_TABLES = {
    "courts": COURTS,
    "dockets": DOCKETS,
    "opinion_clusters": CLUSTERS,
    "opinions": OPINIONS,
    "case_citations": CITATIONS,
    "scraped_cases": SCRAPED_CASES,
    "court_registry": COURT_REGISTRY,
}
