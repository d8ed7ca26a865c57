"""Court selection and opinion filters.

Courts are chosen by ids, or by regions named in their names (optionally plus every
federal court), or as federal courts only; with no criteria every court passes. Opinions
must have more than 100 characters of text and must not be trivial: procedural or
repetitive judged on their first 50 lemmas.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casegrain.functions.courts import normalized_name
from casegrain.functions.text import first_lemmas, procedural_count
from casegrain.functions.values import bind, keep_where

MIN_TEXT_LENGTH = 100
LEMMA_WINDOW = 50
MIN_DISTINCT_LEMMAS = 20
MAX_PROCEDURAL = 3


def is_federal(jurisdiction: str | Column = "jurisdiction") -> Column:
    """Federal courts have a jurisdiction code starting with an upper-case F; a NULL
    code is not federal."""
    j = F.col(jurisdiction) if isinstance(jurisdiction, str) else jurisdiction
    return F.coalesce(j.startswith("F"), F.lit(False))


def filter_courts_by_id(courts: DataFrame, ids: Sequence[str]) -> DataFrame:
    return courts.filter(F.col("id").isin(list(dict.fromkeys(ids))))


def filter_courts_federal(courts: DataFrame) -> DataFrame:
    return courts.filter(is_federal())


def names_mention(regions: Sequence[str]) -> Column:
    """True when the normalized full or short name contains any normalized region.

    Each region is tested alone, so Virginia also matches West Virginia.
    """
    full, short = normalized_name("full_name"), normalized_name("short_name")
    cond = F.lit(False)
    for region in regions:
        token = region.lower().replace(" ", "_")
        cond = cond | F.coalesce(F.instr(full, token) > 0, F.lit(False)) \
            | F.coalesce(F.instr(short, token) > 0, F.lit(False))
    return cond


def filter_courts_by_region(courts: DataFrame, regions: Sequence[str],
                            include_federal: bool = False) -> DataFrame:
    cond = names_mention(regions)
    if include_federal:
        cond = cond | is_federal()
    return courts.filter(cond)


def select_courts(courts: DataFrame, ids: Sequence[str] = (), regions: Sequence[str] = (),
                  include_federal: bool = False) -> DataFrame:
    """Ids take precedence; then regions (with the federal flag); then the flag alone."""
    if ids:
        return filter_courts_by_id(courts, ids)
    if regions:
        return filter_courts_by_region(courts, regions, include_federal)
    if include_federal:
        return filter_courts_federal(courts)
    return courts


def long_enough(t: Column, min_length: int = MIN_TEXT_LENGTH) -> Column:
    return t.isNotNull() & (F.length(t) > min_length)


def filter_min_length(opinions: DataFrame, text: str = "plain_text",
                      min_length: int = MIN_TEXT_LENGTH) -> DataFrame:
    """Keep texts longer than ``min_length`` code points (exactly the limit is dropped)."""
    return keep_where(opinions, text, lambda t: long_enough(t, min_length))


def lemma_stats(t: Column) -> Column:
    """Struct of n, k and d of the first 50 lemmas and the trivial flag."""
    def stats(w: Column) -> Column:
        n = F.size(w)
        k = procedural_count(w)
        d = F.size(F.array_distinct(w))
        trivial = (((n < LEMMA_WINDOW) & (k >= 1)) | (k >= MAX_PROCEDURAL)
                   | (d < MIN_DISTINCT_LEMMAS))
        return F.struct(n.alias("n_lemmas"), k.alias("procedural"),
                        d.alias("distinct_lemmas"), trivial.alias("trivial"))

    return bind(first_lemmas(t, LEMMA_WINDOW), stats)


def is_trivial(t: Column) -> Column:
    return lemma_stats(t)["trivial"]


def trivial_opinion_stats(opinions: DataFrame) -> DataFrame:
    """Per opinion: the lemma counts that decide triviality, and the decision."""
    stats = lemma_stats(F.col("plain_text"))
    return (opinions.select("id", "cluster_id", stats.alias("s"))
            .select("id", "cluster_id", "s.n_lemmas", "s.procedural", "s.distinct_lemmas",
                    "s.trivial"))


def filter_trivial(opinions: DataFrame, text: str = "plain_text") -> DataFrame:
    """Drop procedural or repetitive opinions; rows pass through unchanged."""
    return keep_where(opinions, text, lambda t: ~is_trivial(t))


def filter_kept_texts(opinions: DataFrame, text: str = "plain_text") -> DataFrame:
    """Both opinion filters in one pass: long enough, then not trivial."""
    return keep_where(opinions, text, lambda t: long_enough(t) & ~is_trivial(t))


def cap_rows(df: DataFrame, n: int | None) -> DataFrame:
    """At most ``n`` rows (any ones); ``None`` means no cap, as in production."""
    return df if n is None else df.limit(n)


# Reference SQL (DuckDB) of the court filters on the cleaned courts.
_CLEAN_COURTS_CTE = (
    "WITH c AS (SELECT id, jurisdiction, "
    "CASE WHEN citation_string IN ('nan','','<absent>') THEN NULL ELSE citation_string END "
    "AS citation_string, "
    "CASE WHEN short_name IN ('nan','','<absent>') THEN NULL ELSE short_name END AS short_name, "
    "CASE WHEN full_name IN ('nan','','<absent>') THEN NULL ELSE full_name END AS full_name "
    "FROM courts) "
)
FILTER_COURTS_FEDERAL_SQL = (_CLEAN_COURTS_CTE
                             + "SELECT * FROM c WHERE coalesce(starts_with(jurisdiction, 'F'), false)")


def filter_courts_by_id_sql(ids: Sequence[str]) -> str:
    listed = ", ".join("'" + i.replace("'", "''") + "'" for i in ids)
    return _CLEAN_COURTS_CTE + f"SELECT * FROM c WHERE id IN ({listed})"


def filter_courts_by_region_sql(regions: Sequence[str], include_federal: bool) -> str:
    conds = []
    for region in regions:
        token = region.lower().replace(" ", "_").replace("'", "''")
        for col in ("full_name", "short_name"):
            conds.append(f"coalesce(contains(replace(lower({col}), ' ', '_'), '{token}'), false)")
    if include_federal:
        conds.append("coalesce(starts_with(jurisdiction, 'F'), false)")
    return _CLEAN_COURTS_CTE + "SELECT * FROM c WHERE " + " OR ".join(conds)
