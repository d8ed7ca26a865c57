"""The corpus build on small made-up tables: orphans and NULL keys at each level,
0, 1 and 2 citations, repeated opinion ids, and the shape of the physical plan."""

from __future__ import annotations

from casegrain import schemas
from casegrain.plans import corpus as P

from tests_support import TEXT, raw_tables


def test_corpus_rows(spark):
    corpus = P.build_corpus(raw_tables(spark), P.CorpusOptions(summarize=False))
    got = {r.opinion_id: r for r in corpus.collect()}
    assert sorted(got) == ["o1", "o2", "o6"]
    assert corpus.columns == schemas.CORPUS_COLUMNS
    o1 = got["o1"]
    assert o1.citations == ["1 So. 2d 2", "3 F.3d"]
    assert o1.case_name_short is None and o1.docket_number is None
    assert o1.region_partition == "FL" and o1.court_short_name is None
    assert o1.ltree == ["federal_supreme", "federal_supreme/fl_supreme"]
    assert got["o2"].citations is None and got["o2"].region_partition == "FED"
    assert got["o2"].plain_text == TEXT
    assert got["o6"].region_partition is None and got["o6"].ltree is None
    assert all(r.outbound_citations == [] for r in got.values())
    assert all(r.generated_summary is None for r in got.values())


def test_citation_join_keeps_row_count(spark):
    raw = raw_tables(spark)
    before = P.cluster_opinions(raw, P.CorpusOptions()).count()
    after = P.opinions_with_citations(raw, P.CorpusOptions()).count()
    assert before == after == 4


def test_court_selection_applies_downstream(spark):
    raw = raw_tables(spark)
    ids = [r.opinion_id for r in P.build_corpus(
        raw, P.CorpusOptions(court_ids=("c2",), summarize=False)).collect()]
    assert sorted(ids) == ["o2"]


def test_summaries_switch(spark):
    corpus = P.build_corpus(raw_tables(spark), P.CorpusOptions(summarize=True))
    for r in corpus.collect():
        assert r.generated_summary and r.plain_text.strip().startswith(r.generated_summary[:20])


def test_default_plan_is_native_and_broadcasts_courts(spark):
    corpus = P.build_corpus(raw_tables(spark), P.CorpusOptions())
    plan = corpus._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "Broadcast" in plan


def test_written_corpus_round_trip(spark, scratch):
    from casegrain.sinks.parquet import write_corpus
    from casegrain.sources.tables import scan_processed

    corpus = P.build_corpus(raw_tables(spark), P.CorpusOptions(summarize=False))
    write_corpus(corpus, f"{scratch}/corpus")
    back = scan_processed(spark, f"{scratch}/corpus")
    key = lambda r: r.opinion_id
    assert sorted(back.collect(), key=key) == sorted(corpus.collect(), key=key)
    assert back.filter("region_partition is null").count() == 1


def test_stage_counts(spark):
    counts = P.stage_counts(raw_tables(spark))
    assert counts["courts"] == 3 and counts["dockets"] == 5
    assert counts["court_dockets"] == 3 and counts["docket_clusters"] == 3
    assert counts["opinions"] == 8 and counts["long_enough"] == 7 and counts["not_trivial"] == 6
    assert counts["cluster_opinions"] == 4 and counts["corpus"] == 3
