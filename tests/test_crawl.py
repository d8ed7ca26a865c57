"""Merging crawled pages: every page compared with every decision in plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from casegrain import schemas
from casegrain.plans import corpus as P
from casegrain.plans import crawl, jobs
from casegrain.sinks.parquet import write_corpus
from casegrain.sources.tables import scan_processed
from tests_support import TEXT, raw_tables

PAGES = ("url string, title string, court_id string, region_partition string, date_filed date, "
         "citation string, text string")


def _plain(value):
    value = " ".join((value or "").split()).lower()
    return None if value in ("", "nan", "<absent>") else value


def _shown(page, decisions, citations):
    """The decisions with most agreements, at least three."""
    agreeing = defaultdict(set)
    for k in decisions:
        same = [a is not None and a == b for a, b in (
            (page.court_id, k.court_id), (page.date_filed and str(page.date_filed), k.date_filed),
            (_plain(page.title), _plain(k.case_name)))]
        agreeing[sum(same) + (_plain(page.citation) in citations[k.cluster_id] - {None})].add(k.cluster_id)
    return agreeing[4] or agreeing[3]


def _check(pages, decisions, citations, found):
    cited = defaultdict(set)
    for row in citations.collect():
        cited[row.cluster_id].add(_plain(row.citation))
    known = decisions.collect()
    want = Counter()
    for page in pages.collect():
        shown = _shown(page, known, cited)
        want[page.url, min(shown) if len(shown) == 1 else None, len(shown) > 1] += 1
    assert want == Counter((r.url, r.cluster_id, r.tied) for r in found.collect())
    return want


def test_shown_decisions_equal_a_full_comparison(spark):
    """Values made up from so few that they often agree, with missing ones."""
    draw = random.Random(8)
    days, names, cites = ["2001-02-03", "2001-02-04", "2001-02-30", None], ["A v.  B", "a V. b ", "C v. D", "nan", " ", None], ["1 U.S. 2", "1  u.s. 2", "3 U.S. 4", "nan", None]
    decisions = spark.createDataFrame([(f"k{n}", draw.choice(["c1", "c2", "c3"]), draw.choice(days), draw.choice(names)) for n in range(25)],
                                      "cluster_id string, court_id string, date_filed string, case_name string")
    citations = spark.createDataFrame([(f"k{draw.randrange(25)}", draw.choice(cites)) for _ in range(30)], "cluster_id string, citation string")
    pages = spark.createDataFrame([(f"u{n}", draw.choice(names), draw.choice(["c1", "c2", "c3", None]), None, draw.choice(
        [dt.date(2001, 2, 3), dt.date(2001, 2, 4), None]), draw.choice(cites), "") for n in range(200)], PAGES)
    want = _check(pages, decisions, citations, crawl.shown_decisions(pages, decisions, citations))
    assert {(bool(k), tied) for _, k, tied in want} == {(True, False), (False, True), (False, False)}


def test_shown_decisions_of_the_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    pages = jobs._case_records(spark, folder, "scraped_updates").persist()
    decisions, citations = jobs.docket_clusters(spark, folder), jobs.format_citations(spark, folder)
    want = _check(pages, decisions, citations, crawl.shown_decisions(pages, decisions, citations))
    assert any(k for _, k, _ in want)


def test_added_opinions_join_the_corpus_once(spark, scratch):
    raw = raw_tables(spark)
    folder, ids, options = f"{scratch}/corpus", f"{scratch}/ids", P.CorpusOptions(summarize=False)
    write_corpus(P.build_corpus(raw, options).where("cluster_id != 'k1'"), folder)
    before = scan_processed(spark, folder).count()
    other = TEXT.replace("contract", "property")
    pages = spark.createDataFrame([
        ("lacks", "A v. B", "c1", "FL", None, "1 So. 2d 2", TEXT), ("again", "a v. b", "c1", "FL", None, "1 So. 2d 2", TEXT),
        ("has", "C v. D", "c2", "FED", dt.date(2001, 5, 6), None, TEXT), ("new", "E v. F", "c1", "FL", dt.date(2020, 1, 2), "9 U.S. 9", other),
        ("short", "E v. F", None, None, None, None, "Affirmed."), ("none", None, None, None, None, None, None)], PAGES)
    report = {r.url: (r.cluster_id, r.outcome) for r in crawl.merge_scraped_cases(pages, raw, folder, ids, options).collect()}
    assert report == {"lacks": ("k1", "added"), "again": ("k1", "added"), "has": ("k2", "present"), "new": (None, "added"),
                      "short": (None, "rejected"), "none": (None, "rejected")}
    merged = scan_processed(spark, folder).collect()
    added = {r.plain_text: r for r in merged if int(r.opinion_id.strip("o")) >= crawl.FIRST_ID}
    assert len(merged) == before + 2 and merged[0].__fields__ == schemas.CORPUS_COLUMNS
    assert added[TEXT].docket_id == "d1" and added[TEXT].citations == ["1 So. 2d 2", "3 F.3d"]
    assert (added[other].case_name, added[other].region_partition, added[other].date_filed) == ("E v. F", "FL", "2020-01-02")
    crawl.merge_scraped_cases(pages, raw, folder, ids, options)
    assert {r.opinion_id for r in scan_processed(spark, folder).collect()} == {r.opinion_id for r in merged}
    assert scan_processed(spark, folder).count() == len(merged)


def test_ids_are_unused_and_last(spark, scratch):
    """The first choices for two keys are taken already."""
    keys = spark.createDataFrame([(f"key{n}",) for n in range(50)], "text_key string")
    first = {r.text_key: r.opinion_id for r in crawl.lasting_ids(keys, keys.selectExpr("text_key as opinion_id").limit(0), f"{scratch}/a").collect()}
    taken = spark.createDataFrame([(first["key1"],), (first["key2"],)], "opinion_id string")
    ids = {r.text_key: r.opinion_id for r in crawl.lasting_ids(keys, taken, f"{scratch}/b").collect()}
    assert len(set(ids.values())) == 50 and not {first["key1"], first["key2"]} & set(ids.values())
    assert all(0 <= int(i) < 2**63 for i in ids.values())
    more = keys.union(spark.createDataFrame([("late",)], "text_key string"))
    later = {r.text_key: r.opinion_id for r in crawl.lasting_ids(more, taken, f"{scratch}/b").collect()}
    assert len(later) == 51 and ids.items() <= later.items()
