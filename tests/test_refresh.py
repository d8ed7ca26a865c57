"""Merging a later delivery, and the statute index, against plain Python over the results."""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import functions as F

from casegrain import schemas
from casegrain.operators import citations as CI
from casegrain.operators import texts as TX
from casegrain.plans import jobs, refresh


def test_newest_row_of_each_opinion(spark):
    """Rows made up with equal, missing and unreadable times."""
    def delivery(*rows):
        return spark.createDataFrame([tuple({"id": i, "date_modified": at, "plain_text": t}.get(c) for c in schemas.OPINION_COLUMNS)
                                      for i, at, t in rows], schemas.OPINIONS)

    old = delivery(("1", "2016-09-08 20:38:41.131652+00", "old"), ("2", "2016-09-08 20:38:41.1+00", "old"), ("3", "nan", "old"))
    new = delivery(("1", "2016-09-08 20:38:41.131652+00", "new"), ("2", "2009-01-01 00:00:00+00", "new"), ("3", None, "new"))
    assert {(r.id, r.plain_text) for r in refresh.newest_opinions(old, new).collect()} == {("1", "new"), ("2", "old"), ("3", "new")}


def test_refresh_reports_every_opinion_once(spark, data_root):
    rows = jobs.refresh_corpus(spark, f"{data_root}/sf0.01").collect()
    assert len({r.opinion_id for r in rows}) == len(rows)
    assert {r.change for r in rows} == {"added", "removed", "changed", "unchanged"}


def test_statute_index_counts_mentions(spark, data_root):
    folder = f"{data_root}/sf0.001"
    want = defaultdict(lambda: [set(), 0])
    for row in jobs.extract_case_citations(spark, folder).collect():
        for title, section in re.findall(r"(?:^|\n)(\d+) U\.S\.C\. §§? ?(\d+)(?=\n|$)", "\n".join(row.citations)):
            want[title, section][0].add(row.opinion_id)
            want[title, section][1] += 1
    found = {(r.title, r.section): (r.citing_opinions, r.mentions) for r in jobs.statute_index(spark, folder).collect()}
    assert found == {k: (len(ids), n) for k, (ids, n) in want.items()} and found


def test_citing_passages_add_up_to_resolved_citations(spark, data_root, monkeypatch):
    written = []
    write = refresh.write_refreshed_corpus
    monkeypatch.setattr(refresh, "write_refreshed_corpus", lambda *a, **k: written.append(write(*a, **k)) or written[0])
    folder = f"{data_root}/sf0.001"
    found = jobs.citing_references(spark, folder).persist()
    citations = jobs.clean_citations(spark, folder)
    resolved = CI.resolve_outbound_citations(CI.extract_case_citations(written[0], citations), citations)
    total = found.groupBy("opinion_id", "cited_cluster_id").agg(F.sum("mentions").alias("mentions"))
    assert found.count() and sorted(total.collect()) == sorted(resolved.collect())
    passages = TX.opinion_passages(written[0]).select("opinion_id", "position", F.col("text").alias("passage"))
    assert found.join(passages, ["opinion_id", "position", "passage"]).count() == found.count()


def test_citation_belongs_to_the_passage_it_starts_in(spark):
    """A made-up reporter name with a sentence end inside."""
    text = "One is here. Two is here. Three cites 12 Rep. Lower 34 and 5 U.S. 6. Four cites 5 U.S. 6 and 5 U.S. 6."
    corpus = spark.createDataFrame([("1", text, "c", "2001-02-30")], "opinion_id string, plain_text string, court_id string, date_filed string")
    citations = spark.createDataFrame([("a", "12", "Rep. Lower", "34", "k1"), ("b", "5", "U.S.", "6", "k2"), ("c", "5", "U.S.", "6", "k3")],
                                      "id string, volume string, reporter string, page string, cluster_id string")
    rows = CI.citing_references(corpus, citations).collect()
    assert {(r.cited_cluster_id, r.position, r.mentions, r.citing_date) for r in rows} == {
        ("k1", 0, 1, None), ("k2", 1, 3, None), ("k3", 1, 3, None)}
    assert " ".join(p for _, p in sorted({(r.position, r.passage) for r in rows})) == text


def test_many_reporters(spark):
    names = [f"Rep. {n}d" for n in range(20_001)] + ["Rep."]
    pattern = CI.citation_pattern(names)
    texts = spark.createDataFrame([("See 3 Rep. 20000d 5, 3 Rep. 7 and 3 Rep. 20001d 5.",)], "text string")
    found = texts.select(F.regexp_extract_all("text", F.lit(pattern), 0)).first()[0]
    assert found == ["3 Rep. 20000d 5", "3 Rep. 7"]
