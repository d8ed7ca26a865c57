"""The treatment of cited decisions and related decisions, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from casegrain.operators import citations as CI
from casegrain.operators import texts as TX
from casegrain.operators.related import related_decisions
from casegrain.plans import jobs, refresh


def test_treatment_of_made_up_opinions(spark):
    cases = [
        ("1", "k9", "2001-02-03", "We OVERRULE nothing. In 5 U.S. 6 we erred; it is overruled."),
        ("2", "k9", "2002-02-30", "We decline to follow 5 U.S. 6. Others cite 5 U.S. 6 gladly."),
        ("3", "k8", "1999-01-01", "But see 5 U.S. 6. This was superseded."),
        ("4", "k8", "2003-01-01", "See 5 U.S. 6 and 5 U.S. 6."),
        ("5", "k1", "2004-01-01", "Our own 5 U.S. 6 is abrogated."),
        ("6", "k8", "2004-01-01", None),
    ]
    corpus = spark.createDataFrame(cases, "opinion_id string, cluster_id string, date_filed string, plain_text string")
    citations = spark.createDataFrame([("a", "5", "U.S.", "6", "k1"), ("b", "5", "U.S.", "6", "k2"), ("c", "5", "U.S.", "7", "k3")],
                                      "id string, volume string, reporter string, page string, cluster_id string")
    found = {tuple(r) for r in CI.citation_treatment(corpus, citations).collect()}
    assert found == {("k1", 1, 2, 1, dt.date(2001, 2, 3)), ("k2", 2, 2, 1, dt.date(2004, 1, 1))}


def test_treatment_counts_every_citing_opinion_once(spark, data_root, monkeypatch):
    written = []
    write = refresh.write_refreshed_corpus
    monkeypatch.setattr(refresh, "write_refreshed_corpus", lambda *a, **k: written.append(write(*a, **k)) or written[0])
    folder = f"{data_root}/sf0.001"
    found = {r.cluster_id: r for r in jobs.citation_treatment(spark, folder).collect()}
    citations = jobs.clean_citations(spark, folder)
    named = defaultdict(set)
    for row in CI.citation_index(citations).collect():
        named[row.key].add(row.cited_cluster_id)
    own = {r.opinion_id: r.cluster_id for r in written[0].collect()}
    texts = defaultdict(list)
    for row in TX.split_sentences(written[0]).orderBy("opinion_id", "position").collect():
        texts[row.opinion_id].append(row.sentence)
    want = defaultdict(dict)
    for opinion, parts in texts.items():
        for n, sentence in enumerate(parts):
            low = sentence.lower()
            kind = 2 if any(w in low for w in ("overrul", "abrogat", "supersed")) else int(
                any(w in low for w in ("disapprov", "distinguish", "declin", "but see")))
            # A citation such as "1 Cal. App. 2" can run on into the next sentences.
            text = " ".join(parts[n:n + 3])
            for decision in {d for key, ds in named.items() if _starts_within(text, key, len(sentence)) for d in ds} - {own[opinion]}:
                want[decision][opinion] = max(kind, want[decision].get(opinion, 0))
    assert found and {k: (r.citing, r.limiting, r.overruling) for k, r in found.items()} == {
        k: tuple(list(kinds.values()).count(n) for n in range(3)) for k, kinds in want.items() if kinds}


def test_opinions_of_one_file_are_searched_by_several_tasks(spark):
    corpus = spark.createDataFrame([(str(k), "1", f"See {k} U.S. 7.") for k in range(50)],
                                   "opinion_id string, cluster_id string, plain_text string").coalesce(1)
    citations = spark.createDataFrame([("U.S.",)], "reporter string")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        found = CI._citing_blocks(corpus, citations, 1).select("keys", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set(setting, "true")
    assert sorted(key for row in found for key in row["keys"]) == sorted(f"{k} U.S. 7" for k in range(50))
    assert len({row.task for row in found}) > 1


def test_texts_that_cite_no_case_are_not_cut(spark):
    corpus = spark.createDataFrame([("1", "Under 28 U.S.C. § 1331 we may hear it."), ("2", "See 5 U.S. 6 and 28 U.S.C. § 1331, then 7 U.S. 8."), ("3", None)],
                                   "opinion_id string, plain_text string")
    found = CI._citing_blocks(corpus, spark.createDataFrame([("U.S.",)], "reporter string"), 1).collect()
    assert [(r.opinion_id, r["keys"], r.passage) for r in found] == [
        ("2", ["5 U.S. 6", "7 U.S. 8"], "See 5 U.S. 6 and 28 U.S.C. § 1331, then 7 U.S. 8.")]
    assert CI._citing_blocks(corpus, spark.createDataFrame([], "reporter string"), 1).count() == 0


def _starts_within(text: str, key: str, length: int) -> bool:
    """Whether ``key``, touched by no letter or digit, starts in the first ``length`` characters."""
    at = text.find(key)
    while 0 <= at < length:
        around = text[max(at - 1, 0):at] + text[at + len(key):at + len(key) + 1]
        if not any(c.isalnum() for c in around):
            return True
        at = text.find(key, at + 1)
    return False


def _related(pairs, k):
    """Every pair of decisions compared."""
    citing = defaultdict(set)
    for opinion, decision in pairs:
        citing[decision].add(opinion)
    rows = set()
    for a in citing:
        ranked = sorted((-len(citing[a] & citing[b]) / len(citing[a] | citing[b]), -len(citing[a] & citing[b]), b)
                        for b in citing if b != a and citing[a] & citing[b])
        rows |= {(a, n, b, -shared, -score) for n, (score, shared, b) in enumerate(ranked[:k], 1)}
    return rows


def test_related_decisions_equal_a_full_comparison(spark):
    """Made-up citations with copied opinions, a digest that alone cites many decisions, a
    decision that most opinions cite, and one that stands alone."""
    draw = random.Random(5)
    pairs = [(f"o{n}", f"k{draw.randrange(25)}") for n in range(60) for _ in range(draw.randrange(1, 5))]
    pairs += [(f"o{n}", "hot") for n in range(45)] + [("digest", f"d{n}") for n in range(30)] + [("digest", "hot")]
    pairs += [(f"copy{n}", k) for n in range(20) for k in ("k1", "k2", "hot")] + [("lone", "alone")] + pairs[:9]
    table = spark.createDataFrame([*pairs, (None, "k1"), ("o1", None)], "opinion_id string, cited_cluster_id string")
    for k in (3, 10):
        found = related_decisions(table, k).collect()
        assert len(found) == len(set(map(tuple, found))) and set(map(tuple, found)) == _related(pairs, k)
    assert related_decisions(table.limit(0)).count() == 0
