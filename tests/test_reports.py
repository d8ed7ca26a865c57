"""Reports on made-up rows: near duplicates against exact Jaccard similarity, exact
duplicate texts, repeated ids, corpus statistics against reference SQL, quantiles,
registry matching and dates, and scraped pages."""

from __future__ import annotations

import collections
import random

import duckdb
import pandas as pd
from pyspark.sql import functions as F

from casegrain.operators import courts as CT
from casegrain.operators import quality as Q
from casegrain.operators import registry as RG
from casegrain.operators import similarity as SIM
from casegrain.operators import stats as ST
from casegrain.operators import texts as TX


def _jaccard(a: str, b: str) -> float:
    def sh(t):
        w = t.lower().split()
        return {" ".join(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {" ".join(w)}
    x, y = sh(a), sh(b)
    return len(x & y) / len(x | y)


def test_near_duplicates_against_exact_jaccard(spark):
    rng = random.Random(7)
    vocab = [f"word{i}" for i in range(3000)]
    base = [rng.choice(vocab) for _ in range(400)]
    near = list(base)
    near[200] = "changed"                      # one word changed: J about 0.98
    half = base[:200] + [rng.choice(vocab) for _ in range(200)]
    other = [rng.choice(vocab) for _ in range(400)]
    texts = {"a": " ".join(base), "b": " ".join(base), "c": " ".join(near),
             "d": " ".join(half), "e": " ".join(other), "f": "short text"}
    df = spark.createDataFrame(list(texts.items()), "opinion_id string, plain_text string")
    got = {(r.id_a, r.id_b): r.similarity for r in SIM.near_duplicate_opinions(df).collect()}
    for (x, y), est in got.items():
        assert x < y and _jaccard(texts[x], texts[y]) >= 0.5
        assert abs(est - _jaccard(texts[x], texts[y])) <= 0.1
    for x in texts:
        for y in texts:
            if x < y and _jaccard(texts[x], texts[y]) >= 0.9:
                assert (x, y) in got
    assert got[("a", "b")] == 1.0


def test_exact_duplicates_and_repeated_ids(spark):
    corpus = spark.createDataFrame(
        [("1", " Same text "), ("2", "Same text"), ("3", "same text"), ("4", None), ("2", "Same text")],
        "opinion_id string, plain_text string")
    rows = Q.exact_duplicate_texts(corpus).collect()
    assert [(r.opinion_ids, r.copies) for r in rows] == [(["1", "2"], 2)]
    opinions = spark.createDataFrame(
        [("a", "t1", "x"), ("a", "t1", "x"), ("a", "t2", None), ("b", None, "y"), ("c", "t", "z"),
         ("c", "t", "z")], "id string, date_modified string, plain_text string")
    got = {r.id: (r.row_count, r.versions, r.latest_modified)
           for r in Q.duplicate_opinion_report(opinions).collect()}
    assert got == {"a": (3, 2, "t2"), "c": (2, 1, "t")}


def test_corpus_statistics_match_sql(spark):
    rows = [("FL", "c1", "d1", "k1", "2001-02-03", "abcdef", ["x"]),
            ("FL", "c1", "d2", "k2", "1999-02-30", "ab", None),
            ("FED", "c2", "d3", "k3", None, "é😀", ["y", "z"]),
            (None, "c3", None, "k4", "nan", None, None)]
    schema = ("region_partition string, court_id string, docket_id string, cluster_id string, "
              "date_filed string, plain_text string, citations array<string>")
    corpus = spark.createDataFrame(rows, schema)
    con = duckdb.connect()
    con.register("corpus", pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")]))
    for df, sql in [(ST.corpus_stats_by_region(corpus), ST.CORPUS_STATS_BY_REGION_SQL),
                    (ST.opinions_per_court_year(corpus), ST.OPINIONS_PER_COURT_YEAR_SQL)]:
        want = collections.Counter(tuple(r) for r in con.execute(sql).fetchall())
        got = collections.Counter(tuple(r) for r in df.collect())
        assert got == want


def test_length_quantiles_are_ranks_within_one_percent(spark):
    lengths = list(range(1, 1001))
    corpus = spark.createDataFrame([("R", "x" * n) for n in lengths],
                                   "region_partition string, plain_text string")
    r = ST.opinion_length_quantiles(corpus).first()
    assert r.opinions == 1000
    for q, value in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
        assert value in lengths and abs(value - q * 1000) <= 10


def test_registry_match_and_dates(spark):
    registry = spark.createDataFrame([
        ("r1", ["Supreme Court of Florida", "Fla\\. Sup"], ['{"start": "1845-01-01", "end": null}',
                                                           'not json', '{"start": "1999-02-30"}']),
        ("r2", ["[unclosed", "florida"], []),
        ("r3", None, None),
    ], "id string, regex array<string>, dates array<string>")
    scraped = spark.createDataFrame([
        ("case", "SUPREME COURT OF FLORIDA", "u1"), ("case", "SUPREME COURT OF FLORIDA", "u1"),
        ("case", "Court of Texas", "u2"), ("case", None, "u3"),
    ], "type string, court string, url string")
    got = {r.court: (r.registry_ids, r.matches)
           for r in RG.registry_court_match(scraped, registry).collect()}
    assert got == {"SUPREME COURT OF FLORIDA": (["r1", "r2"], 2), "Court of Texas": ([], 0)}
    dates = [(r.id, r.position, str(r.start_date), str(r.end_date))
             for r in CT.registry_dates(registry).collect()]
    assert sorted(dates) == [("r1", 0, "1845-01-01", "None"), ("r1", 2, "None", "None")]


def test_scraped_case_text(spark):
    pages = spark.createDataFrame([
        ("case", "<html><script>x</script><section><p>Held&nbsp;for A.</p></section></html>",
         "T", "C", "March 14, 1998", None, "u1"),
        ("case", "<html><script>x</script><section><p>Held&nbsp;for A.</p></section></html>",
         "T", "C", "March 14, 1998", None, "u1"),
        ("case", None, None, None, None, None, "u1"),
    ], "type string, document string, title string, court string, date string, "
       "citation string, url string")
    got = sorted(((r.url, r.text) for r in TX.scraped_case_text(pages).collect()),
                 key=lambda t: (t[0], t[1] or ""))
    assert got == [("u1", None), ("u1", "Held\u00a0for A.")]


def test_scraped_records_get_a_clear_court_and_a_real_date(spark):
    """Made-up registry entries and pages."""
    registry = spark.createDataFrame([
        ("a", "Court of Appeals", ["court of appeals"]), ("b", "Appeals", ["appeals", "("]), ("c", "Tax Court", ["tax"]),
        ("d", "Tax Court", ["tax"]), ("e", None, ["bankruptcy"])], "id string, name string, regex array<string>")
    pages = [("Court of APPEALS", "1998-03-14"), ("appeals court", "March 4, 1998"), ("appeals", " march 14, 1998 "),
             ("tax court", "February 30, 1998"), ("Bankruptcy", "14 March 1998"), (None, None)]
    scraped = spark.createDataFrame([("case", "<p>x</p>", "t", court, date, None, str(n)) for n, (court, date) in enumerate(pages)] * 2,
                                    "type string, document string, title string, court string, date string, citation string, url string")
    regions = spark.createDataFrame([("a", "FED"), ("a", "FED"), ("e", None)], "id string, region_partition string")
    got = {r.url: (r.court_id, r.region_partition, str(r.date_filed)) for r in RG.scraped_case_records(scraped, registry, regions).collect()}
    assert got == {"0": ("a", "FED", "1998-03-14"), "1": ("b", None, "1998-03-04"), "2": ("b", None, "1998-03-14"),
                   "3": (None, None, "None"), "4": ("e", None, "None"), "5": (None, None, "None")}
    whole, blocks = (RG.registry_court_match(scraped, registry, block).collect() for block in (100, 1))
    assert sorted(whole) == sorted(blocks)
