"""The citation graph on made-up rows: extraction, resolution, counts, top-k, PageRank
against a dense power iteration, and per-court reach."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from casegrain.operators import citations as CI


def _citations(spark):
    return spark.createDataFrame([
        ("1", "10", "So. 2d", "20", "1", "A"), ("2", "11", "F.3d", "21", "1", "B"),
        ("3", "10", "So. 2d", "20", "1", "C"), ("4", "12", "F. Supp. 2d", "22", "1", "D"),
        ("5", "13", "F. Supp.", "23", "1", "E"), ("6", None, None, None, "1", "F"),
    ], "id string, volume string, reporter string, page string, cite_type string, cluster_id string")


def _corpus(spark):
    rows = [
        ("o1", "A", "ct1", "See 10 So. 2d 20 and 10 So. 2d 20, also 11 F.3d 21; 42 U.S.C. § 1983."),
        ("o2", "B", "ct1", "Cf. 12 F. Supp. 2d 22 (not 13 F. Supp. 23x) and 110 So. 2d 20."),
        ("o3", "D", "ct2", "Relying on 11 F.3d 21 and 13 F. Supp. 23."),
        ("o4", "E", "ct2", None),
    ]
    return spark.createDataFrame(rows, "opinion_id string, cluster_id string, court_id string, "
                                       "plain_text string")


def test_extract_and_resolve(spark):
    corpus, cites = _corpus(spark), _citations(spark)
    found = {r.opinion_id: r.citations for r in CI.extract_case_citations(corpus, cites).collect()}
    assert found == {
        "o1": ["10 So. 2d 20", "10 So. 2d 20", "11 F.3d 21", "42 U.S.C. § 1983"],
        "o2": ["12 F. Supp. 2d 22", "110 So. 2d 20"],
        "o3": ["11 F.3d 21", "13 F. Supp. 23"],
        "o4": [],
    }
    resolved = CI.resolve_outbound_citations(CI.extract_case_citations(corpus, cites), cites)
    got = sorted((r.opinion_id, r.cited_cluster_id, r.mentions) for r in resolved.collect())
    assert got == [("o1", "A", 2), ("o1", "B", 1), ("o1", "C", 2), ("o2", "D", 1),
                   ("o3", "B", 1), ("o3", "E", 1)]
    inbound = {r.cited_cluster_id: (r.citing_opinions, r.mentions)
               for r in CI.inbound_citation_counts(resolved).collect()}
    assert inbound["B"] == (2, 2) and inbound["A"] == (1, 2)
    names = spark.createDataFrame([("B", "Bee v. Cee")], "cluster_id string, case_name string")
    top = CI.top_cited_clusters(CI.inbound_citation_counts(resolved), names, 3).collect()
    assert [(r.position, r.cluster_id, r.case_name) for r in top] == [
        (1, "B", "Bee v. Cee"), (2, "A", None), (3, "C", None)]
    reach = {r.court_id: (r.citing_opinions, r.cited_decisions)
             for r in CI.court_citation_reach(resolved, corpus).collect()}
    assert reach == {"ct1": (2, 4), "ct2": (1, 2)}


def _dense_pagerank(nodes, edges, d=0.85, iters=500):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = {}
    for s, t in edges:
        out.setdefault(s, []).append(t)
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        new = np.full(n, (1 - d) / n)
        dangling = sum(r[idx[v]] for v in nodes if v not in out)
        new += d * dangling / n
        for s, ts in out.items():
            for t in ts:
                new[idx[t]] += d * r[idx[s]] / len(ts)
        r = new
    return {v: r[idx[v]] for v in nodes}


def test_pagerank_matches_dense_iteration(spark):
    resolved = spark.createDataFrame(
        [("o1", "B", 1), ("o1", "C", 3), ("o2", "C", 1), ("o3", "A", 1), ("o3", "D", 2),
         ("o4", "A", 1), ("o5", "E", 1)],
        "opinion_id string, cited_cluster_id string, mentions bigint")
    corpus = spark.createDataFrame(
        [("o1", "A"), ("o2", "B"), ("o3", "C"), ("o4", "C"), ("o5", "E"), ("o6", "F")],
        "opinion_id string, cluster_id string")
    ranks = {r.cluster_id: (r.rank, r.in_degree)
             for r in CI.citation_authority_rank(resolved, corpus).collect()}
    edges = {("A", "B"), ("A", "C"), ("B", "C"), ("C", "A"), ("C", "D")}
    expected = _dense_pagerank(sorted(ranks), sorted(edges))
    assert abs(sum(v for v, _ in ranks.values()) - 1.0) < 1e-9
    for node, value in expected.items():
        assert abs(ranks[node][0] - value) / value < 1e-6
    assert ranks["C"][1] == 2 and ranks["E"][1] == 0 and ranks["F"][1] == 0
