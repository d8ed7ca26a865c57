"""The citation graph: citations found in opinion texts, resolved to the decisions they
cite, counted, ranked by a damped random walk and summarised per court.

Extraction is one native regular expression per row. Its reporter vocabulary comes
from the citation table itself: distinct reporter names, which grow with the number of
published reporters, not with cases. Names that begin alike share that part of the
expression, so the time for one text hardly depends on how many there are.
"""

from __future__ import annotations

import re
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from casegrain.functions.text import blocks, collapse_whitespace, sentences, trim_whitespace
from casegrain.functions.values import calendar_date
from casegrain.operators.assemble import format_citations
from casegrain.operators.texts import PASSAGE_SENTENCES

STATUTE = r"[0-9]+ U\.S\.C\. §§? ?[0-9]+"
_STATUTE_FULL = "^" + STATUTE + "$"
# Stands around a citation's number; Unicode reserves it for use inside a program.
_MARK = "\ufdd0"
# Word stems of sentences that overrule a cited decision, and of those that limit it.
OVERRULING = "overrul|abrogat|supersed"
LIMITING = "disapprov|distinguish|declin|but see"


def reporter_vocabulary(citations: DataFrame) -> list[str]:
    """Distinct trimmed reporter names that contain a letter, in alphabetical order."""
    names = (citations.select(F.trim(F.col("reporter")).alias("r"))
             .filter(F.col("r").isNotNull() & F.col("r").rlike(r"\p{L}"))
             .distinct().collect())
    return sorted(row.r for row in names)


def any_of(names: list[str]) -> str:
    """A pattern for any of the names that tries longer ones first."""
    branches = []
    for _, group in groupby(sorted(filter(None, set(names))), key=lambda name: name[0]):
        alike = list(group)
        start = commonprefix(alike)
        branches.append(re.escape(start) + any_of([name[len(start):] for name in alike]))
    if not branches:
        return ""
    return f"(?:{'|'.join(branches)})" + ("?" if "" in names else "")


def citation_pattern(reporters: list[str], statutes: bool = True) -> str:
    """Case citations (volume, reporter, page, not glued to letters or digits) or, with
    ``statutes``, federal statute citations; the longest reporter wins at a place."""
    alternatives = [STATUTE] if statutes else []
    if reporters:
        alternatives.insert(0, r"(?<![\p{L}\p{N}])[0-9]+ " + any_of(reporters) + r" [0-9]+(?![\p{L}\p{N}])")
    # Most places are ruled out by one look at the next character.
    return f"(?=[0-9])(?:{'|'.join(alternatives)})"


def extract_case_citations(corpus: DataFrame, citations: DataFrame,
                           reporters: list[str] | None = None) -> DataFrame:
    """``opinion_id, citations``: matched citation texts in text order, repeats kept,
    empty when there are none or the text is NULL."""
    if reporters is None:
        reporters = reporter_vocabulary(citations)
    found = F.regexp_extract_all(F.col("plain_text"), F.lit(citation_pattern(reporters)), 0)
    return corpus.select("opinion_id", F.coalesce(found, F.array().cast("array<string>"))
                         .alias("citations"))


def statute_index(corpus: DataFrame, extracted: DataFrame) -> DataFrame:
    """One row per cited federal statute section: how many opinions and courts cite it, how
    often, and the first and last date of a citing opinion.

    Mentions are counted per opinion first, so a section that most opinions cite costs one
    narrow row for each of them.
    """
    def number(group: int) -> F.Column:
        digits = F.regexp_extract("citation", r"^([0-9]+) U\.S\.C\. §§? ?([0-9]+)$", group)
        return F.regexp_replace(digits, "^0+(?=[0-9])", "")

    per_opinion = (extracted.select("opinion_id", F.explode("citations").alias("citation"))
                   .filter(F.col("citation").rlike(_STATUTE_FULL))
                   .groupBy("opinion_id", number(1).alias("title"), number(2).alias("section"))
                   .agg(F.count("*").alias("n")))
    dated = corpus.select("opinion_id", "court_id", calendar_date("date_filed").alias("filed"))
    return (per_opinion.join(dated, "opinion_id").groupBy("title", "section")
            .agg(F.count("*").alias("citing_opinions"), F.sum("n").alias("mentions"),
                 F.countDistinct("court_id").alias("courts"), F.min("filed").alias("first_cited"),
                 F.max("filed").alias("last_cited")))


def citation_key(c) -> F.Column:
    return trim_whitespace(collapse_whitespace(c))


def resolve_outbound_citations(extracted: DataFrame, citations: DataFrame) -> DataFrame:
    """Edges from citing opinions to cited decisions with the number of mentions.

    Mentions are counted per (opinion, citation string) before the join, so the join
    sees each string once per opinion even when a text repeats it; a heavily cited
    string is a skewed join key that AQE splits.
    """
    mentions = (extracted.select("opinion_id", F.explode("citations").alias("cite"))
                .filter(~F.col("cite").rlike(_STATUTE_FULL))
                .select("opinion_id", citation_key(F.col("cite")).alias("key"))
                .groupBy("opinion_id", "key").agg(F.count("*").alias("n")))
    return (mentions.join(citation_index(citations), "key")
            .groupBy("opinion_id", "cited_cluster_id")
            .agg(F.sum("n").cast("bigint").alias("mentions")))


def citation_index(citations: DataFrame) -> DataFrame:
    """``key``, a citation as texts write it, and each decision it names."""
    return (format_citations(citations)
            .filter(F.col("citation").isNotNull() & F.col("cluster_id").isNotNull())
            .select(citation_key(F.col("citation")).alias("key"),
                    F.col("cluster_id").alias("cited_cluster_id"))
            .distinct())


def _citing_blocks(corpus: DataFrame, citations: DataFrame, size: int, *carry) -> DataFrame:
    """Blocks of ``size`` sentences that hold citations, with the citations' ``keys``.

    Citations are found in the whole text and numbered there before it is cut, so one that runs
    on into the next block belongs to the one it starts in. Everything happens within each row, and
    rows are spread first, since the opinions of a large region come from few files. Texts that
    cite no case are never cut.
    """
    reporters = reporter_vocabulary(citations)
    cites_case = F.col("plain_text").rlike(citation_pattern(reporters, statutes=False)) if reporters else F.lit(False)
    # The texts come in pieces: what stands before a citation, the citation, what follows, and so on.
    marked = F.regexp_replace("plain_text", citation_pattern(reporters), f"{_MARK}$0{_MARK}")
    corpus = corpus.repartition("opinion_id").where(cites_case).select(
        "opinion_id", *carry, F.split(marked, _MARK, -1).alias("pieces"))
    # Only the citations stay beside the blocks, not the whole text.
    corpus = corpus.withColumn("found", F.filter("pieces", lambda piece, i: i % 2 == 1))
    numbered = F.array_join(F.transform("pieces", lambda piece, i: F.when(i % 2 == 0, piece).otherwise(
        F.concat(F.lit(_MARK), i.cast("string"), F.lit(_MARK), piece))), "")
    number = f"{_MARK}([0-9]+){_MARK}"
    placed = F.transform(blocks(sentences(numbered), size), lambda b, i: F.struct(i.alias("position"), b.alias("numbered")))
    # Most blocks cite nothing; they are dropped before they become rows with a copy of the other columns.
    citing = F.filter(placed, lambda b: F.contains(b["numbered"], F.lit(_MARK)))
    parts = corpus.select(*(c for c in corpus.columns if c != "pieces"), F.inline(citing))
    cited = F.transform(F.regexp_extract_all("numbered", F.lit(number), 1),
                        lambda i: F.get("found", F.shiftright(i.cast("int"), 1)))
    keys = F.transform(F.filter(cited, lambda c: ~c.rlike(_STATUTE_FULL)), citation_key)
    return parts.withColumns({"passage": F.regexp_replace("numbered", number, ""), "keys": keys}).drop("found", "numbered")


def citing_references(corpus: DataFrame, citations: DataFrame) -> DataFrame:
    """One row per cited decision and passage that cites it, with the citing court and date.

    ``mentions`` counts the passage's citations that lead to the decision.
    """
    passages = _citing_blocks(corpus, citations, PASSAGE_SENTENCES, "court_id",
                              calendar_date("date_filed").alias("citing_date"))
    mentions = (passages.select("*", F.explode(F.array_distinct("keys")).alias("key"))
                .withColumn("n", F.size(F.filter("keys", lambda k: k == F.col("key")))).drop("keys"))
    return (mentions.join(citation_index(citations), "key")
            .groupBy("cited_cluster_id", "opinion_id", "position")
            .agg(F.first("passage").alias("passage"), F.first("court_id").alias("court_id"),
                 F.first("citing_date").alias("citing_date"), F.sum("n").alias("mentions")))


def citation_treatment(corpus: DataFrame, citations: DataFrame) -> DataFrame:
    """How the opinions of other decisions treat each decision that they cite.

    The words of the sentences that cite a decision decide, whatever their case: an opinion
    overrules it, or else limits it, or else only cites it, and counts once. ``last_negative`` is
    the latest date of an opinion that overrules or limits.
    """
    words = F.lower("passage")
    kind = F.when(words.rlike(OVERRULING), 2).when(words.rlike(LIMITING), 1).otherwise(0)
    sentences_citing = _citing_blocks(corpus, citations, 1, F.col("cluster_id").alias("citing"), "date_filed")
    # One narrow row per opinion and citation meets the index, however often a text repeats it.
    by_citation = (sentences_citing.select("opinion_id", "citing", "date_filed", kind.alias("kind"), F.explode("keys").alias("key"))
                   .groupBy("opinion_id", "citing", "date_filed", "key").agg(F.max("kind").alias("kind")))
    by_opinion = (by_citation.join(citation_index(citations), "key").where("citing != cited_cluster_id")
                  .groupBy("cited_cluster_id", "opinion_id", "date_filed").agg(F.max("kind").alias("kind")))
    return by_opinion.groupBy(F.col("cited_cluster_id").alias("cluster_id")).agg(
        F.count_if(F.col("kind") == 2).alias("overruling"), F.count_if(F.col("kind") == 1).alias("limiting"),
        F.count_if(F.col("kind") == 0).alias("citing"),
        F.max(F.when(F.col("kind") > 0, calendar_date("date_filed"))).alias("last_negative"))


def inbound_citation_counts(resolved: DataFrame) -> DataFrame:
    return (resolved.groupBy("cited_cluster_id")
            .agg(F.countDistinct("opinion_id").alias("citing_opinions"),
                 F.sum("mentions").cast("bigint").alias("mentions")))


def top_cited_clusters(inbound: DataFrame, docket_clusters: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most cited decisions; a top-k, so only ``k`` rows leave each task."""
    top = (inbound.orderBy(F.col("citing_opinions").desc(), F.col("mentions").desc(),
                           F.col("cited_cluster_id").asc())
           .limit(k))
    names = docket_clusters.select("cluster_id", "case_name")
    # The few cited decisions are broadcast to the full table, then their names to them.
    named = names.join(F.broadcast(top.select("cited_cluster_id")),
                       names.cluster_id == F.col("cited_cluster_id"), "left_semi")
    joined = top.join(F.broadcast(named), top.cited_cluster_id == named.cluster_id, "left")
    w = Window.orderBy(F.col("citing_opinions").desc(), F.col("mentions").desc(),
                       F.col("cited_cluster_id").asc())
    return joined.select(
        F.row_number().over(w).cast("int").alias("position"),
        F.col("cited_cluster_id").alias("cluster_id"), "case_name", "citing_opinions",
        "mentions")


def citation_edges(resolved: DataFrame, corpus: DataFrame) -> DataFrame:
    """Distinct decision-to-decision edges without self-loops."""
    citing = corpus.select("opinion_id", F.col("cluster_id").alias("src")).distinct()
    return (resolved.join(citing, "opinion_id")
            .select("src", F.col("cited_cluster_id").alias("dst"))
            .filter(F.col("src") != F.col("dst"))
            .distinct())


def citation_authority_rank(resolved: DataFrame, corpus: DataFrame, damping: float = 0.85,
                            max_iterations: int = 300, tolerance: float = 1e-10,
                            checkpoint_every: int = 5) -> DataFrame:
    """Stationary PageRank of the decision citation graph.

    Iterates ``rank(v) = (1-d)/N + d * (sum of rank(u)/out(u) over edges u->v + dangling
    mass / N)`` until the largest relative change of any rank falls below
    ``tolerance``. Each iteration is two joins and one aggregate; the dangling mass and
    the change come back as two numbers. Ranks are checkpointed to the shared checkpoint
    folder every few iterations so the plan does not grow with the iteration count.
    """
    from casegrain.session import checkpoint_root

    checkpoint_root(corpus.sparkSession)
    # Checkpointing the graph first keeps the corpus plan out of every iteration's plan.
    edges = citation_edges(resolved, corpus).checkpoint()
    nodes = (corpus.select(F.col("cluster_id").alias("node"))
             .unionByName(edges.select(F.col("dst").alias("node")))
             .unionByName(resolved.select(F.col("cited_cluster_id").alias("node")))
             .distinct())
    out_degree = edges.groupBy("src").agg(F.count("*").alias("out"))
    weighted = (edges.join(out_degree, "src")
                .select("src", "dst", (F.lit(1.0) / F.col("out")).alias("w"))
                .checkpoint())
    nodes = (nodes.join(out_degree.select(F.col("src").alias("node"), F.lit(True).alias("has_out")),
                        "node", "left")
             .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"))
             .checkpoint())
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("cluster_id"), F.lit(0.0).alias("rank"),
                            F.lit(0).cast("bigint").alias("in_degree"))
    ranks = nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank"))
    dangling = ranks.agg(F.sum(F.when(~F.col("has_out"), F.col("rank")))).first()[0] or 0.0
    held = None
    for i in range(1, max_iterations + 1):
        contrib = (weighted.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                   .groupBy("dst").agg(F.sum(F.col("rank") * F.col("w")).alias("c")))
        base = (1.0 - damping) / n + damping * dangling / n
        new_rank = F.lit(base) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))
        nxt = (ranks.join(contrib, ranks.node == contrib.dst, "left")
               .select("node", "has_out", new_rank.alias("rank"), F.col("rank").alias("prev")))
        nxt = nxt.checkpoint() if i % checkpoint_every == 0 else nxt.persist()
        stats = nxt.agg(F.sum(F.when(~F.col("has_out"), F.col("rank"))).alias("dangling"),
                        F.max(F.abs(F.col("rank") - F.col("prev")) / F.col("rank"))
                        .alias("change")).first()
        if held is not None:
            held.unpersist()
        held = nxt
        ranks = nxt.select("node", "has_out", "rank")
        dangling = stats["dangling"] or 0.0
        if stats["change"] is not None and stats["change"] < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still change after {max_iterations} iterations")
    in_degree = edges.groupBy("dst").agg(F.count("*").alias("in_degree"))
    result = (ranks.join(in_degree, ranks.node == in_degree.dst, "left")
              .select(F.col("node").alias("cluster_id"), "rank",
                      F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree")))
    return result


def court_citation_reach(resolved: DataFrame, corpus: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per court: exact count of citing opinions and an HyperLogLog++ estimate of the
    distinct decisions they cite (relative standard deviation ``rsd``)."""
    courts = corpus.select("opinion_id", "court_id").distinct()
    return (resolved.join(courts, "opinion_id")
            .groupBy("court_id")
            .agg(F.countDistinct("opinion_id").alias("citing_opinions"),
                 F.approx_count_distinct("cited_cluster_id", rsd).cast("bigint")
                 .alias("cited_decisions")))
