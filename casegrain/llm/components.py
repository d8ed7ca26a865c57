"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casegrain.llm.work import saved


def _smallest_neighbours(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    return links.join(smallest, "a").withColumn("low", F.least("a", "low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex of ``edges`` (columns ``a`` and ``b``) with its component's smallest vertex.

    Alternates two star operations until nothing changes: each vertex hands its larger
    neighbours, then its smaller ones, to the smallest vertex it knows. The edge table never
    grows, and after O(log² n) passes every vertex points at its component's smallest one.
    Loops and NULL vertices are ignored; the result has columns ``vertex`` and ``component``.
    """
    edges = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"),
                                               F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (_smallest_neighbours(both).where("b > a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        smaller = _smallest_neighbours(larger)
        edges = saved(smaller.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                      .union(smaller.select("a", F.col("low").alias("b"))).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (edges.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
            .union(edges.select("b", "b").distinct()))
