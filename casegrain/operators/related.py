"""Related decisions: those that the same opinions cite.

Decisions that exactly the same opinions cite have the same relations, and opinions that cite
exactly the same decisions add to the same pairs. Each such group takes part in the pairing
once, as a class with its size. A digest that alone cites a million decisions therefore gives one
class and not a million squared pairs, and copies of an opinion give one row with a weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from casegrain.session import saved_table


def _set_digest(member: str) -> Column:
    """128 bits that name a set of distinct members, and its size, without collecting it."""
    return F.struct(*(F.bit_xor(F.xxhash64(F.lit(seed), member)).alias(f"h{seed}") for seed in (1, 2)),
                    F.count("*").alias("size"))


def _best(rows: DataFrame, group: str, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group with their ``position``; tasks keep no more than that."""
    window = Window.partitionBy(group).orderBy(*order)
    return rows.withColumn("position", F.row_number().over(window)).where(F.col("position") <= k)


def related_decisions(resolved: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` decisions most related to each one: ``cluster_id``, ``position``,
    ``related_cluster_id``, ``shared_opinions`` and ``score``.

    ``resolved`` has an ``opinion_id`` and a ``cited_cluster_id`` a row; repeated rows count once.
    The score is the share of opinions that cite both among those that cite either. Ties go to more
    shared opinions, then to the smaller id. Decisions without a related one give no row.
    """
    cites = saved_table(resolved.select("opinion_id", F.col("cited_cluster_id").alias("cluster_id"))
                        .where("opinion_id is not null and cluster_id is not null").distinct(), "citing-pairs")
    decisions = saved_table(cites.groupBy("cluster_id").agg(_set_digest("opinion_id").alias("class")), "decision-classes")
    # The smallest ids of a class stand for it in any list; one more, as a decision leaves out itself.
    members = saved_table(_best(decisions, "class", [F.col("cluster_id")], k + 1), "class-members")
    first = members.where("position = 1").select("class", F.col("cluster_id").alias("first"))

    by_opinion = cites.join(first.withColumnRenamed("first", "cluster_id"), "cluster_id").select("opinion_id", "class")
    opinions = (by_opinion.groupBy("opinion_id").agg(_set_digest("class").alias("cited"))
                .groupBy("cited").agg(F.min("opinion_id").alias("opinion_id"), F.count("*").alias("weight")))
    weighted = saved_table(by_opinion.join(opinions, "opinion_id").select("opinion_id", "weight", "class"), "weighted-citations")
    other = weighted.select("opinion_id", F.col("class").alias("related"))
    pairs = (weighted.join(other, "opinion_id").where("class < related")
             .groupBy("class", "related").agg(F.sum("weight").alias("shared_opinions")))
    both = pairs.union(pairs.select("related", "class", "shared_opinions"))
    score = F.col("shared_opinions") / (F.col("class.size") + F.col("related.size") - F.col("shared_opinions"))
    order = [F.desc("score"), F.desc("shared_opinions")]
    classes = _best(both.withColumn("score", score).join(first.withColumnRenamed("class", "related"), "related"),
                    "class", [*order, F.col("first")], k).drop("position", "first")

    own = first.select("class", F.col("class").alias("related"), F.col("class.size").alias("shared_opinions"),
                       F.lit(1.0).alias("score"))
    candidates = classes.select(*own.columns).union(own).join(
        members.select(F.col("class").alias("related"), F.col("cluster_id").alias("related_cluster_id")), "related")
    lists = _best(candidates, "class", [*order, F.col("related_cluster_id")], k + 1).drop("position", "related")
    found = decisions.join(lists, "class").where("cluster_id != related_cluster_id")
    return _best(found, "cluster_id", [*order, F.col("related_cluster_id")], k).select(
        "cluster_id", F.col("position").cast("int").alias("position"), "related_cluster_id", "shared_opinions", "score")
