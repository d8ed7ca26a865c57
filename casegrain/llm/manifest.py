"""A content-addressed Merkle manifest of a dataset, with an inclusion proof for every row.

Each row has a digest, its leaf. The leaves of one group (a source, say) form a tree in which up
to FANOUT neighbours share a parent; the tops of these trees, ordered by group, form one more
tree whose top stands for the whole dataset. Every inner node is stored as a record that leads
from its digest to its children's digests. A proof is found by walking down from the root: the
base-FANOUT digits of a leaf's rank say which child to follow, and the other children are the
siblings that anyone who holds the row needs to compute the root again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casegrain.llm.work import saved
from casegrain.session import fresh_work_dir

FANOUT_BITS = 4
FANOUT = 1 << FANOUT_BITS
NO_PATH = "cast(array() as array<struct<before: string, after: string>>)"


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the parts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def field(value: Column) -> Column:
    """A value after its length in bytes, so that no two rows read alike; ``-`` for NULL."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*values: Column) -> Column:
    return digest(*map(field, values))


@dataclass
class Manifest:
    """The stored parts of a manifest.

    ``leaves``: each row's ``digest``, its ``tree`` (one per group), its ``rank`` in it and the
    whole ``row`` as a struct.
    ``groups``: one row per tree, with its ``rank`` among the groups, its top's ``digest`` and
    ``height``. ``records``: ``digest``, ``children`` and ``height`` of all inner nodes.
    ``root`` is the digest of the whole dataset, None without rows; ``height`` is its own.
    """

    leaves: DataFrame
    groups: DataFrame
    records: DataFrame
    root: str | None
    height: int


def _ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """Add each row's ``rank`` in its ``tree``, from 0, and the tree's number of rows, ``width``.

    Rows are dealt out by ranges of tree and order, so that a large tree spreads over many
    tasks; only counts per tree and task meet in one place.
    """
    placed = saved(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                   .withColumn("at", F.monotonically_increasing_id()), "placed").withColumn("part", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    earlier = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = (placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
            .select("tree", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"),
                    F.sum("rows").over(tree).alias("width")))
    return saved(placed.join(runs, ["tree", "part"]).withColumn("rank", F.col("at") + F.col("shift"))
                 .drop("part", "at", "shift"), "ranked")


def _grow(leaves: DataFrame, path: str) -> tuple[list[DataFrame], list[DataFrame]]:
    """Write all nodes above ``leaves`` (``tree``, ``rank``, ``width``, ``digest``).

    Returns the records of each height and the tops (``tree``, ``digest``, ``height``) of each.
    """
    levels, widest = [leaves], leaves.agg(F.max("width")).first()[0] or 0
    while widest > 1:
        widest = -(-widest // FANOUT)
        siblings = F.array_sort(F.collect_list(F.struct("rank", "digest")))
        (levels[-1].where("width > 1").groupBy("tree", F.shiftright("rank", FANOUT_BITS).alias("rank"))
         .agg(F.ceil(F.max("width") / FANOUT).alias("width"), siblings["digest"].alias("children"))
         .withColumn("digest", digest(F.array_join("children", "")))
         .write.option("compression", "zstd").parquet(f"{path}/height={len(levels)}"))
        levels.append(leaves.sparkSession.read.parquet(f"{path}/height={len(levels)}"))
    at = [level.withColumn("height", F.lit(height)) for height, level in enumerate(levels)]
    return ([level.select("digest", "children", "height") for level in at[1:]],
            [level.where("width = 1").select("tree", "digest", "height") for level in at])


def _together(frames: list[DataFrame]) -> DataFrame:
    whole = frames[0]
    for frame in frames[1:]:
        whole = whole.union(frame)
    return whole


def build_manifest(rows: DataFrame, path: str | None = None, group_col: str = "source", order_col: str = "doc_id",
                   leaf_col: str = "leaf") -> Manifest:
    """Build the manifest of ``rows``, whose ``leaf_col`` holds their digests.

    Records go to the folder ``path``, by default a new one in the work folder. Leaves stand in
    order of ``order_col`` in their group, NULL first, and rows with one order value in order of
    their digests. A NULL group is a group of its own, the first one. An empty table has no root.
    """
    spark = rows.sparkSession
    path = path or fresh_work_dir(spark, "manifest")
    # Digests are stored first, because dealing out by ranges looks at its input twice.
    keyed = saved(rows.select(field(F.col(group_col)).alias("tree"), F.col(leaf_col).alias("digest"),
                              F.struct(*rows.columns).alias("row")), "digests")
    leaves = _ranked(keyed, F.col(f"row.{order_col}").asc_nulls_first(), F.col("digest").asc())
    records, tops = _grow(leaves, f"{path}/groups")
    names = leaves.where("rank = 0").select("tree", F.col(f"row.{group_col}").alias("group"))
    groups = _ranked(_together(tops).join(names, "tree").withColumnRenamed("tree", "below")
                     .withColumn("tree", F.lit("all")), F.col("group").asc_nulls_first())
    more, top = _grow(groups.drop("height"), f"{path}/dataset")
    root = _together(top).first()
    none = spark.createDataFrame([], "digest string, children array<string>, height int")
    return Manifest(leaves, groups, _together([none, *records, *more]), root and root["digest"], root["height"] if root else 0)


def _descend(tops: DataFrame, wanted: DataFrame, records: DataFrame, tallest: int) -> DataFrame:
    """Walk from ``tops`` (``tree``, ``digest``, ``height``, ``path``) to the ``wanted`` leaves (``tree``, ``rank``, ...).

    All requests below one node share the walk to it. Returns the wanted rows with their
    ``digest`` as found and the ``path`` of siblings met, the root's children first.
    """
    def starting(height: int) -> DataFrame:
        here = tops.where(F.col("height") == height).drop("height")
        return here.withColumn("rank", F.lit(0).cast("long")) if height else wanted.join(here, "tree")

    nodes = starting(tallest)
    for height in range(tallest, 0, -1):
        known = records.where(F.col("height") == height).select("digest", "children").dropDuplicates(["digest"])
        opened = nodes.join(known, "digest").select(
            "tree", F.col("rank").alias("parent"), "children", "path")
        digit = F.col("rank").bitwiseAND(FANOUT - 1).cast("int")
        siblings = F.struct(F.array_join(F.slice("children", F.lit(1), digit), "").alias("before"),
                            F.array_join(F.slice("children", digit + 2, F.lit(FANOUT)), "").alias("after"))
        # The leaves wanted, or the nodes above them.
        below = wanted if height == 1 else wanted.select(
            "tree", F.shiftright("rank", FANOUT_BITS * (height - 1)).alias("rank")).distinct()
        nodes = (below.withColumn("parent", F.shiftright("rank", FANOUT_BITS)).join(opened, ["tree", "parent"])
                 .select(*below.columns, F.get("children", digit).alias("digest"),
                         F.concat("path", F.array(siblings)).alias("path"))
                 .unionByName(starting(height - 1)))
    return nodes


def prove(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """Find what proves that ``requests``, which are rows of ``manifest.leaves``, belong to the dataset.

    Returns the columns ``row``, ``digest``, ``subroot`` and ``path``. ``subroot`` is the top of the row's group and ``path`` lists the siblings level by level, from
    the leaf to the root: the joined digests ``before`` and ``after`` the node on the way.
    """
    groups = manifest.groups.select("tree", "rank", "below", F.col("height").alias("group_height"))
    top = manifest.groups.sparkSession.createDataFrame(
        [("all", manifest.root, manifest.height)], "tree string, digest string, height int")
    subroots = saved(_descend(top.withColumn("path", F.expr(NO_PATH)), groups, manifest.records, manifest.height)
                     .select(F.col("below").alias("tree"), "digest", F.col("group_height").alias("height"), "path",
                             F.col("digest").alias("subroot")), "subroots")
    tallest = subroots.agg(F.max("height")).first()[0] or 0
    found = _descend(subroots.drop("subroot"), requests.select("tree", "rank", "row"), manifest.records, tallest)
    return (found.join(subroots.select("tree", "subroot"), "tree")
            .select("row", "digest", "subroot", F.reverse("path").alias("path")))


def siblings_digest(path: Column) -> Column:
    """One digest over all siblings of a proof, from the leaf's to the root's children."""
    return digest(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings of its proof."""
    return F.aggregate(path, leaf, lambda node, level: digest(level["before"], node, level["after"]))
