"""Near-duplicate documents by SimHash fingerprints, found with a pigeonring filter.

A fingerprint's 64 bits form a ring of four 16-bit segments. If two fingerprints differ in at
most 3 bits, there is a segment from which every run of consecutive segments stays within its
share of the budget: 0 differing bits in the first, at most 1 in the first two, at most 2 in
the first three. The join key holds the first two segments, with up to one bit of the second
flipped on one side, so only pairs that pass the first two tests ever meet; the third test and
the full comparison follow.
"""

from __future__ import annotations

from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casegrain.llm.components import connected_components
from casegrain.llm.fingerprints import simhash
from casegrain.llm.work import saved
from casegrain.session import ship_package

SEGMENTS, SEGMENT_BITS = 4, 16
#: Buckets with more fingerprints than this are linked by shared neighbours, not by pairs.
CROWDED = 1000


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed long holding the 64 bits) of every row."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words) for t in texts], dtype="uint64").astype("int64")

    return docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col)).alias("fingerprint"))


def _ring_key(start: int) -> Column:
    """The start segment, then the next one, under the start's number."""
    turned = F.col("fingerprint")
    if start:
        low = SEGMENT_BITS * start
        turned = F.shiftleft(turned, 64 - low).bitwiseOR(F.shiftrightunsigned(turned, low))
    return turned.bitwiseAND(2 ** 32 - 1).bitwiseOR(start << 32)


def _ring_mask(start: int, segments: int) -> int:
    """The bits of ``segments`` consecutive segments, as a signed long."""
    mask = sum(0xFFFF << SEGMENT_BITS * ((start + k) % SEGMENTS) for k in range(segments))
    return mask - 2 ** 64 if mask >= 2 ** 63 else mask


def _links(prints: DataFrame, crowded: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect all distinct fingerprints within 3 bits of each other."""
    keys = F.array(*[_ring_key(start) for start in range(SEGMENTS)])
    members = prints.select("fingerprint", F.explode(keys).alias("key"))
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << bit) for bit in range(SEGMENT_BITS, 2 * SEGMENT_BITS)])
    probes = (members.select(F.col("fingerprint").alias("probe"), "key", F.explode(flips).alias("flip"))
              .select("probe", F.expr("key ^ flip").alias("key")))
    sizes = members.groupBy("key").agg(F.count("*").alias("size"))
    full = saved(sizes.where(F.col("size") > crowded).select("key"), "crowded")
    if full.isEmpty():
        return _pairs(members, probes)
    hot = members.join(full, "key", "left_semi").select("fingerprint").union(
        probes.join(full, "key", "left_semi").select("probe")).distinct()
    return _pairs(members.join(full, "key", "left_anti"), probes).union(_links_by_neighbours(hot))


def _pairs(members: DataFrame, probes: DataFrame) -> DataFrame:
    differing = F.expr("fingerprint ^ probe")
    three = F.array(*[F.lit(_ring_mask(start, 3)).cast("long") for start in range(SEGMENTS)])
    in_three = differing.bitwiseAND(three[F.shiftright("key", 32).cast("int")])
    # Exploded rows look small to the planner, which would broadcast them.
    return (members.hint("merge").join(probes, "key").where("fingerprint < probe or fingerprint > probe")
            .where((F.bit_count(in_three) <= 2) & (F.bit_count(differing) <= 3))
            .select(F.greatest("fingerprint", "probe").alias("a"), F.least("fingerprint", "probe").alias("b"))
            .distinct())


def _links_by_neighbours(prints: DataFrame) -> DataFrame:
    """The same links for fingerprints that crowd a bucket, in linear size.

    Two fingerprints differ in at most 3 bits exactly if some 64-bit value is within 1 bit of
    one and within 2 bits of the other. At each such value all others link to the smallest
    fingerprint that is within 1 bit.
    """
    def flips(most: int) -> Column:
        masks = [sum(1 << b for b in bits) for n in range(most + 1) for bits in combinations(range(64), n)]
        return F.array(*[F.lit(m - 2 ** 64 if m >= 2 ** 63 else m).cast("long") for m in masks])

    def around(most: int) -> DataFrame:
        return (prints.select("fingerprint", F.explode(flips(most)).alias("flip"))
                .select("fingerprint", F.expr("fingerprint ^ flip").alias("value")))

    hubs = around(1).groupBy("value").agg(F.min("fingerprint").alias("b"))
    return (around(2).join(hubs, "value").where("fingerprint != b")
            .select(F.col("fingerprint").alias("a"), "b").distinct())


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words: int = 3, crowded: int = CROWDED) -> DataFrame:
    """One row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in at most 3 bits are linked; ``component_id`` is the
    smallest id that links lead to. Equal fingerprints collapse before the search, so a
    group of copies costs no more than one document. NULL and wordless texts have fingerprint
    zero and group together; repeated rows stay; an empty table gives an empty result.
    """
    prints = saved(fingerprints(docs, id_col, text_col, words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    labels = connected_components(_links(distinct.select("fingerprint"), crowded))
    groups = (distinct.join(labels, F.col("vertex") == F.col("fingerprint"), "left")
              .withColumn("component", F.coalesce("component", "fingerprint")))
    firsts = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = groups.join(firsts, "component").select("fingerprint", "component_id")
    return prints.join(found, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
