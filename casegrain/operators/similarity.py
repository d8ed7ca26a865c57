"""Near-duplicate opinions by MinHash signatures and banded locality-sensitive hashing.

Each text's shingle set (its distinct 5-word windows) gets a 128-value MinHash signature,
computed per row with native array functions. Identical signatures are collapsed first,
so exact copies are compared once; the remaining signatures are split into 16 bands of 8
values, and texts that share a band bucket become candidates. Candidates are verified by
the fraction of equal signature values, an unbiased estimate of their Jaccard
similarity. With these bands a pair at similarity 0.9 is a candidate with probability
above 0.999, one at 0.5 with about 0.06.
"""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casegrain.functions.values import WS, bind

SHINGLE_WORDS = 5
NUM_HASHES = 128
BANDS = 16
ROWS_PER_BAND = NUM_HASHES // BANDS
MIN_ESTIMATE = 0.75
_PRIME = (1 << 31) - 1


def _coefficients(seed: int = 20090501) -> tuple[list[int], list[int]]:
    rng = random.Random(seed)
    a = [rng.randrange(1, _PRIME) for _ in range(NUM_HASHES)]
    b = [rng.randrange(0, _PRIME) for _ in range(NUM_HASHES)]
    return a, b


def _long_array(values: list[int]) -> F.Column:
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def shingles(text: str = "plain_text", k: int = SHINGLE_WORDS) -> F.Column:
    """Distinct k-word windows of the lower-cased text; a shorter text is one shingle."""
    def windows(words: F.Column) -> F.Column:
        n = F.size(words)
        cut = F.transform(F.sequence(F.lit(0), n - k),
                          lambda i: F.array_join(F.slice(words, i + 1, k), " "))
        return F.array_distinct(F.when(n >= k, cut).otherwise(F.array(F.array_join(words, " "))))

    words = F.filter(F.split(F.lower(F.col(text)), WS + "+"), lambda w: F.length(w) > 0)
    return bind(words, windows)


# Shingles of one text processed at a time when computing its signature.
_CHUNK = 50_000


def _signature_udf():
    from pyspark.sql.functions import pandas_udf

    a, b = _coefficients()

    @pandas_udf("array<bigint>")
    def signature(hashes: pd.Series) -> pd.Series:
        import numpy as np

        ca = np.asarray(a, dtype=np.int64)[:, None]
        cb = np.asarray(b, dtype=np.int64)[:, None]
        out = []
        for h in hashes:
            values = np.asarray(h, dtype=np.int64)
            best = np.full(NUM_HASHES, _PRIME, dtype=np.int64)
            for start in range(0, len(values), _CHUNK):
                part = values[None, start:start + _CHUNK]
                best = np.minimum(best, ((ca * part + cb) % _PRIME).min(axis=1))
            out.append(best)
        return pd.Series(out)

    return signature


def shingle_hashes(shingle_set: F.Column) -> F.Column:
    return F.transform(shingle_set, lambda s: F.pmod(F.xxhash64(s), F.lit(_PRIME)))


def minhash(shingle_set: F.Column) -> F.Column:
    """128 MinHash values of a shingle set: each shingle is hashed natively, then the
    128 universal hashes ``(a*h + b) mod p`` and their minima are computed with NumPy in
    Arrow batches, one vectorised product per text."""
    return _signature_udf()(shingle_hashes(shingle_set))


def _estimate(sa: F.Column, sb: F.Column) -> F.Column:
    equal = F.zip_with(sa, sb, lambda x, y: F.when(x == y, 1).otherwise(0))
    return F.aggregate(equal, F.lit(0), lambda acc, x: acc + x) / F.lit(float(NUM_HASHES))


def near_duplicate_opinions(corpus: DataFrame, min_estimate: float = MIN_ESTIMATE) -> DataFrame:
    """``id_a < id_b`` pairs of opinions with the Jaccard similarity of their shingle
    sets, for pairs whose signatures put it at ``min_estimate`` or more; exact copies (equal signatures) are pairs at similarity 1.0."""
    from casegrain.session import checkpoint_root, ship_package

    ship_package(corpus.sparkSession)
    checkpoint_root(corpus.sparkSession)
    # Shingle hashes are materialised first so the Python signature step reads a plain
    # table; the signatures (about 1 KB per opinion) are used four times below, so they
    # are checkpointed too.
    hashed = (corpus.filter(F.col("plain_text").isNotNull())
              .select("opinion_id", shingle_hashes(shingles("plain_text")).alias("h"))
              .checkpoint())
    signed = (hashed.select("opinion_id", _signature_udf()(F.col("h")).alias("sig"))
              .checkpoint()
              .withColumn("sig_id", F.xxhash64("sig")))
    groups = signed.select("sig_id", "sig").dropDuplicates(["sig_id"])
    members = signed.select("sig_id", "opinion_id").distinct()

    bands = groups.select("sig_id", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda band: F.xxhash64(F.slice(F.col("sig"), band * ROWS_PER_BAND + 1, ROWS_PER_BAND))))
        .alias("band", "bucket"))
    left, right = bands.alias("l"), bands.alias("r")
    candidates = (left.join(right, (F.col("l.band") == F.col("r.band"))
                            & (F.col("l.bucket") == F.col("r.bucket"))
                            & (F.col("l.sig_id") < F.col("r.sig_id")))
                  .select(F.col("l.sig_id").alias("ga"), F.col("r.sig_id").alias("gb"))
                  .distinct())
    sig_a = groups.select(F.col("sig_id").alias("ga"), F.col("sig").alias("sa"))
    sig_b = groups.select(F.col("sig_id").alias("gb"), F.col("sig").alias("sb"))
    similar = (candidates.join(sig_a, "ga").join(sig_b, "gb")
               .select("ga", "gb", _estimate(F.col("sa"), F.col("sb")).alias("similarity"))
               .filter(F.col("similarity") >= min_estimate))

    # The signatures only find the pairs; the shingle sets give their similarity.
    sets = (signed.groupBy("sig_id").agg(F.min("opinion_id").alias("opinion_id"))
            .join(hashed.dropDuplicates(["opinion_id"]), "opinion_id").select("sig_id", "h"))
    common = F.size(F.array_intersect("ha", "hb"))
    similar = (similar.select("ga", "gb")
               .join(sets.select(F.col("sig_id").alias("ga"), F.col("h").alias("ha")), "ga")
               .join(sets.select(F.col("sig_id").alias("gb"), F.col("h").alias("hb")), "gb")
               .select("ga", "gb", (common / F.size(F.array_union("ha", "hb"))).alias("similarity"))
               .filter(F.col("similarity") >= 0.5))

    ma = members.select(F.col("sig_id").alias("ga"), F.col("opinion_id").alias("a"))
    mb = members.select(F.col("sig_id").alias("gb"), F.col("opinion_id").alias("b"))
    across = similar.join(ma, "ga").join(mb, "gb").select("a", "b", "similarity")
    within = (ma.join(members.select(F.col("sig_id").alias("ga"), F.col("opinion_id").alias("b")), "ga")
              .filter(F.col("a") < F.col("b"))
              .select("a", "b", F.lit(1.0).alias("similarity")))
    pairs = across.unionByName(within)
    return (pairs.select(F.least("a", "b").alias("id_a"), F.greatest("a", "b").alias("id_b"),
                         "similarity")
            .groupBy("id_a", "id_b").agg(F.max("similarity").alias("similarity")))
