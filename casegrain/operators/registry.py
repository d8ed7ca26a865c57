"""Matching free-text court strings to court registry entries through the registry's
own regular expressions, and scraped case pages placed in the court that matches.

Court strings are made distinct with a shuffle and matched in batches with Python's regular
expressions, the dialect the registry's patterns are written in. Patterns are shipped to
every task in blocks of about ``PATTERN_BLOCK``, and an index picks those that a string can match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casegrain.functions import text as T
from casegrain.functions.patterns import PatternIndex
from casegrain.functions.values import calendar_date
from casegrain.session import ship_package

PATTERN_BLOCK = 100_000
MONTHS = ("january", "february", "march", "april", "may", "june", "july", "august", "september",
          "october", "november", "december")


def _block_matches(courts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Every court string with the registry ids whose patterns it matches."""
    pairs = [(row.id, row.pattern) for row in patterns.collect()]

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = PatternIndex(pairs)
        for pdf in batches:
            ids = [list(index.matches(court)) for court in pdf["court"]]
            yield pd.DataFrame({"court": pdf["court"], "ids": ids})

    return courts.mapInPandas(match, "court string, ids array<string>")


def registry_court_match(scraped: DataFrame, registry: DataFrame, block: int = PATTERN_BLOCK) -> DataFrame:
    """``court, registry_ids, matches`` for every distinct non-NULL court string."""
    ship_package(registry.sparkSession)
    patterns = (registry.select("id", F.explode("regex").alias("pattern"))
                .filter(F.col("pattern").isNotNull()).distinct())
    courts = scraped.select("court").filter(F.col("court").isNotNull()).distinct()
    blocks = patterns.count() // block + 1
    chosen = F.pmod(F.xxhash64("id", "pattern"), F.lit(blocks))
    found = reduce(DataFrame.unionByName, (
        _block_matches(courts, patterns.where(chosen == number)) for number in range(blocks)))
    ids = F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids"))))
    return (found.groupBy("court").agg(ids.alias("registry_ids"))
            .withColumn("matches", F.size("registry_ids")))


def best_registry_court(matched: DataFrame, registry: DataFrame) -> DataFrame:
    """``court, court_id``: the one registry entry a court string matches.

    Among several, the only one with exactly that name, ignoring case, is taken. Strings
    without a clear match have no row.
    """
    names = registry.select(F.col("id").alias("court_id"), F.lower("name").alias("name")).distinct()
    named = (matched.select("court", "matches", F.explode("registry_ids").alias("court_id"))
             .join(names, "court_id")
             .groupBy("court", "matches", "court_id")
             .agg(F.max(F.coalesce(F.col("name") == F.lower("court"), F.lit(False))).alias("exact")))
    return (named.where("matches = 1 or exact").groupBy("court")
            .agg(F.min("court_id").alias("court_id"), F.count("*").alias("left"))
            .where("left = 1").select("court", "court_id"))


def written_date(c: str) -> Column:
    """The date of ``1998-03-14`` or ``March 14, 1998``, NULL for anything else."""
    text = F.lower(T.trim_whitespace(F.col(c)))
    parts = [F.regexp_extract(text, rf"^({'|'.join(MONTHS)}) ([0-9]{{1,2}}), ([0-9]{{4}})\z", k) for k in (1, 2, 3)]
    month = F.array_position(F.array(*map(F.lit, MONTHS)), parts[0]).cast("string")
    iso = F.concat_ws("-", parts[2], F.lpad(month, 2, "0"), F.lpad(parts[1], 2, "0"))
    return F.coalesce(calendar_date(text), calendar_date(iso))


def scraped_case_records(scraped: DataFrame, registry: DataFrame, regions: DataFrame) -> DataFrame:
    """Scraped pages as case records with a known court, its region and a real date.

    ``regions`` has ``id`` and ``region_partition`` of courts. Identical pages count once; no
    page is dropped for a missing value.
    """
    pages = scraped.dropDuplicates()
    courts = best_registry_court(registry_court_match(scraped, registry), registry)
    regions = regions.select(F.col("id").alias("court_id"), "region_partition").dropDuplicates(["court_id"])
    return (pages.join(courts.join(regions, "court_id", "left"), "court", "left")
            .select("url", "title", "court_id", "region_partition", written_date("date").alias("date_filed"),
                    "citation", T.markup_to_text("document").alias("text")))
