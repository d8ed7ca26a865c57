"""Delivery over a made-up HTTP endpoint, court lookups, value rules and whole-text models."""

from __future__ import annotations

import json
import os
import uuid

import numpy as np
from pyspark.sql import functions as F

from casegrain.functions import text as T
from casegrain.functions import values as V
from casegrain.operators import enrich as E
from casegrain.plans import jobs


def folder_endpoint(folder: str):
    """Stands in for a search service: keeps each request as a file, refuses ``bad`` ids and
    leaves ``lost`` ids out of its replies."""
    def answer(url: str, payload: bytes) -> dict:
        with open(os.path.join(folder, uuid.uuid4().hex), "wb") as out:
            out.write(payload)
        if url.endswith("/opinions"):
            return {}
        ids = [json.loads(line)["index"]["_id"] for line in payload.decode().splitlines()[::2]]
        return {"items": [{"index": {"_id": i, "status": 400 if i.startswith("bad") else 201}}
                          for i in ids if not i.startswith("lost")]}

    return answer


def test_court_lookups_hold_known_courts(spark, data_root):
    folder = f"{data_root}/sf0.001"
    circuits = {r.circuit: r for r in jobs.circuit_members(spark, folder).collect()}
    assert "Merit Systems Protection Board" in circuits["fed"].agencies and circuits["11"].districts
    counties = {r.county.lower(): r for r in jobs.florida_court_chain(spark, folder).collect()}
    assert len(counties) == 67
    assert all(r.historic_circuit in (None, *range(1, 10)) for r in jobs.historic_circuit_lookup(spark, folder).collect())


def test_digits_before_a_line_break_are_no_number(spark):
    row = spark.range(1).select(V.is_digits(F.lit("12\n")), V.is_int32_text(F.lit("12\n")), V.is_digits(F.lit("12")),
                                V.is_calendar_date(F.lit("1999-01-02\n"))).first()
    assert tuple(row) == (False, False, True, False)


def test_zero_padded_entities_are_decoded(spark):
    row = spark.range(1).select(T.decode_entities(F.lit("&#00000065;&#x000000042;&#0065;"))).first()
    assert row[0] == "ABA"


def test_late_words_change_the_offline_embedding():
    first, second = E.HashingEmbedder().embed(["a " * 5000, "a " * 5000 + "late"])
    assert first != second


def test_quarantined_rows_are_saved_whole(spark, data_root):
    saved = spark.read.parquet(jobs.quarantine_raw_rows(spark, f"{data_root}/sf0.001"))
    row = saved.where("source_table = 'opinion_clusters'").first()
    assert json.loads(row.raw_row)["id"] == row.id and row.reasons


def test_nearest_passages_returns_ranked_rows_for_every_query(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = jobs.nearest_passages(spark, folder, k=3).collect()
    named = jobs.process_opinions(spark, folder).where("case_name is not null").select("cluster_id").distinct().collect()
    wanted = {r.cluster_id for r in named if int(r.cluster_id) % 100 == 0}
    assert wanted and {r.query_id for r in rows} == wanted
    assert len(rows) == 3 * len(wanted) and {r["rank"] for r in rows} == {1, 2, 3}
    by_rank = {(r.query_id, r["rank"]): r.score for r in rows}
    assert all(by_rank[q, 1] >= by_rank[q, 2] >= by_rank[q, 3] for q, _ in by_rank)
