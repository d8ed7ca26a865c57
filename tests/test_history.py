"""The history of opinions against plain Python, over made-up deliveries and the test tables."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from casegrain import schemas
from casegrain.operators import clean as K
from casegrain.operators import texts as TX
from casegrain.plans import history as H
from casegrain.plans import jobs
from casegrain.sources import tables as S


def _plain_history(rows):
    """``rows`` hold id, time (None: missing), delivery, text and decision."""
    versions = set()
    opinions = defaultdict(lambda: defaultdict(list))
    for opinion, time, *state in rows:
        opinions[opinion][time].append([(value is not None, "" if value is None else value) for value in state])
    for opinion, times in opinions.items():
        kept = []
        for time in sorted(times, key=lambda t: (t is not None, t)):
            text, decision = (value if there else None for there, value in max(times[time])[1:])
            if not kept or kept[-1][1:] != (decision, text):
                kept.append((time, decision, text))
        ends = [time for time, *_ in kept[1:]] + [None]
        versions |= {(opinion, n, start, end, *state) for n, ((start, *state), end) in enumerate(zip(kept, ends), 1)}
    return versions


def _delivery(spark, rows):
    """Raw opinions with an id, a time as written, a text and a decision."""
    return spark.createDataFrame([tuple(dict(zip(("id", "date_modified", "plain_text", "cluster_id"), row)).get(c)
                                        for c in schemas.OPINION_COLUMNS) for row in rows], schemas.OPINIONS)


def test_versions_of_made_up_deliveries(spark):
    draw = random.Random(3)
    first = int(dt.datetime(2016, 9, 1, 20, 38, 41, tzinfo=dt.UTC).timestamp())
    times = {f"2016-09-0{d} 20:38:41{f}+00": (first + (d - 1) * 86400) * 10**6 + int(f[1:].ljust(6, "0"))
             for d in (1, 2, 3) for f in ("", ".13", ".131652")}
    times |= dict.fromkeys(("nan", None, "2016-09-08", "2016-02-30 01:01:01+00", "0000-01-01 00:00:00+00"))
    old, new = ([(f"o{draw.randrange(9)}", draw.choice(list(times)), draw.choice(["a", "b", "ß", None]), draw.choice(["k1", "k2", None]))
                 for _ in range(80)] for _ in range(2))
    found = H.opinion_history(_delivery(spark, old + old[:20]), _delivery(spark, new))
    rows = found.withColumns({c: F.unix_micros(c) for c in ("valid_from", "valid_to")}).collect()
    plain = _plain_history([(i, times[t], n, x, k) for n, part in enumerate((old, new)) for i, t, x, k in part])
    assert len(rows) == len(plain) and set(map(tuple, rows)) == plain


def test_opinions_as_they_stood(spark):
    history = H.opinion_history(_delivery(spark, [("1", "nan", "first", "k1"), ("1", "2016-01-02 00:00:00+00", "second", "k1"),
                                                  ("2", "2016-01-03 00:00:00+00", "only", "k2")]),
                                _delivery(spark, [("1", "2017-01-01 00:00:00+00", "nan", "k1")]))

    def at(day):
        return {(r.opinion_id, r.plain_text) for r in H.opinions_at(history, f"{day} 12:00:00+00:00").collect()}

    assert at("2000-01-01") == {("1", "first")}
    assert at("2016-06-01") == {("1", "second"), ("2", "only")}
    assert at("2018-01-01") == {("1", None), ("2", "only")}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_of_the_tables(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    rows = []
    for number, name in enumerate(("opinions", "opinion_updates")):
        raw = K.clean_opinions(S.scan_opinions(spark, S.table_path(folder, name)), ("date_modified",))
        texts = TX.extract_opinion_text(raw, carry=("date_modified",))
        rows += [(r.id, r.at, number, r.plain_text, r.cluster_id) for r in texts.withColumn(
            "at", F.unix_micros(H.written_time("date_modified"))).collect()]
    found = jobs.opinion_history(spark, folder).withColumns({c: F.unix_micros(c) for c in ("valid_from", "valid_to")}).collect()
    assert len(found) > 0 and len(found) == len(set(map(tuple, found))) and set(map(tuple, found)) == _plain_history(rows)
