"""Index delivery, index refreshes and stored model results over small made-up corpora."""

from __future__ import annotations

import json
import os
import sys
import uuid

from pyspark import cloudpickle

from casegrain import schemas
from casegrain.operators.enrich import HashingEmbedder, RetryPolicy
from casegrain.plans import upkeep as U

# Tasks can't import this file, so its classes travel with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _corpus(spark, rows):
    """Opinions given as (id, text, date)."""
    made = [{"opinion_id": i, "plain_text": text, "date_filed": day, "citation_count": "1"} for i, text, day in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in schemas.CORPUS.fieldNames()) for r in made], schemas.CORPUS)


def _text(*topics):
    """Three sentences, which make one passage, about each topic."""
    return " ".join(f"The court heard {t}. It weighed {t} again. Then it ruled on {t}." for t in topics)


def _note(folder, text):
    with open(os.path.join(folder, uuid.uuid4().hex), "w") as out:
        out.write(text)


def _notes(folder):
    return [open(os.path.join(folder, name)).read() for name in os.listdir(folder)]


class Service:
    """Keeps confirmed documents as files. Refuses dates that aren't real, and fails each first attempt at ids in 0."""

    def __init__(self, folder):
        self.folder, self.seen = folder, set()

    def __call__(self, url, payload):
        lines, items = payload.decode().splitlines(), []
        assert len(lines) <= 20
        for action, body in zip(lines[::2], lines[1::2]):
            doc_id = json.loads(action)["index"]["_id"]
            first = doc_id not in self.seen
            self.seen.add(doc_id)
            refused = json.loads(body)["date_filed"] == "2001-02-30"
            assert first or not refused, "a refused document came again"
            if first and doc_id.split("_")[0].endswith("0"):
                continue
            if not refused:
                _note(self.folder, doc_id)
            items.append({"index": {"_id": doc_id, "status": 400 if refused else 201}})
        return {"items": items}


def test_models_see_each_new_text_once(spark, scratch):
    class Model:
        def summarize(self, text):
            _note(scratch, text)
            return text.upper()[:20]

        def citations(self, text):
            if "broken" in text:
                raise OSError
            return [text[-9:]]

    failures = spark.sparkContext.accumulator(0)
    first = _corpus(spark, [("1", "one text", None), ("2", "shared text", None)])
    second = _corpus(spark, [("3", "shared text", None), ("4", "new text", None), ("5", "new text", None), ("6", "broken", None)])
    store, patience = f"{scratch}-store", RetryPolicy(2, 0.0)
    for corpus in (first, second):
        found = U.enrich_from_store(corpus, store, Model, Model, failures=failures, policy=patience)
    rows = {r.opinion_id: (r.generated_summary, r.outbound_citations, r.reused) for r in found.collect()}
    assert rows == {"3": ("SHARED TEXT", ["ared text"], True), "4": ("NEW TEXT", ["new text"], False),
                    "5": ("NEW TEXT", ["new text"], False), "6": ("BROKEN", [], False)}
    assert sorted(_notes(scratch)) == ["broken", "new text", "one text", "shared text"] and failures.value == 1
