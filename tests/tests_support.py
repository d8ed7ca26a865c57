"""Small made-up court tables shared by the corpus and stream tests: orphans and NULL
keys at each level, 0, 1 and 2 citations, and a repeated opinion id."""

from __future__ import annotations

from casegrain import schemas
from casegrain.plans import corpus as P

TEXT = ("The appellant challenges the ruling of the trial court on the contract claim. "
        "We review the record de novo and consider each argument the parties raise here. "
        "Having weighed the evidence with care, the judgment below stands as entered today.")


def raw_tables(spark):
    def df(schema, rows):
        names = schema.fieldNames()
        return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)

    courts = df(schemas.COURTS, [
        {"id": "c1", "jurisdiction": "S", "citation_string": "Fla.", "short_name": "nan",
         "full_name": "Supreme Court of Florida"},
        {"id": "c2", "jurisdiction": "FD", "citation_string": "nan", "short_name": "S.D. Fla.",
         "full_name": "District Court, S.D. Florida"},
        {"id": "c3", "jurisdiction": None, "full_name": "nan", "short_name": "nan"},
    ])
    dockets = df(schemas.DOCKETS, [
        {"id": "d1", "court_id": "c1", "case_name": "A v. B", "case_name_short": "nan",
         "slug": "a-v-b", "docket_number": "<absent>"},
        {"id": "d2", "court_id": "c2", "case_name": "C v. D", "slug": "c-v-d"},
        {"id": "d3", "court_id": "zz", "case_name": "orphan"},
        {"id": "d4", "court_id": None, "case_name": "no court"},
        {"id": "d5", "court_id": "c3", "case_name": "nameless court"},
    ])
    clusters = df(schemas.CLUSTERS, [
        {"id": "k1", "docket_id": "d1", "date_filed": "1999-02-30", "citation_count": "12.0"},
        {"id": "k2", "docket_id": "d2", "date_filed": "2001-05-06", "citation_count": "3"},
        {"id": "k3", "docket_id": "nan", "date_filed": "2001-05-06"},
        {"id": "k4", "docket_id": "d3"},
        {"id": "k5", "docket_id": "d5", "precedential_status": "Published"},
    ])
    opinions = df(schemas.OPINIONS, [
        {"id": "o1", "cluster_id": "k1", "plain_text": TEXT},
        {"id": "o1", "cluster_id": "k1", "plain_text": TEXT + " Again."},
        {"id": "o2", "cluster_id": "k2", "html": f"<p>{TEXT}</p>", "plain_text": "nan"},
        {"id": "o3", "cluster_id": "k2", "plain_text": "Affirmed."},
        {"id": "o4", "cluster_id": "k3", "plain_text": TEXT},
        {"id": "o5", "cluster_id": "", "plain_text": TEXT},
        {"id": "o6", "cluster_id": "k5", "plain_text": TEXT},
        {"id": "o7", "cluster_id": "k2", "plain_text": "Motion denied. " + TEXT},
    ])
    citations = df(schemas.CITATIONS, [
        {"id": "t1", "volume": "1", "reporter": "So. 2d", "page": "2", "cluster_id": "k1"},
        {"id": "t2", "volume": "3", "reporter": "F.3d", "page": None, "cluster_id": "k1"},
        {"id": "t3", "volume": "5", "reporter": "U.S.", "page": "6", "cluster_id": "k9"},
    ]).withColumnRenamed("type", "citation_type")
    return P.RawTables(courts, dockets, clusters, opinions, citations)


