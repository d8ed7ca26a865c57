"""Boundaries of the opinion filters, court selection and the court placement rules,
on rows made up for the test."""

from __future__ import annotations

import pytest

from casegrain.operators import courts as CT
from casegrain.operators import filters as FL

FILLER = [f"w{i}" for i in range(200)]


def words(*parts):
    return " ".join(parts)


def _trivial(spark, text):
    df = spark.createDataFrame([("1", text, "c")], "id string, plain_text string, cluster_id string")
    return FL.trivial_opinion_stats(df).first()


def test_min_length_boundary(spark):
    df = spark.createDataFrame([("a", "x" * 100, "c"), ("b", "x" * 101, "c"), ("c", None, "c")],
                               "id string, plain_text string, cluster_id string")
    assert [r.id for r in FL.filter_min_length(df).collect()] == ["b"]


@pytest.mark.parametrize("text,expected", [
    (words("Motion", *FILLER[:48]), True),           # one procedural word in 49 lemmas
    (words("Motion", *FILLER[:49]), False),          # ... and in 50
    (words("granted", "dismissed", *FILLER[:60]), False),
    (words("granted", "dismissed", "affirmed", *FILLER[:60]), True),
    (words(*FILLER[:49], "granted", "dismissed", "affirmed", *FILLER[49:60]), False),
    (words(*FILLER[:47], "granted", "dismissed", "affirmed", *FILLER[47:60]), True),
    (words(*(FILLER[:19] * 3)), True),               # 19 distinct lemmas
    (words(*(FILLER[:20] * 3)), False),              # 20 distinct lemmas
    (words("DENIES", "Denying", *FILLER[:50], ".", ",", "!"), False),
    (words("DENIES", "Denying", "Reversing", *FILLER[:50]), True),
])
def test_trivial_rule(spark, text, expected):
    assert _trivial(spark, text).trivial is expected


def test_punctuation_does_not_count(spark):
    r = _trivial(spark, words(*FILLER[:30], *["."] * 40, "§", "“"))
    assert (r.n_lemmas, r.distinct_lemmas) == (32, 32)


COURTS = [
    ("fv", "F", None, "Court of Appeals for the Eleventh Circuit"),
    ("vw", "S", "W. Va.", "Supreme Court of West Virginia"),
    ("va", "S", "Va.", "Supreme Court of Virginia"),
    ("ar", "S", None, "Supreme Court of Arkansas"),
    ("ks", "SA", None, "Kansas Court of Appeals"),
    ("nc", "ST", "N. C. Super.", "N. C."),
    ("nn", None, None, None),
    ("fl", "FD", None, "District Court, S.D. Florida"),
]


@pytest.fixture()
def courts(spark):
    return spark.createDataFrame(COURTS, "id string, jurisdiction string, short_name string, "
                                         "full_name string").selectExpr(
        "id", "jurisdiction", "cast(null as string) as citation_string", "short_name", "full_name")


def test_court_selection(courts):
    ids = lambda df: sorted(r.id for r in df.collect())
    assert ids(FL.select_courts(courts)) == sorted(c[0] for c in COURTS)
    assert ids(FL.select_courts(courts, ["va", "va", "zz"], ["Florida"], True)) == ["va"]
    assert ids(FL.select_courts(courts, (), ["Virginia"])) == ["va", "vw"]
    assert ids(FL.select_courts(courts, (), ["Kansas"])) == ["ar", "ks"]
    assert ids(FL.select_courts(courts, (), ["Florida"], True)) == ["fl", "fv"]
    assert ids(FL.select_courts(courts, (), (), True)) == ["fl", "fv"]


def test_regions_and_partitions(courts):
    regions = {r.id: (r.region, r.code) for r in CT.court_regions(courts).collect()}
    assert regions["vw"] == ("west_virginia", "WV")
    assert regions["ar"] == ("arkansas", "AR")
    assert regions["nc"] == ("north_carolina", "NC")
    assert regions["nn"] == (None, None)
    parts = {r.id: r.region_partition for r in CT.court_region_partition(courts).collect()}
    assert parts == {"fv": "FED", "vw": "WV", "va": "VA", "ar": "AR", "ks": "KS", "nc": "NC",
                     "nn": None, "fl": "FED"}


@pytest.mark.parametrize("name,path", [
    ("Court of Appeals for the First Circuit", "federal_supreme.federal_appeal_1"),
    ("Alaska Court of Appeals, Sixth District", "federal_supreme.ak_supreme.ak_appeal_6"),
    ("Court of Appeals of Arizona", "federal_supreme.az_supreme.az_appeal"),
    ("United States District Court for the District of Hawaii",
     "federal_supreme.federal_depreciated_appeals_hi.federal_deprecated_district_hi"),
    ("U.S. Circuit Court for the District of District of Columbia",
     "federal_supreme.federal_pre1981_circuit_dc"),
    ("U.S. Circuit Court for the District of Massachusetts",
     "federal_supreme.federal_appeals_ma"),
    ("Supreme Court of Alabama", "federal_supreme.al_supreme"),
    ("Supreme Court of the United States", "federal_supreme"),
    ("District Court, S.D. Florida", "federal_supreme.federal_appeal_11.federal_district_fl_sd"),
    ("District Court, D. Puerto Rico", "federal_supreme.federal_appeal_1.federal_district_pr_d"),
    ("United States Bankruptcy Court, W.D. Alabama",
     "federal_supreme.federal_appeal_11.federal_district_al.federal_bankruptcy_al_wd"),
    ("Bankruptcy Appellate Panel of the Ninth Circuit",
     "federal_supreme.federal_appeal_9.federal_bankruptcy_appeal_panel_9"),
    ("Court of Appeals for the Armed Forces", "federal_supreme.executive_military_appeal"),
    ("Navy-Marine Corps Court of Criminal Appeals",
     "federal_supreme.executive_military_appeal.executive_military_appeal_marine"),
    ("United States Court of Claims", "federal_supreme.federal_circuit.federal_deprecated"),
    ("United States Court of Federal Claims", "federal_supreme.federal_circuit.federal_claims"),
    ("District Court, Canal Zone", "federal_supreme.federal_appeal.federal_district_canal_zone"),
    ("Miami-Dade County Court, Eleventh Circuit, Florida",
     "federal_supreme.fl_supreme.fl_appeal.fl_circuit_11"),
    ("Miami-Dade County Court, Eleventh Circuit", None),
    ("Court of Appeals for the D.C. Circuit", "federal_supreme.federal_appeal_district_columbia"),
    ("District Court, District of Columbia",
     "federal_supreme.federal_appeal_district_columbia.federal_district_columbia"),
    ("District Court, Virgin Islands", "federal_supreme.federal_appeal.federal_virgin_islands"),
    ("United States Judicial Panel on Multidistrict Litigation",
     "federal_supreme.federal_circuit.federal_multidistrict_litigation"),
    ("United States Court of International Trade",
     "federal_supreme.federal_circuit.federal_international_trade"),
    ("United States Customs Court", "federal_supreme.federal_circuit.federal_customs"),
    ("Circuit Court for the Judicial Circuits of Florida",
     "federal_supreme.fl_supreme.fl_appeal.fl_circuit"),
    ("Florida Division of Administrative Hearings",
     "federal_supreme.fl_supreme.fl_appeal.fl_administrative"),
    ("United States Court of Military Appeals", "federal_supreme.executive_military_appeal"),
    ("Court of Appeals for the Federal Circuit", "federal_supreme.federal_circuit"),
    ("Superior Court of South Dakota S. D.",
     "federal_supreme.federal_appeal_8.federal_district_sd_sd"),
    ("United States Circuit Court for the Southern District of New York",
     "federal_supreme.federal_pre1981_circuit_2"),
    ("United States Tax Court", "federal_supreme.federal_circuit.federal_tax"),
    ("Kansas Board of Tax Appeals", "federal_supreme.ks_supreme.ks_appeal"),
    ("Circuit Court for the Judicial Circuits", None),
    ("Attorney General Reports", None),
    ("U.S. Circuit Court for Guam", None),
])
def test_hierarchy_rules(spark, name, path):
    df = spark.createDataFrame([("x", name)], "id string, full_name string")
    row = CT.classify_courts(df).first()
    assert row.path == path
    if path is None:
        assert row.ltree is None
    else:
        parts = path.split(".")
        assert row.ltree == ["/".join(parts[: i + 1]) for i in range(len(parts))]


def test_name_features(spark):
    df = spark.createDataFrame([("a", "Court of Appeals of Ohio, 12th District"),
                                ("b", "District Court, S. D. Texas"),
                                ("c", "Supreme Court of the Northern Mariana Islands"),
                                ("d", None)], "id string, full_name string")
    got = {r.id: (r.region_code, r.number, r.compass) for r in CT.court_name_features(df).collect()}
    assert got == {"a": ("oh", 12, None), "b": ("tx", None, "sd"), "c": ("mp", None, None),
                   "d": (None, None, None)}


def test_federal_circuit_lookup(spark):
    rows = [("1", "FD", "District Court, D. Puerto Rico"), ("2", "FB", "Bankruptcy, Guam"),
            ("3", "FD", "District Court, Canal Zone"), ("4", "FD", "District Court, District of Columbia"),
            ("5", "S", "Supreme Court of Texas"), ("6", "FD", "District Court, Nowhere")]
    df = spark.createDataFrame(rows, "id string, jurisdiction string, full_name string")
    got = {r.id: r.circuit for r in CT.federal_circuit_lookup(df).collect()}
    assert got == {"1": "1", "2": "9", "3": "5", "4": "dc", "6": None}
