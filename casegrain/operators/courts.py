"""Per-court placement: region, partition value, name features, hierarchy path and
circuit lookups, and the court registry's operators.

Courts are a small, fixed-size dimension (a few hundred rows, a few thousand at most in
any jurisdiction), so everything here runs once per court; the jobs join the result to
dockets rather than recomputing it per docket or per opinion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casegrain.functions import courts as C
from casegrain.operators.filters import is_federal

FEDERAL_PARTITION = "FED"


def court_regions(courts: DataFrame) -> DataFrame:
    region, code = C.region_and_code("full_name")
    return courts.select("id", region.alias("region"), code.alias("code"))


def region_partition_column() -> F.Column:
    """FED for federal courts, else the postal code of the full name (the short name
    when the full name is NULL), else NULL."""
    _, code = C.region_and_code(F.coalesce(F.col("full_name"), F.col("short_name")))
    return F.when(is_federal(), F.lit(FEDERAL_PARTITION)).otherwise(code)


def court_region_partition(courts: DataFrame) -> DataFrame:
    return courts.select("id", region_partition_column().alias("region_partition"))


def court_name_features(courts: DataFrame) -> DataFrame:
    name = F.col("full_name")
    return courts.select(
        "id",
        C.region_code(name).alias("region_code"),
        C.court_number(name).alias("number"),
        C.compass(name).alias("compass"),
    )


def classify_courts(courts: DataFrame) -> DataFrame:
    """Each court's dotted path of authority and its ancestors."""
    path = C.court_path("full_name")
    return courts.select("id", "full_name", path.alias("path"),
                         C.ancestors(path).alias("ltree"))


def court_dimension(courts: DataFrame) -> DataFrame:
    """Cleaned courts with their partition value and hierarchy ancestors, computed once
    per court for the corpus joins."""
    return courts.select(
        "*",
        region_partition_column().alias("region_partition"),
        C.ancestors(C.court_path("full_name")).alias("ltree"),
    )


def federal_circuit_lookup(courts: DataFrame) -> DataFrame:
    """Circuit of each federal district (FD) and bankruptcy (FB) court."""
    trial = courts.filter(F.col("jurisdiction").isin("FD", "FB"))
    return trial.select("id", C.federal_circuit("full_name").alias("circuit"))


# What the Court of Appeals for the Federal Circuit reviews besides district courts' patent
# cases: trial courts by 28 U.S.C. § 1295(a)(3) and (5) and 38 U.S.C. § 7292, and agencies by
# § 1295(a)(4), (6), (8), (9) and (10), 2 U.S.C. § 1407 and 31 U.S.C. § 755, in that order.
FEDERAL_CIRCUIT_COURTS = [
    "United States Court of Federal Claims",
    "United States Court of International Trade",
    "United States Court of Appeals for Veterans Claims",
]
FEDERAL_CIRCUIT_AGENCIES = [
    "Patent Trial and Appeal Board",
    "Trademark Trial and Appeal Board",
    "United States International Trade Commission",
    "Plant Variety Protection Office",
    "Merit Systems Protection Board",
    "Agency boards of contract appeals",
    "Office of Congressional Workplace Rights",
    "Government Accountability Office Personnel Appeals Board",
]


def circuit_members(courts: DataFrame) -> DataFrame:
    """For each federal circuit, its member courts from the courts table (districts and
    bankruptcy courts by state, appellate panels by number) and, for the Federal
    Circuit, the courts and agencies it reviews. One row per circuit with sorted lists.
    """
    spark = courts.sparkSession
    name = F.col("full_name")
    circuit = (F.when(F.col("jurisdiction").isin("FD", "FB"), C.federal_circuit(name))
               .when(F.col("jurisdiction").isin("F", "FBP")
                     & (F.instr(name, "Federal Circuit") > 0), F.lit("fed"))
               .when(F.col("jurisdiction").isin("F", "FBP")
                     & (F.instr(name, "D.C. Circuit") > 0), F.lit("dc"))
               .when(F.col("jurisdiction").isin("F", "FBP") & (F.instr(name, "Circuit") > 0),
                     C.court_number(name).cast("string")))
    kind = (F.when(F.col("jurisdiction") == "FD", F.lit("district"))
            .when(F.col("jurisdiction") == "FB", F.lit("bankruptcy"))
            .when(F.col("jurisdiction") == "FBP", F.lit("appellate_panel"))
            .otherwise(F.lit("appeals")))
    members = (courts.select(circuit.alias("circuit"), kind.alias("kind"),
                             F.col("id").alias("member"))
               .filter(F.col("circuit").isNotNull()))
    static = spark.createDataFrame(
        [("fed", "reviewed_court", c) for c in FEDERAL_CIRCUIT_COURTS]
        + [("fed", "agency", a) for a in FEDERAL_CIRCUIT_AGENCIES],
        "circuit string, kind string, member string")
    both = members.unionByName(static)
    return (both.groupBy("circuit")
            .agg(F.array_sort(F.collect_set(F.when(F.col("kind") == "district", F.col("member"))))
                 .alias("districts"),
                 F.array_sort(F.collect_set(F.when(F.col("kind").isin(
                     "district", "bankruptcy", "appellate_panel", "appeals", "reviewed_court"),
                     F.col("member")))).alias("courts"),
                 F.array_sort(F.collect_set(F.when(F.col("kind") == "agency", F.col("member"))))
                 .alias("agencies")))


def historic_circuit_lookup(courts: DataFrame) -> DataFrame:
    """The pre-1891 circuit number of each court's region (NULL outside the table)."""
    code = C.region_code("full_name")
    return courts.select("id", code.alias("region_code"),
                         C.historic_circuit(code).alias("historic_circuit"))


# Florida's 67 counties by judicial circuit.
FLORIDA_CIRCUIT_COUNTIES = {
    1: ["Escambia", "Okaloosa", "Santa Rosa", "Walton"],
    2: ["Franklin", "Gadsden", "Jefferson", "Leon", "Liberty", "Wakulla"],
    3: ["Columbia", "Dixie", "Hamilton", "Lafayette", "Madison", "Suwannee", "Taylor"],
    4: ["Clay", "Duval", "Nassau"],
    5: ["Citrus", "Hernando", "Lake", "Marion", "Sumter"],
    6: ["Pasco", "Pinellas"],
    7: ["Flagler", "Putnam", "St. Johns", "Volusia"],
    8: ["Alachua", "Baker", "Bradford", "Gilchrist", "Levy", "Union"],
    9: ["Orange", "Osceola"],
    10: ["Hardee", "Highlands", "Polk"],
    11: ["Miami-Dade"],
    12: ["DeSoto", "Manatee", "Sarasota"],
    13: ["Hillsborough"],
    14: ["Bay", "Calhoun", "Gulf", "Holmes", "Jackson", "Washington"],
    15: ["Palm Beach"],
    16: ["Monroe"],
    17: ["Broward"],
    18: ["Brevard", "Seminole"],
    19: ["Indian River", "Martin", "Okeechobee", "St. Lucie"],
    20: ["Charlotte", "Collier", "Glades", "Hendry", "Lee"],
}
# The district court of appeal hearing appeals from each Florida judicial circuit.
FLORIDA_DISTRICT_OF_CIRCUIT = {
    1: 1, 2: 1, 3: 1, 4: 5, 5: 5, 6: 2, 7: 5, 8: 1, 9: 6, 10: 6, 11: 3, 12: 2, 13: 2,
    14: 1, 15: 4, 16: 3, 17: 4, 18: 5, 19: 4, 20: 6,
}
FLORIDA_SUPREME = "florida_supreme_court"


def florida_county_chain(spark) -> DataFrame:
    """The Florida chain as a dimension: county, circuit, district court of appeal and
    supreme court."""
    rows = [(f"{county} County", f"circuit_{circuit}",
             f"district_{FLORIDA_DISTRICT_OF_CIRCUIT[circuit]}", FLORIDA_SUPREME)
            for circuit, counties in FLORIDA_CIRCUIT_COUNTIES.items() for county in counties]
    return spark.createDataFrame(rows, "county string, circuit string, district string, "
                                       "supreme string")


def florida_court_chain(courts: DataFrame) -> DataFrame:
    """Every Florida county with its chain, and the Florida courts whose names mention
    it (a county court carries its county's circuit, appeal district and supreme court).

    County names are read from court names (the one or two capitalised words before
    "County") and equi-joined to the fixed 67-row county dimension.
    """
    chain = florida_county_chain(courts.sparkSession)
    name = F.coalesce(F.col("full_name"), F.col("short_name"))
    fl = courts.filter(C.region_code(name) == "fl")
    word = r"(?:St\. )?[A-Z][A-Za-z-]*"
    one = F.regexp_extract(name, "(" + word + ") County", 1)
    two = F.regexp_extract(name, "(" + word + " " + word + ") County", 1)
    mentions = (fl.select(F.col("id").alias("court_id"),
                          F.explode(F.array(one, two)).alias("county_word"))
                .filter(F.col("county_word") != "")
                .select("court_id", F.concat("county_word", F.lit(" County")).alias("county")))
    matched = chain.join(mentions, "county", "left")
    return (matched.groupBy("county", "circuit", "district", "supreme")
            .agg(F.array_sort(F.collect_set("court_id")).alias("court_ids")))


# ---------------------------------------------------------------------------------
# Court registry
# ---------------------------------------------------------------------------------

def normalize_registry_jurisdiction(registry: DataFrame) -> DataFrame:
    """Jurisdiction codes without periods and in lower case (``F.D.`` becomes ``fd``)."""
    return registry.withColumn("jurisdiction",
                               F.lower(F.replace("jurisdiction", F.lit("."), F.lit(""))))


def registry_dates(registry: DataFrame) -> DataFrame:
    """One row per date range of the registry's nested ``dates`` array.

    Elements that are not JSON objects are left out; start and end become dates, NULL
    when null, absent or not a valid YYYY-MM-DD date.
    """
    from casegrain.functions.values import calendar_date

    exploded = registry.select("id", F.posexplode("dates").alias("position", "element"))
    is_object = F.json_object_keys("element").isNotNull()
    parsed = F.from_json("element", "start string, `end` string")
    return (exploded.filter(is_object)
            .select("id", F.col("position").cast("int").alias("position"),
                    calendar_date(parsed["start"]).alias("start_date"),
                    calendar_date(parsed["end"]).alias("end_date")))


NORMALIZE_REGISTRY_JURISDICTION_SQL = (
    "SELECT id, case_types, citation_string, court_url, dates, examples, "
    "lower(replace(jurisdiction, '.', '')) AS jurisdiction, level, location, locations, "
    "name, name_abbreviation, regex, system, type AS court_type FROM court_registry"
)


def _sql_region_case(expr: str) -> tuple[str, str]:
    norm = f"replace(lower({expr}), ' ', '_')"
    region = "CASE " + " ".join(
        f"WHEN contains({norm}, '{name}') THEN '{name}'" for name, _ in C.REGION_CANDIDATES
    ) + " END"
    first: dict[str, str] = {}
    for name, code in C.REGION_CANDIDATES:
        first.setdefault(code, name)
    as_code = f"regexp_replace(upper({expr}), '[ \\t\\n\\x0B\\f\\r.]', '', 'g')"
    by_code = "CASE " + " ".join(
        f"WHEN {as_code} = '{code}' THEN '{name}'" for code, name in first.items()) + " END"
    code_of = "CASE " + " ".join(
        f"WHEN r = '{name}' THEN '{code}'" for name, code in C.REGION_CANDIDATES) + " END"
    return f"coalesce({region}, {by_code})", code_of


def _court_regions_sql() -> str:
    region, code_of = _sql_region_case("full_name")
    return (
        "WITH c AS (SELECT id, CASE WHEN full_name IN ('nan','','<absent>') THEN NULL "
        "ELSE full_name END AS full_name FROM courts), "
        f"r AS (SELECT id, {region} AS r FROM c) "
        f"SELECT id, r AS region, {code_of} AS code FROM r"
    )


def _court_region_partition_sql() -> str:
    region, code_of = _sql_region_case("coalesce(full_name, short_name)")
    return (
        "WITH c AS (SELECT id, jurisdiction, "
        "CASE WHEN full_name IN ('nan','','<absent>') THEN NULL ELSE full_name END AS full_name, "
        "CASE WHEN short_name IN ('nan','','<absent>') THEN NULL ELSE short_name END "
        "AS short_name FROM courts), "
        f"r AS (SELECT id, jurisdiction, {region} AS r FROM c) "
        "SELECT id, CASE WHEN coalesce(starts_with(jurisdiction, 'F'), false) THEN 'FED' "
        f"ELSE {code_of} END AS region_partition FROM r"
    )


# Reference SQL (DuckDB) of the court placement operators.
COURT_REGIONS_SQL = _court_regions_sql()
COURT_REGION_PARTITION_SQL = _court_region_partition_sql()


REGISTRY_DATES_SQL = """
WITH e AS (
  SELECT id, unnest(dates) AS element, unnest(generate_series(0, len(dates) - 1)) AS position
  FROM court_registry WHERE dates IS NOT NULL AND len(dates) > 0
), o AS (
  SELECT id, position, json_extract_string(element, '$.start') AS s,
         json_extract_string(element, '$.end') AS t
  FROM e WHERE json_valid(element) AND json_type(element) = 'OBJECT'
)
SELECT id, CAST(position AS INTEGER) AS position,
  CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(s, 1, 4) <> '0000'
       THEN CAST(try_strptime(s, '%Y-%m-%d') AS DATE) END AS start_date,
  CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(t, 1, 4) <> '0000'
       THEN CAST(try_strptime(t, '%Y-%m-%d') AS DATE) END AS end_date
FROM o
"""
