"""Text expressions against plain-Python versions of the same rules, on rows made up
for the test (including odd ones: entities, scripts, unclosed tags, curly quotes)."""

from __future__ import annotations

import html
import re

import pytest
from pyspark.sql import functions as F

from casegrain.functions import text as T
from casegrain.operators import texts as TX

WS = "[ \t\n\x0b\f\r]"


def py_markup(s: str) -> str:
    s = s.replace("\\/", "/")
    s = re.sub(r"(?is)<!--.*?(?:-->|\Z)|<\?.*?(?:\?>|\Z)|<(script|style)\b[^>]*(?:>.*?(?:</\1\s*>|\Z)|\Z)", "", s)
    s = re.sub(r"<[A-Za-z/!][^>]*>", " ", s)

    def entity(m):
        text = m.group(0)
        if text.startswith("&#x") or text.startswith("&#X"):
            return chr(int(text[3:-1], 16))
        if text.startswith("&#"):
            return chr(int(text[2:-1]))
        return html.entities.html5.get(text[1:], text)

    s = re.sub(r"&(?:#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);", entity, s)
    return re.sub(WS + "+", " ", s).strip(" ")


MARKUP = [
    "<p>Held: the <b>motion</b> is denied.</p>",
    "<html><head><style>p {color: red}</style><script>var x = '</p>';</script></head>"
    "<body><p>Smith &amp; Jones &quot;quoted&quot; &sect; 12 &copy; &middot; &#233; &#x1F600;</p></body></html>",
    "<?xml version=\"1.0\"?><opinion><p>Text<\\/p> after escaped slash</opinion>",
    "<!-- a comment <p>hidden</p> --><div>shown</div><!-- unterminated",
    "plain < not a tag and <p unclosed",
    "&amp;lt; decoded once, &unknown; kept, &nbsp;no-break",
    "<SCRIPT type='x'>gone</SCRIPT>kept<style>never closed",
    "Tabs\tand\r\nCRLF   and  doubled",
]


@pytest.mark.parametrize("markup", MARKUP)
def test_markup_to_text_matches_python(spark, markup):
    df = spark.createDataFrame([(markup,)], "m string")
    got = df.select(T.markup_to_text("m")).first()[0]
    assert got == py_markup(markup)


def test_collapse_whitespace_keeps_ends_and_null(spark):
    df = spark.createDataFrame([(" a \t\n b ",), (None,), ("",), ("x  y",)], "t string")
    got = [r[0] for r in df.select(T.collapse_whitespace("t")).collect()]
    assert got == [" a b ", None, "", "x  y"]
    twice = df.select(T.collapse_whitespace(T.collapse_whitespace("t"))).collect()
    assert [r[0] for r in twice] == got


def test_extract_opinion_text_priority(spark):
    rows = [
        ("1", " Plain <b>kept</b>  text", "<p>html</p>", None, None, None, "c1"),
        ("2", None, None, "<p>anon</p>", "<p>xml</p>", "<p>cites</p>", "c2"),
        ("3", None, None, None, "<p>xml</p>", "<p>cites</p>", "c3"),
        ("4", None, "<script>only</script>", None, None, None, "c4"),
        ("5", None, None, None, None, None, "c5"),
    ]
    df = spark.createDataFrame(rows, "id string, plain_text string, html string, "
                                     "html_anon_2020 string, xml_harvard string, "
                                     "html_with_citations string, cluster_id string")
    got = {r.id: r.plain_text for r in TX.extract_opinion_text(df).collect()}
    assert got == {"1": " Plain <b>kept</b> text", "2": "anon", "3": "cites", "4": "", "5": None}


def test_tokens_and_lemmas(spark):
    text = "The Motion was DENIED; appellants appealed, § 12 “quoted” affirming."
    df = spark.createDataFrame([(text,)], "t string")
    toks, lems = df.select(T.tokens("t"), T.lemmas("t")).first()
    assert toks == ["The", "Motion", "was", "DENIED", ";", "appellants", "appealed", ",",
                    "§", "12", "“", "quoted", "”", "affirming", "."]
    assert lems == ["the", "motion", "was", "deny", "appellants", "appeal", "§", "12", "“",
                    "quoted", "”", "affirm"]


def test_procedural_forms_follow_the_rules():
    forms = T.procedural_forms()
    for form, base in [("grants", "grant"), ("dismisses", "dismiss"), ("reversed", "reverse"),
                       ("concurred", "concur"), ("consolidating", "consolidate"),
                       ("denies", "deny"), ("denied", "deny"), ("denying", "deny"),
                       ("appealing", "appeal"), ("pawperis", "pawperis")]:
        assert forms[form] == base


def test_first_lemmas_equals_whole_text_prefix(spark):
    long_text = " ".join(f"word{i}, motion" for i in range(400))
    short_text = "Affirmed."
    df = spark.createDataFrame([(long_text,), (short_text,)], "t string")
    for first, whole in df.select(T.first_lemmas("t", 50), F.slice(T.lemmas("t"), 1, 50)).collect():
        assert first == whole


SENTENCE_CASES = [
    ("The court in Smith v. Jones, 123 So. 2d 456 (Fla. 1960), held so. We agree! "
     "Is it \"final?\" \"Yes,\" said J. Doe. See U.S. Const. Art. I. Next one. "
     "Then Id. at 5. End.",
     ["The court in Smith v. Jones, 123 So. 2d 456 (Fla. 1960), held so.", "We agree!",
      "Is it \"final?\"", "\"Yes,\" said J. Doe.", "See U.S. Const. Art. I. Next one.",
      "Then Id. at 5.", "End."]),
    ("", []),
    ("one sentence without end", ["one sentence without end"]),
    (" Leading space. Then (parenthetical.) More", ["Leading space.", "Then (parenthetical.)",
                                                     "More"]),
]


@pytest.mark.parametrize("text,expected", SENTENCE_CASES)
def test_sentences(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(T.sentences("t")).first()[0]
    assert got == expected
    assert " ".join(got) == text.strip(" ")


def test_passages_blocks_of_three(spark):
    def corpus(texts):
        return spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)],
                                     "opinion_id string, plain_text string")

    texts = ["A one. B two. C three. D four.", "", "Only one.", "A one. B two. C three."]
    got = {}
    for r in TX.opinion_passages(corpus(texts)).collect():
        got.setdefault(r.opinion_id, []).append((r.position, r.text))
    assert sorted(got["0"]) == [(0, "A one. B two. C three."), (1, "D four.")]
    assert "1" not in got
    assert got["2"] == [(0, "Only one.")]
    ids = {r.opinion_id: r.text_id for r in TX.opinion_passages(corpus(texts)).collect()
           if r.position == 0}
    assert ids["0"] == ids["3"]


def test_first_sentences_are_those_of_the_whole_text(spark):
    text = 'See Smith v. Jones, No. 5. "It stands." The court agrees!  Nothing in St. Paul changed? Then it ends. So be it'
    df = spark.createDataFrame([(text,), ("One only",), ("",), (None,)], "t string")
    for window in (1, 12, 27, 28, 40, 60, 200):
        for n in (1, 2, 3):
            both = df.select(T.first_sentences("t", n, window).alias("found"), F.slice(T.sentences("t"), 1, n).alias("whole"))
            assert all(row.found == row.whole for row in both.collect()), (window, n)


def test_procedural_words_are_looked_up_by_hash(spark):
    """Comparing each word with the whole vocabulary took most of the triviality filter's time."""
    text = " ".join([*T.procedural_forms(), "Other", "WORDS"])
    found = spark.createDataFrame([(text,)], "t string").select(T.lemmas("t").alias("lemmas")).select(
        "lemmas", T.procedural_count(F.col("lemmas")).alias("n"))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("INSET") >= 2
    assert found.first() == ([*T.procedural_forms().values(), "other", "words"], len(T.procedural_forms()))
