"""The index of patterns against testing every pattern."""

from __future__ import annotations

import os
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from casegrain.functions.patterns import PatternIndex, required_threes
from casegrain.plans import jobs

# Made-up pieces of patterns that join, repeat, group, escape and replace letters.
PIECES = ["sky", "Kis", "ski ", "I", "s", "(", ")", "(?:", "|", "?", "*", "+", "{0,2}", "{1}", "[sk]", "[^]s]", "[]k]",
          r"\.", r"\b", r"\x73", r"\)", ".", "^", "$", "(?!", "(?x)", " ", "\n", "#", "\\"]
LETTERS = "skiySKI .)]\nſİı\u212ax73"


def _every(pairs, text):
    found = set()
    for rid, pattern in pairs:
        try:
            found |= {rid} if re.search(pattern, text, re.IGNORECASE) else set()
        except re.error:
            pass
    return found


@settings(max_examples=3000, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=7).map("".join), max_size=4), st.text(LETTERS, max_size=12))
def test_index_finds_what_every_pattern_finds(patterns, text):
    pairs = [(str(n), pattern) for n, pattern in enumerate(patterns)]
    assert PatternIndex(pairs).matches(text) == _every(pairs, text)


def test_required_letters():
    assert required_threes("(Old )?Court,? No") == {"cou", "our", "urt", " no"}
    assert required_threes("Court|Panel") == required_threes(r"\x41bcd") == set()


def test_few_registry_patterns_are_tested(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    pairs = [(r.id, p) for r in jobs.scan_court_registry(spark, folder).collect() for p in r.regex or () if p]
    courts = [r.court for r in jobs.scan_scraped_cases(spark, folder).select("court").distinct().collect() if r.court]
    index = PatternIndex(pairs)
    assert courts and all(index.matches(court) == _every(pairs, court) for court in courts)
    assert sum(len(index.likely(court)) for court in courts) < len(courts) * len(pairs) / 8
