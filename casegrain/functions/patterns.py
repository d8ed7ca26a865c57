"""An index over many regular expressions, by letters that their matches must contain.

Each pattern is filed under the three letters that fewest other patterns need. A text is then
tested only against the patterns whose letters it contains, and those that need none.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

_BREAK = "\0"
# Letters that a pattern matches, ignoring case, in place of a plain one.
_FOLDED = str.maketrans({"ſ": "s", "İ": "i", "ı": "i", "\u212a": "k"})
_UNREADABLE = re.compile(r"\\[xuUN]|\(\?[a-zA-Z]*x")
_GROUP = re.compile(r"\([^()]*\)")


def _threes(text: str) -> set[str]:
    return {text[n:n + 3] for n in range(len(text) - 2)}


def required_threes(pattern: str) -> set[str]:
    """Runs of three letters or spaces, in lower case, that every match contains.

    Only what stands outside groups, classes and repetitions counts; a pattern with
    alternatives at its top needs nothing.
    """
    if _UNREADABLE.search(pattern):
        return set()
    rest = re.sub(r"\\.", _BREAK, pattern, flags=re.DOTALL)
    rest = re.sub(r"\[\^?\]?[^\]]*\]", _BREAK, rest)
    while _GROUP.search(rest):
        rest = _GROUP.sub(_BREAK, rest)
    if "|" in rest:
        return set()
    rest = re.sub(r".[?*{]", _BREAK, rest, flags=re.DOTALL)
    return {three for run in re.findall("[A-Za-z ]+", rest) for three in _threes(run.lower())}


class PatternIndex:
    """Finds the ids whose patterns match somewhere in a text, ignoring case. Patterns that are
    not valid never match."""

    def __init__(self, pairs: list[tuple[str, str]]):
        needs = [(rid, pattern, required_threes(pattern)) for rid, pattern in pairs]
        shared = Counter(three for *_, threes in needs for three in threes)
        self._filed = defaultdict(list)
        for rid, pattern, threes in needs:
            try:
                compiled = re.compile(pattern, re.IGNORECASE)
            except re.error:
                continue
            self._filed[min(threes, key=lambda t: (shared[t], t), default="")].append((rid, compiled))

    def likely(self, text: str) -> list[tuple[str, re.Pattern]]:
        held = _threes(text.translate(_FOLDED).lower())
        return [pair for three in ("", *held) for pair in self._filed.get(three, ())]

    def matches(self, text: str) -> set[str]:
        return {rid for rid, compiled in self.likely(text) if compiled.search(text)}
