"""Native text expressions for opinion texts: markup to text, whitespace, tokens,
lemmas, sentences and passages.

All of them are built-in Spark SQL expressions (regular expressions, arrays and
higher-order functions), so they run inside whole-stage code generation with no
Python in the path.
"""

from __future__ import annotations

import html.entities

from pyspark.sql import Column
from pyspark.sql import functions as F

from casegrain.functions.values import WS, bind, col_of, string_array

# ---------------------------------------------------------------------------------
# Markup to text
# ---------------------------------------------------------------------------------

# Comments, XML declarations and processing instructions, and script and style
# elements with their content; whichever starts first wins, and an unterminated one
# runs to the end of the text.
_DROPPED_MARKUP = (
    r"(?is)<!--.*?(?:-->|\z)"
    r"|<\?.*?(?:\?>|\z)"
    r"|<(script|style)\b[^>]*(?:>.*?(?:</\1\s*>|\z)|\z)"
)
# Any other tag: from < followed by a letter, / or ! to the next >.
_TAG = r"<[A-Za-z/!][^>]*>"

_ENTITY = r"&(?:#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);"
_SPLIT_AROUND_ENTITIES = r"(?=" + _ENTITY + r")|(?<=;)"


def _named_entities() -> tuple[list[str], list[str]]:
    """Every named character reference of HTML (the standard library's table), keyed
    by its full ``&name;`` spelling."""
    names, values = [], []
    for name, value in sorted(html.entities.html5.items()):
        if name.endswith(";"):
            names.append("&" + name)
            values.append(value)
    return names, values


_ENTITY_NAMES, _ENTITY_VALUES = _named_entities()


def _code_point_text(cp: Column) -> Column:
    """The character of a Unicode code point, U+FFFD when it is not a valid scalar."""
    valid = (cp > 0) & (cp <= 0x10FFFF) & ~((cp >= 0xD800) & (cp <= 0xDFFF))
    safe = F.when(valid, cp).otherwise(F.lit(0xFFFD))
    return F.decode(F.unhex(F.lpad(F.hex(safe), 8, "0")), "UTF-32")


def decode_entities(c: str | Column) -> Column:
    """Decode named and numeric character references once (``&amp;lt;`` gives ``&lt;``)."""
    c = col_of(c)
    names = string_array(_ENTITY_NAMES)
    values = string_array(_ENTITY_VALUES)

    def piece(p: Column) -> Column:
        dec = F.regexp_extract(p, r"^&#0*([0-9]+);$", 1)
        hexa = F.regexp_extract(p, r"^&#[xX]0*([0-9a-fA-F]+);$", 1)
        dec_cp = F.when(F.length(dec) > 7, F.lit(-1)).otherwise(dec.try_cast("bigint"))
        hex_cp = F.when(F.length(hexa) > 6, F.lit(-1)).otherwise(F.conv(hexa, 16, 10)
                                                                   .try_cast("bigint"))
        named_at = F.array_position(names, p)
        decoded = (F.when(F.length(dec) > 0, _code_point_text(dec_cp))
                   .when(F.length(hexa) > 0, _code_point_text(hex_cp))
                   .when(named_at > 0, F.try_element_at(values, named_at.cast("int")))
                   .otherwise(p))
        return F.when(p.startswith("&") & p.endswith(";"), decoded).otherwise(p)

    pieces = F.split(c, _SPLIT_AROUND_ENTITIES)
    decoded = F.array_join(F.transform(pieces, piece), "")
    return F.when(F.instr(c, "&") > 0, decoded).otherwise(c)


def collapse_whitespace(c: str | Column) -> Column:
    """Replace each whitespace run with one space, keeping the ends and NULLs."""
    return F.regexp_replace(col_of(c), WS + "+", " ")


def trim_whitespace(c: str | Column) -> Column:
    return F.regexp_replace(col_of(c), "^" + WS + "+|" + WS + "+$", "")


def markup_to_text(c: str | Column) -> Column:
    """Readable text of an HTML or XML value: unescape ``\\/``, drop comments,
    declarations, scripts and styles, turn other tags into spaces, decode entities
    once, collapse whitespace and trim the ends."""
    c = F.replace(col_of(c), F.lit("\\/"), F.lit("/"))
    c = F.regexp_replace(c, _DROPPED_MARKUP, "")
    c = F.regexp_replace(c, _TAG, " ")
    # Bound, so that the steps above run once though the next one names their result repeatedly.
    return F.trim(collapse_whitespace(bind(c, decode_entities)))


# ---------------------------------------------------------------------------------
# Tokens and lemmas
# ---------------------------------------------------------------------------------

# A token is a maximal run of letters and digits of any script, or any other single
# character that is not whitespace.
TOKEN = r"[\p{L}\p{N}]+|[^ \t\n\x0B\f\r\p{L}\p{N}]"
# One character of ASCII punctuation: !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
ASCII_PUNCTUATION = r"^[!-/:-@\[-`{-~]$"
# The tokens that don't match it.
_KEPT_TOKEN = TOKEN[:-1] + r"!-/:-@\[-`{-~]"

# The procedural vocabulary: opinions that lean on these words early are orders,
# not reasoned decisions.
PROCEDURAL_LEMMAS = [
    "affirm", "amicus", "appeal", "application", "certiorari", "concur", "consolidate",
    "curiae", "curiam", "deny", "disbar", "discharge", "dismiss", "dissent", "grant",
    "motion", "pauperis", "pawperis", "resign", "reverse", "solicitor", "suspend",
]

_VOWELS = set("aeiou")


def procedural_forms() -> dict[str, str]:
    """Inflected form -> base lemma, generated by the inflection rules: the base; the
    base plus s, es, ed, d or ing; the base without a final e plus ing; the base with
    its final consonant doubled plus ed or ing; and denies, denied, denying."""
    forms: dict[str, str] = {}
    for base in PROCEDURAL_LEMMAS:
        candidates = [base] + [base + s for s in ("s", "es", "ed", "d", "ing")]
        if base.endswith("e"):
            candidates.append(base[:-1] + "ing")
        if base[-1] not in _VOWELS:
            candidates += [base + base[-1] + "ed", base + base[-1] + "ing"]
        if base == "deny":
            candidates += ["denies", "denied", "denying"]
        for form in candidates:
            forms.setdefault(form, base)
    return forms


_FORMS = procedural_forms()
_FORM_KEYS = sorted(_FORMS)
_FORM_VALUES = [_FORMS[k] for k in _FORM_KEYS]


def tokens(c: str | Column) -> Column:
    """Tokens in text order, case and punctuation kept; NULL for a NULL text."""
    return F.regexp_extract_all(col_of(c), F.lit(TOKEN), 0)


def _lemma(t: Column) -> Column:
    keys = string_array(_FORM_KEYS)
    values = string_array(_FORM_VALUES)
    low = F.lower(t)
    # Few words are in the vocabulary; the others are ruled out by one look into a hash set.
    return F.when(low.isin(_FORM_KEYS), F.try_element_at(values, F.array_position(keys, low).cast("int"))).otherwise(low)


def _kept_tokens(toks: Column) -> Column:
    return F.filter(toks, lambda t: ~t.rlike(ASCII_PUNCTUATION))


def lemmas_of_tokens(toks: Column) -> Column:
    """Lower-case lemmas: single ASCII punctuation dropped, procedural inflections
    mapped to their base, every other token just lower-cased."""
    return F.transform(_kept_tokens(toks), _lemma)


def lemmas(c: str | Column) -> Column:
    return lemmas_of_tokens(tokens(c))


def first_lemmas(c: str | Column, n: int = 50, window: int = 600) -> Column:
    """The first ``n`` lemmas of a text.

    Tokens are taken from the first ``window`` characters; when that part already
    yields more than ``n`` kept tokens, the first ``n`` are complete and identical to
    those of the whole text, because no token before the (n+1)-th crosses the cut.
    Otherwise the whole text is used, so the result is always exact. The lemma lookup,
    which maps one token to one lemma, runs only on those ``n`` tokens.
    """
    def kept(t: Column) -> Column:
        return F.regexp_extract_all(t, F.lit(_KEPT_TOKEN), 0)

    def pick(t: Column) -> Column:
        return bind(kept(F.substring(t, 1, window)), lambda head: F.transform(
            F.when((F.length(t) <= window) | (F.size(head) > n), F.slice(head, 1, n))
            .otherwise(F.slice(kept(t), 1, n)), _lemma))

    return bind(col_of(c), pick)


def procedural_count(lem: Column) -> Column:
    return F.size(F.filter(lem, lambda x: x.isin(PROCEDURAL_LEMMAS)))


# ---------------------------------------------------------------------------------
# Sentences and passages
# ---------------------------------------------------------------------------------

# Abbreviations whose period does not end a sentence (a single letter also counts).
SENTENCE_ABBREVIATIONS = [
    "v", "vs", "No", "Nos", "So", "Fla", "J", "JJ", "U.S", "U.S.C", "Co", "Inc", "Corp",
    "Ct", "Cir", "App", "Supp", "Stat", "Ann", "Id", "id", "Mr", "Mrs", "Dr", "St", "Art",
    "Const", "cf", "e.g", "i.e", "et", "al",
]

_ABBR = "|".join(a.replace(".", r"\.") for a in
                 sorted(SENTENCE_ABBREVIATIONS, key=len, reverse=True))
_CLOSERS = "[\"'”’)\\]]"
_OPENERS = "[\\p{Lu}\"'“‘]"
# Only at a period does the pattern look back for an abbreviation, since that takes far longer
# than to see whether there is a period.
_BOUNDARY = (
    r"([!?]|\.(?<!(?:^|[^\p{L}\p{N}])(?:\p{L}|" + _ABBR + r")\.))"
    + "(" + _CLOSERS + "*)" + WS + "+(?=" + _OPENERS + ")"
)
_MARK = "\u0001"


def sentences(c: str | Column) -> Column:
    """Sentences of a text in order, each trimmed, empty ones dropped.

    A sentence ends after ., ! or ? (and any closing quotes or brackets right after it)
    followed by whitespace and an upper-case letter or an opening quote, except after
    the period of an abbreviation.
    """
    marked = F.regexp_replace(col_of(c), _BOUNDARY, "$1$2" + _MARK)
    parts = F.transform(F.split(marked, _MARK), trim_whitespace)
    return F.filter(parts, lambda s: F.length(s) > 0)


def first_sentences(c: str | Column, n: int, window: int = 1000) -> Column:
    """The first ``n`` sentences of a text, the same as those of :func:`sentences`.

    Whether a sentence ends at a place depends on the characters next to it alone. So when the
    first ``window`` characters hold more than ``n`` sentences, these ``n`` are complete.
    """
    def pick(t: Column) -> Column:
        return bind(sentences(F.substring(t, 1, window)), lambda head: F.slice(
            F.when((F.length(t) <= window) | (F.size(head) > n), head).otherwise(sentences(t)), 1, n))

    return bind(col_of(c), pick)


def blocks(sents: Column, size: int = 3) -> Column:
    """Consecutive, non-overlapping blocks of ``size`` sentences joined by a space; the
    last block may be shorter. An empty sentence list gives an empty list."""
    def cut(ss: Column) -> Column:
        n = F.size(ss)
        count = F.floor((n + (size - 1)) / size).cast("int")
        idx = F.sequence(F.lit(0), count - 1)
        joined = F.transform(idx, lambda i: F.array_join(F.slice(ss, i * size + 1, size), " "))
        return F.when(n > 0, joined).otherwise(F.array().cast("array<string>"))

    return bind(sents, cut)
