"""Column predicates and cleaners for the raw exports' text values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts the export writes for a missing value; matched exactly, with no trimming.
MISSING_TEXTS = ["nan", "", "<absent>"]

# The whitespace characters of the corpus: space, tab, line feed, vertical tab, form
# feed and carriage return. A no-break space is deliberately not among them.
WS = r"[ \t\n\x0B\f\r]"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


_SEP = "\u0001"


def string_array(values: list[str]) -> Column:
    """A constant array of strings as one literal (a split of a joined text), so large
    lookup lists stay a single node of the plan instead of one node per element."""
    if any(_SEP in v for v in values):
        raise ValueError("values must not contain U+0001")
    if not values:
        return F.array().cast("array<string>")
    return F.split(F.lit(_SEP.join(values)), _SEP, -1)


def string_map(mapping: dict) -> Column:
    """A constant string-keyed map built from two single-literal arrays."""
    keys = list(mapping)
    values = [str(mapping[k]) for k in keys]
    return F.map_from_arrays(string_array(keys), string_array(values))


def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``, so an expensive value used
    several times is not recomputed (the optimizer may copy plain expressions)."""
    return F.try_element_at(F.transform(F.array(value), body), F.lit(1))


def keep_where(df, column: str, predicate) -> "DataFrame":
    """Rows whose ``column`` value satisfies ``predicate``, with the value computed once.

    A plain ``filter`` above an expensive projection is pushed below it with the
    projection's expression copied into the condition; exploding a one-element array
    filtered by the predicate keeps the value and the test in one evaluation.
    """
    kept = F.explode(F.filter(F.array(F.col(column)), lambda v: v.isNotNull() & predicate(v)))
    return df.select(*[kept.alias(c) if c == column else F.col(c) for c in df.columns])


def is_missing(c: str | Column) -> Column:
    """True when the value is NULL or one of the missing-value texts."""
    c = col_of(c)
    return c.isNull() | c.isin(MISSING_TEXTS)


def null_if_missing(c: str | Column) -> Column:
    """The value itself, or NULL when it is missing."""
    c = col_of(c)
    return F.when(~c.isin(MISSING_TEXTS), c)


def is_calendar_date(c: str | Column) -> Column:
    """True for a real calendar date written exactly YYYY-MM-DD (year 1 or later)."""
    c = col_of(c)
    shaped = F.coalesce(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.lit(False))
    parsed = F.try_to_date(c, "yyyy-MM-dd")
    return shaped & (F.substring(c, 1, 4) != "0000") & parsed.isNotNull()


def calendar_date(c: str | Column) -> Column:
    """The date of a YYYY-MM-DD text, NULL unless it is a real calendar date."""
    c = col_of(c)
    return F.when(is_calendar_date(c), F.try_to_date(c, "yyyy-MM-dd"))


def is_int32_text(c: str | Column) -> Column:
    """True for an optional minus sign and digits whose value fits a 32-bit integer."""
    c = col_of(c)
    shaped = F.coalesce(c.rlike(r"^-?[0-9]+\z"), F.lit(False))
    return shaped & c.try_cast("int").isNotNull()


def is_digits(c: str | Column) -> Column:
    c = col_of(c)
    return F.coalesce(c.rlike(r"^[0-9]+\z"), F.lit(False))
