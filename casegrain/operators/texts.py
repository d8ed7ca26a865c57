"""Opinion-text operators: choose and extract text, tokenize, lemmatize, split into
sentences and cut into the three-sentence passages that are embedded.

Every step is a row-local projection (no shuffle); sentences and passages are built
inside each row's array and exploded, so a long opinion never needs a group-by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casegrain.functions import text as T

# Markup columns in the order they are tried when an opinion has no plain text.
MARKUP_PRIORITY = ["html", "html_anon_2020", "html_with_citations", "xml_harvard"]
PASSAGE_SENTENCES = 3


def extract_opinion_text(opinions: DataFrame, markup_columns: list[str] | None = None,
                         carry: tuple[str, ...] = ()) -> DataFrame:
    """``id, plain_text, cluster_id`` and the columns ``carry`` from cleaned opinions.

    Plain text is taken verbatim when present; else the first non-NULL markup column is
    converted, even when it yields no text. Then whitespace runs become one space, with
    no trimming. Only the chosen source is ever parsed.
    """
    markup_columns = markup_columns or MARKUP_PRIORITY
    chosen = F.when(F.col("plain_text").isNotNull(), F.col("plain_text"))
    for c in markup_columns:
        chosen = chosen.when(F.col(c).isNotNull(), T.markup_to_text(c))
    return opinions.select("id", T.collapse_whitespace(chosen).alias("plain_text"), "cluster_id", *carry)


def markup_sources(opinions: DataFrame) -> DataFrame:
    """One row per opinion and non-NULL markup column, with that column's text."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("source"), F.col(c).alias("markup")) for c in MARKUP_PRIORITY
    ]))
    return (opinions.select("id", stacked.alias("s"))
            .filter(F.col("s.markup").isNotNull())
            .select("id", F.col("s.source").alias("source"),
                    T.markup_to_text("s.markup").alias("text")))


def collapse_whitespace(opinions: DataFrame) -> DataFrame:
    return opinions.select("id", T.collapse_whitespace("plain_text").alias("plain_text"))


def tokenize_opinions(texts: DataFrame) -> DataFrame:
    """Tokens of each non-NULL extracted text, case and punctuation kept."""
    return (texts.filter(F.col("plain_text").isNotNull())
            .select("id", T.tokens("plain_text").alias("tokens")))


def lemmatize_opinions(tokenized: DataFrame) -> DataFrame:
    return tokenized.select("id", T.lemmas_of_tokens(F.col("tokens")).alias("lemmas"))


def split_sentences(corpus: DataFrame) -> DataFrame:
    """One row per sentence of each corpus opinion, with its 0-based position."""
    return (corpus.select("opinion_id", F.posexplode(T.sentences("plain_text"))
                          .alias("position", "sentence"))
            .withColumn("position", F.col("position").cast("int")))


def opinion_passages(corpus: DataFrame, block: int = PASSAGE_SENTENCES,
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """Consecutive blocks of ``block`` sentences, with ``text_id`` the MD5 of the text."""
    parts = T.blocks(T.sentences("plain_text"), block)
    return (corpus.select("opinion_id", *carry, F.posexplode(parts).alias("position", "text"))
            .select("opinion_id", F.col("position").cast("int").alias("position"), "text",
                    F.md5(F.col("text")).alias("text_id"), *carry))


def shared_passages(passages: DataFrame) -> DataFrame:
    """Passage hashes that occur in two or more distinct opinions.

    Pairs are first made distinct per (text_id, opinion_id), so the collected lists hold
    each opinion once.
    """
    pairs = passages.select("text_id", "opinion_id").distinct()
    return (pairs.groupBy("text_id")
            .agg(F.array_sort(F.collect_list("opinion_id")).alias("opinion_ids"),
                 F.count("*").alias("opinions"))
            .filter(F.col("opinions") >= 2))


def scraped_case_text(pages: DataFrame) -> DataFrame:
    """Scraped case pages as plain text records; identical rows count once."""
    return (pages.dropDuplicates()
            .select("url", "title", "court", "date", "citation",
                    T.markup_to_text("document").alias("text")))


def lead_sentences(text: str = "plain_text", n: int = 2) -> F.Column:
    """The first ``n`` sentences of a text: the offline summary when no summary model
    is configured."""
    return F.array_join(T.first_sentences(text, n), " ")
