"""Conversations as marked-up training text that parses back to exactly the same turns.

A turn is ``<|im_start|>role``, a line feed, its text and ``<|im_end|>``, then a line feed. A
turn whose rendering does not parse back to its source is escaped: every ``<|`` in it gets a
backslash between the two signs, and ones that already have backslashes get one more, so
removing one from each restores the text. Everything is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Whatever a tokenizer could take for a control token.
CONTROL = r"<\|[A-Za-z0-9_]+\|>"


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n")),
                     F.lit("<"), F.lit("\\l"))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("\\l"), F.lit("<")), F.lit("\\n"), F.lit("\n")),
                     F.lit("\\s"), F.lit("\\"))


def parse_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation: an array of structs ``role``, ``text``.

    Control strings alternate between starts and ends, so every second part between them is
    a turn. NULL if they don't pair up.
    """
    parts = F.split(formatted, CONTROL, -1)
    bodies = F.filter(parts, lambda part, k: k % 2 == 1)
    turns = F.transform(bodies, lambda body: F.struct(
        _unescape_role(F.substring_index(body, "\n", 1)).alias("role"),
        _unescape(F.substring(body, F.instr(body, "\n") + 1, F.length(body))).alias("text")))
    return F.when(F.size(parts) % 2 == 1, turns)


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id`` and ``segments``.

    Segments are structs of ``text`` and ``loss``, in order; joined they are the training
    text, and ``loss`` marks the assistant's own words. Turns are ordered by number, then role
    and text, so ties and repeated rows have a fixed order and all stay. NULL roles and texts
    count as empty, rows with a NULL id form one conversation, and an empty table gives none.
    """
    rows = turns.select(F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    head = F.concat(F.lit(START), _escape_role(F.col("role")), F.lit("\n"))
    source = F.array(F.struct("role", "text"))

    def agrees(body: Column) -> Column:
        return F.coalesce(parse_turns(F.concat(head, body, F.lit(END + "\n"))) == source, F.lit(False))

    rows = rows.withColumn("body", F.when(agrees(F.col("text")), F.col("text")).otherwise(_escape(F.col("text"))))
    rows = rows.withColumn("body", F.when(agrees(F.col("body")), F.col("body")).otherwise(
        F.raise_error(F.lit("a turn does not parse back to its source"))))
    pieces = F.struct("turn", "role", "text", head.alias("head"), "body")
    ordered = F.sort_array(F.collect_list(pieces))
    return rows.groupBy("conv_id").agg(ordered.alias("turns")).select(
        "conv_id", F.flatten(F.transform("turns", lambda t: F.array(
            F.struct(t["head"].alias("text"), F.lit(False).alias("loss")),
            F.struct(t["body"].alias("text"), (t["role"] == "assistant").alias("loss")),
            F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("loss"))))).alias("segments"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the formatted conversations say, parsed back from their text, with SHA-256 digests."""
    joined = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    masked = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: _unescape(s["text"]))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (formatted.select("conv_id", joined.alias("formatted"), F.array_join(masked, "").alias("loss"))
            .select("*", parse_turns(F.col("formatted")).alias("turns"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2(F.col("loss"), 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
