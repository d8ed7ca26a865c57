"""Bounded samples of documents, chosen by a hash of their id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_by_hash(rows: DataFrame, id_col: str, most: int) -> DataFrame:
    """At most ``most`` rows, the same ones every time for the same ids."""
    return rows.where(F.col(id_col).isNotNull()).orderBy(F.xxhash64(id_col), id_col).limit(most)


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Documents (``doc_id`` first) with their labels, at most ``most`` labelled ids.

    The chosen labels are few enough to be broadcast, so the documents are only scanned.
    """
    chosen = first_by_hash(labels.dropDuplicates(["doc_id"]), "doc_id", most)
    return docs.join(F.broadcast(chosen), "doc_id")
