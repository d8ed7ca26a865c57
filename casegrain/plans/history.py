"""The history of opinions over several deliveries: every version with the time it was valid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from casegrain.operators import clean as K
from casegrain.operators import texts as TX
from casegrain.session import fresh_work_dir, saved_table

HISTORY = ("opinion_id", "version", "valid_from", "valid_to", "cluster_id", "plain_text")


def written_time(c: str) -> Column:
    """The time of ``2016-09-08 20:38:41.13+00``, with or without a fraction, NULL for anything else."""
    shape = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?[+-][0-9]{2}\z"
    return F.when(F.col(c).rlike(shape), F.concat(F.col(c), F.lit(":00")).try_cast("timestamp"))


def _states(deliveries: tuple[DataFrame, ...]) -> DataFrame:
    """One state for each opinion and time, with a digest of its text.

    Among rows of one time the latest delivery counts, then the greater text, then the greater
    decision. Repeated rows meet before the shuffle.
    """
    rows = None
    for number, delivery in enumerate(deliveries):
        texts = TX.extract_opinion_text(K.clean_opinions(delivery, ("date_modified",)), carry=("date_modified",))
        part = texts.select(F.col("id").alias("opinion_id"), written_time("date_modified").alias("valid_from"),
                            F.struct(F.lit(number).alias("delivery"), "plain_text", "cluster_id").alias("state"))
        rows = part if rows is None else rows.union(part)
    return (rows.groupBy("opinion_id", "valid_from").agg(F.max("state").alias("state"))
            .select("opinion_id", "valid_from", "state.cluster_id", "state.plain_text",
                    F.sha2("state.plain_text", 256).alias("digest")))


def opinion_history(*deliveries: DataFrame, out: str | None = None) -> DataFrame:
    """Write every version of every opinion to ``out``, by default a new folder in the work
    folder, and return what was written.

    ``deliveries`` are raw opinions, the oldest first. A version lasts while the text and the
    decision stay the same; ``valid_from`` is NULL where its time is missing, which counts as the
    oldest, and ``valid_to`` is NULL for the last version. ``plain_text`` is NULL while a text is
    withdrawn. Versions are told apart by digests, so no task sorts the texts of an opinion with
    very many of them.
    """
    states = saved_table(_states(deliveries), "opinion-states")
    by_time = Window.partitionBy("opinion_id").orderBy("valid_from")
    state = F.struct("cluster_id", "digest")
    before = F.lag(state).over(by_time)
    versions = (states.select("opinion_id", "valid_from", state.alias("state"), before.alias("before"))
                .where(F.col("before").isNull() | ~F.col("state").eqNullSafe(F.col("before")))
                .select("opinion_id", "valid_from", F.row_number().over(by_time).alias("version"),
                        F.lead("valid_from").over(by_time).alias("valid_to")))
    # A missing time takes part in the join as a value of its own.
    key = F.coalesce(F.unix_micros("valid_from"), F.lit(-2**63))
    history = (states.withColumn("at", key).join(versions.withColumn("at", key).drop("valid_from"), ["opinion_id", "at"])
               .select(*HISTORY))
    out = out or fresh_work_dir(states.sparkSession, "opinion-history")
    history.write.parquet(out)
    return states.sparkSession.read.schema(history.schema).parquet(out)


def opinions_at(history: DataFrame, time) -> DataFrame:
    """``opinion_id``, ``cluster_id`` and ``plain_text`` of the opinions as they stood at ``time``."""
    at = F.lit(time).cast("timestamp")
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return history.where(begun & (F.col("valid_to").isNull() | (at < F.col("valid_to")))).select(
        "opinion_id", "cluster_id", "plain_text")
