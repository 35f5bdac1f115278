"""Which kinds of events follow each other within a group.

Comparing events pairwise grows with the square of a burst. Instead each
group's time is cut into slots as long as the period of interest, and per slot
only the first and last time of each kind is kept: what follows an event lies
in its own slot or the next one, where these two times tell whether a kind
occurs in time. So an event meets each kind around it once, however many
events of that kind there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def follow_counts(events: DataFrame, within_seconds: int) -> DataFrame:
    """For each ordered pair of kinds (``name``, ``next_name``) of which an event of the second
    follows one of the first: the events named ``name`` (``alarms``), those that such an event
    follows (``followed``) and those that follow one themselves (``preceded``).

    ``events`` has ``source``, ``name`` and ``ts``. An event follows another of its source if it
    is later by at most ``within_seconds``. Events without a source or name are left out; those
    without a time count, but follow nothing.
    """
    span = within_seconds * 1_000_000
    moments = (events.where("source is not null and name is not null")
               .groupBy("source", "name", F.unix_micros("ts").alias("at")).agg(F.count("*").alias("n"))
               .withColumn("slot", F.floor(F.col("at") / span)))
    totals = moments.groupBy("name").agg(F.sum("n").alias("alarms"))

    kinds = moments.groupBy("source", "slot", "name").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    shift = F.col("shift")
    around = (kinds.withColumn("shift", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))))
              .groupBy("source", (F.col("slot") - shift).alias("slot"), F.col("name").alias("next_name")).agg(
                  F.max(F.when(shift == -1, F.col("last"))).alias("last_before"), F.min(F.when(shift == 0, F.col("first"))).alias("first_here"),
                  F.max(F.when(shift == 0, F.col("last"))).alias("last_here"), F.min(F.when(shift == 1, F.col("first"))).alias("first_after")))
    at = F.col("at")
    followed = (F.col("last_here") > at) | (F.col("first_after") <= at + span)
    preceded = (F.col("first_here") < at) | (F.col("last_before") >= at - span)
    return (moments.join(around, ["source", "slot"]).groupBy("name", "next_name")
            .agg(F.sum(F.when(followed, F.col("n")).otherwise(0)).alias("followed"),
                 F.sum(F.when(preceded, F.col("n")).otherwise(0)).alias("preceded"))
            .where("followed > 0").join(totals, "name")
            .select("name", "next_name", "alarms", "followed", "preceded"))
