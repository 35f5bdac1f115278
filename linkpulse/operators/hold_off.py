"""Notifications with a hold-off: which events open one, and which repeat it.

The first event of a group opens a notification. Later ones repeat it until
``seconds`` have passed since it was opened; the next event opens another. Each
opening thus depends on the one before, so no fixed look-back can tell them.

An event that follows a quiet period of ``seconds`` opens a notification
whatever came before, so groups fall into independent bursts. Within bursts
that outlast the hold-off, every event is linked to the first one ``seconds``
later. The openings are what these links reach from the burst's first event.
Following links of doubled length finds them in as many steps as the number of
openings has binary digits. All steps shuffle on record ids, which spread
evenly even if one group holds most events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from ..functions.rates import time_bucket
from ..sources.tables import materialize
from .scans import asof_latest, auto_bucket_seconds, scan_before
from .sessions import sessionize

ORDER = ["ts", "partition", "offset"]
_LAST = (1 << 63) - 1


def _successors(events: DataFrame, by: Sequence[str], seconds: int, bucket_seconds: int) -> DataFrame:
    """Each event's ``id`` with the id of the first event of its burst at least ``seconds`` later (``next``)."""
    micros = F.unix_micros("ts")
    # The scan looks back, so it runs on the negated order.
    later = events.select(*by, (-micros).alias("t"), (-F.col("partition")).cast("long").alias("p"), (-F.col("offset")).alias("o"), "id")
    probes = events.select(*by, (-micros - seconds * 1_000_000).alias("t"), F.lit(_LAST).alias("p"), F.lit(_LAST).alias("o"), F.col("id").alias("from"))
    found = asof_latest(probes, later, by, ["t", "p", "o"], F.col("id"), "next",
                        lambda df: F.floor(F.col("t") / (bucket_seconds * 1_000_000)))
    return found.where(F.col("next").isNotNull()).select(F.col("from").alias("id"), "next")


def notifications(events: DataFrame, by: Sequence[str], seconds: int, bucket_seconds: int | None = None) -> DataFrame:
    """One row per notification: ``by``, the opening event's ``partition``,
    ``offset`` and ``ts``, the number of ``repeats`` and ``last_ts``, the time
    of its last event. Redelivered copies count once; NULLs in ``by`` are one value.
    """
    spark = events.sparkSession
    bucket_seconds = bucket_seconds or auto_bucket_seconds(events, by, "ts")
    bursts = sessionize(events.select(*by, *ORDER), by, ORDER, "ts", seconds, bucket_seconds, distinct_on=["partition", "offset"])
    bursts = materialize(spark, bursts.withColumn("id", F.struct("partition", "offset")), "hold-off-bursts")
    burst = [*by, "session_start"]
    firsts = materialize(spark, bursts.groupBy(*burst).agg(F.min_by("id", F.struct(*ORDER)).alias("id"), F.max("ts").alias("end")), "hold-off-firsts")
    lasting = firsts.where(F.unix_micros("end") - F.unix_micros("session_start") >= seconds * 1_000_000)
    same = [bursts[c].eqNullSafe(lasting[c]) for c in burst]
    links = materialize(spark, _successors(bursts.join(lasting, same, "left_semi"), burst, seconds, bucket_seconds), "hold-off-links")
    opening, reached = firsts.select("id"), lasting.select("id")
    while not links.isEmpty():
        reached = materialize(spark, reached.unionAll(reached.join(links, "id").select("next")), "hold-off-reached")
        further = links.select("id", F.col("next").alias("via")).join(links.select(F.col("id").alias("via"), "next"), "via")
        links = materialize(spark, further.select("id", "next"), "hold-off-links")
    opening = opening.unionAll(reached).distinct().withColumn("opens", F.lit(True))
    placed = scan_before(bursts.join(opening, "id", "left"), burst, ORDER, F.when(F.col("opens"), F.struct(*ORDER)), "opened",
                         time_bucket(F.col("ts"), bucket_seconds), inclusive=True)
    return (placed.groupBy(*by, "opened").agg((F.count("*") - 1).alias("repeats"), F.max("ts").alias("last_ts"))
            .select(*by, "opened.partition", "opened.offset", "opened.ts", "repeats", "last_ts"))
