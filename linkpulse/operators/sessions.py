"""Gap-based sessions over ordered events, parallel within hot groups.

An event starts a new session when it comes ``gap`` seconds or more after
the event before it in its group. Both look-backs (the previous event, then
the start of the current session) use bucketed ordered scans, so a group
holding most of the events is still processed by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from ..functions.rates import time_bucket
from .scans import auto_bucket_seconds, previous_row, scan_before


def sessionize(df: DataFrame, by: Sequence[str], order: Sequence[str], ts: str,
               gap_seconds: int, bucket_seconds: int | None = None,
               distinct_on: Sequence[str] = ()) -> DataFrame:
    """Add ``session_start``: the time of the first event of each event's session.

    ``bucket_seconds`` defaults to a width sized from the busiest group;
    ``distinct_on`` (a record id) drops redelivered copies in the first scan.
    """
    if bucket_seconds is None:
        bucket_seconds = auto_bucket_seconds(df, by, ts)
    bucket = time_bucket(F.col(ts), bucket_seconds)
    with_prev = previous_row(df, by, order, [ts], "__prev", bucket, distinct_on=distinct_on)
    gap = F.unix_micros(F.col(ts)) - F.unix_micros(F.col("__prev")[ts])
    starts = with_prev.withColumn(
        "__starts", F.col("__prev").isNull() | (gap >= F.lit(gap_seconds * 1_000_000)))
    return (scan_before(starts, by, order, F.when(F.col("__starts"), F.col(ts)), "session_start",
                        time_bucket(F.col(ts), bucket_seconds), how="last", inclusive=True)
            .drop("__prev", "__starts"))


def merge_sessions(sessions: DataFrame, by: Sequence[str], gap_seconds: int, bucket_seconds: int | None = None) -> DataFrame:
    """Join sessions of a group that lie less than ``gap_seconds`` apart.

    Rows have ``by``, ``session_start``, ``last_ts`` and counts, which are
    added up; a single event is a session of its own length zero.
    """
    bucket_seconds = bucket_seconds or auto_bucket_seconds(sessions, by, "session_start")
    bucket = time_bucket(F.col("session_start"), bucket_seconds)
    counts = [c for c in sessions.columns if c not in (*by, "session_start", "last_ts")]
    order = ["session_start", "last_ts"]
    # Rows of one start and end are alike, so their order does not matter.
    alike = sessions.groupBy(*by, *order).agg(*[F.sum(c).alias(c) for c in counts])
    reached = scan_before(alike, by, order, F.col("last_ts"), "__reached", bucket, how="max")
    starts = F.col("__reached").isNull() | (
        F.unix_micros("session_start") - F.unix_micros("__reached") >= gap_seconds * 1_000_000)
    joined = scan_before(reached, by, order, F.when(starts, F.col("session_start")), "__start", bucket, inclusive=True)
    return (joined.groupBy(*by, F.col("__start").alias("session_start"))
            .agg(F.max("last_ts").alias("last_ts"), *[F.sum(c).alias(c) for c in counts]))
