"""Ordered scans per group that stay parallel when one group is huge.

Many telemetry questions walk a group's rows in order and look back: the
sample before this one, the latest capacity snapshot before a traffic
message, the greatest timestamp seen so far in a partition. A plain window
partitioned by the group puts the whole group in one task, and a site or a
counter series can hold a third of all rows.

``scan_before`` therefore splits every group into buckets that follow the
order (a time bucket of the leading timestamp, or an offset range):

1. the rows are hash-partitioned once by (group, bucket);
2. a window partitioned by (group, bucket) scans each bucket on its own;
3. a small summary holds, per (group, bucket), the bucket's last (or
   greatest) value, and a window over that summary (one row per bucket)
   carries the value of all earlier buckets forward as the bucket's seed;
4. each row combines its in-bucket result with its bucket's seed, through
   an equi-join on (group, bucket) that AQE broadcasts when the summary is
   small.

Steps 2 and 3 ask for the same rows of the same shuffle, so the input is computed
and moved once, in partitions as small as the buckets. The result is exactly
the unbucketed scan. The group is carried as one struct column, which
compares NULL fields as equal, so a NULL group is a group like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

_GROUP = "__scan_group"
_BUCKET = "__scan_bucket"
_VALUE = "__scan_value"
_ROW = "__scan_row"
_COPY = "__scan_copy"
_LOCAL = "__scan_local"
_SEED = "__scan_seed"


def scan_before(df: DataFrame, by: Sequence[str], order: Sequence[str], value: Column,
                out: str, bucket: Column, how: str = "last",
                inclusive: bool = False, distinct_on: Sequence[str] = (),
                summary_of: DataFrame | None = None) -> DataFrame:
    """Add column ``out``: over the rows of the same ``by`` group that precede
    each row in ``order`` (and the row itself when ``inclusive``), the last
    non-null ``value`` (``how="last"``) or the greatest (``how="max"``).

    All columns of ``df`` are shuffled, so leave out those not needed.
    ``bucket`` must never decrease along ``order`` within a group; rows with
    equal ``order`` must share a bucket. NULLs in ``by`` form one group.
    With ``distinct_on`` (a record id, part of ``order``), redelivered copies
    are dropped inside the scan: they are equal in ``order`` and follow each other.
    The buckets are summarized from ``summary_of``, if given, instead of the
    shuffled rows: it needs every value of ``df`` and a row of each bucket.
    """
    order_cols = [F.col(c) for c in order]
    # Both steps that read the shuffle ask for the same whole rows. If each had
    # its own columns, Spark would compute and shuffle the input once for each.
    whole = F.struct(*dict.fromkeys([*df.columns, _VALUE]))
    place = [F.struct(*[F.col(c) for c in by]).alias(_GROUP), bucket.alias(_BUCKET)]
    moved = df.withColumn(_VALUE, value).select(*place, whole.alias(_ROW)).repartition(_GROUP, _BUCKET)
    base = moved.select(_GROUP, _BUCKET, F.inline(F.array(_ROW)))
    summarized = base if summary_of is None else summary_of.select(*place, *order_cols, value.alias(_VALUE))

    if how == "last":
        bucket_value = F.max_by(F.col(_VALUE),
                                F.when(F.col(_VALUE).isNotNull(), F.struct(*order_cols)))

        def carry(col, frame):
            return F.last(col, ignorenulls=True).over(frame)

        def combine(local, seed):
            return F.coalesce(local, seed)
    elif how == "max":
        bucket_value = F.max(F.col(_VALUE))

        def carry(col, frame):
            return F.max(col).over(frame)

        def combine(local, seed):
            return F.greatest(local, seed)
    else:
        raise ValueError(f"unknown scan {how!r}")

    earlier_buckets = (Window.partitionBy(_GROUP).orderBy(_BUCKET)
                       .rowsBetween(Window.unboundedPreceding, -1))
    seeds = (summarized.groupBy(_GROUP, _BUCKET).agg(bucket_value.alias(_VALUE))
             .select(_GROUP, _BUCKET, carry(F.col(_VALUE), earlier_buckets).alias(_SEED))
             .where(F.col(_SEED).isNotNull()))

    frame = (Window.partitionBy(_GROUP, _BUCKET).orderBy(*order_cols)
             .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
    local = base.withColumn(_LOCAL, carry(F.col(_VALUE), frame))
    if distinct_on:
        # Copies stand side by side, and no earlier value depends on them.
        record = F.struct(*distinct_on)
        before = F.lag(record).over(Window.partitionBy(_GROUP, _BUCKET).orderBy(*order_cols))
        local = local.withColumn(_COPY, record.eqNullSafe(before)).where(~F.col(_COPY)).drop(_COPY)
    return (local.join(seeds, [_GROUP, _BUCKET], "left")
            .withColumn(out, combine(F.col(_LOCAL), F.col(_SEED)))
            .drop(_GROUP, _BUCKET, _VALUE, _LOCAL, _SEED))


def previous_row(df: DataFrame, by: Sequence[str], order: Sequence[str],
                 fields: Sequence[str], out: str, bucket: Column,
                 distinct_on: Sequence[str] = ()) -> DataFrame:
    """Add struct column ``out`` holding ``fields`` of the row just before each
    row of its group in ``order`` (NULL for the group's first row)."""
    return scan_before(df, by, order, F.struct(*[F.col(c) for c in fields]), out, bucket,
                       how="last", inclusive=False, distinct_on=distinct_on)


def asof_latest(left: DataFrame, right: DataFrame, by: Sequence[str], order: Sequence[str],
                value: Column, out: str, bucket_of, rank_col: str = "__asof_rank",
                distinct_on: Sequence[str] = (), places: DataFrame | None = None) -> DataFrame:
    """As-of join: for each ``left`` row, ``value`` of the ``right`` row of the
    same ``by`` group that is latest in ``order`` among those at or before it.

    Right rows win ties with left rows (``order`` equal). ``bucket_of`` maps a
    DataFrame holding the order columns to its bucket column. ``value`` is an
    expression over ``right``'s columns; ``out`` is NULL when no right row
    precedes. ``distinct_on`` drops redelivered copies of either side inside
    the scan (see ``scan_before``).

    Give ``places``, the ``by`` and time columns of ``left``, if they and
    ``right`` come from a persisted DataFrame. Spark never shares a shuffle of
    such rows between two steps and would compute and move both sides twice;
    the few columns of the summary are cheap to read again.
    """
    r = right.withColumn(_VALUE + "_r", value).withColumn(rank_col, F.lit(0))
    l = left.withColumn(rank_col, F.lit(1)).withColumn("__asof_left", F.lit(True))
    both = l.unionByName(r.withColumn("__asof_left", F.lit(False)), allowMissingColumns=True)
    scanned = scan_before(both, by, [*order, rank_col], F.col(_VALUE + "_r"), out,
                          bucket_of(both), how="last", inclusive=True,
                          distinct_on=[*distinct_on, rank_col] if distinct_on else (),
                          summary_of=None if places is None else r.unionByName(places, allowMissingColumns=True))
    return (scanned.where(F.col("__asof_left"))
            .drop("__asof_left", rank_col, _VALUE + "_r"))


def next_row(df: DataFrame, by: Sequence[str], order: Sequence[str], fields: Sequence[str],
             out: str, ts: str, bucket_seconds: int) -> DataFrame:
    """Add struct column ``out`` holding ``fields`` of the row just after each
    row of its group in ``order`` (NULL for the group's last row).

    ``order`` must start with the timestamp column ``ts``; the other order
    columns must be numeric. The scan runs on the negated order.
    """
    neg = []
    for i, c in enumerate(order):
        name = f"__neg{i}"
        expr = -F.unix_micros(F.col(c)) if c == ts else -F.col(c)
        df = df.withColumn(name, expr)
        neg.append(name)
    bucket = -F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_seconds * 1_000_000))
    res = scan_before(df, by, neg, F.struct(*[F.col(c) for c in fields]), out, bucket,
                      how="last", inclusive=False)
    return res.drop(*neg)


# Bucket widths to choose from: divisors of a day, so buckets align with hours and days.
BUCKET_WIDTHS = (86400, 43200, 21600, 10800, 7200, 3600, 1800, 900, 600, 300, 120, 60, 30, 10, 5, 2, 1)
DEFAULT_TARGET_ROWS = 1_000_000


def auto_bucket_seconds(df: DataFrame, by: Sequence[str], ts: str,
                        target_rows: int = DEFAULT_TARGET_ROWS) -> int:
    """Time-bucket width that puts about ``target_rows`` rows of the busiest
    group into one bucket.

    One partial aggregate over the group and time columns finds the peak rows
    per minute of any group; only that single number reaches the driver.
    """
    minute = F.floor(F.unix_micros(F.col(ts)) / F.lit(60_000_000))
    peak = (df.groupBy(*[F.col(c) for c in by], minute.alias("__minute")).count()
            .agg(F.max("count")).first()[0])
    if not peak:
        return BUCKET_WIDTHS[0]
    seconds = target_rows * 60.0 / peak
    return next((w for w in BUCKET_WIDTHS if w <= seconds), BUCKET_WIDTHS[-1])
