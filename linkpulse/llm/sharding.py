"""Split documents into shards that all carry the corpus mixture.

Proportional stratified interleaving: the rows of each source are shuffled by
a seeded hash and ranked; a row's fractional rank (its rank over the size of
its source) then places it among the rows of all sources. Cutting that order
into equal runs gives shards whose row counts differ by one at most and which
each hold every source in proportion.

Exact ranks need no sort of a whole source in one task: rows are dealt into
ranges of their hash, and later of their fractional rank, each range is ranked
on its own, and the counts of the earlier ranges are added. Both ranges fill
evenly whatever the sources' sizes.

Defined results: a null source is a source of its own; repeated rows get
places of their own; an empty table gives no rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Rows that one task ranks together, on average.
RANGE_ROWS = 100_000


def _ranked(df: DataFrame, group: list[str], part: str, order: list[str], rank: str) -> DataFrame:
    """Add the rank from 0 within ``group``, by ``part`` and then ``order``."""
    parts = df.groupBy(*group, part).agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(*[F.col(c).alias(f"_{c}") for c in (*group, part)],
                          F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*group, part)]
    within = Window.partitionBy(*group, part).orderBy(*order)
    placed = df.withColumn(rank, F.row_number().over(within) - 1)
    return (placed.join(starts, same, "left").withColumn(rank, F.col(rank) + F.col("_start"))
            .drop("_start", *[f"_{c}" for c in (*group, part)]))


def interleaved_shards(docs: DataFrame, shards: int, source: Column, seed: int = 0,
                       range_rows: int = RANGE_ROWS) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard).

    Input columns of these two names are replaced. All columns take part in
    the seeded hash and are shuffled twice, so pass only those that are needed.
    """
    docs = docs.drop("shard", "slot")
    total = docs.count()
    ranges = max(1, math.ceil(total / range_rows))
    columns = docs.columns
    row = F.struct(*[F.col(f"`{c}`") for c in columns])
    rows = docs.select(row.alias("row"), source.alias("source"), F.xxhash64(F.lit(seed), row).alias("draw"))
    rows = rows.withColumn("part", F.shiftrightunsigned("draw", 33) % ranges)
    sizes = rows.groupBy("source").agg(F.count("*").alias("size"), F.xxhash64(F.lit(seed), "source").alias("turn"))
    ranked = _ranked(rows, ["source"], "part", ["draw", "row"], "rank")
    ranked = (ranked.join(sizes.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("share", (F.col("rank") + 0.5) / F.col("size"))
              .select("row", "share", "turn", "draw", F.floor(F.col("share") * ranges).alias("part")))
    place = F.col("place")
    shard = F.expr(f"place * {shards} div {max(total, 1)}")
    placed = _ranked(ranked.withColumn("all", F.lit(0)), ["all"], "part", ["share", "turn", "draw", "row"], "place")
    start = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (placed.withColumn("shard", shard).withColumn("slot", (place - start).cast("long"))
            .select("row.*", F.col("shard").cast("int").alias("shard"), "slot"))
