"""Bucketed ordered scans agree with a plain whole-group window."""

import random

from pyspark.sql import Window, functions as F

from linkpulse.operators.scans import asof_latest, previous_row, scan_before


def _data(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if rnd.random() < 0.4 else (None if rnd.random() < 0.05 else f"g{rnd.randrange(20)}")
        v = None if rnd.random() < 0.3 else rnd.randrange(1000)
        rows.append((g, rnd.randrange(0, 100_000), i, v))
    return spark.createDataFrame(rows, "g string, t long, o long, v long")


def _pairs(df, col):
    return sorted((r.o, r[col]) for r in df.select("o", col).collect())


def test_last_and_max_match_plain_window(spark):
    df = _data(spark)
    for how, agg in (("last", lambda c, w: F.last(c, ignorenulls=True).over(w)),
                     ("max", lambda c, w: F.max(c).over(w))):
        for inclusive in (True, False):
            w = Window.partitionBy("g").orderBy("t", "o").rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
            plain = df.withColumn("r", agg(F.col("v"), w))
            bucketed = scan_before(df, ["g"], ["t", "o"], F.col("v"), "r", F.floor(F.col("t") / 997),
                                   how=how, inclusive=inclusive)
            assert _pairs(plain, "r") == _pairs(bucketed, "r"), (how, inclusive)


def test_previous_row(spark):
    df = _data(spark)
    w = Window.partitionBy("g").orderBy("t", "o")
    plain = df.withColumn("p", F.lag("o").over(w))
    bucketed = previous_row(df, ["g"], ["t", "o"], ["o"], "prev", F.floor(F.col("t") / 313)).withColumn("p", F.col("prev.o"))
    assert _pairs(plain, "p") == _pairs(bucketed, "p")


def test_asof_right_wins_ties(spark):
    left = spark.createDataFrame([("a", 10, 1, 0), ("a", 20, 2, 0), ("b", 5, 3, 0), (None, 7, 4, 0)],
                                 "g string, t long, o long, rank int")
    right = spark.createDataFrame([("a", 10, 9, -1, "x"), ("a", 15, 8, -1, "y"), (None, 1, 7, -1, "z")],
                                  "g string, t long, o long, rank int, val string")
    out = asof_latest(left.drop("rank"), right.drop("rank"), ["g"], ["t"], F.col("val"), "found",
                      lambda df: F.floor(F.col("t") / 3))
    got = sorted((r.o, r.found) for r in out.collect())
    assert got == [(1, "x"), (2, "y"), (3, None), (4, "z")]


def test_asof_from_cached_rows(spark):
    """The same rows, repeated ones, a NULL group and buckets of one side included, and one shuffle of whole rows."""
    rows = _data(spark, seed=1).withColumn("is_left", F.col("o") % 6 > 0)
    rows = rows.union(rows.where("o % 5 = 0")).persist()
    left, right = rows.where("is_left").select("g", "t", "o"), rows.where("NOT is_left").drop("is_left")

    def joined(**options):
        return asof_latest(left, right, ["g"], ["t", "o"], F.col("v"), "found", lambda df: F.floor(F.col("t") / 997), **options)
    try:
        found = joined(places=left.select("g", "t"))
        assert _pairs(joined(), "found") == _pairs(found, "found")
        assert found._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_COL") == 1
    finally:
        rows.unpersist()


def test_bucket_width_follows_busiest_group(spark):
    from linkpulse.operators.scans import auto_bucket_seconds
    # 600 rows per minute for one group, 6 for another, over ten minutes.
    rows = [("hot", i * 100_000) for i in range(6000)] + [("cold", i * 10_000_000) for i in range(60)]
    df = spark.createDataFrame(rows, "g string, us long").selectExpr("g", "timestamp_micros(us) AS ts")
    assert auto_bucket_seconds(df, ["g"], "ts", target_rows=600) == 60
    assert auto_bucket_seconds(df, ["g"], "ts", target_rows=100) == 10
    assert auto_bucket_seconds(df, ["g"], "ts", target_rows=10**9) == 86400
