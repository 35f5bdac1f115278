"""Keyed tables: merging, versions and repeated or failed updates."""

import random

import pytest
from pyspark.sql import functions as F

from linkpulse.sources.keyed import KeyedTable, merged

SCHEMA = "k string, ts int, v string"


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def contents(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_merge_keeps_the_newest_row_of_each_key(spark, tmp_path):
    draw, newest, path = random.Random(1), {}, str(tmp_path / "t")
    assert contents(KeyedTable(spark, path, SCHEMA, ["k"]).read()) == []
    for version in range(4):
        rows = [(draw.choice([None, *"abcdefgh"]), draw.randrange(100), f"{version}-{i}") for i in range(6)]
        for row in rows:
            if row[0] not in newest or row[1:] > newest[row[0]][1:]:
                newest[row[0]] = row
        found = merged(frame(spark, rows), path, ["k"], ["ts", "v"])
        assert contents(found) == sorted(newest.values(), key=str)


def test_merge_takes_one_row_of_each_key(spark, tmp_path, monkeypatch):
    taken = []
    monkeypatch.setattr(KeyedTable, "update", lambda self, rows, *_: taken.extend(contents(rows)))
    KeyedTable(spark, str(tmp_path / "t"), SCHEMA, ["k"]).merge(
        frame(spark, [("a", 1, "x"), ("a", 2, None), ("a", 2, None), (None, 1, "y"), (None, 0, "z")]), ["ts"])
    assert taken == sorted([("a", 2, None), (None, 1, "y")], key=str)


def test_joins_with_a_new_table_cost_nothing(spark, tmp_path):
    rows = frame(spark, [("a", 1, "x")])
    joined = rows.join(KeyedTable(spark, str(tmp_path / "t"), SCHEMA, ["k"]).read().select("k"), "k", "left")
    assert contents(joined) == [("a", 1, "x")] and "Join" not in joined._jdf.queryExecution().optimizedPlan().toString()


def test_untouched_buckets_keep_their_files(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), SCHEMA, ["k"], buckets=4)
    table.merge(frame(spark, [(c, 1, "old") for c in ["a", *map(str, range(50))]]), ["ts"])
    before = set(table.read().inputFiles())
    table.merge(frame(spark, [("a", 2, "new")]), ["ts"])
    after = set(table.read().inputFiles())
    assert len(before & after) == 3 and len(after) == len(before) == 4
    # The version before stays readable, older ones go.
    table.merge(frame(spark, [("a", 3, "newer")]), ["ts"])
    assert {v.name for v in (tmp_path / "t" / "versions").iterdir() if "=" in v.name} == {"version=1", "version=2"}
    assert [r.v for r in table.read(before=2).where("k = 'a'").collect()] == ["new"]


def test_a_repeated_or_failed_update_changes_nothing(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), SCHEMA, ["k"])
    table.merge(frame(spark, [("a", 1, "x")]), ["ts"], version=7)
    table.merge(frame(spark, [("a", 2, "again")]), ["ts"], version=7)
    table.merge(frame(spark, []), ["ts"], version=8)
    broken = frame(spark, [("a", 3, "y")]).withColumn("v", F.raise_error(F.lit("made up")).cast("string"))
    with pytest.raises(Exception, match="made up"):
        table.merge(broken, ["ts"], version=9)
    assert contents(table.read()) == [("a", 1, "x")]
    table.merge(frame(spark, [("a", 3, "y")]), ["ts"], version=9)
    assert contents(table.read()) == [("a", 3, "y")] and contents(table.read(before=9)) == [("a", 1, "x")]
