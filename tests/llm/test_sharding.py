from collections import Counter

import pytest
from pyspark.sql import functions as F

from linkpulse.llm import sharding


@pytest.mark.parametrize("range_rows", [7, 100_000])
def test_every_shard_holds_the_mixture(spark, range_rows):
    sources = ["web"] * 160 + ["books"] * 56 + [None] * 24 + ["rare"] * 3
    docs = spark.createDataFrame([(i, s) for i, s in enumerate(sources)], "doc_id int, source string")
    rows = sharding.interleaved_shards(docs, 8, F.col("source"), range_rows=range_rows).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(sources)))
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard in range(8):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        for source, n in Counter(sources).items():
            assert abs(sum(r.source == source for r in own) - n / 8) <= 2


def test_repeated_rows_clashing_columns_and_few_rows(spark):
    rows = [(1, "a", 9, 9)] * 5 + [(None, None, 9, 9)]
    docs = spark.createDataFrame(rows, "doc_id int, source string, slot int, rank int")
    found = sharding.interleaved_shards(docs, 8, F.col("source")).collect()
    assert len({(r.shard, r.slot) for r in found}) == 6 and all(r["rank"] == 9 for r in found)
    assert sharding.interleaved_shards(docs.limit(0), 8, F.col("source")).count() == 0


def test_the_same_seed_gives_the_same_shards(spark):
    docs = spark.range(500).select("id", (F.col("id") % 3).alias("source"))

    def placed(df, seed):
        return {(r.id, r.shard, r.slot) for r in sharding.interleaved_shards(df, 4, F.col("source"), seed).collect()}

    assert placed(docs, 1) == placed(docs.repartition(5), 1) != placed(docs, 2)
