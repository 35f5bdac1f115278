import random

import corpus_pipeline


def prose(seed, n=120):
    rng = random.Random(seed)
    return " ".join(rng.choice(["river", "market", "the", "of", "window", "north", "slowly", "and"]) + rng.choice(["", "s", "ed", str(seed)])
                    for _ in range(n))


def write(spark, folder, docs):
    schema = "doc_id long, text string, source string, lang string, n_chars long, rank int, stats string, spans int, doc string"
    spark.createDataFrame([(i, t, "web", "en", len(t or ""), 7, "own", 8, "own") for i, t in docs], schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1), (22, 0), (None, 0), (2, None)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(77, 40))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_effect(spark, tmp_path):
    # The address is made up for this test.
    docs = [(i, prose(i)) for i in range(1, 9)]
    docs += [(20, prose(1)), (21, prose(2) + " last"), (22, "too short"), (23, None), (24, ""),
             (25, prose(30) + " " + prose(77, 40) + " " + prose(31)), (26, prose(40) + " write to jane@example.org " + prose(41))]
    result = corpus_pipeline.run(spark, write(spark, str(tmp_path), docs))
    rows = {r.doc_id: r for r in result.collect()}
    assert set(rows) == {*range(1, 9), 26}
    assert "jane@example.org" not in rows[26].text
    assert all(r.round_trip and r.n_tokens > 0 and (r["rank"], r.stats, r.spans, r.doc) == (7, "own", 8, "own") for r in rows.values())


def test_an_empty_table_stays_empty(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, str(tmp_path), [(1, None)])).count() == 0
