import random

import pytest
from pyspark.sql import functions as F

from linkpulse.llm import language_id

WORDS = {
    "en": "the of and to in that is was for with his they this from which but not are have one".split(),
    "de": "der die und das nicht ist ein zu mit sich auf für dem den auch als wie nach über wird".split(),
    "ru": "и в не на что он как это по но они мы все так его за только для был от".split(),
}


def sentences(lang, n, seed):
    rng = random.Random(f"{lang}{seed}")
    return [" ".join(rng.choice(WORDS[lang]) for _ in range(rng.randint(4, 40))) for _ in range(n)]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(t, lang) for lang in WORDS for t in sentences(lang, 150, 0)] + [("text", None), (None, "en")]
    return language_id.train(spark.createDataFrame(rows, "text string, lang string"))


def predicted(spark, model, rows):
    docs = spark.createDataFrame(rows, "text string, lang string")
    found = docs.withColumn("found", language_id.predict(docs, model, F.col("text")))
    return found.select("text", "lang", "found.lang", "found.score", "found.accepted").toDF(
        "text", "lang", "guess", "score", "accepted").collect()


def test_unseen_texts_are_told_apart(spark, model):
    rows = predicted(spark, model, [(t, lang) for lang in WORDS for t in sentences(lang, 60, 1)])
    assert sum(r.lang == r.guess for r in rows) >= 0.97 * len(rows)
    accepted = [r for r in rows if r.accepted]
    assert len(accepted) >= 0.5 * len(rows) and sum(r.lang == r.guess for r in accepted) >= 0.98 * len(accepted)
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_are_undetermined(spark, model):
    rows = predicted(spark, model, [(None, None), ("", None), ("123 -- 45", None), ("и", None), ("the of and " * 30_000, None)])
    guesses = {(r.text or "")[:9]: r.guess for r in rows}
    assert guesses[""] == guesses["123 -- 45"] == language_id.UNKNOWN
    assert guesses["и"] in WORDS and guesses["the of an"] == "en"


def test_no_labelled_rows(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    model = language_id.train(empty)
    assert [r.guess for r in predicted(spark, model, [("some text", None)])] == [language_id.UNKNOWN]
