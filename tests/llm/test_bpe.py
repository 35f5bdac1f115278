import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linkpulse.llm import bpe, token_counts


@pytest.fixture(scope="module")
def whole():
    return Tokenizer.from_file(bpe.default_tokenizer_path())


def texts(seed, n=60):
    rng = random.Random(seed)
    parts = ["the", " of", "'s", "'", "''re", " ", "  \n", "\t", "é", "漢字", "😀", "123", "a", "aaaa", "!!", "!'s", "<|endoftext|>", "́", " "]
    for _ in range(n):
        some = rng.sample(parts, rng.randint(1, 6))
        yield "".join(rng.choice(some) * rng.choice((1, 1, 1, 30)) for _ in range(rng.randint(0, 300)))


@pytest.mark.parametrize("piece,window", [(2, 2), (16, 4), (200, 16)])
def test_pieces_give_the_tokens_of_the_whole_text(whole, piece, window):
    some = [*texts(piece), "a" * 3000, "ab" * 1500, " " * 999, "'" * 500, "x"]
    coder = bpe.TreeEncoder(Tokenizer.from_file(bpe.default_tokenizer_path()), piece, window)
    for text, ids in zip(some, coder.encode(some)):
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids, text[:200]


def test_decoded_tokens_are_those_of_the_tokenizer(whole):
    coder = bpe.TreeEncoder(Tokenizer.from_file(bpe.default_tokenizer_path()))
    rng = np.random.default_rng(5)
    size = whole.get_vocab_size()
    # Random tokens seldom join to valid UTF-8; the last ids are unknown.
    lists = [np.arange(size, dtype=np.uint32), np.array([], dtype=np.uint32), *(rng.integers(0, top, 400, dtype=np.uint32) for top in (256, size, size + 9) for _ in range(300))]
    for ids in [*([i] for i in range(size)), *lists]:
        assert coder.decode(np.array(ids, dtype=np.uint32)) == whole.decode(list(map(int, ids)), skip_special_tokens=False)


def test_columns_round_trip(spark, whole):
    rows = [(1, "Hello  world 😀"), (2, None), (3, ""), (1, "Hello  world 😀"), (None, "long word " * 9000)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").withColumn("ids", bpe.encoder(spark)("text"))
    got = docs.select("text", bpe.token_count(F.col("ids")).alias("n"), bpe.decoder(spark)("ids").alias("back")).collect()
    assert all(r.back == (r.text or "") and r.n == len(whole.encode(r.text or "").ids) for r in got) and len(got) == 5
    counts = docs.select(bpe.token_count(F.col("ids")).alias("n"), bpe.counter(spark)("text").alias("own")).collect()
    assert all(r.n == r.own for r in counts)


def test_context_limits_match_direct_sums(spark):
    lengths = [0, 3, 3, 7, 2000, 5000, 5000, None]
    rows = spark.createDataFrame([(x,) for x in lengths], "n int")
    limits = token_counts.context_limits(token_counts.length_histogram(rows, F.col("n")))
    own = [x or 0 for x in lengths]
    for r in limits.collect():
        k = r.n_tokens
        assert r.tokens_truncated == sum(min(x, k) for x in own) and r.docs_whole == sum(x <= k for x in own)
        assert (r.docs_from, r.tokens_from) == (sum(x >= k for x in own), sum(x for x in own if x >= k))
    assert token_counts.length_quantile(limits, 0.5).first()[0] == 3
    assert token_counts.context_limits(token_counts.length_histogram(rows.limit(0), F.col("n"))).count() == 0


def test_round_trip_in_one_step(spark):
    texts = [None, "", "plain words", "ü 漢字\n\n x" * 50]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = rows.select(bpe.encoder(spark)("text").alias("ids"), bpe.round_trip(spark)("text").alias("both")).collect()
    assert [r.ids for r in found] == [r.both.ids for r in found] and all(r.both.same for r in found)
