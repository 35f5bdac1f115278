"""Language identification from averaged subword embeddings.

A text is the bag of its words' byte n-grams, each hashed to a bucket with an
embedding of its own. The mean embedding goes through a linear softmax layer.
Embeddings and layer are trained together by stochastic gradient descent on a
bounded sample of labelled texts. Part of the sample is held back to fit the
temperature that turns scores into probabilities, and the least probability at
which predictions are right often enough; weaker ones are rejected.

Once trained, a bucket's embedding times the layer is one score per language,
so prediction is a table look-up per n-gram over whole texts.

Defined results: a null text, or one without any letter, is ``und`` with score
0 and rejected; ties go to the language first in alphabetical order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from .shingles import slices, text_bytes

UNKNOWN = "und"
BUCKETS = 1 << 13
DIMENSIONS = 16
SIZES = (1, 2, 3, 4)
#: Labelled texts the model is fitted on, per language and about.
SAMPLE_PER_LANGUAGE = 500
#: An n-gram is a small part of its text, so embeddings learn that much faster than the layer.
EMBEDDING_RATE = 200.0
LONGEST_STEP = 5.0
#: Share of accepted predictions that must be right on the held-back texts.
PRECISION = 0.99

# Letters are lower-cased, other ASCII characters separate words, and bytes of
# longer characters are kept as they are.
_FOLD = np.array([b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256)],
                 dtype=np.uint32)


def _buckets(data: np.ndarray) -> list[np.ndarray]:
    """For each n-gram size, the bucket of the n-gram that starts at each byte."""
    folded = _FOLD[data]
    h, out = np.full(len(data), 2166136261, dtype=np.uint32), []
    for size in range(1, max(SIZES) + 1):
        h = (h[:len(data) - size + 1] ^ folded[size - 1:]) * np.uint32(16777619)
        if size in SIZES:
            out.append((h ^ (h >> np.uint32(15))) % np.uint32(BUCKETS))
    return out


def _bags(texts: pa.Array) -> pa.Array:
    """Each text's bucket counts as a binary value of (bucket, count) pairs."""
    data, offsets = text_bytes(texts)
    out = []
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        counts = np.bincount(np.concatenate(_buckets(data[a:b])), minlength=BUCKETS) if b > a else np.zeros(1, int)
        used = np.flatnonzero(counts)
        out.append(np.stack([used, counts[used]]).astype("<u4").tobytes())
    return pa.array(out, type=pa.binary())


@dataclass(frozen=True)
class LanguageModel:
    """``scores``: per bucket and language, already divided by the temperature."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    threshold: float

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of each language for each text of a byte array."""
        n, total = len(offsets) - 1, np.zeros((len(offsets) - 1, len(self.languages)))
        count = np.zeros(n)
        for size, buckets in zip(SIZES, _buckets(data)):
            begin = np.minimum(offsets[:-1], len(buckets))
            end = np.maximum(begin, np.minimum(offsets[1:] - size + 1, len(buckets)))
            count += end - begin
            for k in range(len(self.languages)):
                sums = np.zeros(len(buckets) + 1)
                np.cumsum(self.scores[k][buckets], out=sums[1:])
                total[:, k] += sums[end] - sums[begin]
        return _softmax(total / np.maximum(count, 1)[:, None] + self.bias)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _dense(bags: list[np.ndarray]) -> np.ndarray:
    x = np.zeros((len(bags), BUCKETS), dtype=np.float32)
    for i, (buckets, counts) in enumerate(bags):
        x[i, buckets] = counts / max(1, counts.sum())
    return x


def fit(bags: list[np.ndarray], labels: list[str], epochs: int = 25, rate: float = 3.0, batch: int = 64,
        seed: int = 7) -> LanguageModel:
    """Train on (buckets, counts) bags; every fifth text calibrates instead."""
    languages = sorted(set(labels)) or [UNKNOWN]
    y = np.array([languages.index(x) for x in labels], dtype=int)
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = rng.normal(0, 1 / DIMENSIONS, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)
    held = np.arange(len(y)) % 5 == 4
    train = np.flatnonzero(~held)
    steps, step = max(1, epochs * -(-len(train) // batch)), 0
    for _ in range(epochs):
        for some in np.array_split(rng.permutation(train), max(1, -(-len(train) // batch))):
            if not len(some):
                continue
            x = _dense([bags[i] for i in some])
            hidden = x @ embeddings
            error = _softmax(hidden @ layer + bias)
            error[np.arange(len(some)), y[some]] -= 1
            error /= len(some)
            now = rate * (1 - step / steps)
            for weights, change in ((embeddings, EMBEDDING_RATE * (x.T @ (error @ layer.T))),
                                    (layer, hidden.T @ error), (bias, error.sum(axis=0) / 10)):
                # Long steps are shortened, which keeps training stable.
                weights -= now * change * min(1.0, LONGEST_STEP / (np.linalg.norm(change) + 1e-9))
            step += 1
    logits = np.concatenate([np.zeros((0, len(languages)))] + [
        _dense([bags[i] for i in some]) @ embeddings @ layer + bias
        for some in np.array_split(np.flatnonzero(held), max(1, held.sum() // 256)) if len(some)])
    temperature, threshold = _calibrate(logits, y[held])
    return LanguageModel(languages, np.ascontiguousarray((embeddings @ layer / temperature).T), bias / temperature,
                         threshold)


def _calibrate(logits: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """The temperature of least log loss, and the least accepted probability."""
    if not len(y):
        return 1.0, 0.5
    grid = np.geomspace(0.05, 20, 60)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(y)), y] + 1e-12).mean() for t in grid]
    temperature = float(grid[int(np.argmin(loss))])
    p = _softmax(logits / temperature)
    order = np.argsort(-p.max(axis=1), kind="stable")
    right = np.cumsum((p.argmax(axis=1) == y)[order]) / np.arange(1, len(y) + 1)
    good = np.flatnonzero(right >= PRECISION)
    return temperature, float(p.max(axis=1)[order][good[-1]]) if len(good) else 1.0


def train(labelled: DataFrame, text: str = "text", lang: str = "lang",
          per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on about ``per_language`` labelled texts of each language, drawn by a
    hash of the text; rows without text or label are left out.

    Only fixed-size bags of n-gram counts reach the driver, never texts.
    """
    rows = labelled.select(F.col(text).cast("string").alias("text"), F.col(lang).alias("lang")).dropna()
    counts = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    every = F.lit(1)
    for name, n in sorted(counts.items()):
        every = F.when(F.col("lang") == name, max(1, n // per_language)).otherwise(every)
    bag = arrow_udf(_bags, "binary")
    sample = (rows.withColumn("draw", F.xxhash64("text")).where(F.pmod("draw", every) == 0)
              .select("draw", "lang", bag("text").alias("bag")).collect())
    sample.sort(key=lambda r: (r.draw, r.lang))
    # A text copied many times would take the sample over: it counts once.
    once = list({(r.draw, r.lang): r for r in sample}.values())
    return fit([np.frombuffer(r.bag, dtype="<u4").reshape(2, -1) for r in once], [r.lang for r in once])


def predict(docs: DataFrame, model: LanguageModel, text: Column) -> Column:
    """A column of (``lang``, ``score``, ``accepted``) for each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("struct<lang: string, score: double>")
    def best(texts: pa.Array) -> pa.Array:
        model = shared.value
        data, offsets = text_bytes(texts)
        p = np.concatenate([np.zeros((0, len(model.languages)))] + [
            model.probabilities(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
            for i, j in slices(offsets)])
        langs = np.array(model.languages, dtype=object)[p.argmax(axis=1)]
        return pa.StructArray.from_arrays(
            [pa.array(langs, type=pa.string()), pa.array(p.max(axis=1), type=pa.float64())], names=["lang", "score"])

    found = best(text)
    letters = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.when(letters, F.struct(found["lang"].alias("lang"), found["score"].alias("score"),
                                    (found["score"] >= model.threshold).alias("accepted"))).otherwise(
        F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted")))
