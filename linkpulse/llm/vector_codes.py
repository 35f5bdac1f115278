"""Vector compression: product quantisation by k-means with adaptive distance bounds.

Vectors are cut into equal parts, and each part is replaced by the number of
its nearest codebook entry. Most parts keep their entry from one round to the
next, so every part remembers the ``width`` entries nearest to it, an upper
bound of the distance to the first one, and for each place in this list a lower
bound of the distances to all entries behind it; the last one covers the
entries that are not listed. When entries move, the bounds give way by the
distance moved. Where they still tell the nearest entry apart, nothing is
computed. Otherwise the exact integer distances of the listed entries in doubt
decide, and only if the outer bound fails too, those of all entries. After each
round the lists shrink to the width that most parts needed.

All arithmetic is on whole numbers and the bounds are rounded outwards, so
results equal those of plain k-means, ties included (the lower entry wins).
Each round is written as a table: a lost executor repeats one round at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from ..sources.tables import materialize
from .columns import release_memory
from .vectors import integer_vectors, lists, matrix, product

SCALE, PARTS, ENTRIES, ROUNDS = 1024, 4, 256, 4
#: Entries that a part's list holds at first, and at least.
WIDTH, LEAST_WIDTH = 16, 2
#: Share of the parts that the next round's lists should settle.
SETTLED = 0.98


def _root_down(squares: np.ndarray) -> np.ndarray:
    root = np.sqrt(squares).astype(np.int64)
    return root - (root * root > squares)


def _root_up(squares: np.ndarray) -> np.ndarray:
    root = _root_down(squares)
    return root + (root * root < squares)


def _suffix_least(low: np.ndarray) -> np.ndarray:
    return np.minimum.accumulate(low[:, ::-1], axis=1)[:, ::-1]


class _Lists:
    """Nearest entries and bounds of one part position, for a batch of vectors.

    ``near[:, 0]`` is the nearest entry, at most ``high`` away. All entries
    behind place ``i`` of the list, listed or not, are at least ``low[:, i]`` away.
    """

    def __init__(self, x: np.ndarray, entries: np.ndarray, width: int):
        self.x, self.entries, self.k = x, entries, len(entries)
        n, self.width = len(x), min(width, len(entries))
        self.near, self.low = np.zeros((n, self.width), np.int64), np.zeros((n, self.width), np.int64)
        self.high, self.used = np.zeros(n, np.int64), np.zeros(n, np.int64)

    def scan(self, rows: np.ndarray) -> None:
        """Fill the lists of ``rows`` from the exact distances to all entries."""
        x, w = self.x[rows], self.width
        squares = (x * x).sum(1)[:, None] - 2 * product(x, self.entries.T) + (self.entries ** 2).sum(1)
        # Distance and number in one key, so that ties go to the lower entry. The last one is farther than any.
        keys = np.column_stack([squares * self.k + np.arange(self.k), np.full(len(x), np.iinfo(np.int64).max)])
        keys = np.sort(np.partition(keys, w, axis=1)[:, :w + 1], axis=1)
        self.near[rows], roots = keys[:, :w] % self.k, keys // self.k
        self.low[rows], self.high[rows], self.used[rows] = _root_down(roots[:, 1:]), _root_up(roots[:, 0]), w

    def follow(self, near: np.ndarray, low: np.ndarray, high: np.ndarray, moved: np.ndarray) -> None:
        """Take over last round's lists after each entry ``moved`` by so much, and settle what they can."""
        w = self.width
        own = low[:, :w].copy()
        own[:, :-1] -= moved[near[:, 1:w]]
        own[:, -1] -= moved.max()
        self.near, self.low = near[:, :w].copy(), _suffix_least(own)
        self.high = high + moved[near[:, 0]]
        doubt = np.flatnonzero(self.high >= self.low[:, 0])
        self.high[doubt] = _root_up(((self.x[doubt] - self.entries[self.near[doubt, 0]]) ** 2).sum(1))
        self.used = (self.low <= self.high[:, None]).sum(1)
        for places in np.unique(self.used[(self.used > 0) & (self.used < w)]):
            self._verify(np.flatnonzero(self.used == places), places)
        self.scan(np.flatnonzero(self.used == w))

    def _verify(self, rows: np.ndarray, places: int) -> None:
        """Order the first entries of a list anew by their exact distances; those behind are surely farther."""
        some = self.near[rows, :places + 1]
        keys = ((self.x[rows, None] - self.entries[some]) ** 2).sum(2) * self.k + some
        keys.sort(axis=1)
        self.near[rows, :places + 1], roots = keys % self.k, keys // self.k
        self.low[rows, :places], self.high[rows] = _root_down(roots[:, 1:]), _root_up(roots[:, 0])
        self.low[rows] = _suffix_least(self.low[rows])


def _assigned(state: DataFrame, codebooks: np.ndarray, moved: np.ndarray | None, width: int, dimension: int) -> DataFrame:
    """Every vector with its parts' nearest entries (``codes``), their summed
    squared distances (``error``), and the lists for the next round."""
    parts, k, size = codebooks.shape
    lists_kept = min(width, k)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["x"], dimension).reshape(-1, parts, size)
            found = [_Lists(x[:, p], codebooks[p], width) for p in range(parts)]
            if moved is None:
                for part in found:
                    part.scan(np.arange(len(x)))
            else:
                old = batch["near"].value_lengths()[0].as_py() // parts if len(x) else lists_kept
                near, low = (matrix(batch[c], parts * old).reshape(-1, parts, old) for c in ("near", "low"))
                high = matrix(batch["high"], parts)
                for p, part in enumerate(found):
                    part.follow(near[:, p], low[:, p], high[:, p], moved[p])
            codes = np.column_stack([part.near[:, 0] for part in found])
            error = sum(((part.x - part.entries[part.near[:, 0]]) ** 2).sum(1) for part in found)
            near, low = (np.hstack([getattr(part, c) for part in found]) for c in ("near", "low"))
            high, used = (np.column_stack([getattr(part, c) for part in found]) for c in ("high", "used"))
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["x"], lists(codes), pa.array(error), lists(near), lists(low), lists(high), lists(used)],
                names=["row", "x", "codes", "error", "near", "low", "high", "used"])
        release_memory()

    schema = StructType([state.schema["row"], state.schema["x"]]).add("codes", ArrayType(LongType())).add("error", LongType())
    for name in ("near", "low", "high", "used"):
        schema.add(name, ArrayType(LongType()))
    return state.select("row", "x", *([] if moved is None else ["near", "low", "high"])).mapInArrow(assign, schema)


def _means(state: DataFrame, codebooks: np.ndarray, dimension: int) -> np.ndarray:
    """Each entry replaced by the mean of its parts, rounded down; unused entries stay."""
    parts, k, size = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * k, size + 1), np.int64)
        for batch in batches:
            x, codes = matrix(batch["x"], dimension).reshape(-1, parts, size), matrix(batch["codes"], parts)
            for p in range(parts):
                order = np.argsort(codes[:, p], kind="stable")
                entry, first = np.unique(codes[order, p], return_index=True)
                counted = np.column_stack([np.ones(len(order), np.int64), x[order, p]])
                total[p * k + entry] += np.add.reduceat(counted, first) if len(first) else 0
        slots = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(slots), lists(total[slots])], names=["slot", "total"])
        release_memory()

    partial = state.select("x", "codes").mapInArrow(sums, "slot long, total array<long>")
    # As many rows as the codebooks have entries, whatever the number of vectors.
    rows = partial.groupBy("slot").agg(*[F.sum(F.col("total")[i]).alias(f"t{i}") for i in range(size + 1)]).collect()
    means = codebooks.copy().reshape(parts * k, size)
    for slot, count, *total in rows:
        means[slot] = [t // count for t in total]
    return means.reshape(parts, k, size)


def _next_width(state: DataFrame, width: int) -> int:
    """The list width that would have settled most parts of this round."""
    counts = dict(state.select(F.explode("used").alias("used")).groupBy("used").count().collect())
    total, enough = sum(counts.values()), 0
    for places in sorted(counts):
        enough += counts[places]
        if enough >= SETTLED * total:
            return max(LEAST_WIDTH, min(width, places + 1))
    return width


def compressed(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", parts: int = PARTS,
               entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Every usable vector as one code per part, and the codebooks.

    Returns rows of ``row`` (all columns but the vector), ``codes array<long>``
    and ``error long`` (squared distance between the vector, times ``scale``
    and rounded down, and what its codes stand for), and an integer array of
    shape (parts, entries, components per part). The ``entries`` vectors with
    the smallest ids start the codebooks; fewer vectors make fewer entries.

    Defined results: see ``integer_vectors`` for vectors that are left out.
    Repeated rows and ids stay separate rows, and rows without an id come last
    in the order of ids. Without usable vectors both results are empty.
    """
    spark = vectors.sparkSession
    state, dimension = integer_vectors(vectors, vec_id, vector, scale)
    if dimension % parts:
        raise ValueError(f"vectors of {dimension} components cannot be cut into {parts} equal parts")
    first = state.orderBy(F.col(f"row.`{vec_id}`").asc_nulls_last(), "x").select("x").limit(entries).collect()
    start = np.array([r.x for r in first], dtype=np.int64).reshape(len(first), parts, dimension // parts)
    codebooks, moved, width = start.transpose(1, 0, 2), None, WIDTH
    if not first:
        return state.select("row", F.array().cast("array<long>").alias("codes"), F.lit(0).cast("long").alias("error")), codebooks
    for number in range(rounds):
        state = materialize(spark, _assigned(state, codebooks, moved, width, dimension), "vector-codes")
        means = _means(state, codebooks, dimension)
        moved, codebooks = _root_up(((means - codebooks) ** 2).sum(2)), means
        if number:  # the first round has scanned all entries
            width = _next_width(state, width)
    final = _assigned(state, codebooks, moved, width, dimension).select("row", "codes", "error")
    return materialize(spark, final, "vector-codes"), codebooks
