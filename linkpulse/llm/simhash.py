"""Near-duplicate groups by SimHash fingerprints, compared in a binary trie.

A text's fingerprint has a bit set if more than half of its word shingles have
it set in their hashes, so similar texts differ in few bits. Two fingerprints
that differ in at most ``budget`` bits are linked.

The trie holds each distinct fingerprint once. Pairs of its nodes are followed
downwards together, starting with a node and itself; each step adds the bit in
which the two branches differ, and a pair is given up once it exceeds the
budget. Near the top such a trie is full, and hardly any pair could be given
up there. Therefore the 64 bits are cut into ``budget + 1`` blocks: two linked
fingerprints agree in one block at least. The trie is built once for each
block, with that block on top, where pairs of different nodes need not be
followed. What lies below one top block is a bucket, which one task searches.

Large groups of near copies lie close together in the trie. Neighbouring
leaves are linked first, and pairs of nodes within one such chain are not
followed, so that the work doesn't grow with the square of a group.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

from ..sources.tables import materialize
from .columns import bounded_batches, release_memory
from .jaccard_join import connected

BITS, BUDGET, SHINGLE_WORDS, SEED = 64, 4, 4, 42
#: Fingerprints that one task searches; a larger bucket is dealt to several tasks.
BUCKET_ROWS = 1 << 16
#: Pairs of nodes that are followed at once.
CHUNK = 1 << 18
#: Bytes of text that are hashed at once.
BLOCK_BYTES = 1 << 18
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _hashes(text: bytes, size: int) -> Iterator[np.ndarray]:
    """Hashes of all word shingles, repeats included, in blocks that end between words."""
    words, at, digest = [], 0, xxhash.xxh64_intdigest
    found = False
    while at < len(text):
        space = _SPACE.search(text, at + BLOCK_BYTES)
        end = space.start() if space else len(text)
        words += text[at:end].lower().split()
        at = end
        if len(words) >= size:
            found = True
            joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
            starts = [0, *ends[:len(words) - size].tolist()]
            yield np.array([digest(joined[a:b], SEED) for a, b in zip(starts, (ends[size - 1:] - 1).tolist())], dtype=np.uint64)
            words = words[len(words) - size + 1:]
    if words and not found:
        yield np.array([digest(b" ".join(words), SEED)], dtype=np.uint64)


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of one text, 0 without words."""
    ones, n = np.zeros(BITS, np.int64), 0
    for hashes in _hashes(text, size):
        n += len(hashes)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprinter(spark: SparkSession, size: int = SHINGLE_WORDS):
    """A function from a text column to fingerprints as signed integers."""
    bounded_batches(spark)

    @arrow_udf(LongType())
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = pa.array([fingerprint((t.as_py() or "").encode(), size) for t in texts], type=pa.int64())
        release_memory()
        return found

    return fingerprints


class Trie:
    """The distinct fingerprints of some buckets, sorted, as a forest of binary tries.

    Nodes of one depth are runs of leaves that agree in their bucket and their
    first bits; ``starts[depth]`` has each run's first leaf.
    """

    def __init__(self, bucket: np.ndarray, values: np.ndarray, budget: int):
        order = np.lexsort((values, bucket))
        bucket, values = bucket[order], values[order]
        new = np.r_[True, (bucket[1:] != bucket[:-1]) | (values[1:] != values[:-1])][:len(values)]
        bucket, self.values, self.budget = bucket[new], values[new], budget
        other = np.r_[True, bucket[1:] != bucket[:-1]][:len(bucket)]
        step = np.r_[np.uint64(0), self.values[1:] ^ self.values[:-1]][:len(bucket)]
        self.starts = [np.append(np.flatnonzero(other | (step >> np.uint64(BITS - depth) > 0) if depth else other), len(bucket))
                       for depth in range(BITS + 1)]
        near = ~other & (np.bitwise_count(step) <= budget)
        self.chain = np.cumsum(~near)
        self.neighbours = np.flatnonzero(near)

    def links(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of fingerprints within the budget that together join all that belong together."""
        yield self.values[self.neighbours - 1], self.values[self.neighbours]
        buckets = np.arange(len(self.starts[0]) - 1)
        stack = [(0, buckets, buckets, np.zeros(len(buckets), np.int64))]
        while stack:
            depth, a, b, differing = stack.pop()
            if len(a) > CHUNK:
                half = len(a) // 2
                stack += [(depth, a[:half], b[:half], differing[:half]), (depth, a[half:], b[half:], differing[half:])]
                continue
            starts = self.starts[depth]
            first, last = starts[a], starts[b + 1] - 1
            open_pairs = self.chain[first] != self.chain[last]
            leaves = open_pairs & (starts[a + 1] - first == 1) & (last == starts[b])
            x, y = first[leaves], last[leaves]
            near = np.bitwise_count(self.values[x] ^ self.values[y]) <= self.budget
            if near.any():
                # One pair joins two chains.
                _, one = np.unique(self.chain[x[near]] << 32 | self.chain[y[near]], return_index=True)
                yield self.values[x[near][one]], self.values[y[near][one]]
            inner = open_pairs & ~leaves
            if inner.any():
                stack.append((depth + 1, *self._children(depth, a[inner], b[inner], differing[inner])))

    def _children(self, depth: int, a: np.ndarray, b: np.ndarray, differing: np.ndarray) -> tuple[np.ndarray, ...]:
        """Pairs of the children of each pair of nodes, but for those over the budget."""
        below = self.starts[depth + 1]
        first = np.searchsorted(below, self.starts[depth])
        bit = self.values[below[:-1]] >> np.uint64(BITS - 1 - depth) & np.uint64(1)
        found = []
        for i in (0, 1):
            for j in (0, 1):
                x, y = first[a] + i, first[b] + j
                there = (x < first[a + 1]) & (y < first[b + 1]) & (x <= y)
                x, y = x[there], y[there]
                errors = differing[there] + (bit[x] != bit[y])
                fits = errors <= self.budget
                found.append((x[fits], y[fits], errors[fits]))
        return tuple(np.concatenate(part) for part in zip(*found))


def _search(budget: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b["bucket"].to_numpy(), b["turned"].to_numpy(), b["turn"].to_numpy()) for b in batches]
        if parts:
            bucket, turned, turn = (np.concatenate(c) for c in zip(*parts))
            del parts
            for bits in np.unique(turn):
                some = turn == bits
                for x, y in Trie(bucket[some], turned[some].view(np.uint64), budget).links():
                    back = [(v >> np.uint64(bits) | v << np.uint64(BITS - bits) if bits else v).view(np.int64) for v in (x, y)]
                    yield pa.RecordBatch.from_arrays([pa.array(v) for v in back], names=["a", "b"])
        release_memory()

    return search


def _turned(value: Column, bits: int) -> Column:
    """The bits of ``value`` rotated to the left."""
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, BITS - bits)) if bits else value


def near_fingerprints(nodes: DataFrame, budget: int = BUDGET) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (``node``): enough of
    the pairs within the budget to connect all that such pairs connect."""
    spark = nodes.sparkSession
    width = BITS // (budget + 1)
    tries = [F.struct(F.lit(width * i).alias("turn"), _turned(F.col("node"), width * i).alias("turned"))
             for i in range(budget + 1)]
    members = nodes.select(F.inline(F.array(*tries))).withColumn("top", F.shiftrightunsigned("turned", BITS - width))
    # At most (budget + 1) * 2 ** width rows, whatever the number of fingerprints.
    sizes = members.groupBy("turn", "top").agg(F.ceil(F.count("*") / BUCKET_ROWS).cast("int").alias("parts"))
    dealt = members.join(F.broadcast(sizes.where("parts > 1")), ["turn", "top"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    # A large bucket is cut into parts, and a task takes each pair of them.
    own = F.pmod(F.xxhash64("turned"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: (p != own) | (F.col("parts") == 1))
    dealt = dealt.select("turn", "turned", "top", F.explode(others).alias("other"), own.alias("own"))
    bucket = F.xxhash64("turn", "top", F.least("own", "other"), F.greatest("own", "other"))
    tasks = max(spark.sparkContext.defaultParallelism, -(-nodes.count() * len(tries) // BUCKET_ROWS))
    return (dealt.select(bucket.alias("bucket"), "turn", "turned").repartition(tasks, "bucket")
            .mapInArrow(_search(budget), "a long, b long").distinct())


def near_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS,
                budget: int = BUDGET) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint long`` and
    ``component_id``, the smallest id that links reach, its own included.

    Defined results: null, empty and wordless texts have fingerprint 0, which
    is linked like any other; fewer than ``size`` words make one shingle;
    repeated rows stay; a row without an id gets the component of its text.
    """
    spark = docs.sparkSession
    hashed = materialize(spark, docs.select(
        F.col(doc_id).alias("doc_id"), fingerprinter(spark, size)(F.col(text).cast("string")).alias("node")), "fingerprints")
    nodes = materialize(spark, hashed.groupBy("node").agg(F.min("doc_id").alias("id")), "fingerprint-nodes")
    roots = connected(materialize(spark, near_fingerprints(nodes.select("node"), budget), "fingerprint-links"))
    grouped = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = grouped.groupBy("root").agg(F.min("id").alias("component_id"))
    return (hashed.join(grouped.join(least, "root").select("node", "component_id"), "node")
            .select("doc_id", F.col("node").alias("fingerprint"), "component_id"))
