"""Exact n-gram Jaccard self-join by T-occurrence search over inverted lists.

Two sets of sizes n and m that are alike by ``percent`` share at least ``T =
percent * max(n, m) / 100`` shingles. As DivideSkip does, each set's shingles
are divided into ``T - 1`` long inverted lists and the short rest: two similar
sets must meet in a short list, so only those are merged, and the long ones
are probed by binary search in the other set's sorted shingles.

1. Shingles frequent in a sample of the documents are the long lists. They
   rank last in every set. The sample affects speed only, never results.
2. Every distinct set posts its short part, and each inverted list pairs its
   members with a few of them (hubs) instead of all pairs. Sets that consist
   almost only of frequent shingles, as in large groups of near copies, meet
   hubs of their lists in the same way.
3. Pairs are checked by a bound from parity bitmaps, which never loses a link,
   and then exactly. Links make components.
4. Inside lists with more members than hubs, members of different components
   are still compared, so no link between components is missed. The join
   itself applies the bound from a short bitmap, which spares most pairs.

Copies (equal sets) share one node throughout and are never paired. A node is
a 64-bit hash of its set.

Defined results: null, empty and wordless texts have an empty set and are
linked with nothing; fewer than five words make one shingle; a row without an
id gets the component of its set.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import IntegerType

from ..sources.tables import materialize
from .columns import bounded_batches, release_memory
from .shingles import SHINGLE_WORDS, shingle_sets

PERCENT = 80
SAMPLE_EVERY, SAMPLE_SEEN = 8, 4
#: Long lists that all tasks are told of: the most frequent ones (8 bytes each).
LONG_LISTS = 1 << 17
HUBS, LONG_LIST_HUBS = 8, 48
#: Size of the bitmap that long lists carry for each member.
SKETCH_BITS = 512
#: Postings that one task merges in memory.
TASK_POSTINGS = 500_000
#: Rows of two integers that may be sent to every task; larger tables are shuffled.
BROADCAST_ROWS = 500_000


def _frequent(docs: DataFrame, size: int) -> np.ndarray:
    """Shingles found in several documents of a sample, most frequent first."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([np.zeros(0, np.uint64), *shingle_sets(batch["text"], size)])
            shingles, n = np.unique(found, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), pa.array(n)], names=["shingle", "n"])
        release_memory()

    sample = docs.select("text").where(F.pmod(F.xxhash64("text"), F.lit(SAMPLE_EVERY)) == 0)
    top = (sample.mapInArrow(counts, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
           .where(F.col("n") >= SAMPLE_SEEN).orderBy(F.desc("n"), "shingle").limit(LONG_LISTS))
    return np.sort(np.array([r.shingle for r in top.collect()], dtype=np.int64).view(np.uint64))


def _node(shingles: np.ndarray) -> int | None:
    if not len(shingles):
        return None
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _bitmap(shingles: np.ndarray, bits: int | None = None) -> bytes:
    """One parity bit per bucket; two sets differ at least where their bits do."""
    bits = bits or 1 << max(6, (len(shingles) - 1).bit_length())
    return np.packbits(np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1,
                       bitorder="little").tobytes()


SET_COLUMNS = "doc_id long, text_hash long, node long, size int, bitmap binary, sketch array<long>, short array<long>, long array<long>"


def _sets(docs: DataFrame, frequent: np.ndarray, size: int, percent: int) -> DataFrame:
    """One row per document. A set's lists come with its first document in a task only."""
    known = docs.sparkSession.sparkContext.broadcast(frequent)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, seen = known.value, set()
        for batch in batches:
            columns: list[list] = [[], [], [], [], [], []]
            for s in shingle_sets(batch["text"], size):
                node, values = _node(s), (None, None, None, None)
                if node is not None and node not in seen:
                    seen.add(node)
                    often = np.zeros(len(s), dtype=bool)
                    if len(frequent):
                        often = frequent[np.minimum(np.searchsorted(frequent, s), len(frequent) - 1)] == s
                    merged = len(s) - math.ceil(len(s) * percent / 100) + 1
                    short = s[~often][:merged]
                    values = (_bitmap(s), np.frombuffer(_bitmap(s, SKETCH_BITS), np.int64), short.view(np.int64), s[often][:merged - len(short)].view(np.int64))
                for column, value in zip(columns, (node, len(s), *values)):
                    column.append(value)
            kinds = (pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], *[pa.array(c, type=k) for c, k in zip(columns, kinds)]],
                names=["doc_id", "text_hash", "node", "size", "bitmap", "sketch", "short", "long"])
        release_memory()

    return docs.select("doc_id", "text_hash", "text").mapInArrow(rows, SET_COLUMNS)


def _merged_lists(percent: int) -> Callable:
    """Merge the postings of one task: pairs of a hub and a member (``shingle``
    null), and the postings of lists that have members left to compare."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[b[k].to_numpy(zero_copy_only=False) for k in range(3)] for b in batches]
        if not parts:
            return
        shingle, node, size = (np.concatenate(x) for x in zip(*parts))
        del parts
        order = np.lexsort((node, shingle))
        order = order[np.r_[True, (np.diff(shingle[order]) != 0) | (np.diff(node[order]) != 0)]]
        shingle, node, size = shingle[order], node[order], size[order]
        first = np.flatnonzero(np.r_[True, shingle[1:] != shingle[:-1]])
        length = np.diff(np.r_[first, len(shingle)])
        start, rank = np.repeat(first, length), np.arange(len(shingle)) - np.repeat(first, length)
        pairs = []
        for k in range(HUBS):
            member = np.flatnonzero(rank > k)
            hub = start[member] + k
            small, large = np.minimum(size[hub], size[member]), np.maximum(size[hub], size[member])
            fits = 100 * small.astype(np.int64) >= percent * large.astype(np.int64)
            pairs.append(np.stack([node[hub[fits]], node[member[fits]]]))
        a, b = np.concatenate(pairs, axis=1)
        order = np.lexsort((b, a))
        a, b = a[order], b[order]
        del pairs, order
        new = np.ones(len(a), dtype=bool)
        new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
        left = np.repeat(length > HUBS + 1, length)
        for x, y, z, w in ((None, a[new], b[new], None), (shingle[left], node[left], None, size[left])):
            for i in range(0, len(y), 100_000):
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(len(y[i:i + 100_000]), t) if v is None else pa.array(v[i:i + 100_000], type=t)
                     for v, t in ((x, pa.int64()), (y, pa.int64()), (z, pa.int64()), (w, pa.int32()))],
                    names=["shingle", "a", "b", "size"])
        release_memory()

    return merge


@arrow_udf(IntegerType())
def _least_difference(a: pa.Array, b: pa.Array) -> pa.Array:
    """A lower bound of the number of shingles that only one of two sets has."""
    out = []
    for x, y in zip(a.to_pylist(), b.to_pylist()):
        bits, p, q = 8 * min(len(x), len(y)), int.from_bytes(x, "little"), int.from_bytes(y, "little")
        both = p ^ q
        while both >> bits:  # bitmaps of two lengths: fold the longer one
            both = (both >> bits) ^ (both & ((1 << bits) - 1))
        out.append(both.bit_count())
    return pa.array(out, type=pa.int32())


@arrow_udf(IntegerType())
def _shared(a: pa.Array, b: pa.Array) -> pa.Array:
    """Shingles of the smaller set found in the larger by binary search."""
    out = []
    for x, y in zip(a.to_pylist(), b.to_pylist()):
        small, large = sorted((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)), key=len)
        at = np.minimum(np.searchsorted(large, small), len(large) - 1)
        out.append(int((large[at] == small).sum()))
    return pa.array(out, type=pa.int32())


class _Verifier:
    """Keeps the pairs of nodes whose sets are similar enough."""

    def __init__(self, docs: DataFrame, sets: DataFrame, size: int, percent: int):
        self.docs, self.sets, self.size, self.percent = docs, sets, size, percent
        self.spark = docs.sparkSession
        self.bitmaps = sets.where("bitmap is not null").select("node", "size", "bitmap").dropDuplicates(["node"])

    def _with(self, pairs: DataFrame, table: DataFrame, columns: list[str]) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(table.select(F.col("node").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
        return pairs

    def links(self, pairs: DataFrame) -> DataFrame:
        close = self._with(pairs, self.bitmaps, ["size", "bitmap"])
        total, p = F.col("size_a") + F.col("size_b"), self.percent
        # percent * union <= 100 * shared, with shared = (total - difference) / 2
        close = close.where((100 + p) * _least_difference("bitmap_a", "bitmap_b") <= (100 - p) * total)
        close = materialize(self.spark, close.select("a", "b", "size_a", "size_b"), "jaccard-pairs")
        found = self._with(close, self._texts_sets(close), ["shingles"]).withColumn(
            "shared", _shared("shingles_a", "shingles_b"))
        return found.where(100 * F.col("shared") >= p * (total - F.col("shared"))).select("a", "b")

    def _texts_sets(self, pairs: DataFrame) -> DataFrame:
        """The sets of all nodes in ``pairs``, taken from their texts again."""
        nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        texts = self.sets.where("bitmap is not null").groupBy("node").agg(F.min("text_hash").alias("text_hash"))
        wanted = materialize(self.spark, texts.join(nodes, "node"), "jaccard-nodes")
        if wanted.count() <= BROADCAST_ROWS:
            wanted = F.broadcast(wanted)
        size = self.size

        def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen: set[int] = set()
            for batch in batches:
                keep = []
                for i, node in enumerate(batch["node"].to_pylist()):
                    if node not in seen:
                        seen.add(node)
                        keep.append(i)
                some = batch.take(pa.array(keep, type=pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [some["node"], pa.array([s.tobytes() for s in shingle_sets(some["text"], size)], type=pa.binary())],
                    names=["node", "shingles"])
            release_memory()

        return (self.docs.select("text", "text_hash").join(wanted, "text_hash").select("node", "text")
                .mapInArrow(sets, "node long, shingles binary").dropDuplicates(["node"]))


def connected(edges: DataFrame) -> DataFrame:
    """Connected components of edges (``a``, ``b``): each node in an edge with
    the smallest node of its component (``node``, ``root``).

    Alternates large-star and small-star steps, which hang all neighbours of a
    node on the smallest one, until nothing changes.
    """
    spark, seen = edges.sparkSession, None
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = materialize(spark, small.where("a <> b").distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state


def _may_link(percent: int) -> Column:
    """Whether members ``x`` and ``y`` of a list can be similar by their sizes and sketches."""
    a, b = F.col("x.size"), F.col("y.size")
    differing = sum((F.bit_count(F.col("x.sketch")[i].bitwiseXOR(F.col("y.sketch")[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))
    return (100 * F.least(a, b) >= percent * F.greatest(a, b)) & ((100 + percent) * differing <= (100 - percent) * (a + b))


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS,
                   percent: int = PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash`` (``xxhash64`` of the
    text), ``n_shingles``, ``component_id`` (the smallest id that links reach)
    and ``group`` (the same for all documents of a component, null without words)."""
    spark = docs.sparkSession
    bounded_batches(spark)
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"),
                       F.xxhash64(F.col(text).cast("string")).alias("text_hash"))
    sets = materialize(spark, _sets(docs, _frequent(docs, size), size, percent), "jaccard-sets")
    total = sets.agg(F.sum(F.size("short"))).first()[0] or 0
    posted = sets.select(F.explode("short").alias("shingle"), "node", "size")
    merged = materialize(spark, posted.repartition(max(1, -(-total // TASK_POSTINGS), spark.sparkContext.defaultParallelism),
                                                   "shingle").mapInArrow(
        _merged_lists(percent), "shingle long, a long, b long, size int"), "jaccard-lists")

    # Sets that are mostly frequent shingles: each meets random hubs of its first long list.
    nodes = sets.where("bitmap is not null").select("node", "size", "sketch", "long").dropDuplicates(["node"])
    often = materialize(spark, nodes.select(F.posexplode("long").alias("at", "shingle"), "node", "size", "sketch"), "jaccard-often")
    counts = often.groupBy("shingle").agg(F.count("*").alias("n"))
    draw = F.shiftrightunsigned(F.xxhash64("node"), 11) / float(1 << 53)
    hubs = often.join(counts, "shingle").where(draw < LONG_LIST_HUBS / F.col("n"))
    met = often.where("at = 0").alias("x").join(hubs.alias("y"), "shingle").where(
        (F.col("x.node") != F.col("y.node")) & _may_link(percent))
    pairs = merged.where("b is not null").select("a", "b").unionAll(met.select("x.node", "y.node"))
    verifier = _Verifier(docs, sets, size, percent)
    links = materialize(spark, verifier.links(_once(pairs)), "jaccard-links")
    roots = connected(links)

    # What hubs have not joined: members of one list in different components.
    members = (merged.where("b is null").select("shingle", F.col("a").alias("node"))
               .join(nodes.drop("long"), "node").select("shingle", "node", "size", "sketch")
               .unionAll(often.select("shingle", "node", "size", "sketch"))
               .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    sizes = members.groupBy("shingle", "root").agg(F.count("*").alias("n"))
    main = sizes.groupBy("shingle").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.count("*").alias("parts"))
    members = materialize(spark, members.join(main.where("parts > 1"), "shingle"), "jaccard-members")
    x, y = members.where("root <> main").alias("x"), members.alias("y")
    apart = x.join(y, "shingle").where(
        (F.col("x.root") != F.col("y.root")) & _may_link(percent)
        & ((F.col("y.root") == F.col("y.main")) | (F.col("x.node") < F.col("y.node"))))
    more = verifier.links(_once(apart.select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))))
    roots = connected(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionAll(more))

    ids = sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("id"))
    ids = ids.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = ids.groupBy("root").agg(F.min("id").alias("component_id"))
    named = ids.join(least, "root").select("node", F.col("root").alias("group"), "component_id")
    return sets.select("doc_id", "text_hash", "node", "size").join(named, "node", "left").select(
        "doc_id", "text_hash", F.col("size").cast("long").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"), "group")


def _once(pairs: DataFrame) -> DataFrame:
    a, b = pairs.columns[:2]
    pairs = pairs.toDF("a", "b") if (a, b) != ("a", "b") else pairs
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **rule) -> DataFrame:
    """``docs`` with the first document (by id, then text hash) of each group.

    Documents without words belong to no group and stay, as do all columns.
    """
    named = F.struct("doc_id", "text_hash")
    kept = (similar_groups(docs, doc_id, text, **rule).where("group is not null").groupBy("group")
            .agg(F.min(named).alias("k")).select(F.col("k.doc_id").alias("_id"), F.col("k.text_hash").alias("_hash")))
    own = F.xxhash64(F.col(text).cast("string"))
    worded = F.coalesce(F.col(text).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    rows = docs.where(worded).withColumn("_hash", own)
    first = rows.join(kept, (rows[doc_id].cast("long").eqNullSafe(kept["_id"])) & (rows["_hash"] == kept["_hash"]), "left_semi")
    return first.dropDuplicates([doc_id, "_hash"]).select(*docs.columns).unionAll(docs.where(~worded))
