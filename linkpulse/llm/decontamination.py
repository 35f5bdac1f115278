"""Find benchmark items inside documents with MinHash containment search.

An item is short and a document may be long, so their plain Jaccard similarity
says little. Items are therefore partitioned by size: the partition of items
with ``2**(k-1)`` to ``2**k`` shingles compares them with document windows of
``1.5 * 2**k`` shingles that start every ``2**(k-1)``. Any place that holds an
item lies within such a window, and the two are alike enough for one of
``HASHES`` minimum hashes to agree (a passage that holds the whole item is
missed about once in 50,000 times in the worst case, usually never). Each hit
is then verified with the exact share of the item's shingles in the document.

Words are runs of letters and digits in lower case, so quoting, line breaks
and punctuation do not hide a passage; in scripts without spaces each character
is a word. A passage counts when at least ``containment`` of the item's
five-word shingles occur. An item of fewer words is one shingle of its own
length, which is looked up exactly.

Items are hashed in Spark and travel to the executors in blocks of bounded
size; documents are never shuffled. Defined results: texts without words match
nothing; a repeated document or item row matches like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from .shingles import SHINGLE_WORDS, mix, shingle_hashes, slices, text_bytes, word_hashes

CONTAINMENT = 0.8
HASHES = 40
#: Items, and shingles of items, sent to the executors at once; more are handled in further blocks.
BLOCK_ITEMS, BLOCK_SHINGLES = 20_000, 4_000_000

_SEEDS = mix(np.arange(1, HASHES + 1, dtype=np.uint64))


def _words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For slices of texts: all word hashes in order of place, and each text's offsets in them."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    for i, j in slices(offsets):
        yield word_hashes(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], letters_only=True)


def _shingles(words: np.ndarray, at: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all runs of ``size`` words within one text, and each text's offsets in them."""
    runs = shingle_hashes(words, size)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))[:len(runs)]
    own = np.arange(len(runs)) + size <= at[text + 1]
    return runs[own], np.searchsorted(text[own], np.arange(len(at)))


def _hashed_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``item_id``, ``words`` (of a shingle) and the distinct ``shingles`` of each item that has words."""
    for batch in batches:
        sizes, shingles = [], []
        for words, at in _words(batch["text"]):
            for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
                sizes.append(min(b - a, SHINGLE_WORDS))
                shingles.append(np.unique(shingle_hashes(words[a:b], sizes[-1])).tobytes() if b > a else b"")
        rows = pa.RecordBatch.from_arrays([batch["item_id"], pa.array(sizes, pa.int32()), pa.array(shingles, pa.binary())],
                                          names=["item_id", "words", "shingles"])
        yield rows.filter(pc.greater(rows["words"], 0))


def _hashed(runs: np.ndarray, seed: np.uint64) -> np.ndarray:
    return (runs ^ seed) * np.uint64(0x9E3779B97F4A7C15)


def _window_minima(hashed: np.ndarray, steps: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each step, ascending powers of two: the least hash of every window of three steps' length."""
    blocks, length = hashed, 1
    for step in steps:
        if step > length:
            blocks = np.minimum.reduceat(blocks, np.arange(0, len(blocks), step // length))
            length = step
        padded = np.concatenate([blocks, np.repeat(blocks[-1:], 2)])
        yield step, np.minimum(np.minimum(padded[:-2], padded[1:-1]), padded[2:])


class ItemIndex:
    """Minimum hashes of a block of items, by size partition, and the short items by their words.

    An item is its id, the words of its shingles and these, sorted and distinct.
    """

    def __init__(self, items: list[tuple[int, int, np.ndarray]]):
        self.items = [(i, s) for i, words, s in items if words == SHINGLE_WORDS]
        self.short: dict[int, dict[int, list[int]]] = {}
        for i, words, s in items:
            if words < SHINGLE_WORDS:
                self.short.setdefault(words, {}).setdefault(int(s[0]), []).append(i)
        self.tables: dict[int, list[dict[int, list[int]]]] = {}
        for place, (_, shingles) in enumerate(self.items):
            step = 1 << max(0, (len(shingles) - 1).bit_length() - 1)
            table = self.tables.setdefault(step, [{} for _ in _SEEDS])
            for seed, keys in zip(_SEEDS, table):
                keys.setdefault(int(_hashed(shingles, seed).min()), []).append(place)
        self.steps = sorted(self.tables)
        self.keys = {step: [np.array(sorted(keys), dtype=np.uint64) for keys in table]
                     for step, table in self.tables.items()}

    def short_in(self, words: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """The same as ``found_in`` for items of fewer words than a shingle, from the words of texts."""
        for size, items in self.short.items():
            runs, first = _shingles(words, at, size)
            place = np.flatnonzero(np.isin(runs, np.array(list(items), dtype=np.uint64)))
            text = np.searchsorted(first, place, side="right") - 1
            for t, run in sorted(set(zip(text.tolist(), runs[place].tolist()))):
                yield from ((t, item, 1, 1) for item in items[run])

    def found_in(self, runs: np.ndarray, at: np.ndarray, containment: float) -> Iterator[tuple[int, int, int, int]]:
        """Text number, item id, shared shingles and item shingles of each contained item.

        Windows run across the texts of a slice; one that touches several
        texts proposes its items for each of them.
        """
        if not len(runs) or not self.steps:
            return
        hits: set[tuple[int, int]] = set()
        for h, seed in enumerate(_SEEDS):
            for step, minima in _window_minima(_hashed(runs, seed), self.steps):
                keys = self.keys[step][h]
                near = np.minimum(np.searchsorted(keys, minima), len(keys) - 1)
                for window in np.flatnonzero(keys[near] == minima).tolist():
                    first = int(np.searchsorted(at, window * step, side="right")) - 1
                    last = int(np.searchsorted(at, min((window + 3) * step, len(runs)), side="left"))
                    hits.update((t, place) for t in range(first, last) for place in self.tables[step][h][int(minima[window])])
        text, own = -1, runs[:0]
        for t, place in sorted(hits):
            if t != text:
                text, own = t, np.unique(runs[at[t]:at[t + 1]])
            item, shingles = self.items[place]
            shared = int(np.isin(shingles, own, assume_unique=True).sum())
            if shared >= containment * len(shingles):
                yield t, item, shared, len(shingles)


def contained_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    item_id: str = "item_id", item_text: str = "text", containment: float = CONTAINMENT,
                    block_items: int = BLOCK_ITEMS, least_words: int = 1) -> DataFrame:
    """One row per document row and item found in it: ``doc_id``, ``item_id``,
    ``shared`` and ``item_shingles`` (distinct shingles found and in all).

    An item of very few words also stands in texts that never saw the
    benchmark; ``least_words``, up to five, leaves out those with fewer.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    schema = "doc_id long, item_id long, shared long, item_shingles long"

    def search(block):
        def matches(batches):
            index = ItemIndex(block.value)
            for batch in batches:
                ids, rows, done = batch["doc_id"].to_pylist(), [], 0
                for words, at in _words(batch["text"]):
                    hits = [*index.short_in(words, at), *index.found_in(*_shingles(words, at), containment)]
                    rows += [(ids[done + t], *hit) for t, *hit in hits]
                    done += len(at) - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[k] for r in rows], type=pa.int64()) for k in range(4)],
                    names=["doc_id", "item_id", "shared", "item_shingles"])
        return source.mapInArrow(matches, schema)

    hashed = (items.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).cast("string").alias("text"))
              .mapInArrow(_hashed_items, "item_id long, words int, shingles binary").where(F.col("words") >= least_words))
    found: list[DataFrame] = []
    block: list[tuple[int, int, np.ndarray]] = []
    held = 0
    for row in hashed.toLocalIterator():
        block.append((row.item_id, row.words, np.frombuffer(row.shingles, np.uint64)))
        held += len(block[-1][2])
        if len(block) == block_items or held >= BLOCK_SHINGLES:
            found.append(search(spark.sparkContext.broadcast(block)))
            block, held = [], 0
    if block or not found:
        found.append(search(spark.sparkContext.broadcast(block)))
    return reduce(DataFrame.unionAll, found)
