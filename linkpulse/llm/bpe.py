"""Byte-level BPE encoding and decoding by tree concatenation.

A text above ``PIECE_CHARS`` characters is halved until the pieces are short.
All pieces of a batch are encoded in one call, which the tokenizer spreads
over its threads. Neighbours are then joined pairwise up the tree: a window
around the cut is encoded again, and grows until it ends in the same tokens at
the same places as the left piece and starts the same way as the right one.

Why the joined tokens are those of the whole text: a BPE token sequence is the
encoding of its text exactly if every two neighbouring tokens are, and after
the agreement each pair of neighbours stands in one of the three encodings.
Where no agreement is found the window becomes the whole text.

Defined results: a null text encodes as an empty text, to no tokens; a special
token's string inside a text becomes that token, as the tokenizer file says.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from .columns import bounded_batches, release_memory
from .shingles import slices

PIECE_CHARS = 1 << 15
WINDOW_CHARS = 64
#: Text encoded in one call: the tokenizer needs about fifty times as much memory.
CALL_CHARS = 1 << 18
AGREEING_TOKENS = 4


class TreeEncoder:
    """Encodes texts with a ``tokenizers`` BPE file, long ones piece by piece."""

    def __init__(self, tokenizer: Tokenizer, piece_chars: int = PIECE_CHARS, window_chars: int = WINDOW_CHARS):
        self.tokenizer = tokenizer
        self.piece_chars = max(2, piece_chars)
        self.window_chars = window_chars
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # In a byte-level vocabulary one character stands for one byte; added
        # tokens are kept as plain text.
        self.sizes = np.zeros(tokenizer.get_vocab_size(with_added_tokens=True), dtype=np.int64)
        for token, i in tokenizer.get_vocab(with_added_tokens=True).items():
            self.sizes[i] = len(token)
        for i, token in tokenizer.get_added_tokens_decoder().items():
            self.sizes[i] = len(token.content.encode())

    @functools.cached_property
    def token_bytes(self) -> np.ndarray:
        """The bytes of each token by id, and one empty entry for all ids beyond."""
        # Printable Latin-1 characters stand for their own byte, those from U+0100 on for the others in order.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = sorted(set(range(256)) - set(plain))
        byte_of = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}
        vocab = self.tokenizer.get_vocab(with_added_tokens=True)
        found = np.full(max(vocab.values()) + 2, b"", dtype=object)
        for token, i in vocab.items():
            found[i] = bytes(map(byte_of.get, token)) if byte_of.keys() >= set(token) else token.encode()
        return found

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, special tokens included; bytes that are no UTF-8 become U+FFFD.

        Joining the tokens' bytes gives what the tokenizer's own decoder gives, at a fraction of its time.
        """
        return b"".join(self.token_bytes.take(ids, mode="clip").tolist()).decode("utf-8", "replace")

    def encode_pieces(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype=np.uint32) for e in found]

    def _cuts(self, text: str) -> list[str]:
        """Pieces of a text: halves of halves, in order."""
        if len(text) <= self.piece_chars:
            return [text]
        middle = self._before_apostrophes(text, len(text) // 2)
        return self._cuts(text[:middle]) + self._cuts(text[middle:]) if middle else [text]

    @staticmethod
    def _before_apostrophes(text: str, at: int) -> int:
        # A contraction such as 's is only seen where the scan reaches its
        # apostrophe from the same side, so no piece or window begins at one.
        while at > 0 and text[at] == "'":
            at -= 1
        return at

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        pieces = [self._cuts(t) for t in texts]
        ids = iter(self.encode_pieces([p for own in pieces for p in own]))
        return [self._joined([(p, next(ids)) for p in own]) for own in pieces]

    def _joined(self, parts: list[tuple[str, np.ndarray]]) -> np.ndarray:
        while len(parts) > 1:
            pairs = [self._join(*parts[i], *parts[i + 1]) for i in range(0, len(parts) - 1, 2)]
            parts = pairs + parts[len(pairs) * 2:]
        return parts[0][1]

    def _join(self, left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray) -> tuple[str, np.ndarray]:
        text, cut, reach = left + right, len(left), self.window_chars
        left_at = np.cumsum(self.sizes[left_ids]) - self.sizes[left_ids]
        right_at = np.cumsum(self.sizes[right_ids]) - self.sizes[right_ids]
        left_bytes = len(left.encode())
        while True:
            start = self._before_apostrophes(text, max(0, cut - reach))
            end = min(len(text), cut + reach)
            ids = self.encode_pieces([text[start:end]])[0]
            offset = left_bytes - len(text[start:cut].encode())
            at = offset + np.cumsum(self.sizes[ids]) - self.sizes[ids]
            head = (0, 0) if start == 0 else self._agreement(at, ids, left_at, left_ids, last=True)
            tail = ((len(ids), len(right_ids)) if end == len(text)
                    else self._agreement(at, ids, right_at + left_bytes, right_ids, last=False))
            if head and tail and head[0] <= tail[0]:
                return text, np.concatenate([left_ids[:head[1]], ids[head[0]:tail[0]], right_ids[tail[1]:]])
            reach *= 4

    @staticmethod
    def _agreement(at, ids, other_at, other_ids, last: bool) -> tuple[int, int] | None:
        """Where a run of tokens stands in both encodings at the same places:
        the index of its middle token in each, for the last or first such run."""
        if not len(other_at):
            return None
        there = np.minimum(np.searchsorted(other_at, at), len(other_at) - 1)
        same = (other_at[there] == at) & (other_ids[there] == ids)
        runs = np.convolve(same, np.ones(AGREEING_TOKENS, dtype=int), "valid") == AGREEING_TOKENS
        found = np.flatnonzero(runs) if len(same) >= AGREEING_TOKENS else ()
        if not len(found):
            return None
        k = int(found[-1 if last else 0]) + AGREEING_TOKENS // 2
        return k, int(there[k])


@functools.lru_cache(maxsize=4)
def tree_encoder(definition: str, piece_chars: int) -> TreeEncoder:
    # Every core of an executor has a task of its own; a thread per core in each
    # of them would only cost memory.
    os.environ.setdefault("RAYON_NUM_THREADS", "2")
    return TreeEncoder(Tokenizer.from_str(definition), piece_chars)


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _definition(spark: SparkSession, path: str | None):
    """The tokenizer file's content, read once here and sent to each executor once."""
    bounded_batches(spark)
    with open(path or default_tokenizer_path(), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def _encoded(texts: pa.Array, coder: TreeEncoder) -> Iterator[np.ndarray]:
    """The token ids of each text, encoded in calls of bounded size."""
    texts = texts.fill_null("")
    sizes = np.concatenate([[0], np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False))])
    for i, j in slices(sizes, CALL_CHARS):
        yield from coder.encode(texts[i:j].to_pylist())


def encoder(spark: SparkSession, path: str | None = None,
            piece_chars: int = PIECE_CHARS) -> Callable[[Column], Column]:
    """A column function from text to token ids, kept as little-endian
    unsigned 32-bit integers in one binary value (never null)."""
    definition = _definition(spark, path)

    @arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        coder = tree_encoder(definition.value, piece_chars)
        found = pa.array([ids.astype("<u4").tobytes() for ids in _encoded(texts, coder)], type=pa.binary())
        release_memory()
        return found

    # Taken as non-deterministic, it runs once per row however many columns use the ids.
    return encode.asNondeterministic()


def counter(spark: SparkSession, path: str | None = None,
            piece_chars: int = PIECE_CHARS) -> Callable[[Column], Column]:
    """A column function from text to its number of tokens, for jobs that need no ids."""
    definition = _definition(spark, path)

    @arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        coder = tree_encoder(definition.value, piece_chars)
        found = pa.array([len(ids) for ids in _encoded(texts, coder)], type=pa.int64())
        release_memory()
        return found

    return count.asNondeterministic()


def decoder(spark: SparkSession, path: str | None = None) -> Callable[[Column], Column]:
    """A column function from the token ids of :func:`encoder` back to text;
    null ids decode to an empty text."""
    definition = _definition(spark, path)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        coder = tree_encoder(definition.value, PIECE_CHARS)
        return pa.array([coder.decode(np.frombuffer(x or b"", dtype="<u4")) for x in ids.to_pylist()], type=pa.string())

    return decode


def round_trip(spark: SparkSession, path: str | None = None, piece_chars: int = PIECE_CHARS) -> Callable[[Column], Column]:
    """A column function from text to its token ids (``ids``, as :func:`encoder`
    has them) and whether these decode to the same text (``same``).

    One worker does both; separate functions take a worker each, with a tokenizer of its own.
    """
    definition = _definition(spark, path)

    @arrow_udf("struct<ids: binary, same: boolean>")
    def tripped(texts: pa.Array) -> pa.Array:
        coder = tree_encoder(definition.value, piece_chars)
        ids, same = [], []
        for text, own in zip(texts.fill_null(""), _encoded(texts, coder)):
            ids.append(own.astype("<u4").tobytes())
            same.append(coder.decode(own) == text.as_py())
        found = pa.StructArray.from_arrays([pa.array(ids, type=pa.binary()), pa.array(same, type=pa.bool_())], names=["ids", "same"])
        release_memory()
        return found

    return tripped.asNondeterministic()


def token_count(ids: Column) -> Column:
    """Number of tokens in an :func:`encoder` value."""
    from pyspark.sql import functions as F

    return (F.octet_length(ids) / 4).cast("long")
