"""Vectorised word and shingle hashing over Arrow text columns.

Every function works on whole Arrow batches with numpy: no Python loop runs
over characters or words. Words are runs of bytes that are not separators,
hashed to 64 bits; a shingle is a run of consecutive words. Two different
shingles of a corpus share a hash with a probability of about
``pairs / 2**64``, so equal hashes are taken as equal shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5

# Text is hashed in slices of about this many bytes, which keeps the
# temporaries of a slice small; a longer text makes a slice of its own.
SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WHITESPACE = np.zeros(256, dtype=bool)
_WHITESPACE[[0x20, *range(0x09, 0x0E)]] = True
_PUNCTUATION = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
# First bytes of the three-byte characters from U+3000 to U+9FFF: kana and Chinese characters.
_EAST_ASIAN = np.array([0xE3 <= b <= 0xE9 for b in range(256)])


def _lower_ascii(values: np.ndarray) -> np.ndarray:
    folded = values.copy()
    folded[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return folded


_FOLDED_VALUES = _lower_ascii(_BYTE_VALUES)
_powers = (np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``_BASE ** i`` and its inverse modulo ``2**64`` for i up to ``n``."""
    global _powers
    if len(_powers[0]) <= n:
        inverse = pow(_BASE, -1, 1 << 64)
        tables = []
        for base in (_BASE, inverse):
            steps = np.full(n + 1, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers = tuple(tables)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and each text's offsets in them; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` bytes each, one text at least."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, side="right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def _unspaced(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where characters of scripts without spaces start (Chinese, Japanese, Thai
    and Lao), and where their punctuation (U+3000 to U+303F) does."""
    east = _EAST_ASIAN[data]
    second = np.r_[data[1:], np.uint8(0)]
    marks = (data == 0xE3) & (second == 0x80)
    thai = (data == 0xE0) & (second >= 0xB8) & (second <= 0xBB)
    return np.flatnonzero((east & ~marks) | thai), np.flatnonzero(marks)


def word_hashes(data: np.ndarray, offsets: np.ndarray, letters_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z taken as a-z, and each text's offsets in them.

    Words are separated by white space, or with ``letters_only`` by any ASCII
    character that is neither a letter nor a digit; each character of a script
    without spaces is then a word.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~(_PUNCTUATION if letters_only else _WHITESPACE)[data]
    single, marks = _unspaced(data) if letters_only else (np.zeros(0, np.int64),) * 2
    for k in range(3):
        inside[marks + k] = False
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    if len(single):
        after, before = single[single + 3 < n] + 3, single[single > 0] - 1
        first[single] = last[single + 2] = True
        first[after], last[before] = inside[after], inside[before]
    edges = offsets[(offsets > 0) & (offsets < n)]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    powers, inverses = _power_tables(n)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_FOLDED_VALUES[data] * powers[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts]), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words, across texts as well."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    h = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        h *= np.uint64(_BASE)
        h += words[k:k + n]
    return mix(h)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS, letters_only: bool = False) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer than ``size`` words has its whole word sequence as its one
    shingle; a text without words has an empty set.
    """
    data, offsets = text_bytes(texts)
    for i, j in slices(offsets):
        words, at = word_hashes(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], letters_only)
        runs = shingle_hashes(words, size)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            if b - a >= size:
                yield np.unique(runs[a:b - size + 1])
            elif b > a:
                yield shingle_hashes(words[a:b], b - a) ^ np.uint64(b - a)
            else:
                yield runs[:0]
